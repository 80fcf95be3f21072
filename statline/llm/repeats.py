"""Remove passages that already stand earlier in the corpus.

Every text is cut into blocks of fixed length, which index it as anchors. All rolling
windows of a block's length probe the anchors of the other texts; a passage of twice that
length always covers a whole anchor, so every repeat is hit. Around the hits, windows of
the full length are compared across the corpus, and those whose words also start earlier
(in a document with a smaller key, or before in the same one) are extended to maximal
repeats and taken out.

Documents travel in chunks. A chunk sends each distinct window once to the part that its
hash belongs to and gets one bit back, so a passage that a third of all texts share costs
one entry per chunk. Chunks lie in a bucketed table, so that texts are not shuffled to
meet their answers.

NULL and empty texts have no words and lose none; texts shorter than a window lose none.
Repeated rows are repeats of each other: the first keeps its words. Empty tables give
empty results.
"""

from __future__ import annotations

import hashlib
import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statline.llm import words
from statline.llm.staging import hash_partitions, staged
from statline.session import fresh_folder

U64 = np.uint64
# Bytes of text in a chunk.
CHUNK = 3 << 20


def _chunks(docs: DataFrame, parts: int) -> DataFrame:
    """Store ``doc_id, text`` as one row per chunk, in buckets of the chunk's number."""

    def pack(batches):
        for b in words.slices(batches, "text", CHUNK):
            b = b.sort_by("doc_id")
            keys = b.column("doc_id").to_numpy()
            chunk = int.from_bytes(hashlib.blake2b(keys.tobytes(), digest_size=8).digest(), "little", signed=True)
            yield pa.RecordBatch.from_arrays([pa.array([chunk]), pa.array([keys.tobytes()]), pa.array([b.column("text").to_pylist()], pa.list_(pa.string()))], names=["chunk", "keys", "texts"])

    name = f"chunks_{uuid.uuid4().hex}"
    rows = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pack, "chunk long, keys binary, texts array<string>")
    path = fresh_folder(docs.sparkSession, "chunks")
    rows.write.option("path", path).option("compression", "zstd").bucketBy(parts, "chunk").saveAsTable(name)
    return docs.sparkSession.table(name)


def _one_by_one(batch: pa.RecordBatch):
    """The rows of a batch, with only one chunk's texts unpacked at a time."""
    for i in range(batch.num_rows):
        yield batch.slice(i, 1).to_pylist()[0]


def _rolling(w: words.Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of all windows of ``size`` words inside one row, and their hashes."""
    ends = np.repeat(w.first[1:], np.diff(w.first))
    start = np.flatnonzero(np.arange(len(w)) + size <= ends)
    return start, words.runs(w.hashes(), size)[start]


def _dealt(window: np.ndarray, parts: int) -> np.ndarray:
    """Part and 32 bits of each hash, as one number that sorts by part."""
    return ((window % U64(parts)) << U64(32)) | (window >> U64(32))


def _by_part(part: np.ndarray) -> list[tuple[int, int, int]]:
    edges = np.flatnonzero(np.concatenate(([True], part[1:] != part[:-1], [True]))) if len(part) else np.zeros(1, int)
    return [(int(part[a]), int(a), int(b)) for a, b in zip(edges[:-1], edges[1:])]


class _Chunk:
    """One chunk's words, its probes and, given the answers, its candidate windows."""

    def __init__(self, row: dict, block: int, parts: int):
        self.keys = np.frombuffer(row["keys"], np.int64)
        self.words = words.Words(pa.array(row["texts"], pa.string()), words.SPACED)
        self.start, window = _rolling(self.words, block)
        self.probes, self.of, self.times = np.unique(_dealt(window, parts), return_inverse=True, return_counts=True)
        self.block, self.parts = block, parts

    def anchors(self) -> np.ndarray:
        """Which distinct probes are also blocks of the fixed division."""
        first = np.repeat(self.words.first[:-1], np.diff(self.words.first))
        out = np.zeros(len(self.probes), bool)
        out[self.of[(self.start - first[self.start]) % self.block == 0]] = True
        return out

    def candidates(self, answers: list[dict]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Full windows near a hit: starts, index into the distinct ones, those, and their first places.

        The distinct windows are sorted by part, then by hash.
        """
        hit = self.times > 1
        hit |= _bits(answers, self.probes >> U64(32), len(self.probes))
        near = np.zeros(len(self.words) + 2 * self.block + 1, np.int64)
        near[self.start + 1] = hit[self.of]
        near = np.cumsum(near)
        start, window = _rolling(self.words, 2 * self.block)
        chosen = near[start + self.block + 1] > near[start]
        start, window = start[chosen], window[chosen]
        distinct, first, of = np.unique(window, return_index=True, return_inverse=True)
        order = np.argsort(distinct % U64(self.parts), kind="stable")
        place = np.empty_like(order)
        place[order] = np.arange(len(order))
        return start, place[of], distinct[order], first[order]


def _bits(answers: list[dict], part: np.ndarray, n: int) -> np.ndarray:
    """The answers of all parts, in the order in which the entries were sent."""
    found = {a["part"]: a["bits"] for a in answers}
    out = np.zeros(n, bool)
    for number, a, b in _by_part(part):
        out[a:b] = np.unpackbits(np.frombuffer(found[number], np.uint8), count=b - a)
    return out


def _answered(sent: DataFrame, answer) -> DataFrame:
    """Let each part answer its chunks, and gather every chunk's answers."""
    replies = sent.groupBy("part").applyInArrow(lambda table: answer(table), "part int, chunk long, bits binary")
    return staged(replies.groupBy("chunk").agg(F.collect_list(F.struct("part", "bits")).alias("answers")), "answers")


def _replies(table: pa.Table, entries: np.ndarray, sizes: list[int]) -> pa.Table:
    edges = np.concatenate(([0], np.cumsum(sizes)))
    bits = [np.packbits(entries[a:b]).tobytes() for a, b in zip(edges[:-1], edges[1:])]
    return pa.table({"part": table.column("part"), "chunk": table.column("chunk"), "bits": pa.array(bits, pa.binary())})


def _hit_elsewhere(table: pa.Table) -> pa.Table:
    """For every probe, whether another chunk holds an anchor with its hash."""
    probes, anchors = [], []
    for low, high, flags in zip(*(table.column(c).to_pylist() for c in ("low", "high", "flags"))):
        low = np.frombuffer(low, np.uint16).astype(np.uint32)
        probes.append(np.cumsum(np.frombuffer(high, np.uint16), dtype=np.uint32) << np.uint32(16) | low)
        anchors.append(np.unpackbits(np.frombuffer(flags, np.uint8), count=len(low)).astype(np.int64))
    own, sizes = np.concatenate(anchors), [len(p) for p in probes]
    _, of = np.unique(np.concatenate(probes), return_inverse=True)
    return _replies(table, np.bincount(of, own)[of] > own, sizes)


def _first_elsewhere(table: pa.Table) -> pa.Table:
    """For every window, whether it starts in a smaller document of another chunk."""
    windows, docs = [], []
    for w, d, base in zip(*(table.column(c).to_pylist() for c in ("windows", "docs", "base"))):
        windows.append(np.frombuffer(w, U64))
        docs.append(np.frombuffer(d, np.uint32 if len(d) * 2 == len(w) else np.int64).astype(np.int64) + base)
    sizes = [len(w) for w in windows]
    window, doc = np.concatenate(windows), np.concatenate(docs)
    chunk = np.repeat(table.column("chunk").to_numpy(), sizes)
    order = np.lexsort((chunk, doc, window))
    later = np.zeros(len(order), bool)
    later[order[1:]] = window[order[1:]] == window[order[:-1]]
    return _replies(table, later, sizes)


def remove_repeats(docs: DataFrame, window: int = 20) -> DataFrame:
    """Each document's text without repeated passages: ``doc_id, n_words, n_removed, kept``.

    ``docs`` has ``doc_id`` and ``text``; ``window`` is the least length, in words, of a
    repeat, and even. Kept words are joined by single spaces.
    """
    parts, block = min(hash_partitions(docs), 60_000), window // 2
    chunks = _chunks(docs, parts)

    def probe(batches):
        for b in batches:
            for row in _one_by_one(b):
                chunk = _Chunk(row, block, parts)
                anchors, probes = chunk.anchors(), (chunk.probes & U64(0xFFFFFFFF)).astype(np.uint32)
                out = [(part, row["chunk"], (probes[x:y] & np.uint32(0xFFFF)).astype(np.uint16).tobytes(), np.diff(probes[x:y] >> np.uint32(16), prepend=np.uint32(0)).astype(np.uint16).tobytes(), np.packbits(anchors[x:y]).tobytes()) for part, x, y in _by_part(chunk.probes >> U64(32))]
                yield pa.Table.from_pylist([dict(zip(("part", "chunk", "low", "high", "flags"), o)) for o in out], pa.schema([("part", pa.int32()), ("chunk", pa.int64()), ("low", pa.binary()), ("high", pa.binary()), ("flags", pa.binary())])).combine_chunks().to_batches()

    def flat(function):
        def rows(batches):
            for group in function(batches):
                yield from group
        return rows

    hits = _answered(chunks.mapInArrow(flat(probe), "part int, chunk long, low binary, high binary, flags binary"), _hit_elsewhere)

    def compare(batches):
        for b in batches:
            for row in _one_by_one(b):
                chunk = _Chunk(row, block, parts)
                start, _, distinct, first = chunk.candidates(row["answers"] or [])
                doc = chunk.keys[np.searchsorted(chunk.words.first, start[first], "right") - 1]
                base = int(doc.min()) if len(doc) else 0
                doc = doc - base
                doc = doc.astype(np.uint32) if len(doc) and doc.max() < 1 << 32 else doc
                out = [(part, row["chunk"], distinct[x:y].tobytes(), doc[x:y].tobytes(), base) for part, x, y in _by_part(distinct % U64(parts))]
                yield pa.Table.from_pylist([dict(zip(("part", "chunk", "windows", "docs", "base"), o)) for o in out], pa.schema([("part", pa.int32()), ("chunk", pa.int64()), ("windows", pa.binary()), ("docs", pa.binary()), ("base", pa.int64())])).combine_chunks().to_batches()

    near = chunks.join(hits, "chunk", "left")
    repeats = _answered(near.mapInArrow(flat(compare), "part int, chunk long, windows binary, docs binary, base long"), _first_elsewhere)

    def remove(batches):
        for b in batches:
            for row in _one_by_one(b):
                chunk = _Chunk(row, block, parts)
                start, of, distinct, first = chunk.candidates(row["answers"] or [])
                again = _bits(row["repeats"] or [], distinct % U64(parts), len(distinct))[of] | (np.arange(len(start)) != first[of])
                edge = np.zeros(len(chunk.words) + 1, np.int64)
                np.add.at(edge, start[again], 1)
                np.add.at(edge, start[again] + window, -1)
                gone = np.cumsum(edge)[:-1] > 0
                data, first_word = chunk.words.data.tobytes(), chunk.words.first
                spans = list(zip(chunk.words.start.tolist(), chunk.words.end.tolist()))
                kept = [" ".join([data[x:y].decode() for (x, y), g in zip(spans[p:q], gone[p:q]) if not g]) for p, q in zip(first_word[:-1], first_word[1:])]
                removed = np.concatenate(([0], np.cumsum(gone)))
                for some in range(0, len(kept), 1000):
                    to = slice(some, some + 1000)
                    yield pa.record_batch([pa.array(chunk.keys[to]), pa.array(np.diff(first_word)[to]), pa.array(np.diff(removed[first_word])[to]), pa.array(kept[to], pa.string())], ["doc_id", "n_words", "n_removed", "kept"])

    both = near.join(repeats.withColumnRenamed("answers", "repeats"), "chunk", "left")
    return both.mapInArrow(remove, "doc_id long, n_words long, n_removed long, kept string")


def deduplicate_documents(spark, folder: str) -> DataFrame:
    """Every document without passages of twenty words or more that stand earlier."""
    kept = remove_repeats(spark.read.parquet(f"{folder}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
