"""Remove lines that repeat across documents, such as menus, notices and footers.

Lines count as equal if they are once outer white space and the case of A-Z are ignored.
A line of at least ``long`` characters found in at least ``found`` documents is kept only in
the document of the largest key; all its places elsewhere go. Short lines always stay.

Two Bloom filters tell which lines may repeat at all: a line's hash enters the first when
it is seen once and the second when it is seen again. Both are cut into parts by hash, so
tasks build them side by side, each in bounded memory. The second, of a fixed size
(``bits``), then goes to all tasks. Only the digests of lines that it holds are shuffled,
to be counted exactly. A filter too full for its size lets more lines through to the
count, never fewer, so the result does not depend on it.

A NULL or empty text has one empty line. Documents that share a key count as one. Those
without a key keep all lines and do not count. An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statline.llm import words
from statline.llm.staging import hash_partitions, staged

U64 = np.uint64
# Size of a filter over all parts: 64 MB.
BITS = 1 << 29
# Hashes that a task gathers before it sends them.
GATHERED = 1_000_000
# Up to this many repeated lines are sent to all tasks; more are joined to the documents.
SENT = 200_000
WHITE = b" \t\n\v\f\r"


def digests(text: bytes | None, long: int) -> list[bytes | None]:
    """The digest of every line of a text; None for short lines."""
    found: list[bytes | None] = []
    for line in (text or b"").split(b"\n"):
        line = line.strip(WHITE).lower()
        enough = len(line) >= long and (line.isascii() or len(line.decode()) >= long)
        found.append(hashlib.blake2b(line, digest_size=16).digest() if enough else None)
    return found


def _documents(batches, long: int):
    """Per Arrow slice, the keys of its documents and the set of digests of each."""
    for b in words.slices(batches):
        texts = b.column("text").cast(pa.binary()).to_pylist()
        yield b.column("doc_id").to_pylist(), [set(digests(t, long)) - {None} for t in texts]


def _places(hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The two bits of each hash within its part of a filter, which has ``size`` bits."""
    return words.mix(hashes ^ U64(1)) % U64(size), words.mix(hashes ^ U64(2)) % U64(size)


def seen_again(docs: DataFrame, long: int, parts: int, size: int) -> list[bytes]:
    """The filter of lines that were seen again: the packed, compressed bits of each part."""

    def send(batches):
        gathered: list[bytes] = []

        def flush():
            hashes = np.sort(np.frombuffer(b"".join(gathered), U64))
            gathered.clear()
            third = np.concatenate((np.zeros(2, bool), hashes[2:] == hashes[:-2]))[: len(hashes)]
            hashes = hashes[~third]  # two of each say that it was seen again
            part = (hashes % U64(parts)).astype(np.int64)
            order = np.argsort(part, kind="stable")
            edges = np.searchsorted(part[order], np.arange(parts + 1))
            rows = [(i, hashes[order[a:b]].tobytes()) for i, (a, b) in enumerate(zip(edges[:-1], edges[1:])) if a < b]
            return pa.record_batch([pa.array([i for i, _ in rows], pa.int32()), pa.array([h for _, h in rows], pa.binary())], ["part", "hashes"])

        for _, found in _documents(batches, long):
            gathered.extend(d[:8] for own in found for d in own)
            if len(gathered) >= GATHERED:
                yield flush()
        yield flush()

    def build(batches):
        filters: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for b in batches:
            for part, hashes in zip(b.column("part").to_pylist(), b.column("hashes").to_pylist()):
                once, again = filters.setdefault(part, (np.zeros(size, bool), np.zeros(size, bool)))
                hashes, times = np.unique(np.frombuffer(hashes, U64), return_counts=True)
                one, other = _places(hashes, size)
                repeated = (times > 1) | (once[one] & once[other])
                once[one] = once[other] = True
                again[one[repeated]] = again[other[repeated]] = True
        rows = [(part, zlib.compress(np.packbits(again).tobytes(), 1)) for part, (_, again) in filters.items()]
        yield pa.record_batch([pa.array([p for p, _ in rows], pa.int32()), pa.array([x for _, x in rows], pa.binary())], ["part", "again"])

    sent = docs.select("doc_id", "text").mapInArrow(send, "part int, hashes binary")
    built = sent.repartition(hash_partitions(docs), "part").mapInArrow(build, "part int, again binary")
    empty = zlib.compress(bytes(-(-size // 8)), 1)
    known = {r.part: bytes(r.again) for r in built.collect()}
    return [known.get(part, empty) for part in range(parts)]


def suspected(docs: DataFrame, long: int, bits: int = BITS) -> DataFrame:
    """``doc_id, digest`` of the lines that may stand in several documents."""
    parts = max(64, min(hash_partitions(docs), 4096))
    size = bits // parts
    sent = docs.sparkSession.sparkContext.broadcast(seen_again(docs, long, parts, size))

    def rows(batches):
        again = np.stack([np.frombuffer(zlib.decompress(x), np.uint8) for x in sent.value])
        for keys, found in _documents(batches, long):
            doc = np.repeat(np.arange(len(keys)), [len(own) for own in found])
            all_digests = [d for own in found for d in own]
            hashes = np.frombuffer(b"".join(d[:8] for d in all_digests), U64)
            part = (hashes % U64(parts)).astype(np.int64)
            held = np.ones(len(hashes), bool)
            for place in _places(hashes, size):
                held &= (again[part, (place >> U64(3)).astype(np.int64)] >> (U64(7) - (place & U64(7))).astype(np.uint8) & 1).astype(bool)
            at = np.flatnonzero(held)
            yield pa.record_batch([pa.array([keys[doc[i]] for i in at], pa.int64()), pa.array([all_digests[i] for i in at], pa.binary())], ["doc_id", "digest"])

    return docs.select("doc_id", "text").where("doc_id is not null").mapInArrow(rows, "doc_id long, digest binary")


def remove_repeats(docs: DataFrame, long: int = 40, found: int = 5, bits: int = BITS) -> DataFrame:
    """Each document's text without repeated lines: ``doc_id, n_lines, n_dropped, kept``."""
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    suspects = staged(suspected(docs, long, bits).distinct(), "suspected-lines")
    repeated = staged(suspects.groupBy("digest").agg(F.count("*").alias("n"), F.max("doc_id").alias("last")).where(F.col("n") >= found), "repeated-lines")
    if repeated.count() <= SENT:
        known = {bytes(r.digest): r["last"] for r in repeated.collect()}
        docs = docs.withColumn("drop", F.lit(None).cast("array<binary>"))
    else:
        known = {}
        drops = suspects.join(repeated, "digest").where("doc_id <> last").groupBy("doc_id").agg(F.collect_list("digest").alias("drop"))
        docs = docs.join(drops, "doc_id", "left")
    sent = docs.sparkSession.sparkContext.broadcast(known)

    def rows(batches):
        last = sent.value
        for b in words.slices(batches):
            kept, all_lines, dropped = [], [], []
            for key, text, drop in zip(b.column("doc_id").to_pylist(), b.column("text").cast(pa.binary()).to_pylist(), b.column("drop").to_pylist()):
                lines, drop = (text or b"").split(b"\n"), set(drop or ())
                stay = [line for line, d in zip(lines, digests(text, long)) if key is None or (d not in drop and last.get(d, key) == key)]
                kept.append(b"\n".join(stay).decode())
                all_lines.append(len(lines))
                dropped.append(len(lines) - len(stay))
            yield pa.record_batch([b.column("doc_id"), pa.array(all_lines, pa.int64()), pa.array(dropped, pa.int64()), pa.array(kept, pa.string())], ["doc_id", "n_lines", "n_dropped", "kept"])

    return docs.select("doc_id", "text", "drop").mapInArrow(rows, "doc_id long, n_lines long, n_dropped long, kept string")


def deduplicate_documents(spark, folder: str) -> DataFrame:
    """Line counts of every document, and a digest of the text without repeated lines."""
    cleaned = remove_repeats(spark.read.parquet(f"{folder}/documents.parquet"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))
