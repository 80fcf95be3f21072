"""Pack tokenised documents into as few fixed-length sequences as possible.

A grouping genetic algorithm works on islands of documents. A solution is a set of
sequences, not an order of documents. Crossover takes over whole well-filled sequences of
the other parent, drops the sequences that now hold a document twice, and best-fits the
displaced documents again. After each era the well-filled sequences (the elite) are final;
the documents of all others migrate to new, fewer islands and are packed there, until one
island is left or nothing improves.

A NULL or empty text is one end token. A document longer than a sequence is cut into full
sequences, and only its first piece may be shorter; these full pieces need no packing.
Repeated rows are packed once each, and so are documents whose key is NULL: pieces are told
apart by an identity of their own. An empty table gives no pieces.
"""

from __future__ import annotations

import base64
import os
import re
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from statline.llm import words
from statline.llm.staging import staged

END_TOKEN = 2
# How the vocabulary splits text before it looks for tokens.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = {"<|endoftext|>": 50256}
PIECES = "piece int, start long, length long, ids_crc32 long"


class Encoder:
    """Token ids of texts, for a byte-level vocabulary given as ranks.

    Such a vocabulary never joins text across a space that follows a word. So the words
    of many texts are encoded once each, and the ids put together from them. Texts with
    other white space before a space, or with a special token's name, are encoded whole.
    """

    def __init__(self, path: str, special: dict[str, int]):
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._encoding = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
        self._sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        self._sizes[list(ranks.values())] = [len(token) for token in ranks]
        self._whole = re.compile("|".join([r"\s ", *map(re.escape, special)]))

    def _each(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of parts that each begin with a space and a word, and each part's range in them."""
        ids = np.array(self._encoding.encode_ordinary("".join(parts)), np.uint32)
        ends = np.cumsum([len(part.encode()) for part in parts], dtype=np.int64)
        return ids, np.searchsorted(np.cumsum(self._sizes[ids]), ends) + 1

    def __call__(self, texts: list[str]) -> list[np.ndarray]:
        out = [np.array(self._encoding.encode(t, allowed_special="all"), np.uint32) if not t or self._whole.search(t) else None for t in texts]
        rows = [i for i, ids in enumerate(out) if ids is None]
        lists = pc.split_pattern(pa.array([texts[i] for i in rows], pa.large_string()), " ")
        coded = lists.flatten().dictionary_encode()
        first = lists.offsets.to_numpy()
        # The first word of a text has no space before it; an empty last one is a space alone.
        known = coded.dictionary.to_pylist()
        ids, ends = self._each([f" {w}" for w in known if w])
        starts, kept = [np.zeros(len(known), np.int64) for _ in range(2)]
        full = np.array([bool(w) for w in known], bool)
        starts[full], kept[full] = np.concatenate(([0], ends[:-1]))[: len(ends)], np.diff(np.concatenate(([0], ends)))
        own = [np.array(self._encoding.encode_ordinary(w), np.uint32) for w in (" ", *(texts[i].partition(" ")[0] for i in rows))]
        at = len(ids) + np.concatenate(([0], np.cumsum([len(o) for o in own])))
        ids = np.concatenate([ids, *own])
        starts[~full], kept[~full] = at[0], len(own[0])
        starts, kept = np.concatenate((starts, at[1:-1])), np.concatenate((kept, np.diff(at)[1:]))
        word = coded.indices.to_numpy().astype(np.int64)
        word[first[:-1]] = len(known) + np.arange(len(rows))
        sizes = kept[word]
        total = np.concatenate(([0], np.cumsum(sizes)))
        flat = ids[np.repeat(starts[word] - total[:-1], sizes) + np.arange(total[-1])]
        for i, a, b in zip(rows, total[first[:-1]], total[first[1:]]):
            out[i] = flat[a:b]
        return out


def cut(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text", capacity: int = 1024) -> DataFrame:
    """The pieces of every document: number, first token, length and CRC-32 of the ids.

    ``piece_id`` tells the pieces of all documents apart; store them before they are packed.
    """

    def rows(batches):
        encode = Encoder(tokenizer, SPECIAL)
        for b in words.slices(batches, text, 16 << 20):
            of, out = [], []
            for i, ids in enumerate(encode([t or "" for t in b.column(text).to_pylist()])):
                n = len(ids) + 1
                ids = np.append(ids, np.uint32(END_TOKEN)).astype("<u4").tobytes()
                edges = [0, *range(n % capacity or capacity, n + 1, capacity)]
                for piece, (start, to) in enumerate(zip(edges, edges[1:])):
                    of.append(i)
                    out.append((piece, start, to - start, zlib.crc32(ids[4 * start : 4 * to])))
            columns = [pa.array(list(c), kind) for c, kind in zip(zip(*out), (pa.int32(), pa.int64(), pa.int64(), pa.int64()))]
            yield pa.RecordBatch.from_arrays([b.column(key).take(pa.array(of)), *columns], names=[key, "piece", "start", "length", "ids_crc32"])

    docs = docs.select(key, text)
    return docs.mapInArrow(rows, f"`{key}` {docs.schema[key].dataType.simpleString()}, {PIECES}").withColumn("piece_id", F.monotonically_increasing_id())


def best_fit(sizes: list[int], items: list[int], capacity: int, bins: list[list[int]] | None = None) -> list[list[int]]:
    """Put each item, largest first, into the fullest sequence that still has room."""
    bins = [list(b) for b in bins or []]
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    mask = 0
    for i, b in enumerate(bins):
        room = capacity - sum(sizes[x] for x in b)
        by_room[room].append(i)
        mask |= 1 << room
    for x in sorted(items, key=lambda x: -sizes[x]):
        size = sizes[x]
        fits = mask >> size
        if fits:
            room = size + (fits & -fits).bit_length() - 1
            i = by_room[room].pop()
            if not by_room[room]:
                mask ^= 1 << room
            bins[i].append(x)
        else:
            room, i = capacity, len(bins)
            bins.append([x])
        by_room[room - size].append(i)
        mask |= 1 << (room - size)
    return bins


def evolve(sizes: list[int], capacity: int, seed: int, population: int = 6, offspring: int = 40) -> list[list[int]]:
    """The best grouping found; ends early once no grouping can use fewer sequences."""
    least = -(-sum(sizes) // capacity)
    best = best_fit(sizes, list(range(len(sizes))), capacity)
    if len(best) <= least:
        return best
    rng = np.random.default_rng(seed)
    fill = lambda b: sum(sizes[x] for x in b)
    # Fuller sequences count for more, so that room gathers in few of them.
    worth = lambda bins: (-len(bins), sum(fill(b) ** 2 for b in bins))

    def shaken(bins: list[list[int]], share: float) -> list[list[int]]:
        kept = [b for b in bins if fill(b) == capacity or rng.random() > share]
        inside = {x for b in kept for x in b}
        loose = [x for x in range(len(sizes)) if x not in inside]
        noisy = [int(x) for x in rng.permutation(loose)]
        few = noisy[: len(noisy) // 4]
        return best_fit(sizes, noisy[len(few) :], capacity, best_fit(sizes, few, capacity, kept))

    pool = [best, *(shaken(best, 0.5) for _ in range(population - 1))]
    for _ in range(offspring):
        pool.sort(key=worth, reverse=True)
        if len(pool[0]) <= least:
            break
        one, other = (pool[int(i)] for i in rng.choice(len(pool), 2, replace=False))
        gift = sorted(other, key=fill, reverse=True)[: max(1, int(len(other) * rng.uniform(0.1, 0.6)))]
        given = {x for b in gift for x in b}
        kept = [b for b in one if given.isdisjoint(b)]
        inside = given.union(*kept)
        child = best_fit(sizes, [x for x in range(len(sizes)) if x not in inside], capacity, gift + kept)
        pool[-1] = max(child, pool[-1], key=worth)
    return max(pool, key=worth)


def pack(pieces: DataFrame, key: str = "doc_id", capacity: int = 1024, island: int = 2000, eras: int = 6) -> DataFrame:
    """Give every piece a sequence and its offset there.

    ``island`` is the number of pieces evolved together. Each era's islands are drawn
    by a hash of the piece, so no source or length gathers in one of them.
    """
    identity = [key, "piece", "piece_id"]
    at = pieces.where(F.col("length") == capacity).select("piece_id", (-1 - F.col("piece_id")).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    loose = pieces.where(F.col("length") < capacity).select(*identity, "length")
    count = loose.count()
    schema = T.StructType([*loose.schema.fields, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType()), T.StructField("final", T.BooleanType())])
    for era in range(eras):
        islands = -(-count // island)
        last = era == eras - 1 or islands <= 1

        def settle(group: tuple, table: pa.Table) -> pa.Table:
            table = table.sort_by([(name, "ascending") for name in identity])
            sizes = table.column("length").to_pylist()
            sequence, offset, final = ([None] * len(sizes) for _ in range(3))
            for i, b in enumerate(evolve(sizes, capacity, seed=era)):
                used = 0
                for x in b:
                    # An island has far fewer than 2**24 pieces, so the numbers of two never meet.
                    sequence[x], offset[x] = ((group[0].as_py() * eras + era) << 24) + i, used
                    used += sizes[x]
                for x in b:
                    final[x] = last or used >= 0.998 * capacity
            return table.select([*identity, "length"]).append_column("sequence_id", pa.array(sequence, pa.int64())).append_column("offset", pa.array(offset, pa.int64())).append_column("final", pa.array(final, pa.bool_()))

        # Without a key, only the identity spreads the pieces.
        drawn = F.pmod(F.xxhash64(key, "piece", F.when(F.col(key).isNull(), F.col("piece_id")), F.lit(era)), F.lit(max(1, islands))).alias("island")
        done = staged(loose.withColumn("island", drawn).groupBy("island").applyInArrow(settle, schema), "packed")
        at = at.union(done.where("final").select("piece_id", "sequence_id", "offset"))
        if last:
            break
        loose = done.where(~F.col("final")).select(*identity, "length")
        left = loose.count()
        if not left:
            break
        count = left
    return pieces.join(at, "piece_id").drop("piece_id")


def pack_documents(spark, folder: str) -> DataFrame:
    """Pack all documents into sequences of 1024 tokens of the vocabulary in TOKENIZER_DIR."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    packed = pack(staged(cut(docs, tokenizer), "pieces"))
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
