"""Mine hard negatives: candidates of another label that score close below a positive.

Each anchor's positives are the best-scoring other vectors of its label. For each positive,
its negatives are the best-scoring vectors of other labels whose score lies in a window
below the positive's, so that mislabelled near copies stay out.

Tasks store their vectors as cover trees. Vectors first get one more coordinate that brings
them to equal length; a node's covering radius among these points then bounds the inner
product of a query with everything below the node. A search opens the node of the highest
bound first, skips nodes that lie outside all windows, ends when no node can add to a list
any more, and scores what it finds exactly. Anchors visit the stored trees in blocks of a
fixed size, so neither side is ever copied for the other.

Components x become floor(256 * x), so scores are integers; they must fit in 64 bits.
Vectors without a label, NULL ones, and those that hold a NULL or a non-finite component
take no part, nor do those whose length differs from the most frequent one. Rows that share
a key count once. Anchors with fewer positives or negatives than asked for get what there
is. An empty table gives an empty result.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statline.llm.staging import staged

# Vectors in a tree.
TREE = 2048
# Anchors that visit the trees at once; they pass through the driver.
ANCHORS = 20_000
# Inner products below this are exact in double precision.
EXACT = 1 << 52
LOWEST, HIGHEST = 1 - (1 << 63), (1 << 63) - 1

TREES = "keys binary, labels binary, vectors binary, center binary, radius binary, first binary, last binary"
FOUND = "anchor_id long, list long, vec_id long, score long"


def grow(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """A cover tree: each node's central vector, covering radius, and range of children.

    Children cover at most half the radius of their node. Nodes without children are
    single vectors.
    """
    norms = np.einsum("ij,ij->i", vectors, vectors)
    points = np.column_stack((vectors, np.sqrt(np.maximum(norms.max() - norms, 0))))
    gaps = np.sqrt(np.maximum(2 * norms.max() - 2 * points @ points.T, 0))
    np.fill_diagonal(gaps, 0)
    center, radius, members = [0], [float(gaps[0].max())], [np.arange(len(vectors))]
    first, last, node = [], [], 0
    while node < len(center):
        first.append(len(center))
        rest = members[node] if node == 0 or len(members[node]) > 1 else []
        while len(rest):
            # Copies of one vector have no radius to halve; each becomes a child.
            near = gaps[rest[0], rest] <= radius[node] / 2 if radius[node] else rest == rest[0]
            center.append(rest[0])
            radius.append(float(gaps[rest[0], rest[near]].max()))
            members.append(rest[near])
            rest = rest[~near]
        last.append(len(center))
        node += 1
    return np.array(center), np.array(radius), np.array(first), np.array(last)


class Lists:
    """The best-scoring vectors of an anchor, one list for each window of scores."""

    def __init__(self, low: np.ndarray, high: np.ndarray, most: int):
        self.low, self.high = low, high
        self.scores = np.full((len(low), most), LOWEST, np.int64)
        self.keys = np.zeros((len(low), most), np.int64)

    def bars(self) -> np.ndarray:
        """The lowest score that can still enter each list."""
        return np.maximum(self.low, self.scores[:, -1])

    def offer(self, keys: np.ndarray, scores: np.ndarray) -> None:
        for i, bar in enumerate(self.bars()):
            fits = (scores >= bar) & (scores <= self.high[i]) & (scores > LOWEST)
            if fits.any():
                s, k = np.concatenate((self.scores[i], scores[fits])), np.concatenate((self.keys[i], keys[fits]))
                best = np.lexsort((k, -s))[: self.scores.shape[1]]
                self.scores[i], self.keys[i] = s[best], k[best]


def search(tree: dict[str, np.ndarray], allowed: np.ndarray, query: np.ndarray, lists: Lists) -> None:
    """Offer to the lists all allowed vectors of a tree that can enter one of them."""
    length = float(np.sqrt((query.astype(float) ** 2).sum()))
    # More than what rounding can take from a bound.
    slack = 1 + 1e-6 * length * (1 + tree["radius"][0])
    nodes = [(-np.inf, 0)]
    while nodes:
        bound, node = heapq.heappop(nodes)
        if -bound < lists.bars().min():
            break
        children = np.arange(tree["first"][node], tree["last"][node])
        center = tree["center"][children]
        scores = (tree["vectors"][center] @ query).astype(np.int64)
        leaf = tree["first"][children] == tree["last"][children]
        at = leaf & allowed[center]
        lists.offer(tree["keys"][center[at]], scores[at])
        if not leaf.all():
            children, scores = children[~leaf], scores[~leaf].astype(float)
            reach = length * tree["radius"][children] + slack
            needed = ((scores + reach)[:, None] >= lists.bars()) & ((scores - reach)[:, None] <= lists.high)
            for i in np.flatnonzero(needed.any(axis=1)):
                heapq.heappush(nodes, (-(scores[i] + reach[i]), int(children[i])))


def _trees(rows: DataFrame, kind: type, size: int) -> DataFrame:
    """The vectors of each task as cover trees of ``size`` vectors."""

    def plant(keys, labels, vectors):
        vectors = np.array(vectors, np.int64).reshape(len(keys), -1).astype(kind)
        parts = (np.array(keys, np.int64), np.array(labels, np.int64), vectors, *grow(vectors.astype(float)))
        return pa.record_batch([pa.array([p.tobytes()], pa.binary()) for p in parts], [c.split()[0] for c in TREES.split(", ")])

    def gather(batches):
        keys, labels, vectors = [], [], []
        for b in batches:
            for own, column in ((keys, "key"), (labels, "label"), (vectors, "vector")):
                own.extend(b.column(column).to_pylist())
            while len(keys) >= size:
                yield plant(keys[:size], labels[:size], vectors[:size])
                del keys[:size], labels[:size], vectors[:size]
        if keys:
            yield plant(keys, labels, vectors)

    return rows.select("key", "label", "vector").mapInArrow(gather, TREES)


def _best(trees: DataFrame, kind: type, anchors: pa.Table, low: np.ndarray, high: np.ndarray, most: int, same: bool) -> DataFrame:
    """The ``most`` best vectors of the same or of other labels, for each window of each anchor."""
    keys, labels = (anchors.column(c).to_numpy() for c in ("key", "label"))
    queries = np.array(anchors.column("vector").to_pylist(), np.int64).astype(kind)
    types = {"keys": np.int64, "labels": np.int64, "vectors": kind, "center": np.int64, "radius": float, "first": np.int64, "last": np.int64}

    def visit(batches):
        # A task's lists go on from tree to tree, so later trees have higher bars.
        lists = [Lists(a, b, most) for a, b in zip(low, high)]
        for b in batches:
            for stored in b.to_pylist():
                tree = {c: np.frombuffer(stored[c], t) for c, t in types.items()}
                tree["vectors"] = tree["vectors"].reshape(len(tree["keys"]), -1)
                for i, key in enumerate(keys):
                    allowed = ((tree["labels"] == labels[i]) == same) & (tree["keys"] != key)
                    search(tree, allowed, queries[i], lists[i])
        for i, own in enumerate(lists):
            window, at = np.nonzero(own.scores > LOWEST)
            if len(at):
                yield pa.record_batch([pa.array(np.full(len(at), keys[i])), pa.array(window), pa.array(own.keys[window, at]), pa.array(own.scores[window, at])], ["anchor_id", "list", "vec_id", "score"])

    rank = F.row_number().over(Window.partitionBy("anchor_id", "list").orderBy(F.desc("score"), "vec_id"))
    return trees.mapInArrow(visit, FOUND).withColumn("rank", rank).where(F.col("rank") <= most)


def mine(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, window: tuple[int, int] = (30, 90), key: str = "vec_id", vector: str = "embedding", label: str = "label", tree: int = TREE) -> DataFrame:
    """Negatives of every anchor and positive, their scores within ``window`` percent of the positive's.

    Columns: ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.
    """
    spark = vectors.sparkSession
    usable = F.col(label).isNotNull() & F.col(key).isNotNull() & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * 256).cast("long"))
    rows = vectors.where(usable).select(F.col(key).cast("long").alias("key"), F.col(label).cast("long").alias("label"), whole.alias("vector"), is_anchor.alias("asks"))
    rows = rows.groupBy("key").agg(F.min(F.struct("vector", "label", "asks")).alias("row")).select("key", "row.*")
    rows = staged(rows, "vectors")
    norm = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    sizes = rows.groupBy(F.size("vector").alias("size")).agg(F.count("*").alias("all"), F.count_if("asks").alias("asking"), F.max(norm).alias("norm"))
    most = sizes.orderBy(F.desc("all"), "size").first()
    parts = []
    if most is not None:
        rows = rows.where(F.size("vector") == most["size"])
        kind = np.float64 if most["norm"] < EXACT else np.int64
        trees = staged(_trees(rows, kind, tree), "trees")
        blocks = -(-most["asking"] // ANCHORS)
        for block in range(blocks):
            anchors = rows.where(F.col("asks") & (F.pmod(F.xxhash64("key"), F.lit(blocks)) == block)).select("key", "label", "vector").toArrow()
            parts.append(staged(_mined(trees, kind, anchors, positives, negatives, window), "negatives"))
    found = spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    for part in parts:
        found = found.union(part)
    return found


def _mined(trees: DataFrame, kind: type, anchors: pa.Table, positives: int, negatives: int, window: tuple[int, int]) -> DataFrame:
    """The negatives of one block of anchors."""
    spark, n = trees.sparkSession, anchors.num_rows
    everything = np.full((n, 1), LOWEST), np.full((n, 1), HIGHEST)
    chosen = _best(trees, kind, anchors, *everything, positives, same=True).select("anchor_id", (F.col("rank") - 1).cast("long").alias("list"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")).toArrow()
    # An anchor without a positive has an empty window.
    low, high = np.full((n, positives), HIGHEST), np.full((n, positives), LOWEST)
    place = {key: i for i, key in enumerate(anchors.column("key").to_pylist())}
    for row in chosen.to_pylist():
        at = place[row["anchor_id"]], row["list"]
        low[at], high[at] = -(-window[0] * row["positive_score"] // 100), window[1] * row["positive_score"] // 100
    found = _best(trees, kind, anchors, low, high, negatives, same=False)
    return found.join(spark.createDataFrame(chosen), ["anchor_id", "list"]).select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
