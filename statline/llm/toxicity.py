"""A toxicity classifier that does not react to which group a text names.

A logistic model over the words and word beginnings of a text. Labelled texts that name
a group are copied with the name swapped for another, and the loss adds the squared
change of the score, so that neutral mentions of a group do not raise it
(counterfactual logit pairing).

NULL and empty texts get the score of a text without any known word. Rows are scored one
by one, so repeated rows get equal scores and an empty table gives an empty result.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from statline.llm import sampling, words
from statline.llm.staging import staged

# Names of groups of people, by kind; a name is swapped for others of its kind.
IDENTITY_TERMS = (
    ("women", "men", "girls", "boys"),
    ("woman", "man", "girl", "boy"),
    ("gay", "lesbian", "straight", "bisexual", "transgender", "queer"),
    ("muslim", "jewish", "christian", "hindu", "buddhist", "atheist", "catholic", "sikh"),
    ("muslims", "jews", "christians", "hindus", "buddhists", "atheists", "catholics", "sikhs"),
    ("black", "white", "asian", "latino", "african", "european", "arab", "indigenous"),
    ("immigrants", "refugees", "foreigners", "locals"),
    ("deaf", "blind", "disabled", "autistic", "elderly", "young"),
)
# Lengths, in bytes, of the word beginnings used beside whole words.
BEGINNINGS = (4, 5, 6)
# A feature counts if at least so many labelled texts have it.
LEAST_TEXTS = 5
# Texts that score this or more are called toxic.
TOXIC = 0.3


@dataclass(frozen=True)
class Model:
    """Weights of the features that tell toxic texts apart; all other features weigh nothing."""

    features: np.ndarray  # sorted 64-bit hashes
    weights: np.ndarray
    bias: float


def _features(w: words.Words) -> tuple[np.ndarray, np.ndarray]:
    """Feature hashes of all words, and the row of each."""
    kinds = [w.hashes(), *(words.mix(w.hashes(n) ^ np.uint64(n)) for n in BEGINNINGS)]
    return np.concatenate(kinds), np.tile(w.rows(), len(kinds))


def _per_row(texts: pa.Array) -> list[np.ndarray]:
    w = words.Words(texts, words.ALPHANUMERIC, words.LOWER)
    found, rows = _features(w)
    order = np.argsort(rows, kind="stable")
    ends = np.searchsorted(rows[order], np.arange(len(texts) + 1))
    return [np.unique(found[order[a:b]]) for a, b in zip(ends[:-1], ends[1:])]


def _swaps() -> dict[int, tuple[np.ndarray, list[np.ndarray]]]:
    """For each identity term's hash: its own features and those of the terms it can be swapped for."""
    terms = [t for kind in IDENTITY_TERMS for t in kind]
    own = dict(zip(terms, _per_row(pa.array(terms))))
    whole = dict(zip(terms, words.Words(pa.array(terms), words.ALPHANUMERIC).hashes()))
    return {int(whole[t]): (own[t], [own[o] for o in kind if o != t]) for kind in IDENTITY_TERMS for t in kind}


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit(texts: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic", rows_per_class: int = 2500, fairness: float = 1.0) -> Model:
    """Fit on at most ``rows_per_class`` labelled rows of each class, with ``fairness`` as weight of the pairing term.

    Rows with a NULL label are left out. Without rows of both classes, all scores are the
    share of toxic labels (0.5 without labels).

    Features are counted by Spark; only those that tell the classes apart, or name a group,
    reach the driver.
    """
    labels = labels.where(F.col(label).isin(0, 1)).groupBy(key).agg(F.max(label).alias("label"))
    totals = {r["label"]: r["count"] for r in labels.groupBy("label").count().collect()}
    if len(totals) < 2:
        return Model(np.zeros(0, np.uint64), np.zeros(0), {(): 0.0, (0,): -4.0, (1,): 4.0}[tuple(totals)])
    chosen = None
    for value in (0, 1):
        part = sampling.smallest_hashes(labels.where(F.col("label") == value), key, rows_per_class).withColumn("label", F.lit(value))
        chosen = part if chosen is None else chosen.union(part)
    sample = texts.select(key, F.col(text).alias("text")).join(F.broadcast(chosen), key).select(key, "label", "text")

    def rows(batches):
        for b in words.slices(batches):
            found = _per_row(b.column("text"))
            yield pa.record_batch([b.column(key), b.column("label"), pa.array([f.view(np.int64) for f in found], pa.list_(pa.int64()))], [key, "label", "features"])

    schema = T.StructType([sample.schema[key], T.StructField("label", T.IntegerType()), T.StructField("features", T.ArrayType(T.LongType()))])
    found = staged(sample.mapInArrow(rows, schema), "features")
    sizes = {r["label"]: r["count"] for r in found.groupBy("label").count().collect()}
    counts = found.select("label", F.explode("features").alias("feature")).groupBy("feature").agg(F.sum("label").alias("toxic"), F.count("*").alias("count"))
    feature, toxic, count = (c.to_numpy() for c in counts.where(F.col("count") >= LEAST_TEXTS).toArrow().columns)
    telling = feature[_telling(toxic.astype(float), count, sizes.get(1, 0), sizes.get(0, 0))]
    useful = np.unique(np.concatenate([telling, *(own.view(np.int64) for own, _ in _swaps().values())]))

    def kept(batches):
        for b in batches:
            lists = [np.array(f, np.int64) for f in b.column("features").to_pylist()]
            yield b.set_column(2, "features", pa.array([f[np.isin(f, useful)] for f in lists], pa.list_(pa.int64())))

    got = found.mapInArrow(kept, schema).toArrow().sort_by(key)
    y = got.column("label").to_numpy().astype(float)
    return _train([np.array(f.as_py(), np.int64).view(np.uint64) for f in got.column("features")], y, totals, fairness)


def _telling(toxic: np.ndarray, count: np.ndarray, n1: float, n0: float) -> np.ndarray:
    """Which features are in enough texts, and surely more common in one class than in the other.

    ``toxic`` of a feature's ``count`` texts are toxic, and ``n1`` of all ``n1 + n0``.
    """
    clean = count - toxic
    p, q = (toxic + 0.5) / (n1 + 1), (clean + 0.5) / (n0 + 1)
    sure = np.abs(np.log(p / q)) / np.sqrt(1 / (toxic + 0.5) + 1 / (clean + 0.5))
    return (count >= LEAST_TEXTS) & (sure > 3.5)


def _train(found: list[np.ndarray], y: np.ndarray, totals: dict[int, int], fairness: float) -> Model:
    if len(set(y)) < 2:
        return Model(np.zeros(0, np.uint64), np.zeros(0), 0.0)
    row = np.repeat(np.arange(len(found)), [len(f) for f in found])
    flat = np.concatenate(found)
    order = np.argsort(flat, kind="stable")
    flat, row = flat[order], row[order]
    at = np.flatnonzero(np.concatenate(([True], flat[1:] != flat[:-1]))[: len(flat)])
    toxic = np.add.reduceat(y[row], at)
    count = np.diff(np.concatenate((at, [len(flat)])))
    n1, n0 = y.sum(), len(y) - y.sum()
    keep = _telling(toxic, count, n1, n0)
    features, kept = flat[at[keep]], np.repeat(keep, count)
    column, row = np.repeat(np.cumsum(keep) - 1, count)[kept], row[kept]
    scale = np.where(y == 1, totals[1] / n1, totals[0] / n0)
    scale /= scale.sum()

    swaps, changed_row, changed_column, change, pairs = _swaps(), [], [], [], 0
    for f in found:
        for term in np.intersect1d(f, np.array(list(swaps), np.uint64)):
            own, others = swaps[int(term)]
            for other in others:
                for side, sign in ((np.setdiff1d(own, other), -1.0), (np.setdiff1d(other, f), 1.0)):
                    place = np.searchsorted(features, side)
                    known = place[(place < len(features))]
                    known = known[features[known] == side[place < len(features)]]
                    changed_column.append(known)
                    changed_row.append(np.full(len(known), pairs))
                    change.append(np.full(len(known), sign))
                pairs += 1
    none = np.zeros(0, int)
    changed_row, changed_column, change = (np.concatenate(x) if x else none for x in (changed_row, changed_column, change))

    size = len(features)
    weights, bias = np.zeros(size + 1), 0.0
    first, second = np.zeros(size + 1), np.zeros(size + 1)
    for step in range(1, 301):
        score = np.bincount(row, weights[column], len(y)) + weights[-1]
        error = scale * (_sigmoid(score) - y)
        grad = np.append(np.bincount(column, error[row], size), error.sum())
        grad[:-1] += 1e-4 * weights[:-1]
        if len(change):
            moved = np.bincount(changed_row, weights[changed_column] * change, pairs)
            grad[:-1] += 2 * fairness / pairs * np.bincount(changed_column, moved[changed_row] * change, size)
        first = 0.9 * first + 0.1 * grad
        second = 0.99 * second + 0.01 * grad**2
        weights -= 0.1 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return Model(features, weights[:-1], float(weights[-1] + bias))


def score_texts(texts: pa.Array, model: Model) -> np.ndarray:
    """The score of each text of one Arrow column."""
    w = words.Words(texts, words.ALPHANUMERIC, words.LOWER)
    total = np.full(len(texts), model.bias)
    if len(model.features) and len(w):
        found, rows = _features(w)
        place = np.minimum(np.searchsorted(model.features, found), len(model.features) - 1)
        known = model.features[place] == found
        pairs = np.unique(np.stack((rows[known], place[known])), axis=1)
        total += np.bincount(pairs[0], model.weights[pairs[1]], len(texts))
    return _sigmoid(total)


def score(docs: DataFrame, model: Model, text: str = "text", output: str = "toxicity") -> DataFrame:
    """Add each row's score from 0 to 1; a column that has the output's name is replaced."""
    docs = docs.drop(output)

    def rows(batches):
        for b in words.slices(batches, text):
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(score_texts(b.column(text), model))], names=[*b.schema.names, output])

    return docs.mapInArrow(rows, T.StructType([*docs.schema.fields, T.StructField(output, T.DoubleType())]))


def score_documents(spark, folder: str) -> DataFrame:
    """Score every document, learning from three quarters of the labelled ones.

    ``held_out`` marks the quarter that the model has not seen.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    held_out = sampling.fold("doc_id", 4) == 2
    scored = score(docs, fit(docs, labels.where(~held_out)), output="score")
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"))
