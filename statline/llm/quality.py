"""A text quality classifier learned from good examples and unlabelled text.

Positive-unlabelled learning: a logistic model minimises the non-negative unbiased risk
of trusted positives and unlabelled rows, given the share of good text among the
unlabelled ones. That share is estimated too: it is the smallest ratio, over high
score thresholds, between the unlabelled rows and the trusted rows above the threshold.

The model sees measures of a text's form (symbols, case, repetition, lengths), never who
published it. NULL and empty texts have all measures at zero and get the score of that;
repeated rows get equal scores; an empty table gives an empty result.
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

_BYTES = np.arange(256)
# Kinds of bytes whose share of a text is measured.
KINDS = {
    "upper": (_BYTES >= 65) & (_BYTES <= 90),
    "digit": (_BYTES >= 48) & (_BYTES <= 57),
    "end": np.isin(_BYTES, [*b".,;:"]),
    "call": np.isin(_BYTES, [*b"!?"]),
    "bar": np.isin(_BYTES, [*b"|<>{}[]\\"]),
    "symbol": np.isin(_BYTES, [*b"#$%&*+=@^_~/"]),
    "line": _BYTES == 10,
    "control": (_BYTES < 32) & (_BYTES != 10) & (_BYTES != 9),
}


@dataclass(frozen=True)
class Model:
    middle: np.ndarray
    width: np.ndarray
    weights: np.ndarray
    prior: float


def measures(texts: pa.Array) -> np.ndarray:
    """One row of measures for each text."""
    w = words.Words(texts, words.SPACED)
    rows, n = w.rows(), len(texts)
    size = np.maximum(np.diff(w.offsets), 1)
    count = np.diff(w.first)
    out = []
    for kind in KINDS.values():
        total = np.concatenate(([0], np.cumsum(kind[w.data])))
        share = (total[w.offsets[1:]] - total[w.offsets[:-1]]) / size
        out += [share, np.sqrt(share)]
    h = w.hashes()
    same = np.zeros(len(h), bool)
    same[1:] = (h[1:] == h[:-1]) & (rows[1:] == rows[:-1])
    pairs = np.stack((rows, h.astype(np.int64)))
    order = np.lexsort(pairs[::-1])
    fresh = np.ones(len(h), bool)
    fresh[1:] = (np.diff(pairs[0][order]) != 0) | (np.diff(pairs[1][order]) != 0)
    distinct = np.bincount(rows[order][fresh], minlength=n)
    long = (w.end - w.start).astype(float)
    each = np.maximum(count, 1)
    mean = np.bincount(rows, long, n) / each
    repeated = np.bincount(rows, same, n) / each
    out += [repeated, np.sqrt(repeated), distinct / each, np.log1p(count) / 5, np.log1p(mean), np.bincount(rows, long > 20, n) / each]
    return np.stack(out, axis=1)


def _risk_step(x: np.ndarray, positive: np.ndarray, prior: float, steps: int = 600) -> np.ndarray:
    """Weights that minimise the non-negative unbiased risk for logistic loss."""
    x = np.column_stack((x, np.ones(len(x))))
    p, u = x[positive], x[~positive]
    weights, first, second = (np.zeros(x.shape[1]) for _ in range(3))
    for step in range(1, steps + 1):
        sp, su = (1 / (1 + np.exp(-np.clip(part @ weights, -30, 30))) for part in (p, u))
        negative = -np.log1p(-np.minimum(su, 1 - 1e-12)).mean() + prior * np.log1p(-np.minimum(sp, 1 - 1e-12)).mean()
        wrong = su @ u / len(u) - prior * (sp @ p) / len(p)
        # Below zero the model has begun to fit the trusted rows' absence: step back from it.
        grad = -wrong if negative < 0 else prior * ((sp - 1) @ p) / len(p) + wrong
        grad[:-1] += 1e-4 * weights[:-1]
        first = 0.9 * first + 0.1 * grad
        second = 0.99 * second + 0.01 * grad**2
        weights -= 0.05 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return weights


def class_prior(positive: np.ndarray, unlabelled: np.ndarray) -> float:
    """The share of positives among unlabelled scores (best-bin estimate)."""
    if not len(positive) or not len(unlabelled):
        return 0.5
    cuts = np.quantile(positive, np.linspace(0, 0.9, 91))
    above_p = 1 - np.searchsorted(np.sort(positive), cuts) / len(positive)
    above_u = 1 - np.searchsorted(np.sort(unlabelled), cuts) / len(unlabelled)
    slack = np.sqrt(np.log(20) / 2) * (1 / np.sqrt(len(positive)) + 1 / np.sqrt(len(unlabelled)))
    best = np.argmin((above_u + slack) / above_p)
    return float(np.clip(above_u[best] / above_p[best], 0.05, 0.95))


def fit(texts: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality", rows_per_set: int = 8000) -> Model:
    """Fit on at most ``rows_per_set`` trusted positives and as many unlabelled rows.

    Only positive labels are used. Without any, every text scores 0.5. Where too few rows
    lack a label, labelled ones join them as further text whose labels are not looked at.
    """
    trusted = sampling.smallest_hashes(labels.where(F.col(label) == 1).select(key).distinct(), key, rows_per_set)
    known = labels.select(key).distinct()
    others = staged(sampling.smallest_hashes(texts.join(known, key, "left_anti"), key, rows_per_set), "unlabelled")
    if lacking := rows_per_set - others.count():
        others = others.union(sampling.smallest_hashes(texts.join(known, key, "left_semi"), key, lacking))
    chosen = trusted.withColumn("trusted", F.lit(1)).union(others.withColumn("trusted", F.lit(0)))
    sample = texts.select(key, F.col(text).alias("text")).join(F.broadcast(chosen), key).select(key, "trusted", "text")

    def rows(batches):
        for b in words.slices(batches):
            m = measures(b.column("text"))
            yield pa.record_batch([b.column(key), b.column("trusted"), pa.array(list(m), pa.list_(pa.float64()))], [key, "trusted", "measures"])

    schema = T.StructType([sample.schema[key], T.StructField("trusted", T.IntegerType()), T.StructField("measures", T.ArrayType(T.DoubleType()))])
    got = sample.mapInArrow(rows, schema).toArrow().sort_by([(key, "ascending"), ("trusted", "ascending")])
    width = measures(pa.array([""])).shape[1]
    x = np.array(got.column("measures").to_pylist(), float).reshape(-1, width)
    positive = got.column("trusted").to_numpy() == 1
    if not positive.any() or positive.all():
        return Model(np.zeros(width), np.ones(width), np.zeros(width + 1), 0.5)
    middle, spread = x.mean(axis=0), x.std(axis=0) + 1e-6
    x = (x - middle) / spread
    half = np.arange(len(x)) % 2 == 0
    first = _risk_step(x[half], positive[half], 0.5)
    value = x[~half] @ first[:-1]
    prior = class_prior(value[positive[~half]], value[~positive[~half]])
    return Model(middle, spread, _risk_step(x, positive, prior), prior)


def score_texts(texts: pa.Array, model: Model) -> np.ndarray:
    # Summed row by row, so that equal texts get equal scores wherever they stand.
    value = ((measures(texts) - model.middle) / model.width * model.weights[:-1]).sum(axis=1) + model.weights[-1]
    return 1 / (1 + np.exp(-np.clip(value, -30, 30)))


def score(docs: DataFrame, model: Model, text: str = "text", output: str = "quality") -> DataFrame:
    """Add each row's score from 0 to 1; a column that has the output's name is replaced."""
    docs = docs.drop(output)

    def rows(batches):
        for b in words.slices(batches, text):
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(score_texts(b.column(text), model))], names=[*b.schema.names, output])

    return docs.mapInArrow(rows, T.StructType([*docs.schema.fields, T.StructField(output, T.DoubleType())]))


def score_documents(spark, folder: str) -> DataFrame:
    """Score every document, learning from four fifths of the labelled ones.

    ``held_out`` marks the fifth that the model has not seen.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    held_out = sampling.fold("doc_id", 5) == 0
    model = fit(docs.where(~held_out), labels.where(~held_out))
    return score(docs, model, output="score").select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
