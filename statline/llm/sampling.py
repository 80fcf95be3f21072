"""Bounded samples of labelled rows for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fold(key: str, folds: int):
    """The fold of a row: CRC-32 of its key as text, modulo the number of folds."""
    return F.crc32(F.col(key).cast("string")) % F.lit(folds)


def smallest_hashes(rows: DataFrame, key: str, most: int) -> DataFrame:
    """At most ``most`` keys, chosen evenly and repeatably by their hash."""
    return rows.select(key).orderBy(F.xxhash64(key), key).limit(most)
