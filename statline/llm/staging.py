"""Intermediate results in the shared work folder, so that lost executors cost no rework."""

from __future__ import annotations

from pyspark.sql import DataFrame

from statline.session import fresh_folder, setting


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new folder below the shared work folder and read it back.

    Its shuffle files are not needed again and go when it is written.
    """
    spark, path = df.sparkSession, fresh_folder(df.sparkSession, label)
    with setting(spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def hash_partitions(df: DataFrame) -> int:
    """Number of parts for exchanges keyed by a hash: the session's shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
