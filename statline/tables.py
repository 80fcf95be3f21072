"""Loading the input tables of the warehouse from a folder of Parquet files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def load_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one input table (``<folder>/<name>.parquet``)."""
    return spark.read.parquet(table_path(folder, name))


def team_names(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, "team_names")


def game_scores(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, "game_scores")
