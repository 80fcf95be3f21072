"""Comma-delimited team list and scores file, read by position with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from statline.schemas import RAW_GAMES_SCHEMA, RAW_TEAMS_SCHEMA

# Reader options: one header line, RFC-4180 quoting with doubled inner quotes, white
# space kept, an empty field read as NULL.
CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "mode": "PERMISSIVE",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "enforceSchema": "true",
    "encoding": "UTF-8",
}

# Writer options matching the reader: NULL and '' are both written as an empty field.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": "",
    "encoding": "UTF-8",
}


# Most rows in a written file, as one task reads a whole file if values may hold line breaks.
ROWS_PER_FILE = 500_000


def read_delimited(spark: SparkSession, path: str, schema: T.StructType, multiline: bool = True) -> DataFrame:
    """Read delimited text with a header line, binding columns by position to ``schema``.

    ``multiline`` allows quoted line breaks; each file is then read by one task, so
    large inputs should arrive as many files (or with ``multiline=False``, which lets
    Spark split a file).
    """
    return (
        spark.read.options(**CSV_READ_OPTIONS)
        .option("multiLine", "true" if multiline else "false")
        .schema(schema)
        .csv(path)
    )


def read_teams_csv(spark: SparkSession, path: str) -> DataFrame:
    """The team list: eight text columns."""
    return read_delimited(spark, path, RAW_TEAMS_SCHEMA)


def read_games_csv(spark: SparkSession, path: str, multiline: bool = True) -> DataFrame:
    """The scores file: seventeen text columns."""
    return read_delimited(spark, path, RAW_GAMES_SCHEMA, multiline)


def write_delimited(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write ``df`` as comma-delimited text with a header line, readable by ``read_delimited``."""
    df.write.mode(mode).options(**CSV_WRITE_OPTIONS).option("maxRecordsPerFile", ROWS_PER_FILE).csv(path)
