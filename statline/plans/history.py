"""Saved report histories: append-only JSON-lines folders, one per report kind.

Each line is one JSON object with the ``TypeStat`` label and float measures, under
the keys below. A history folder holds its lines below ``epoch=<n>``; the
newest epoch is read and appended to, and purging empties all of them.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Saved report kinds: history folder -> (result column, JSON key) in saved order.
HISTORY_KEYS: dict[str, list[tuple[str, str]]] = {
    "homeaway/all": [
        ("type_stat", "TypeStat"),
        ("total_games", "Total Games"),
        ("home_pct", "Home"),
        ("away_pct", "Away"),
        ("draw_pct", "Draw"),
    ],
    "homeaway/teams": [
        ("type_stat", "TypeStat"),
        ("home_pct", "Home"),
        ("home_games", "HomeGames"),
        ("away_pct", "Away"),
        ("away_games", "AwayGames"),
        ("draw_pct", "Draw"),
    ],
    "temperature": [
        ("type_stat", "TypeStat"),
        ("total_games", "TotalGames"),
        ("home_pct", "Home"),
        ("away_pct", "Away"),
        ("draw_pct", "Draw"),
        ("max_temp", "MaxTemp"),
        ("min_temp", "MinTemp"),
    ],
    "temperaturescore": [
        ("type_stat", "TypeStat"),
        ("total_games", "TotalGames"),
        ("home_points", "HomeScores"),
        ("away_points", "AwayScores"),
        ("mean_points", "Mean"),
        ("max_temp", "MaxTemp"),
        ("min_temp", "MinTemp"),
    ],
    "spreadhits": [
        ("type_stat", "TypeStat"),
        ("total_games", "TotalGames"),
        ("home_hits", "HomeHits"),
        ("away_hits", "AwayHits"),
        ("hit_pct", "Mean"),
        ("widest_spread", "MaxSpread"),
        ("narrowest_spread", "MinSpread"),
    ],
    "overunder": [
        ("type_stat", "TypeStat"),
        ("total_games", "TotalGames"),
        ("line_over_total_pct", "Over"),
        ("line_under_total_pct", "Under"),
        ("max_line", "MaxOverUnder"),
        ("min_line", "MinOverUnder"),
    ],
}
HISTORY_FOLDERS = list(HISTORY_KEYS)

# Result columns that hold whole numbers; they are saved as floats and read back as bigint.
COUNT_COLUMNS = {"total_games", "home_games", "away_games", "home_points", "away_points", "home_hits", "away_hits"}


def history_schema(folder: str) -> T.StructType:
    """Declared schema of a history in result-column names."""
    return T.StructType(
        [
            T.StructField(
                col,
                T.StringType() if col == "type_stat" else T.LongType() if col in COUNT_COLUMNS else T.DoubleType(),
            )
            for col, _ in HISTORY_KEYS[folder]
        ]
    )


def json_object(line_col: str = "line"):
    """A line's keys and values if it is exactly one complete JSON object, else NULL."""
    whole = F.regexp_like(F.coalesce(F.col(line_col), F.lit("")), F.lit(r"^\s*\{.*\}\s*$"))
    # As the only element of an array, an object cannot be followed by further text.
    element = F.try_parse_json(F.concat(F.lit("["), F.col(line_col), F.lit("]")))
    alone = F.try_variant_get(element, "$[1]", "variant").isNull()
    return F.when(whole & alone, F.try_variant_get(element, "$[0]", "map<string,variant>"))


def is_number(value):
    """Whether a JSON value is a number."""
    kind = F.schema_of_variant(value)
    return kind.isin("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE") | kind.startswith("DECIMAL")


def json_number(value):
    """A JSON value as a double; NULL if it is missing or not a number."""
    return F.when(is_number(value), F.try_variant_get(value, "$", "double"))


def parse_history_lines(lines: DataFrame, folder: str, line_col: str = "line") -> DataFrame:
    """Parse saved lines of one report kind with the declared schema.

    Empty lines and lines that are not one complete JSON object are skipped; a
    missing key or a value that is not a number gives NULL; unknown keys are ignored.
    """
    out = lines.select(json_object(line_col).alias("j")).where(F.col("j").isNotNull())
    cols = []
    for col, key in HISTORY_KEYS[folder]:
        value = F.col("j")[key]
        if col == "type_stat":
            value = F.try_variant_get(value, "$", "string")
        else:
            value = json_number(value)
        if col in COUNT_COLUMNS:
            value = value.try_cast("bigint")
        cols.append(value.alias(col))
    return out.select(*cols)


# ---------------------------------------------------------------- storage


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _epochs(spark: SparkSession, folder_path: str) -> list[int]:
    fs, p = _fs(spark, folder_path)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        m = re.fullmatch(r"epoch=(\d+)", status.getPath().getName())
        if m and status.isDirectory():
            out.append(int(m.group(1)))
    return sorted(out)


def history_path(root: str, folder: str) -> str:
    return os.path.join(root, folder)


def current_epoch_path(spark: SparkSession, root: str, folder: str) -> str:
    """Folder of the newest epoch of a history (epoch 0 when the history is new)."""
    base = history_path(root, folder)
    epochs = _epochs(spark, base)
    return os.path.join(base, f"epoch={epochs[-1] if epochs else 0}")


def to_history_json(results: DataFrame, folder: str) -> DataFrame:
    """Report rows as saved JSON lines (column ``value``), floats for every measure."""
    fields = []
    for col, key in HISTORY_KEYS[folder]:
        value = F.col(col) if col == "type_stat" else F.col(col).cast("double")
        fields.append(value.alias(key))
    return results.select(F.to_json(F.struct(*fields)).alias("value"))


def append_results(spark: SparkSession, results: DataFrame, root: str, folder: str) -> None:
    """Append report rows to a history; earlier rows stay and a rerun appends again."""
    to_history_json(results, folder).coalesce(1).write.mode("append").text(current_epoch_path(spark, root, folder))


def append_lines(spark: SparkSession, lines: DataFrame, root: str, folder: str, line_col: str = "line") -> None:
    """Append raw saved lines (as written by earlier runs) to a history."""
    lines.select(F.col(line_col).alias("value")).write.mode("append").text(current_epoch_path(spark, root, folder))


def read_history_lines(spark: SparkSession, root: str, folder: str) -> DataFrame:
    """Raw lines of the current epoch of a history; empty when the history is absent."""
    path = current_epoch_path(spark, root, folder)
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return spark.createDataFrame([], "line string")
    return spark.read.text(path).select(F.col("value").alias("line"))


def read_results(spark: SparkSession, root: str, folder: str) -> DataFrame:
    """A whole history with its declared schema."""
    return parse_history_lines(read_history_lines(spark, root, folder), folder)


def list_results(spark: SparkSession, root: str, folder: str) -> DataFrame:
    """A whole history ordered by label."""
    return read_results(spark, root, folder).orderBy("type_stat")


def list_history_lines(lines: DataFrame, folder: str, folder_col: str = "folder", line_col: str = "line") -> DataFrame:
    """Parse the lines of one history kind out of a table of saved lines, ordered by label."""
    return parse_history_lines(lines.where(F.col(folder_col) == F.lit(folder)), folder, line_col).orderBy("type_stat")


# Columns of the listing of all kinds, with the JSON keys that fill them.
LISTED_KEYS = {
    "total_games": ("Total Games", "TotalGames"),
    "home_pct": ("Home",),
    "away_pct": ("Away",),
    "draw_pct": ("Draw",),
    "home_games": ("HomeGames",),
    "away_games": ("AwayGames",),
    "home_points": ("HomeScores",),
    "away_points": ("AwayScores",),
    "mean_points": ("Mean",),
    "home_hits": ("HomeHits",),
    "away_hits": ("AwayHits",),
    "hit_pct": ("Mean",),
    "line_over_total_pct": ("Over",),
    "line_under_total_pct": ("Under",),
    "max_temp": ("MaxTemp",),
    "min_temp": ("MinTemp",),
    "widest_spread": ("MaxSpread",),
    "narrowest_spread": ("MinSpread",),
    "max_line": ("MaxOverUnder",),
    "min_line": ("MinOverUnder",),
}


def list_all_histories(lines: DataFrame) -> DataFrame:
    """Saved reports of every kind in one shape, ordered by kind and label.

    ``lines`` has ``folder`` and ``line``. A saved mean is a hit rate in ``spreadhits``
    and a number of points elsewhere.
    """
    parsed = lines.select("folder", json_object().alias("j")).where(F.col("j").isNotNull())
    hits = F.coalesce(F.col("folder") == "spreadhits", F.lit(False))
    columns = []
    for name, keys in LISTED_KEYS.items():
        value = F.coalesce(*[json_number(F.col("j")[key]) for key in keys])
        if keys == ("Mean",):
            value = F.when(hits if name == "hit_pct" else ~hits, value)
        columns.append((value.try_cast("bigint") if name in COUNT_COLUMNS else value).alias(name))
    label = F.try_variant_get(F.col("j")["TypeStat"], "$", "string").alias("type_stat")
    return parsed.select("folder", label, *columns).orderBy("folder", "type_stat")


def read_all_histories(spark: SparkSession, root: str) -> DataFrame:
    """The stored histories of all kinds, as ``list_all_histories`` shows them."""
    lines = spark.createDataFrame([], "folder string, line string")
    for folder in HISTORY_FOLDERS:
        lines = lines.union(read_history_lines(spark, root, folder).select(F.lit(folder), "line"))
    return list_all_histories(lines)


def _line_counts(spark: SparkSession, root: str, folders: list[str]) -> dict[str, int]:
    """Lines in the current epoch of each history, counted by Spark (one row per folder back)."""
    parts = []
    for folder in folders:
        path = current_epoch_path(spark, root, folder)
        fs, p = _fs(spark, path)
        if fs.exists(p):
            parts.append(spark.read.text(path).select(F.lit(folder).alias("folder")))
    counts = {f: 0 for f in folders}
    if parts:
        union = parts[0]
        for part in parts[1:]:
            union = union.unionByName(part)
        for row in union.groupBy("folder").count().collect():
            counts[row["folder"]] = int(row["count"])
    return counts


def purge_results(spark: SparkSession, root: str, folders: list[str] | None = None) -> DataFrame:
    """Remove every line of the given histories (all six by default) from disk.

    Each history is overwritten by an empty one. Returns per folder the lines removed
    and the lines left (0).
    """
    folders = HISTORY_FOLDERS if folders is None else folders
    before = _line_counts(spark, root, folders)
    for folder in folders:
        path = history_path(root, folder)
        for epoch in _epochs(spark, path):
            spark.createDataFrame([], "value string").write.mode("overwrite").text(os.path.join(path, f"epoch={epoch}"))
    after = _line_counts(spark, root, folders)
    return spark.createDataFrame(
        [(f, int(before[f]), int(after[f])) for f in folders],
        "folder string, lines_removed bigint, lines_left bigint",
    )
