"""Streaming parse of saved report history lines into labelled measures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from statline.plans.history import is_number, json_object
from statline.schemas import REPORT_LINES_SCHEMA
from statline.streaming.common import batch_path, read_batches, read_landing

MEASURES_SCHEMA = T.StructType(
    [
        T.StructField("folder", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("type_stat", T.StringType()),
        T.StructField("measures", T.MapType(T.StringType(), T.DoubleType())),
    ]
)
QUARANTINE_SCHEMA = REPORT_LINES_SCHEMA

def parse_report_lines(lines: DataFrame, keys: tuple[str, ...] = ("folder", "file_name")) -> tuple[DataFrame, DataFrame]:
    """(valid, invalid) lines, each with its ``keys``. A line is valid when it is one complete JSON object
    with a string ``TypeStat``; its measures are every other numeric key, as doubles."""
    # A line that is not one JSON value (cut off, empty, repeated keys) parses to NULL;
    # a value that is not an object does not cast to a map.
    parsed = lines.select(*keys, "line", json_object().alias("m"))
    label = F.col("m")["TypeStat"]
    ok = F.col("m").isNotNull() & F.coalesce(F.schema_of_variant(label) == "STRING", F.lit(False))
    valid = parsed.where(ok).select(
        *keys,
        F.variant_get(label, "$", "string").alias("type_stat"),
        F.transform_values(
            F.map_filter("m", lambda k, v: (k != "TypeStat") & is_number(v)),
            lambda k, v: F.variant_get(v, "$", "double"),
        ).alias("measures"),
    )
    invalid = parsed.where(~ok).select(*keys, "line")
    return valid, invalid


def number_runs(runs: DataFrame) -> DataFrame:
    """Which run of its label each saved report was: ``run_id, folder, type_stat, run, saved_at, measures``.

    Runs count from 1 by time of saving, those saved before times were kept first, then by
    ``run_id``. Invalid lines are skipped. The runs of a label are numbered within slots of
    an hour, after the runs of its earlier slots, so no task holds all runs of a frequent one.
    """
    valid, _ = parse_report_lines(runs, ("run_id", "folder", "saved_at"))
    hour = F.floor(F.unix_timestamp(F.col("saved_at").cast("timestamp")) / 3600)
    # Without a time, ranges of ids are the slots; they lie before every hour.
    valid = valid.withColumn("slot", F.coalesce(hour, F.floor(F.col("run_id") / (1 << 20)) - (1 << 44)))
    label = ["folder", "type_stat"]
    slots = valid.groupBy(*label, "slot").agg(F.count("*").alias("n"))
    earlier = F.sum("n").over(Window.partitionBy(*label).orderBy("slot")) - F.col("n")
    within = F.row_number().over(Window.partitionBy(*label, "slot").orderBy(F.asc_nulls_first("saved_at"), "run_id"))
    numbered = valid.withColumn("within", within).join(slots.withColumn("earlier", earlier).drop("n"), [*label, "slot"])
    return numbered.select("run_id", *label, (F.col("earlier") + F.col("within")).alias("run"), "saved_at", "measures")


def start_report_lines(spark: SparkSession, landing_glob: str, root: str, checkpoint: str, max_files: int | None = None) -> StreamingQuery:
    """Parse arriving lines; valid ones go to the measures table, invalid ones to the
    quarantine table, both keyed by micro-batch so a replay rewrites its own output."""

    def run(batch: DataFrame, batch_id: int) -> None:
        valid, invalid = parse_report_lines(batch)
        valid.write.mode("overwrite").parquet(batch_path(root, "measures", batch_id))
        invalid.write.mode("overwrite").parquet(batch_path(root, "quarantine", batch_id))

    return (
        read_landing(spark, landing_glob, REPORT_LINES_SCHEMA, max_files)
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(run)
        .trigger(availableNow=True)
        .start()
    )


def read_report_measures(spark: SparkSession, root: str) -> DataFrame:
    return read_batches(spark, root, "measures", MEASURES_SCHEMA)


def read_report_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return read_batches(spark, root, "quarantine", QUARANTINE_SCHEMA)
