"""Streaming ingestion of downloaded zip archives into the raw games table."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from statline.schemas import ARCHIVES_SCHEMA, GAME_COLUMNS
from statline.sources import archives as source
from statline.streaming.common import batch_path, read_batches, read_landing

NAMES_SCHEMA = T.StructType([T.StructField("archive_name", T.StringType())])
PROBLEMS_SCHEMA = T.StructType([T.StructField("archive_name", T.StringType()), T.StructField("problem", T.StringType())])
ROWS_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in ["archive_name", *GAME_COLUMNS]])


def watch_zip_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Zip files landing in ``folder`` as a stream of (archive_name, content)."""
    return (
        spark.readStream.format("binaryFile")
        .option("pathGlobFilter", "*.zip")
        .load(folder)
        .select(F.col("path").alias("archive_name"), "content")
    )


def _earlier_names(spark: SparkSession, root: str, batch_id: int) -> DataFrame:
    """Archive names read by batches before ``batch_id`` (a replay sees the same set)."""
    schema = T.StructType(NAMES_SCHEMA.fields + [T.StructField("batch_id", T.LongType())])
    names = read_batches(spark, root, "names", schema)
    return names.where(F.col("batch_id") < batch_id).select("archive_name")


def _process(spark: SparkSession, root: str):
    def run(batch: DataFrame, batch_id: int) -> None:
        new = batch.dropDuplicates(["archive_name"]).join(
            _earlier_names(spark, root, batch_id), "archive_name", "left_anti"
        )
        texts = source.member_texts(new).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            source.parse_member_lines(texts).write.mode("overwrite").parquet(batch_path(root, "rows", batch_id))
            source.archive_problems(texts).write.mode("overwrite").parquet(batch_path(root, "problems", batch_id))
            texts.select("archive_name").write.mode("overwrite").parquet(batch_path(root, "names", batch_id))
        finally:
            texts.unpersist()

    return run


def start_archives_to_games(spark: SparkSession, archives: DataFrame, root: str, checkpoint: str) -> StreamingQuery:
    """Parse each landed archive's scores member and append its rows.

    ``archives`` is a stream of (archive_name, content). Each micro-batch writes its
    rows, problems and archive names under its batch id (a replay overwrites them),
    and skips names that earlier batches already read, so an archive landing twice
    is read once.
    """
    return (
        archives.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(_process(spark, root))
        .trigger(availableNow=True)
        .start()
    )


def start_archive_landing(spark: SparkSession, landing_glob: str, root: str, checkpoint: str, max_files: int | None = None) -> StreamingQuery:
    """Archives landing as Parquet rows of (archive_name, content)."""
    return start_archives_to_games(spark, read_landing(spark, landing_glob, ARCHIVES_SCHEMA, max_files), root, checkpoint)


def read_archive_rows(spark: SparkSession, root: str) -> DataFrame:
    return read_batches(spark, root, "rows", ROWS_SCHEMA)


def read_archive_problems(spark: SparkSession, root: str) -> DataFrame:
    return read_batches(spark, root, "problems", PROBLEMS_SCHEMA)
