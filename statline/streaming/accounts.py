"""Streaming application of account changes to the accounts snapshot."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from statline.operators.accounts import apply_account_changes
from statline.schemas import ACCOUNT_CHANGES_SCHEMA, ACCOUNTS_SCHEMA
from statline.streaming.common import batch_path, read_landing


def snapshot_path(root: str, version: int) -> str:
    return os.path.join(root, "snapshots", f"version={int(version)}")


def write_initial_snapshot(accounts: DataFrame, root: str) -> None:
    """Version 0 of the accounts table: the state before any streamed change."""
    accounts.select(*ACCOUNTS_SCHEMA.fieldNames()).write.mode("overwrite").parquet(snapshot_path(root, 0))


def start_account_changes(
    spark: SparkSession, landing_glob: str, root: str, checkpoint: str, max_files: int | None = None
) -> StreamingQuery:
    """Apply changes to the snapshot as they land, in whatever order their files come.

    Every micro-batch stores its changes. The accounts it touches are then computed
    anew from the initial snapshot and all their changes so far, in ``change_id`` order,
    and replace those of the last version; other accounts are carried over. Micro-batch
    ``b`` reads version ``b`` and writes version ``b + 1``, with the rejected changes.
    Outputs are only written, never changed in place, so a batch replayed after a restart
    gives the same version again: no change is applied twice.
    """
    name = F.lower(F.col("user"))

    def run(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(batch_path(root, "changes", batch_id))
        so_far = [batch_path(root, "changes", b) for b in range(batch_id + 1)]
        changes = spark.read.schema(ACCOUNT_CHANGES_SCHEMA).parquet(*so_far)
        new = spark.read.schema(ACCOUNT_CHANGES_SCHEMA).parquet(so_far[-1])
        touched = new.select(F.coalesce(name, F.lit("")).alias("touched")).distinct()
        is_touched = F.coalesce(name, F.lit("")) == F.col("touched")
        first, last = (spark.read.schema(ACCOUNTS_SCHEMA).parquet(snapshot_path(root, v)) for v in (0, batch_id))
        renewed, rejected = apply_account_changes(
            first.join(touched, is_touched, "left_semi"), changes.join(touched, is_touched, "left_semi")
        )
        snapshot = last.join(touched, is_touched, "left_anti").unionByName(renewed.select(*last.columns))
        snapshot.write.mode("overwrite").parquet(snapshot_path(root, batch_id + 1))
        rejected.write.mode("overwrite").parquet(batch_path(root, "rejected", batch_id))

    return (
        read_landing(spark, landing_glob, ACCOUNT_CHANGES_SCHEMA, max_files)
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(run)
        .trigger(availableNow=True)
        .start()
    )


def latest_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The newest complete snapshot version."""
    jvm = spark.sparkContext._jvm
    base = jvm.org.apache.hadoop.fs.Path(os.path.join(root, "snapshots"))
    fs = base.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    versions = []
    for st in fs.listStatus(base):
        name = st.getPath().getName()
        if name.startswith("version=") and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            versions.append(int(name.split("=", 1)[1]))
    return spark.read.schema(ACCOUNTS_SCHEMA).parquet(snapshot_path(root, max(versions)))
