"""Accounts stored in pieces by user, so that a batch of changes rewrites few of them."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from statline.functions.digest import sha256_hex
from statline.operators.accounts import apply_account_changes
from statline.plans.warehouse import write_parquet
from statline.schemas import ACCOUNTS_SCHEMA
from statline.session import shared_root


def piece_of(user: str) -> Column:
    """The piece of an account: the first byte of the digest of its lower-cased user, in hex."""
    return F.left(sha256_hex(F.lower(F.col(user))), F.lit(2))


def store_accounts(accounts: DataFrame, path: str) -> None:
    """Write a table of accounts with one folder per piece."""
    write_parquet(accounts.sparkSession, accounts.select(*ACCOUNTS_SCHEMA.fieldNames(), piece_of("user").alias("piece")), path, ["piece"])


def read_accounts(spark: SparkSession, path: str) -> DataFrame:
    """The stored accounts with their ``piece``."""
    return spark.read.schema(T.StructType([*ACCOUNTS_SCHEMA.fields, T.StructField("piece", T.StringType())])).parquet(path)


def update_stored_accounts(spark: SparkSession, path: str, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply a batch of changes to stored accounts; returns the pieces and the rejected changes.

    Only pieces that the changes name are read, and only those whose accounts come out
    different are written; the files of all others stay. The first result has one row per
    piece that holds an account before or after: ``piece, accounts, rewritten``.
    """
    shared_root(spark)  # checkpoints need their folder
    named = changes.select(piece_of("user").alias("piece")).distinct()  # 256 rows at most
    stored = read_accounts(spark, path)
    before = stored.join(F.broadcast(named), "piece", "left_semi").select("piece", *ACCOUNTS_SCHEMA.fieldNames())
    after, rejected = apply_account_changes(before.drop("piece"), changes)
    # Kept apart from the table, which is about to be overwritten in part.
    after, rejected = after.withColumn("piece", piece_of("user")).checkpoint(), rejected.checkpoint()
    sides = before.withColumn("n", F.lit(-1)).unionByName(after.withColumn("n", F.lit(1)))
    changed = sides.groupBy(*before.columns).agg(F.sum("n").alias("n")).where("n <> 0").select("piece").distinct()
    kept = after.groupBy("piece").agg(F.count("*").alias("accounts"))
    changed = changed.join(kept, "piece", "left").fillna(0).checkpoint()
    counts = stored.groupBy("piece").agg(F.count("*").alias("stored")).checkpoint()
    rows = after.join(F.broadcast(changed), "piece", "left_semi").select(*ACCOUNTS_SCHEMA.fieldNames(), "piece")
    write_parquet(spark, rows, path, ["piece"], dynamic=True)
    for row in changed.where("accounts = 0").collect():
        spark.createDataFrame([], ACCOUNTS_SCHEMA).write.mode("overwrite").parquet(os.path.join(path, f"piece={row.piece}"))
    pieces = counts.join(changed, "piece", "full").select(
        "piece", F.coalesce("accounts", "stored").alias("accounts"), F.col("accounts").isNotNull().alias("rewritten"))
    return pieces, rejected
