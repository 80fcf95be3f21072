"""Applying batches of keyed account changes (insert, update, delete) to a snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

OPS = ("insert", "update", "delete")
_START = -(2**63)
# Changes per (key, bucket) window partition: change ids are cut into ranges of this size.
BUCKET_SIZE = 1 << 20


def apply_account_changes(
    base: DataFrame, changes: DataFrame, bucket_size: int = BUCKET_SIZE
) -> tuple[DataFrame, DataFrame]:
    """New accounts snapshot and the rejected changes.

    Keys are user names in lower case. Per key, changes apply in ``change_id`` order:
    an insert adds the account if absent (else it is rejected), an update sets the
    non-NULL password and admin of a present account, a delete removes it; updating
    or deleting a missing key does nothing. Ops are trimmed and lower-cased; others
    are rejected.

    Presence only changes at inserts and deletes, so an insert is accepted exactly
    when the previous insert/delete of its key (or the base row) is a delete or
    absent. That previous event is found in two levels, so no task ever holds all
    changes of one key: first within (key, change_id bucket), then, for the first
    events of a bucket, from the last insert/delete of the key's earlier buckets (one
    summary row per bucket). The final account is the latest accepted insert (or base
    row) with later non-NULL update values on top; all of it is per-key aggregation,
    combined map-side.
    """
    ops = changes.select(
        "change_id",
        F.lower(F.trim(F.col("op"))).alias("op"),
        F.lower(F.col("user")).alias("key"),
        "user",
        "password",
        "admin",
    )
    unknown = ops.where(~F.coalesce(F.col("op").isin(*OPS), F.lit(False))).select(
        "change_id", F.lit("unknown op").alias("reason")
    )
    events = (
        ops.where(F.col("op").isin(*OPS))
        .unionByName(
            base.select(
                F.lit(_START).cast("bigint").alias("change_id"),
                F.lit("base").alias("op"),
                F.lower(F.col("user")).alias("key"),
                "user",
                "password",
                "admin",
            )
        )
        .withColumn("bucket", F.floor(F.col("change_id") / F.lit(bucket_size)))
    )
    presence = F.when(F.col("op").isin("insert", "delete", "base"), F.col("op"))

    # Level 1: previous insert/delete within the same (key, bucket).
    w = Window.partitionBy("key", "bucket").orderBy("change_id")
    local_prev = F.last(presence, ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1))
    # Level 2: last insert/delete of the key's earlier buckets.
    last_in_bucket = (
        events.where(presence.isNotNull())
        .groupBy("key", "bucket")
        .agg(F.max(F.struct("change_id", "op")).getField("op").alias("bucket_last"))
    )
    wb = Window.partitionBy("key").orderBy("bucket")
    carried = last_in_bucket.select(
        "key",
        "bucket",
        F.last("bucket_last", ignorenulls=True).over(wb.rowsBetween(Window.unboundedPreceding, -1)).alias("carried"),
    )
    inserts = F.col("op") == "insert"
    flagged = (
        events.select("*", local_prev.alias("local_prev"))
        .join(carried, ["key", "bucket"], "left")
        .withColumn("prev", F.coalesce("local_prev", "carried"))
        .withColumn("accepted", inserts & (F.col("prev").isNull() | (F.col("prev") == "delete")))
        .withColumn("rejected", inserts & F.col("prev").isNotNull() & (F.col("prev") != "delete"))
    )
    rejected = flagged.where("rejected").select("change_id", F.lit("insert of an existing account").alias("reason"))

    starts = F.col("accepted") | (F.col("op") == "base")
    updates = F.col("op") == "update"
    per_key = flagged.groupBy("key").agg(
        F.max(F.when(presence.isNotNull(), F.struct("change_id", "op"))).alias("last"),
        F.max(F.when(starts, F.struct("change_id", "user", "password", "admin"))).alias("start"),
        F.max(F.when(updates & F.col("password").isNotNull(), F.struct("change_id", "password"))).alias("pw"),
        F.max(F.when(updates & F.col("admin").isNotNull(), F.struct("change_id", "admin"))).alias("adm"),
    )
    seg = F.col("start.change_id")
    snapshot = per_key.where(F.col("last.op") != "delete").select(
        F.col("start.user").alias("user"),
        F.when(F.col("pw.change_id") > seg, F.col("pw.password")).otherwise(F.col("start.password")).alias("password"),
        F.when(F.col("adm.change_id") > seg, F.col("adm.admin")).otherwise(F.col("start.admin")).alias("admin"),
    )
    return snapshot, unknown.unionByName(rejected)


APPLY_ACCOUNT_CHANGES_SQL = """
WITH ops AS (
  SELECT change_id, lower(trim(op)) AS op, lower("user") AS key, "user", password, admin FROM account_changes
), ev AS (
  SELECT * FROM ops WHERE op IN ('insert', 'update', 'delete')
  UNION ALL SELECT -9223372036854775808, 'base', lower("user"), "user", password, admin FROM accounts
), f AS (
  SELECT *, last_value(CASE WHEN op IN ('insert', 'delete', 'base') THEN op END IGNORE NULLS)
      OVER (PARTITION BY key ORDER BY change_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
  FROM ev
), g AS (
  SELECT *, max(CASE WHEN op = 'base' OR (op = 'insert' AND (prev IS NULL OR prev = 'delete')) THEN change_id END)
      OVER (PARTITION BY key) AS seg
  FROM f
), k AS (
  SELECT key,
    arg_max(op, change_id) FILTER (WHERE op IN ('insert', 'delete', 'base')) AS last_op,
    any_value("user") FILTER (WHERE change_id = seg) AS u,
    any_value(password) FILTER (WHERE change_id = seg) AS p0,
    any_value(admin) FILTER (WHERE change_id = seg) AS a0,
    arg_max(password, change_id) FILTER (WHERE op = 'update' AND change_id > seg AND password IS NOT NULL) AS p1,
    arg_max(admin, change_id) FILTER (WHERE op = 'update' AND change_id > seg AND admin IS NOT NULL) AS a1
  FROM g GROUP BY key
)
SELECT u AS "user", coalesce(p1, p0) AS password, coalesce(a1, a0) AS admin FROM k WHERE last_op <> 'delete'
"""
