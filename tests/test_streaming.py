"""Streams over landed chunks of the tables, stopped and restarted half-way."""

import os

from pyspark.sql import functions as F

from statline.operators import accounts as account_ops
from statline.streaming import accounts, report_lines


def land(df, landing, chunks, order):
    bounds = sorted(r[0] for r in df.select(order).collect())
    cuts = [bounds[len(bounds) * i // chunks] for i in range(chunks)] + [None]
    for i in range(chunks):
        part = df.where(F.col(order) >= cuts[i])
        if cuts[i + 1] is not None:
            part = part.where(F.col(order) < cuts[i + 1])
        part.drop(order).coalesce(1).write.parquet(os.path.join(landing, f"chunk-{i:03d}"))


def ordered(df):
    return df.withColumn("_o", F.monotonically_increasing_id())


def test_report_line_rules(spark):
    # Made-up history lines: valid, cut off, empty, repeated key, non-string label, array.
    lines = spark.createDataFrame(
        [
            ("f", "a", '{"TypeStat":"X","Total Games":12.0,"Home":"abc","N":3,"B":true}'),
            ("f", "a", '{"TypeStat":"X","Tot'),
            ("f", "a", ""),
            ("f", "a", '{"TypeStat":"Y","A":1,"A":2}'),
            ("f", "a", '{"TypeStat":5,"A":1}'),
            ("f", "a", "[1,2]"),
        ],
        "folder string, file_name string, line string",
    )
    valid, invalid = report_lines.parse_report_lines(lines)
    rows = valid.collect()
    assert len(rows) == 1 and rows[0].type_stat == "X"
    assert rows[0].measures == {"Total Games": 12.0, "N": 3.0}
    assert invalid.count() == 5


def test_account_changes_in_any_file_order(spark, small_dir, scratch):
    from pyspark.sql import functions as F

    base = spark.read.parquet(os.path.join(small_dir, "accounts.parquet"))
    changes = spark.read.parquet(os.path.join(small_dir, "account_changes.parquet"))
    root, ckpt, landing = (os.path.join(scratch, x) for x in ("o", "c", "l"))
    accounts.write_initial_snapshot(base, root)
    for half in (0, 1):  # files hold changes at random; the stream restarts half-way
        for part in range(3 * half, 3 * half + 3):
            some = changes.where(F.pmod(F.xxhash64("change_id"), F.lit(6)) == part)
            some.coalesce(1).write.parquet(os.path.join(landing, f"chunk-{part}"))
        accounts.start_account_changes(spark, landing + "/*/*.parquet", root, ckpt).awaitTermination()
    got = accounts.latest_snapshot(spark, root)
    want, _ = account_ops.apply_account_changes(base, changes)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
