"""A typed games table that stays current while games are delivered again with corrections.

Each delivery has a key of its own and the key of its game; the latest delivery of a game
counts. The table is partitioned by season. A micro-batch writes new versions of the seasons
that its games belong to or leave, and names them in a small log once they are complete. A
reader takes the newest named version of every season, so it never sees half a batch, and a
batch that runs again after a failure writes the same versions again.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from statline.operators import prepare
from statline.schemas import RAW_GAMES_SCHEMA, TYPED_GAMES_SCHEMA
from statline.streaming.common import batch_path, read_batches, read_landing

DELIVERIES_SCHEMA = T.StructType([T.StructField("delivery_id", T.LongType()), T.StructField("game_id", T.LongType()), *RAW_GAMES_SCHEMA.fields])
CURRENT_SCHEMA = T.StructType(
    [T.StructField("game_id", T.LongType()), *TYPED_GAMES_SCHEMA.fields, T.StructField("last_delivery_id", T.LongType()), T.StructField("deliveries", T.LongType())]
)
BATCH = T.StructField("batch_id", T.LongType())
SEASON = T.StructField("schedule_season", T.IntegerType())


def read_current_games(spark: SparkSession, root: str, before: int | None = None) -> DataFrame:
    """The current row of every game; with ``before``, as it was before that micro-batch."""
    log = read_batches(spark, root, "seasons", T.StructType([SEASON, BATCH]))
    if before is not None:
        log = log.where(F.col("batch_id") < before)
    newest = log.groupBy("schedule_season").agg(F.max("batch_id").alias("batch_id"))
    games = read_batches(spark, root, "games", T.StructType([*CURRENT_SCHEMA.fields, BATCH]))
    # One row per season, so this side is small; it prunes the versions that are read.
    same = (games.batch_id == newest.batch_id) & games.schedule_season.eqNullSafe(newest.schedule_season)
    return games.join(F.broadcast(newest), same, "left_semi").select(*CURRENT_SCHEMA.fieldNames())


def _apply(spark: SparkSession, root: str):
    values = [c for c in CURRENT_SCHEMA.fieldNames() if c not in ("game_id", "deliveries")]

    def run(batch: DataFrame, batch_id: int) -> None:
        typed = prepare.type_games(batch, "game_id", F.col("delivery_id").alias("last_delivery_id"))
        latest = lambda *sums: [F.max(F.struct("last_delivery_id", *values[:-1])).alias("row"), *sums]
        new = typed.groupBy("game_id").agg(*latest(F.count("*").alias("deliveries")))
        arrived = new.select("game_id", "row.*", "deliveries").checkpoint()
        current = read_current_games(spark, root, before=batch_id)
        earlier = current.join(arrived.select("game_id"), "game_id", "left_semi").checkpoint()
        merged = earlier.unionByName(arrived).groupBy("game_id").agg(*latest(F.sum("deliveries").alias("deliveries"))).select("game_id", "row.*", "deliveries").checkpoint()
        seasons = earlier.select("schedule_season").union(merged.select("schedule_season")).distinct().checkpoint()
        touched = F.broadcast(seasons.withColumnRenamed("schedule_season", "season"))
        staying = current.join(touched, F.col("schedule_season").eqNullSafe(F.col("season")), "left_semi").join(merged, "game_id", "left_anti")
        rows = staying.unionByName(merged).select(*CURRENT_SCHEMA.fieldNames())
        rows.hint("rebalance", "schedule_season").write.mode("overwrite").partitionBy("schedule_season").parquet(batch_path(root, "games", batch_id))
        seasons.coalesce(1).write.mode("overwrite").parquet(batch_path(root, "seasons", batch_id))

    return run


def start_game_corrections(spark: SparkSession, landing_glob: str, root: str, checkpoint: str, max_files: int | None = None) -> StreamingQuery:
    """Merge deliveries into the games table as they land, in any order.

    Spark keeps the keys of the deliveries it has seen in the stream's state, so a delivery
    that is read twice counts once.
    """
    return (
        read_landing(spark, landing_glob, DELIVERIES_SCHEMA, max_files)
        .dropDuplicates(["delivery_id"])
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(_apply(spark, root))
        .trigger(availableNow=True)
        .start()
    )


STREAM_GAME_CORRECTIONS_SQL = prepare.INPUTS_SQL.replace("SELECT schedule_date,", "SELECT game_id, delivery_id, schedule_date,", 1).replace("FROM game_scores", "FROM game_deliveries") + """
SELECT game_id, schedule_date, schedule_season, schedule_week, schedule_playoff, team_home, score_home, score_away, team_away,
  team_favorite_id, spread_favorite, over_under_line, weather_temperature, delivery_id AS last_delivery_id,
  count(*) OVER (PARTITION BY game_id) AS deliveries
FROM typed QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY delivery_id DESC) = 1
"""
