"""Sketch-based summaries: quantiles, distinct counts and heavy hitters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statline.functions.predicates import played, total_points

# Relative accuracy parameter of percentile_approx: rank error <= 1/QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the HyperLogLog++ distinct counts.
DISTINCT_RSD = 0.01


def approx_points_quantiles(typed_games: DataFrame) -> DataFrame:
    """Per season: played games, approximate median and 90th percentile of total points."""
    q = F.percentile_approx(total_points(), [0.5, 0.9], QUANTILE_ACCURACY)
    return (
        typed_games.where(F.col("schedule_season").isNotNull() & played())
        .groupBy("schedule_season")
        .agg(F.count(F.lit(1)).alias("games"), q.alias("q"))
        .select(
            "schedule_season",
            "games",
            F.col("q")[0].cast("int").alias("p50_points"),
            F.col("q")[1].cast("int").alias("p90_points"),
        )
    )


def approx_distinct_matchups(spread: DataFrame) -> DataFrame:
    """Per season: rows and the approximate number of distinct (home, away) franchise pairs."""
    pair = F.concat_ws("\u0001", "home_team_id", "away_team_id")
    return (
        spread.where(F.col("schedule_season").isNotNull())
        .groupBy("schedule_season")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.approx_count_distinct(pair, DISTINCT_RSD).alias("matchups"),
        )
    )


def heavy_home_names(raw: DataFrame, share: float = 0.05) -> DataFrame:
    """Home team names that host at least ``share`` of all rows, with their row counts.

    Counts come from one grouped aggregation with map-side combine, so a name that
    holds a large share of the rows costs one partial row per task; only names above
    the threshold are returned.
    """
    total = raw.count()
    counts = raw.where(F.col("team_home").isNotNull()).groupBy("team_home").agg(F.count(F.lit(1)).alias("rows_estimate"))
    return counts.where(F.col("rows_estimate") >= F.lit(share * total))


HEAVY_HOME_NAMES_SQL = """
SELECT team_home, count(*) AS rows_estimate FROM game_scores WHERE team_home IS NOT NULL GROUP BY team_home
HAVING count(*) >= 0.05 * (SELECT count(*) FROM game_scores)
"""
