"""Largest and smallest temperature, spread and over/under line.

Temperature and line cover all games; the spread covers games of known teams only.
One scan serves all three measures: a flag from a (broadcast) semi-lookup of the
team names decides which rows count for the spread.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statline.functions.predicates import season_between
from statline.operators.reports import DEFAULT_FIRST_SEASON, DEFAULT_LAST_SEASON
from statline.operators.prepare import INPUTS_SQL
from statline.session import small_side

MEASURES = [("temperature", "weather_temperature"), ("spread", "spread_favorite"), ("line", "over_under_line")]


def _with_known_teams(typed_games: DataFrame, teams: DataFrame) -> DataFrame:
    names = small_side(teams.select("name").distinct())
    home = names.select(F.col("name").alias("team_home"), F.lit(True).alias("home_known"))
    away = names.select(F.col("name").alias("team_away"), F.lit(True).alias("away_known"))
    return (
        typed_games.join(home, "team_home", "left")
        .join(away, "team_away", "left")
        .withColumn("known", F.coalesce(F.col("home_known") & F.col("away_known"), F.lit(False)))
    )


def _extremes() -> list[Column]:
    out = []
    for measure, col in MEASURES:
        value = F.when(F.col("known"), F.col(col)) if measure == "spread" else F.col(col)
        out += [F.max(value).cast("double").alias(f"{measure}_max"), F.min(value).cast("double").alias(f"{measure}_min")]
    return out


def _stack(keys: list[str]) -> list[Column]:
    rows = F.array(
        *[
            F.struct(
                F.lit(m).alias("measure"),
                F.col(f"{m}_max").alias("max_value"),
                F.col(f"{m}_min").alias("min_value"),
            )
            for m, _ in MEASURES
        ]
    )
    return [*keys, F.explode(rows).alias("r")]


def measure_limits(
    typed_games: DataFrame, teams: DataFrame, y0: int = DEFAULT_FIRST_SEASON, y1: int = DEFAULT_LAST_SEASON
) -> DataFrame:
    """One row per measure with a value in the season range: measure, max_value, min_value."""
    return (
        _with_known_teams(typed_games.where(season_between(y0, y1)), teams)
        .agg(*_extremes())
        .select(*_stack([]))
        .select("r.*")
        .where(F.col("max_value").isNotNull())
    )


def measure_limits_by_season(typed_games: DataFrame, teams: DataFrame) -> DataFrame:
    """measure_limits for every season: measure, schedule_season, max_value, min_value."""
    return (
        _with_known_teams(typed_games.where(F.col("schedule_season").isNotNull()), teams)
        .groupBy("schedule_season")
        .agg(*_extremes())
        .select(*_stack(["schedule_season"]))
        .select("r.measure", "schedule_season", "r.max_value", "r.min_value")
        .where(F.col("max_value").isNotNull())
    )


_LIMITS_BODY = """
, known AS (
  SELECT g.*, (g.team_home IN (SELECT name FROM teams) AND g.team_away IN (SELECT name FROM teams)) AS known
  FROM typed g
), per AS (
  SELECT {keys}
    CAST(max(weather_temperature) AS DOUBLE) AS tmax, CAST(min(weather_temperature) AS DOUBLE) AS tmin,
    CAST(max(spread_favorite) FILTER (WHERE known) AS DOUBLE) AS smax,
    CAST(min(spread_favorite) FILTER (WHERE known) AS DOUBLE) AS smin,
    CAST(max(over_under_line) AS DOUBLE) AS lmax, CAST(min(over_under_line) AS DOUBLE) AS lmin
  FROM known WHERE {where} {group}
)
SELECT 'temperature' AS measure, {keys} tmax AS max_value, tmin AS min_value FROM per WHERE tmax IS NOT NULL
UNION ALL SELECT 'spread', {keys} smax, smin FROM per WHERE smax IS NOT NULL
UNION ALL SELECT 'line', {keys} lmax, lmin FROM per WHERE lmax IS NOT NULL
"""

MEASURE_LIMITS_SQL = INPUTS_SQL + _LIMITS_BODY.format(
    keys="", where="schedule_season BETWEEN 1966 AND 2021", group=""
)
MEASURE_LIMITS_BY_SEASON_SQL = INPUTS_SQL + _LIMITS_BODY.format(
    keys="schedule_season,", where="schedule_season IS NOT NULL", group="GROUP BY schedule_season"
)
