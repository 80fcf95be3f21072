"""The saved report families: one-row, single-scan conditional aggregations.

Every report reads its games once: the band, side and outcome conditions sit inside
the aggregate expressions, so one partial/final aggregation computes all of a
report's counts, sums and extremes together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statline.operators.prepare import INPUTS_SQL
from statline.functions.labels import band_label, home_away_label, normalise_team, team_label
from statline.functions.predicates import (
    away_favorite_won,
    away_won,
    band_limits,
    count_if,
    drawn,
    favorite_quoted,
    for_team,
    home_favorite_won,
    home_won,
    in_band,
    line_quoted,
    pct,
    played,
    season_between,
    total_points,
)

DEFAULT_FIRST_SEASON = 1966
DEFAULT_LAST_SEASON = 2021


def home_away(season_table: DataFrame, phase: str, y0: int = DEFAULT_FIRST_SEASON, y1: int = DEFAULT_LAST_SEASON) -> DataFrame:
    """League home, away and draw rates over the played games of one season table.

    One row, or none when no game was played in the range.
    """
    return (
        season_table.where(season_between(y0, y1) & played())
        .agg(
            F.count(F.lit(1)).alias("n"),
            count_if(home_won()).alias("home"),
            count_if(away_won()).alias("away"),
            count_if(drawn()).alias("draw"),
        )
        .where(F.col("n") > 0)
        .select(
            F.lit(home_away_label(y0, y1, phase)).alias("type_stat"),
            F.col("n").alias("total_games"),
            pct(F.col("home"), F.col("n")).alias("home_pct"),
            pct(F.col("away"), F.col("n")).alias("away_pct"),
            pct(F.col("draw"), F.col("n")).alias("draw_pct"),
        )
    )


def team_record(
    season_table: DataFrame,
    team: str,
    phase: str,
    y0: int = DEFAULT_FIRST_SEASON,
    y1: int = DEFAULT_LAST_SEASON,
) -> DataFrame:
    """One franchise's home and away win rates and draw rate; always one row.

    A rate with a zero denominator is 0; the draw rate is 0 unless the franchise has
    both home and away games.
    """
    team = normalise_team(team)
    at_home, away = for_team(team, "home"), for_team(team, "away")
    h, a = F.col("h"), F.col("a")
    return (
        season_table.where(season_between(y0, y1) & played() & (at_home | away))
        .agg(
            count_if(at_home).alias("h"),
            count_if(away).alias("a"),
            count_if(at_home & home_won()).alias("hw"),
            count_if(away & away_won()).alias("aw"),
            count_if(drawn()).alias("d"),
        )
        .select(
            F.lit(team_label(team, y0, y1, phase)).alias("type_stat"),
            F.when(h > 0, pct(F.col("hw"), h)).otherwise(F.lit(0.0)).alias("home_pct"),
            h.alias("home_games"),
            F.when(a > 0, pct(F.col("aw"), a)).otherwise(F.lit(0.0)).alias("away_pct"),
            a.alias("away_games"),
            F.when((h > 0) & (a > 0), pct(F.col("d"), h + a)).otherwise(F.lit(0.0)).alias("draw_pct"),
        )
    )


def temperature_outcomes(
    typed_games: DataFrame, t1: float, t2: float, y0: int = DEFAULT_FIRST_SEASON, y1: int = DEFAULT_LAST_SEASON
) -> DataFrame:
    """Home, away and draw rates of games played in a temperature band, with the
    season range's temperature extremes (taken outside the band)."""
    hi, lo = band_limits(t1, t2)
    band = in_band("weather_temperature", lo, hi)
    n = F.col("n")
    return (
        typed_games.where(season_between(y0, y1))
        .agg(
            count_if(band & played()).alias("n"),
            count_if(band & home_won()).alias("home"),
            count_if(band & away_won()).alias("away"),
            count_if(band & drawn()).alias("draw"),
            F.max("weather_temperature").cast("double").alias("max_temp"),
            F.min("weather_temperature").cast("double").alias("min_temp"),
        )
        .where((n > 0) & F.col("max_temp").isNotNull())
        .select(
            F.lit(band_label("TEMP", y0, y1, hi, lo)).alias("type_stat"),
            n.alias("total_games"),
            pct(F.col("home"), n).alias("home_pct"),
            pct(F.col("away"), n).alias("away_pct"),
            pct(F.col("draw"), n).alias("draw_pct"),
            "max_temp",
            "min_temp",
        )
    )


def temperature_scores(
    typed_games: DataFrame, t1: float, t2: float, y0: int = DEFAULT_FIRST_SEASON, y1: int = DEFAULT_LAST_SEASON
) -> DataFrame:
    """Home and away points and mean total points of games in a temperature band.

    Points add every present score in the band; only the game count needs a played game.
    """
    hi, lo = band_limits(t1, t2)
    band = in_band("weather_temperature", lo, hi)
    n = F.col("n")
    return (
        typed_games.where(season_between(y0, y1))
        .agg(
            count_if(band & played()).alias("n"),
            F.sum(F.when(band, F.col("score_home"))).cast("bigint").alias("home_points"),
            F.sum(F.when(band, F.col("score_away"))).cast("bigint").alias("away_points"),
            F.max("weather_temperature").cast("double").alias("max_temp"),
            F.min("weather_temperature").cast("double").alias("min_temp"),
        )
        .where((n > 0) & F.col("max_temp").isNotNull())
        .select(
            F.lit(band_label("TEMPSCORE", y0, y1, hi, lo)).alias("type_stat"),
            n.alias("total_games"),
            F.coalesce("home_points", F.lit(0)).cast("bigint").alias("home_points"),
            F.coalesce("away_points", F.lit(0)).cast("bigint").alias("away_points"),
            F.try_divide(
                (F.coalesce("home_points", F.lit(0)) + F.coalesce("away_points", F.lit(0))).cast("double"),
                n.cast("double"),
            ).alias("mean_points"),
            "max_temp",
            "min_temp",
        )
    )


def spread_hits(
    spread_table: DataFrame, s1: float, s2: float, y0: int = DEFAULT_FIRST_SEASON, y1: int = DEFAULT_LAST_SEASON
) -> DataFrame:
    """How often the favorite won, at home or away, among games whose spread is in a band.

    Limits are entered as positive points and negated. A hit means the favorite won.
    The extremes are the widest (smallest) and narrowest (largest) spread of the range.
    """
    hi, lo = band_limits(-float(s1), -float(s2))
    band = in_band("spread_favorite", lo, hi)
    n = F.col("n")
    return (
        spread_table.where(season_between(y0, y1))
        .agg(
            count_if(band & played() & favorite_quoted()).alias("n"),
            count_if(band & home_favorite_won()).alias("home_hits"),
            count_if(band & away_favorite_won()).alias("away_hits"),
            F.min("spread_favorite").cast("double").alias("widest_spread"),
            F.max("spread_favorite").cast("double").alias("narrowest_spread"),
        )
        .where((n > 0) & F.col("widest_spread").isNotNull())
        .select(
            F.lit(band_label("SPREADHITS", y0, y1, hi, lo)).alias("type_stat"),
            n.alias("total_games"),
            "home_hits",
            "away_hits",
            pct(F.col("home_hits") + F.col("away_hits"), n).alias("hit_pct"),
            "widest_spread",
            "narrowest_spread",
        )
    )


def over_under(
    typed_games: DataFrame, l1: float, l2: float, y0: int = DEFAULT_FIRST_SEASON, y1: int = DEFAULT_LAST_SEASON
) -> DataFrame:
    """How often the over/under line was above or below the final total, for lines in a band.

    A push counts in the game total only.
    """
    hi, lo = band_limits(l1, l2)
    band = in_band("over_under_line", lo, hi)
    n = F.col("n")
    line = F.col("over_under_line")
    return (
        typed_games.where(season_between(y0, y1))
        .agg(
            count_if(band & played() & line_quoted()).alias("n"),
            count_if(band & (line > total_points())).alias("above"),
            count_if(band & (line < total_points())).alias("below"),
            F.max("over_under_line").cast("double").alias("max_line"),
            F.min("over_under_line").cast("double").alias("min_line"),
        )
        .where((n > 0) & F.col("max_line").isNotNull())
        .select(
            F.lit(band_label("OVERUNDER", y0, y1, hi, lo)).alias("type_stat"),
            n.alias("total_games"),
            pct(F.col("above"), n).alias("line_over_total_pct"),
            pct(F.col("below"), n).alias("line_under_total_pct"),
            "max_line",
            "min_line",
        )
    )


def outcome_counts(season_table: DataFrame, y0: int = DEFAULT_FIRST_SEASON, y1: int = DEFAULT_LAST_SEASON) -> DataFrame:
    """Raw game, home-win, away-win and draw counts of both season tables.

    ``season_table`` carries a ``phase`` column; the total includes unplayed games,
    and both phases give a row even when empty.
    """
    parts = []
    for phase in ("regular", "playoff"):
        p = F.col("phase") == F.lit(phase)
        parts += [
            count_if(p).alias(f"{phase}_total"),
            count_if(p & home_won()).alias(f"{phase}_home"),
            count_if(p & away_won()).alias(f"{phase}_away"),
            count_if(p & drawn()).alias(f"{phase}_draw"),
        ]
    return (
        season_table.where(season_between(y0, y1))
        .agg(*parts)
        .select(
            F.explode(
                F.array(
                    *[
                        F.struct(
                            F.lit(phase).alias("phase"),
                            F.col(f"{phase}_total").alias("total_games"),
                            F.col(f"{phase}_home").alias("home_wins"),
                            F.col(f"{phase}_away").alias("away_wins"),
                            F.col(f"{phase}_draw").alias("draws"),
                        )
                        for phase in ("regular", "playoff")
                    ]
                )
            ).alias("r")
        )
        .select("r.*")
    )


# Reference SQL of the saved reports at their default parameters.
def _home_away_sql(table: str, phase: str) -> str:
    return INPUTS_SQL + f"""
SELECT 'GenHAD19662021{phase}' AS type_stat, n AS total_games,
  h / n * 100 AS home_pct, a / n * 100 AS away_pct, d / n * 100 AS draw_pct
FROM (SELECT count(*) AS n,
        count(*) FILTER (WHERE score_home > score_away) AS h,
        count(*) FILTER (WHERE score_home < score_away) AS a,
        count(*) FILTER (WHERE score_home = score_away) AS d
      FROM {table}
      WHERE schedule_season BETWEEN 1966 AND 2021 AND score_home >= 0 AND score_away >= 0) s
WHERE n > 0
"""


def _team_record_sql(table: str, phase: str) -> str:
    return INPUTS_SQL + f"""
, t AS (SELECT min(upper(trim(team_id))) AS team FROM team_names),
c AS (
  SELECT count(*) FILTER (WHERE home_team_id = t.team) AS h,
    count(*) FILTER (WHERE away_team_id = t.team) AS a,
    count(*) FILTER (WHERE home_team_id = t.team AND score_home > score_away) AS hw,
    count(*) FILTER (WHERE away_team_id = t.team AND score_away > score_home) AS aw,
    count(*) FILTER (WHERE (home_team_id = t.team OR away_team_id = t.team) AND score_home = score_away) AS d
  FROM {table}, t
  WHERE schedule_season BETWEEN 1966 AND 2021 AND score_home >= 0 AND score_away >= 0
)
SELECT t.team || 'HAD19662021{phase}' AS type_stat,
  CASE WHEN h > 0 THEN hw / h * 100 ELSE 0.0 END AS home_pct, h AS home_games,
  CASE WHEN a > 0 THEN aw / a * 100 ELSE 0.0 END AS away_pct, a AS away_games,
  CASE WHEN h > 0 AND a > 0 THEN d / (h + a) * 100 ELSE 0.0 END AS draw_pct
FROM c, t
"""


HOME_AWAY_REGULAR_SQL = _home_away_sql("regular", "regular")
HOME_AWAY_PLAYOFF_SQL = _home_away_sql("playoffs", "playoff")
TEAM_RECORD_REGULAR_SQL = _team_record_sql("regular", "regular")
TEAM_RECORD_PLAYOFF_SQL = _team_record_sql("playoffs", "playoff")

TEMPERATURE_OUTCOMES_SQL = INPUTS_SQL + """
SELECT 'TEMP1966202170.030.0' AS type_stat, n AS total_games,
  h / n * 100 AS home_pct, a / n * 100 AS away_pct, d / n * 100 AS draw_pct, max_temp, min_temp
FROM (SELECT
    count(*) FILTER (WHERE weather_temperature BETWEEN 30 AND 70 AND score_home >= 0 AND score_away >= 0) AS n,
    count(*) FILTER (WHERE weather_temperature BETWEEN 30 AND 70 AND score_home > score_away) AS h,
    count(*) FILTER (WHERE weather_temperature BETWEEN 30 AND 70 AND score_home < score_away) AS a,
    count(*) FILTER (WHERE weather_temperature BETWEEN 30 AND 70 AND score_home = score_away) AS d,
    CAST(max(weather_temperature) AS DOUBLE) AS max_temp, CAST(min(weather_temperature) AS DOUBLE) AS min_temp
  FROM typed WHERE schedule_season BETWEEN 1966 AND 2021) s
WHERE n > 0 AND max_temp IS NOT NULL
"""

TEMPERATURE_SCORES_SQL = INPUTS_SQL + """
SELECT 'TEMPSCORE1966202170.030.0' AS type_stat, n AS total_games, hp AS home_points, ap AS away_points,
  (hp + ap) / n AS mean_points, max_temp, min_temp
FROM (SELECT
    count(*) FILTER (WHERE weather_temperature BETWEEN 30 AND 70 AND score_home >= 0 AND score_away >= 0) AS n,
    CAST(coalesce(sum(score_home) FILTER (WHERE weather_temperature BETWEEN 30 AND 70), 0) AS BIGINT) AS hp,
    CAST(coalesce(sum(score_away) FILTER (WHERE weather_temperature BETWEEN 30 AND 70), 0) AS BIGINT) AS ap,
    CAST(max(weather_temperature) AS DOUBLE) AS max_temp, CAST(min(weather_temperature) AS DOUBLE) AS min_temp
  FROM typed WHERE schedule_season BETWEEN 1966 AND 2021) s
WHERE n > 0 AND max_temp IS NOT NULL
"""

SPREAD_HITS_SQL = INPUTS_SQL + """
SELECT 'SPREADHITS19662021-0.0-7.0' AS type_stat, n AS total_games, hh AS home_hits, ah AS away_hits,
  (hh + ah) / n * 100 AS hit_pct, widest_spread, narrowest_spread
FROM (SELECT
    count(*) FILTER (WHERE spread_favorite BETWEEN -7 AND 0 AND score_home >= 0 AND score_away >= 0
                     AND spread_favorite <= 0 AND coalesce(team_favorite_id, '') <> '') AS n,
    count(*) FILTER (WHERE spread_favorite BETWEEN -7 AND 0 AND score_home > score_away
                     AND team_favorite_id = home_team_id) AS hh,
    count(*) FILTER (WHERE spread_favorite BETWEEN -7 AND 0 AND score_home < score_away
                     AND team_favorite_id = away_team_id) AS ah,
    CAST(min(spread_favorite) AS DOUBLE) AS widest_spread, CAST(max(spread_favorite) AS DOUBLE) AS narrowest_spread
  FROM spread WHERE schedule_season BETWEEN 1966 AND 2021) s
WHERE n > 0 AND widest_spread IS NOT NULL
"""

OVER_UNDER_SQL = INPUTS_SQL + """
SELECT 'OVERUNDER1966202150.030.0' AS type_stat, n AS total_games,
  o / n * 100 AS line_over_total_pct, u / n * 100 AS line_under_total_pct, max_line, min_line
FROM (SELECT
    count(*) FILTER (WHERE over_under_line BETWEEN 30 AND 50 AND score_home >= 0 AND score_away >= 0
                     AND over_under_line >= 0) AS n,
    count(*) FILTER (WHERE over_under_line BETWEEN 30 AND 50 AND over_under_line > score_home + score_away) AS o,
    count(*) FILTER (WHERE over_under_line BETWEEN 30 AND 50 AND over_under_line < score_home + score_away) AS u,
    CAST(max(over_under_line) AS DOUBLE) AS max_line, CAST(min(over_under_line) AS DOUBLE) AS min_line
  FROM typed WHERE schedule_season BETWEEN 1966 AND 2021) s
WHERE n > 0 AND max_line IS NOT NULL
"""

OUTCOME_COUNTS_SQL = INPUTS_SQL + """
SELECT 'regular' AS phase, count(*) AS total_games,
  count(*) FILTER (WHERE score_home > score_away) AS home_wins,
  count(*) FILTER (WHERE score_home < score_away) AS away_wins,
  count(*) FILTER (WHERE score_home = score_away) AS draws
FROM regular WHERE schedule_season BETWEEN 1966 AND 2021
UNION ALL
SELECT 'playoff', count(*), count(*) FILTER (WHERE score_home > score_away),
  count(*) FILTER (WHERE score_home < score_away), count(*) FILTER (WHERE score_home = score_away)
FROM playoffs WHERE schedule_season BETWEEN 1966 AND 2021
"""
