"""Cleaning the team list and typing the scores file."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statline.functions.parsing import decimal_text, empty_if_null, int_text

# Corrections to the team list: one conference fix, two division fills, and the
# mark given to every other missing division.
CONFERENCE_FIXES = {"New York Jets": "AFC"}
DIVISION_FIXES = [("Las Vegas Raiders", "AFC West"), ("St. Louis Rams", "NFC West")]
MISSING_DIVISION = "Old"


# Raise with every change of how the scores file is typed; stored typed copies carry it.
TYPING_RULES = 3


def clean_teams(
    raw: DataFrame,
    conference_fixes: dict[str, str] | None = None,
    division_fixes: list[tuple[str, str]] | None = None,
    missing_division: str = MISSING_DIVISION,
) -> DataFrame:
    """One row per team-list row: ``team_name`` renamed ``name``, the conference
    fixed by name, and the division filled by name or marked ``missing_division``.
    Names compare exactly. Other columns are copied by name."""
    conference_fixes = CONFERENCE_FIXES if conference_fixes is None else conference_fixes
    division_fixes = DIVISION_FIXES if division_fixes is None else division_fixes

    conference = F.col("team_conference")
    for name, value in reversed(list(conference_fixes.items())):
        conference = F.when(F.col("team_name") == F.lit(name), F.lit(value)).otherwise(conference)

    division = F.when(empty_if_null("team_division") == F.lit(""), F.lit(missing_division)).otherwise(
        F.col("team_division")
    )
    for name, value in reversed(division_fixes):
        division = F.when(F.col("team_name") == F.lit(name), F.lit(value)).otherwise(division)

    return raw.select(
        F.col("team_name").alias("name"),
        "team_name_short",
        "team_id",
        "team_id_pfr",
        "team_conference_pre2002",
        "team_division_pre2002",
        conference.alias("team_conference"),
        division.alias("team_division"),
    )


def type_games(raw: DataFrame, *others: str | Column) -> DataFrame:
    """Keep twelve columns of the scores file; season and scores become integers,
    spread, line and temperature decimal(5,1). No row is dropped. ``others`` are copied."""
    return raw.select(
        *others,
        "schedule_date",
        int_text("schedule_season").alias("schedule_season"),
        "schedule_week",
        "schedule_playoff",
        "team_home",
        int_text("score_home").alias("score_home"),
        int_text("score_away").alias("score_away"),
        "team_away",
        "team_favorite_id",
        decimal_text("spread_favorite").alias("spread_favorite"),
        decimal_text("over_under_line").alias("over_under_line"),
        decimal_text("weather_temperature").alias("weather_temperature"),
    )


# DuckDB/ANSI SQL stating the same preparation and joins over the raw tables
# ``team_names`` and ``game_scores``; the queries' reference SQL starts with it.
INPUTS_SQL = r"""
WITH typed AS (
  SELECT schedule_date,
    TRY_CAST(regexp_extract(schedule_season, '^\s*([+-]?[0-9]+)(\.[0-9]*)?\s*$', 1) AS INTEGER) AS schedule_season,
    schedule_week, schedule_playoff, team_home,
    TRY_CAST(regexp_extract(score_home, '^\s*([+-]?[0-9]+)(\.[0-9]*)?\s*$', 1) AS INTEGER) AS score_home,
    TRY_CAST(regexp_extract(score_away, '^\s*([+-]?[0-9]+)(\.[0-9]*)?\s*$', 1) AS INTEGER) AS score_away,
    team_away, team_favorite_id,
    TRY_CAST(trim(spread_favorite) AS DECIMAL(5,1)) AS spread_favorite,
    TRY_CAST(trim(over_under_line) AS DECIMAL(5,1)) AS over_under_line,
    TRY_CAST(trim(weather_temperature) AS DECIMAL(5,1)) AS weather_temperature
  FROM game_scores
),
teams AS (
  SELECT team_name AS name, team_name_short, team_id, team_id_pfr,
    team_conference_pre2002, team_division_pre2002,
    CASE WHEN team_name = 'New York Jets' THEN 'AFC' ELSE team_conference END AS team_conference,
    CASE WHEN team_name = 'Las Vegas Raiders' THEN 'AFC West'
         WHEN team_name = 'St. Louis Rams' THEN 'NFC West'
         WHEN coalesce(team_division, '') = '' THEN 'Old'
         ELSE team_division END AS team_division
  FROM team_names
),
joined AS (
  SELECT g.*, h.team_id AS home_team_id, a.team_id AS away_team_id
  FROM typed g JOIN teams h ON h.name = g.team_home JOIN teams a ON a.name = g.team_away
),
spread AS (
  SELECT home_team_id, score_home, score_away, away_team_id, team_favorite_id, spread_favorite, schedule_season
  FROM joined
),
regular AS (
  SELECT home_team_id, score_home, score_away, away_team_id,
    TRY_CAST(regexp_extract(schedule_week, '^\s*([+-]?[0-9]+)(\.[0-9]*)?\s*$', 1) AS INTEGER) AS schedule_week,
    schedule_season
  FROM joined WHERE schedule_playoff = 'FALSE'
),
playoffs AS (
  SELECT home_team_id, score_home, score_away, away_team_id, schedule_week, schedule_season
  FROM joined WHERE schedule_playoff = 'TRUE' AND coalesce(schedule_week, '') NOT IN ('Superbowl', '15')
)
"""

TYPE_GAMES_SQL = INPUTS_SQL + "SELECT * FROM typed"
CLEAN_TEAMS_SQL = INPUTS_SQL + "SELECT * FROM teams"
