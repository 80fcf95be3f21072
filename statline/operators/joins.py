"""Joining games to the team list.

Every game row is matched twice against the team list: its home name and its away
name. The team list is a fixed-size dimension, so both joins are broadcast hash
joins (behind a row-count check) and the game side is never shuffled; a hot home
team therefore cannot skew them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statline.functions.parsing import int_text
from statline.functions.predicates import EXCLUDED_PLAYOFF_WEEKS, phase_of
from statline.operators.prepare import INPUTS_SQL
from statline.session import small_side


def _side(teams: DataFrame, side: str, extra: bool) -> DataFrame:
    cols = [F.col("name").alias(f"team_{side}"), F.col("team_id").alias(f"{side}_team_id")]
    if extra:
        cols += [
            F.col("team_conference").alias(f"{side}_conference"),
            F.col("team_division").alias(f"{side}_division"),
        ]
    return teams.select(*cols)


def with_team_ids(games: DataFrame, teams: DataFrame, how: str = "inner", extra: bool = False) -> DataFrame:
    """Typed games with ``home_team_id`` and ``away_team_id`` from the cleaned team list.

    ``how='inner'`` drops games with an unmatched name; ``'left'`` keeps them with
    NULL team columns. A repeated team row repeats its games.
    """
    needed = ["name", "team_id"] + (["team_conference", "team_division"] if extra else [])
    dim = small_side(teams.select(*needed))
    return games.join(_side(dim, "home", extra), "team_home", how).join(_side(dim, "away", extra), "team_away", how)


def build_spread(games: DataFrame, teams: DataFrame) -> DataFrame:
    """All games of known teams with franchise ids, scores, favorite and spread."""
    return with_team_ids(games, teams).select(
        "home_team_id",
        "score_home",
        "score_away",
        "away_team_id",
        "team_favorite_id",
        "spread_favorite",
        "schedule_season",
    )


def season_games(
    games: DataFrame, teams: DataFrame, excluded_weeks: tuple[str, ...] = EXCLUDED_PLAYOFF_WEEKS
) -> DataFrame:
    """Games of known teams tagged with ``phase``: 'regular' or 'playoff'.

    Rows in neither season table are dropped. One scan serves both season tables.
    """
    return (
        with_team_ids(games.where(phase_of(excluded_weeks).isNotNull()), teams)
        .withColumn("phase", phase_of(excluded_weeks))
        .select(
            "phase",
            "home_team_id",
            "score_home",
            "score_away",
            "away_team_id",
            "schedule_week",
            "schedule_season",
        )
    )


def build_regular_season(games: DataFrame, teams: DataFrame) -> DataFrame:
    """Regular-season games of known teams; the week typed as an integer."""
    return (
        season_games(games, teams)
        .where(F.col("phase") == "regular")
        .select(
            "home_team_id",
            "score_home",
            "score_away",
            "away_team_id",
            int_text("schedule_week").alias("schedule_week"),
            "schedule_season",
        )
    )


def build_playoffs(
    games: DataFrame, teams: DataFrame, excluded_weeks: tuple[str, ...] = EXCLUDED_PLAYOFF_WEEKS
) -> DataFrame:
    """Play-off games of known teams, except the excluded weeks; the week stays text."""
    return (
        season_games(games, teams, excluded_weeks)
        .where(F.col("phase") == "playoff")
        .select("home_team_id", "score_home", "score_away", "away_team_id", "schedule_week", "schedule_season")
    )


def enriched_games(games: DataFrame, teams: DataFrame) -> DataFrame:
    """Every typed game row with both sides' franchise, conference and division;
    games of unknown teams are kept with NULL team columns."""
    from statline.schemas import TYPED_GAME_COLUMNS

    return with_team_ids(games, teams, how="left", extra=True).select(
        *TYPED_GAME_COLUMNS,
        "home_team_id",
        "home_conference",
        "home_division",
        "away_team_id",
        "away_conference",
        "away_division",
    )


BUILD_SPREAD_SQL = INPUTS_SQL + "SELECT * FROM spread"
BUILD_REGULAR_SEASON_SQL = INPUTS_SQL + "SELECT * FROM regular"
BUILD_PLAYOFFS_SQL = INPUTS_SQL + "SELECT * FROM playoffs"
ENRICHED_GAMES_SQL = INPUTS_SQL + """
SELECT g.*, h.team_id AS home_team_id, h.team_conference AS home_conference, h.team_division AS home_division,
  a.team_id AS away_team_id, a.team_conference AS away_conference, a.team_division AS away_division
FROM typed g LEFT JOIN teams h ON h.name = g.team_home LEFT JOIN teams a ON a.name = g.team_away
"""
