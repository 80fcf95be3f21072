"""Repairing team names that differ from the team list only in how they are written.

Team joins compare names exactly, so a name in another case, with stray spaces or with
decomposed accents drops its games. Two names are alike if they are equal apart from that.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statline.session import shared_root, small_side


def plain_name(name: str) -> str:
    """A name without case, outer and repeated white space, and differences of composition."""
    return unicodedata.normalize("NFC", unicodedata.normalize("NFC", " ".join(name.split())).casefold())


def _with_plain(names: DataFrame) -> DataFrame:
    """Add ``plain`` to distinct names; Spark has no built-in for Unicode normal forms."""

    def rows(batches):
        for b in batches:
            yield pd.DataFrame({"name": b["name"], "plain": [plain_name(n) for n in b["name"]]})

    return names.mapInPandas(rows, "name string, plain string")


def name_repairs(raw_games: DataFrame, team_list: DataFrame) -> DataFrame:
    """``name, listed`` for every unlisted name of the games that is alike to exactly one listed name.

    The games are reduced to their distinct names first.
    """
    listed = team_list.select(F.col("team_name").alias("name")).where("name is not null").distinct()
    used = raw_games.select(F.explode(F.array("team_home", "team_away")).alias("name")).where("name is not null").distinct()
    single = _with_plain(listed).groupBy("plain").agg(F.count("*").alias("n"), F.min("name").alias("listed")).where("n = 1")
    return _with_plain(used.join(listed, "name", "left_anti")).join(single, "plain").select("name", "listed")


def repair_team_names(raw_games: DataFrame, team_list: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The games with repaired names, and the replaced names with the number of rows of each.

    Every row and column stays; ``home_repaired`` and ``away_repaired`` tell whether a name
    was replaced. A second repair finds nothing to replace. A name alike to several listed
    names is left as it is.
    """
    shared_root(raw_games.sparkSession)  # checkpoints need their folder
    repairs = small_side(name_repairs(raw_games, team_list).checkpoint())
    games = raw_games
    for side in ("home", "away"):
        games = games.join(repairs.select(F.col("name").alias(f"team_{side}"), F.col("listed").alias(f"listed_{side}")), f"team_{side}", "left")
    columns = [F.coalesce(f"listed_{c[5:]}", c).alias(c) if c in ("team_home", "team_away") else F.col(c) for c in raw_games.columns]
    repaired = games.select(*columns, *[F.col(f"listed_{side}").isNotNull().alias(f"{side}_repaired") for side in ("home", "away")])
    replaced = games.select(F.explode(F.array(*[F.struct(F.col(f"team_{s}").alias("name"), F.col(f"listed_{s}").alias("listed")) for s in ("home", "away")])).alias("r"))
    return repaired, replaced.where("r.listed is not null").groupBy("r.name", "r.listed").agg(F.count("*").alias("game_sides"))


REPAIR_TEAM_NAMES_SQL = r"""
WITH alike AS (
  SELECT lower(nfc_normalize(trim(regexp_replace(team_name, '\s+', ' ', 'g')))) AS plain, min(team_name) AS listed
  FROM team_names GROUP BY 1 HAVING count(DISTINCT team_name) = 1
), games AS (
  SELECT g.*, CASE WHEN g.team_home NOT IN (SELECT team_name FROM team_names) THEN h.listed END AS new_home,
    CASE WHEN g.team_away NOT IN (SELECT team_name FROM team_names) THEN a.listed END AS new_away
  FROM game_scores g
  LEFT JOIN alike h ON h.plain = lower(nfc_normalize(trim(regexp_replace(g.team_home, '\s+', ' ', 'g'))))
  LEFT JOIN alike a ON a.plain = lower(nfc_normalize(trim(regexp_replace(g.team_away, '\s+', ' ', 'g'))))
)
SELECT schedule_date, schedule_season, schedule_week, schedule_playoff, coalesce(new_home, team_home) AS team_home,
  score_home, score_away, coalesce(new_away, team_away) AS team_away, team_favorite_id, spread_favorite, over_under_line,
  stadium, stadium_neutral, weather_temperature, weather_wind_mph, weather_humidity, weather_detail,
  new_home IS NOT NULL AS home_repaired, new_away IS NOT NULL AS away_repaired
FROM games
"""
