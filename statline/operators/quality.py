"""Data-quality jobs over the raw scores file: copies, profiles, quarantine, names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statline.functions.parsing import decimal_text, int_text, is_blank
from statline.schemas import GAME_COLUMNS
from statline.operators.prepare import INPUTS_SQL
from statline.session import small_side

INTEGER_COLUMNS = ["schedule_season", "score_home", "score_away"]
DECIMAL_COLUMNS = ["spread_favorite", "over_under_line", "weather_temperature"]


# Rows that a task compares at once, each with all its text.
COMPARED_ROWS = 500_000


def _copies_together(raw: DataFrame) -> DataFrame:
    """Deal out the rows so that copies meet in one task, with about ``COMPARED_ROWS`` in each.

    Tasks that read well-compressed files hold many times more rows than that.
    """
    return raw.select(*GAME_COLUMNS).repartition(raw.count() // COMPARED_ROWS + 1, *GAME_COLUMNS)


def duplicate_game_rows(raw: DataFrame) -> DataFrame:
    """Rows delivered more than once, with their number of copies (NULL equals NULL)."""
    return _copies_together(raw).groupBy(*GAME_COLUMNS).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)


def dedupe_game_rows(raw: DataFrame) -> DataFrame:
    """One row per distinct scores-file row, all 17 columns unchanged."""
    return _copies_together(raw).dropDuplicates()


def column_quality_profile(raw: DataFrame) -> DataFrame:
    """NULLs, blanks, values that do not type, and exact distinct values per column.

    The table is unpivoted to (column, value) pairs and counted per distinct pair, so
    the shuffle carries one partial row per distinct value and task; the per-column
    figures are then summed from those counts.
    """
    pairs = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in GAME_COLUMNS])
    )
    per_value = raw.select(pairs.alias("p")).select("p.*").groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    blank = is_blank("value") & F.col("value").isNotNull()
    typed_null = (
        F.when(F.col("column_name").isin(*INTEGER_COLUMNS), int_text("value").isNull())
        .when(F.col("column_name").isin(*DECIMAL_COLUMNS), decimal_text("value").isNull())
    )
    profile = per_value.groupBy("column_name").agg(
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).cast("bigint").alias("null_count"),
        F.sum(F.when(blank, F.col("n")).otherwise(0)).cast("bigint").alias("blank_count"),
        F.sum(F.when(~is_blank("value") & typed_null, F.col("n")).otherwise(0)).cast("bigint").alias("bad_count"),
        F.count("value").alias("distinct_count"),
    )
    return profile.select(
        "column_name",
        "null_count",
        "blank_count",
        F.when(F.col("column_name").isin(*INTEGER_COLUMNS, *DECIMAL_COLUMNS), F.col("bad_count"))
        .cast("bigint")
        .alias("bad_count"),
        "distinct_count",
    )


# Quarantine reasons, in the order they are listed for a row.
REASONS = ["season", "phase", "home_team", "away_team", "score_home", "score_away", "spread", "line", "temperature"]


def validate_game_rows(raw: DataFrame, team_list: DataFrame) -> DataFrame:
    """Rows with at least one unusable value, with the reasons as an array."""
    names = small_side(team_list.select(F.col("team_name").alias("n")).distinct())
    home = names.select(F.col("n").alias("team_home"), F.lit(True).alias("_home_ok"))
    away = names.select(F.col("n").alias("team_away"), F.lit(True).alias("_away_ok"))
    checked = raw.join(home, "team_home", "left").join(away, "team_away", "left")

    def bad(col: str, typed) -> F.Column:
        return ~is_blank(col) & typed(col).isNull()

    conds = {
        "season": int_text("schedule_season").isNull(),
        "phase": ~F.coalesce(F.col("schedule_playoff").isin("TRUE", "FALSE"), F.lit(False)),
        "home_team": F.col("_home_ok").isNull(),
        "away_team": F.col("_away_ok").isNull(),
        "score_home": bad("score_home", int_text),
        "score_away": bad("score_away", int_text),
        "spread": bad("spread_favorite", decimal_text),
        "line": bad("over_under_line", decimal_text),
        "temperature": bad("weather_temperature", decimal_text),
    }
    reasons = F.filter(
        F.array(*[F.when(conds[r], F.lit(r)) for r in REASONS]),
        lambda x: x.isNotNull(),
    )
    return checked.select(*GAME_COLUMNS, reasons.alias("reasons")).where(F.size("reasons") > 0)


def unknown_team_names(raw: DataFrame, team_list: DataFrame) -> DataFrame:
    """Game team names that match no team name exactly, with their use and a near match flag.

    Names are counted first (one partial row per name and task), so only distinct
    names meet the (broadcast) team list.
    """
    sides = raw.select(
        F.explode(
            F.array(
                F.struct(F.col("team_home").alias("name"), F.lit(1).alias("h"), F.lit(0).alias("a")),
                F.struct(F.col("team_away").alias("name"), F.lit(0).alias("h"), F.lit(1).alias("a")),
            )
        ).alias("s")
    ).select("s.*")
    counts = (
        sides.where(F.col("name").isNotNull())
        .groupBy("name")
        .agg(F.sum("h").cast("bigint").alias("home_rows"), F.sum("a").cast("bigint").alias("away_rows"))
    )
    exact = small_side(team_list.select(F.col("team_name").alias("name")).distinct())
    folded = small_side(
        team_list.select(F.lower(F.trim("team_name")).alias("folded"), F.lit(True).alias("near")).distinct()
    )
    return (
        counts.join(exact, "name", "left_anti")
        .join(folded, F.lower(F.trim(F.col("name"))) == F.col("folded"), "left")
        .select("name", "home_rows", "away_rows", F.coalesce(F.col("near"), F.lit(False)).alias("near_match"))
    )


def franchise_name_usage(typed_games: DataFrame, team_list: DataFrame) -> DataFrame:
    """Per (team_id, team_name) pair: home and away game rows using the name, first and last season."""
    sides = typed_games.select(
        "schedule_season",
        F.explode(
            F.array(
                F.struct(F.col("team_home").alias("name"), F.lit(1).alias("h"), F.lit(0).alias("a")),
                F.struct(F.col("team_away").alias("name"), F.lit(0).alias("h"), F.lit(1).alias("a")),
            )
        ).alias("s"),
    ).select("schedule_season", "s.*")
    usage = sides.groupBy("name").agg(
        F.sum("h").cast("bigint").alias("home_rows"),
        F.sum("a").cast("bigint").alias("away_rows"),
        F.min("schedule_season").alias("first_season"),
        F.max("schedule_season").alias("last_season"),
    )
    pairs = team_list.select("team_id", "team_name").distinct()
    return pairs.join(usage, pairs["team_name"] == usage["name"], "left").select(
        "team_id",
        "team_name",
        F.coalesce("home_rows", F.lit(0)).cast("bigint").alias("home_rows"),
        F.coalesce("away_rows", F.lit(0)).cast("bigint").alias("away_rows"),
        "first_season",
        "last_season",
    )


# ---------------------------------------------------------------- reference SQL


_ALL = ", ".join(GAME_COLUMNS)

DUPLICATE_GAME_ROWS_SQL = f"SELECT {_ALL}, count(*) AS copies FROM game_scores GROUP BY ALL HAVING count(*) > 1"
DEDUPE_GAME_ROWS_SQL = f"SELECT DISTINCT {_ALL} FROM game_scores"

_INT_RE = r"'^\s*([+-]?[0-9]+)(\.[0-9]*)?\s*$'"


def _profile_sql() -> str:
    parts = []
    for c in GAME_COLUMNS:
        if c in INTEGER_COLUMNS:
            bad = f"count(*) FILTER (WHERE NOT regexp_matches(coalesce({c}, ''), '^\\s*$') AND TRY_CAST(regexp_extract({c}, {_INT_RE}, 1) AS INTEGER) IS NULL)"
        elif c in DECIMAL_COLUMNS:
            bad = f"count(*) FILTER (WHERE NOT regexp_matches(coalesce({c}, ''), '^\\s*$') AND TRY_CAST(trim({c}) AS DECIMAL(5,1)) IS NULL)"
        else:
            bad = "CAST(NULL AS BIGINT)"
        parts.append(
            f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count, "
            f"count(*) FILTER (WHERE {c} IS NOT NULL AND regexp_matches({c}, '^\\s*$')) AS blank_count, "
            f"{bad} AS bad_count, count(DISTINCT {c}) AS distinct_count FROM game_scores"
        )
    return "\nUNION ALL\n".join(parts)


COLUMN_QUALITY_PROFILE_SQL = _profile_sql()

UNKNOWN_TEAM_NAMES_SQL = """
WITH s AS (
  SELECT team_home AS name, 1 AS h, 0 AS a FROM game_scores UNION ALL SELECT team_away, 0, 1 FROM game_scores
)
SELECT name, CAST(sum(h) AS BIGINT) AS home_rows, CAST(sum(a) AS BIGINT) AS away_rows,
  lower(trim(name)) IN (SELECT lower(trim(team_name)) FROM team_names) AS near_match
FROM s WHERE name IS NOT NULL AND name NOT IN (SELECT team_name FROM team_names WHERE team_name IS NOT NULL)
GROUP BY name
"""

FRANCHISE_NAME_USAGE_SQL = INPUTS_SQL + """
, s AS (SELECT team_home AS name, 1 AS h, 0 AS a, schedule_season FROM typed
        UNION ALL SELECT team_away, 0, 1, schedule_season FROM typed),
u AS (SELECT name, sum(h) AS h, sum(a) AS a, min(schedule_season) AS f, max(schedule_season) AS l FROM s GROUP BY name)
SELECT p.team_id, p.team_name, CAST(coalesce(u.h, 0) AS BIGINT) AS home_rows, CAST(coalesce(u.a, 0) AS BIGINT) AS away_rows,
  u.f AS first_season, u.l AS last_season
FROM (SELECT DISTINCT team_id, team_name FROM team_names) p LEFT JOIN u ON u.name = p.team_name
"""


def _validate_sql() -> str:
    def bad_int(c):
        return f"(NOT regexp_matches(coalesce({c}, ''), '^\\s*$') AND TRY_CAST(regexp_extract({c}, {_INT_RE}, 1) AS INTEGER) IS NULL)"

    def bad_dec(c):
        return f"(NOT regexp_matches(coalesce({c}, ''), '^\\s*$') AND TRY_CAST(trim({c}) AS DECIMAL(5,1)) IS NULL)"

    conds = [
        ("season", f"TRY_CAST(regexp_extract(schedule_season, {_INT_RE}, 1) AS INTEGER) IS NULL"),
        ("phase", "coalesce(schedule_playoff NOT IN ('TRUE', 'FALSE'), TRUE)"),
        ("home_team", "team_home NOT IN (SELECT team_name FROM team_names) OR team_home IS NULL"),
        ("away_team", "team_away NOT IN (SELECT team_name FROM team_names) OR team_away IS NULL"),
        ("score_home", bad_int("score_home")),
        ("score_away", bad_int("score_away")),
        ("spread", bad_dec("spread_favorite")),
        ("line", bad_dec("over_under_line")),
        ("temperature", bad_dec("weather_temperature")),
    ]
    arr = ", ".join(f"CASE WHEN {c} THEN '{r}' END" for r, c in conds)
    return (
        f"SELECT * FROM (SELECT {_ALL}, list_filter([{arr}], lambda x: x IS NOT NULL) AS reasons FROM game_scores) "
        "WHERE len(reasons) > 0"
    )


VALIDATE_GAME_ROWS_SQL = _validate_sql()
