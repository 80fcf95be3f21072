"""Grouped versions of the reports: every season, band, week, round, division or
franchise in one pass.

Each is a single grouped aggregation with conditional counts, so Spark runs one
partial aggregation per task (map-side combine) and shuffles only the partial
rows: a hot team or season adds no shuffle volume. Where a per-group rank is
needed, it runs over the aggregated rows, never over raw games.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statline.functions.parsing import empty_if_null
from statline.functions.predicates import (
    away_favorite_won,
    away_won,
    count_if,
    drawn,
    favorite_quoted,
    home_favorite_won,
    home_won,
    line_quoted,
    outcome,
    pct,
    played,
    season_between,
    total_points,
)
from statline.operators.reports import DEFAULT_FIRST_SEASON, DEFAULT_LAST_SEASON
from statline.operators.prepare import INPUTS_SQL


def _rates(n: str = "total_games") -> list[Column]:
    return [
        pct(F.col("home"), F.col(n)).alias("home_pct"),
        pct(F.col("away"), F.col(n)).alias("away_pct"),
        pct(F.col("draw"), F.col(n)).alias("draw_pct"),
    ]


def _outcome_counts(n_cond: Column | None = None) -> list[Column]:
    n = F.count(F.lit(1)) if n_cond is None else count_if(n_cond)
    return [
        n.alias("total_games"),
        count_if(home_won()).alias("home"),
        count_if(away_won()).alias("away"),
        count_if(drawn()).alias("draw"),
    ]


def home_away_rates_by(games: DataFrame, keys: list[str]) -> DataFrame:
    """Home, away and draw rates of played games per group of ``keys``."""
    return (
        games.where(played())
        .groupBy(*keys)
        .agg(*_outcome_counts())
        .select(*keys, "total_games", *_rates())
    )


def home_away_by_season(season_games: DataFrame) -> DataFrame:
    """League rates per phase and season (``season_games`` carries ``phase``)."""
    return home_away_rates_by(season_games.where(F.col("schedule_season").isNotNull()), ["phase", "schedule_season"])


def playoff_round_outcomes(playoffs: DataFrame, y0: int = DEFAULT_FIRST_SEASON, y1: int = DEFAULT_LAST_SEASON) -> DataFrame:
    return home_away_rates_by(playoffs.where(season_between(y0, y1)), ["schedule_week"])


def weekly_home_away(regular: DataFrame, y0: int = DEFAULT_FIRST_SEASON, y1: int = DEFAULT_LAST_SEASON) -> DataFrame:
    return home_away_rates_by(regular.where(season_between(y0, y1)), ["schedule_week"])


def division_home_away(enriched_regular: DataFrame, y0: int = DEFAULT_FIRST_SEASON, y1: int = DEFAULT_LAST_SEASON) -> DataFrame:
    """Regular-season rates by the home team's conference and division.

    ``enriched_regular`` holds regular-season games joined (inner) to the cleaned
    team list with ``home_conference`` and ``home_division``.
    """
    return home_away_rates_by(
        enriched_regular.where(season_between(y0, y1)).select(
            F.col("home_conference").alias("team_conference"),
            F.col("home_division").alias("team_division"),
            "score_home",
            "score_away",
        ),
        ["team_conference", "team_division"],
    )


def neutral_site_outcomes(raw_games: DataFrame, y0: int = DEFAULT_FIRST_SEASON, y1: int = DEFAULT_LAST_SEASON) -> DataFrame:
    """Home, away and draw rates split by the neutral-site flag, per phase.

    Shows how much of the home advantage remains when the listed home team plays at a
    neutral venue. Uses all games of the scores file (known teams or not); the phase
    comes from the exact play-off flag, the neutral flag is taken as written.
    """
    from statline.functions.parsing import int_text

    flag = F.col("schedule_playoff")
    games = raw_games.select(
        F.when(flag == "FALSE", F.lit("regular")).when(flag == "TRUE", F.lit("playoff")).alias("phase"),
        "stadium_neutral",
        int_text("schedule_season").alias("schedule_season"),
        int_text("score_home").alias("score_home"),
        int_text("score_away").alias("score_away"),
    )
    return home_away_rates_by(
        games.where(F.col("phase").isNotNull() & season_between(y0, y1)), ["phase", "stadium_neutral"]
    )


# Words that name a weather condition, in English, Spanish, German and French.
WEATHER_WORDS = {
    "rain": ("rain", "lluvia", "regen", "pluie"),
    "snow": ("snow", "nieve", "schnee", "neige"),
    "fog": ("fog", "niebla", "nebel", "brouillard"),
    "wind": ("wind", "windy", "viento", "vent"),
}


def weather_condition_outcomes(raw_games: DataFrame, conditions: dict[str, tuple[str, ...]] | None = None) -> DataFrame:
    """Home, away and draw rates by weather condition, over all played games.

    A game counts under every condition that its weather details name in a word of
    their own, and under ``none`` if they name none.
    """
    from statline.functions.parsing import int_text

    words = F.regexp_extract_all(F.lower(F.coalesce("weather_detail", F.lit(""))), F.lit(r"\p{L}+"), F.lit(0))
    named = F.array_compact(
        F.array(
            *[
                F.when(F.arrays_overlap(words, F.array(*map(F.lit, listed))), F.lit(name))
                for name, listed in (WEATHER_WORDS if conditions is None else conditions).items()
            ]
        )
    )
    games = raw_games.select(
        int_text("score_home").alias("score_home"), int_text("score_away").alias("score_away"), named.alias("named")
    ).where(played())
    each = games.select("*", F.explode(F.when(F.size("named") > 0, F.col("named")).otherwise(F.array(F.lit("none")))).alias("condition"))
    counted = each.groupBy("condition").agg(
        F.count(F.lit(1)).alias("total_games"), count_if(home_won()).alias("home"), count_if(away_won()).alias("away"), count_if(drawn()).alias("draw")
    )
    return counted.select("condition", "total_games", *_rates())


WEATHER_CONDITION_OUTCOMES_SQL = r"""
WITH scored AS (
  SELECT TRY_CAST(regexp_extract(score_home, '^\s*([+-]?[0-9]+)(\.[0-9]*)?\s*$', 1) AS INTEGER) AS home,
    TRY_CAST(regexp_extract(score_away, '^\s*([+-]?[0-9]+)(\.[0-9]*)?\s*$', 1) AS INTEGER) AS away,
    regexp_extract_all(lower(coalesce(weather_detail, '')), '\p{L}+') AS words
  FROM game_scores
), named AS (
  SELECT home, away, list_filter([
    CASE WHEN list_has_any(words, ['rain', 'lluvia', 'regen', 'pluie']) THEN 'rain' END,
    CASE WHEN list_has_any(words, ['snow', 'nieve', 'schnee', 'neige']) THEN 'snow' END,
    CASE WHEN list_has_any(words, ['fog', 'niebla', 'nebel', 'brouillard']) THEN 'fog' END,
    CASE WHEN list_has_any(words, ['wind', 'windy', 'viento', 'vent']) THEN 'wind' END], lambda x: x IS NOT NULL) AS conditions
  FROM scored WHERE home >= 0 AND away >= 0
), each AS (
  SELECT home, away, unnest(CASE WHEN len(conditions) > 0 THEN conditions ELSE ['none'] END) AS condition FROM named
)
SELECT condition, count(*) AS total_games, 100.0 * count(*) FILTER (WHERE home > away) / count(*) AS home_pct,
  100.0 * count(*) FILTER (WHERE home < away) / count(*) AS away_pct, 100.0 * count(*) FILTER (WHERE home = away) / count(*) AS draw_pct
FROM each GROUP BY condition
"""


def _sides(games: DataFrame, keys: list[str]) -> DataFrame:
    """One row per game and side: the franchise, its side and its points for and against."""
    side = F.explode(
        F.array(
            F.struct(
                F.lit("home").alias("side"),
                F.col("home_team_id").alias("team"),
                F.col("away_team_id").alias("opponent"),
                F.col("score_home").alias("points_for"),
                F.col("score_away").alias("points_against"),
            ),
            F.struct(
                F.lit("away").alias("side"),
                F.col("away_team_id").alias("team"),
                F.col("home_team_id").alias("opponent"),
                F.col("score_away").alias("points_for"),
                F.col("score_home").alias("points_against"),
            ),
        )
    )
    return games.select(*keys, side.alias("s")).select(*keys, "s.*")


def team_records_all_teams(
    season_games: DataFrame, team_list: DataFrame, y0: int = DEFAULT_FIRST_SEASON, y1: int = DEFAULT_LAST_SEASON
) -> DataFrame:
    """Every franchise's team-record report, both phases, in one pass.

    ``team_list`` is the raw team list; its ids are trimmed and upper-cased, as the
    single-team report does with its argument, then compared exactly with the games'
    franchise ids. Franchises without games get zeros.
    """
    sides = _sides(season_games.where(season_between(y0, y1) & played()), ["phase"])
    home, away = F.col("side") == "home", F.col("side") == "away"
    draw_once = (F.col("points_for") == F.col("points_against")) & (home | (F.col("team") != F.col("opponent")))
    stats = sides.groupBy("phase", "team").agg(
        count_if(home).alias("h"),
        count_if(away).alias("a"),
        count_if(home & (F.col("points_for") > F.col("points_against"))).alias("hw"),
        count_if(away & (F.col("points_for") > F.col("points_against"))).alias("aw"),
        count_if(draw_once).alias("d"),
    )
    ids = team_list.select(F.upper(F.trim("team_id")).alias("team_id")).distinct()
    wanted = ids.select(F.explode(F.array(F.lit("regular"), F.lit("playoff"))).alias("phase"), "team_id")
    # ``stats`` has one row per franchise and phase; AQE broadcasts it from its
    # measured size at run time.
    joined = wanted.join(
        stats,
        (wanted["phase"] == stats["phase"]) & (wanted["team_id"] == stats["team"]),
        "left",
    )
    h, a = F.coalesce(stats["h"], F.lit(0)), F.coalesce(stats["a"], F.lit(0))
    hw, aw, d = (F.coalesce(stats[c], F.lit(0)) for c in ("hw", "aw", "d"))
    return joined.select(
        wanted["phase"],
        wanted["team_id"],
        F.when(h > 0, pct(hw, h)).otherwise(F.lit(0.0)).alias("home_pct"),
        h.cast("bigint").alias("home_games"),
        F.when(a > 0, pct(aw, a)).otherwise(F.lit(0.0)).alias("away_pct"),
        a.cast("bigint").alias("away_games"),
        F.when((h > 0) & (a > 0), pct(d, h + a)).otherwise(F.lit(0.0)).alias("draw_pct"),
    )


def team_season_records(regular: DataFrame) -> DataFrame:
    """Wins, losses, draws and points of every franchise in every regular season."""
    sides = _sides(regular.where(F.col("schedule_season").isNotNull() & played()), ["schedule_season"])
    pf, pa = F.col("points_for"), F.col("points_against")
    return sides.groupBy(F.col("team").alias("team_id"), "schedule_season").agg(
        F.count(F.lit(1)).alias("games"),
        count_if(pf > pa).alias("wins"),
        count_if(pf < pa).alias("losses"),
        count_if(pf == pa).alias("draws"),
        F.sum(pf).cast("bigint").alias("points_for"),
        F.sum(pa).cast("bigint").alias("points_against"),
    )


def top_scoring_teams(records: DataFrame, top: int = 3) -> DataFrame:
    """Per season, the franchises with the most points; ties at the cut included.

    Ranks over the per-franchise season records (one row per franchise and season).
    """
    w = Window.partitionBy("schedule_season").orderBy(F.col("points_for").desc())
    return (
        records.select("schedule_season", "team_id", "points_for", "games", F.rank().over(w).alias("rank"))
        .where(F.col("rank") <= top)
        .select("schedule_season", "rank", "team_id", "points_for", "games")
    )


def _band(col: str, width: int) -> Column:
    return (F.floor(F.col(col) / F.lit(width)) * F.lit(width)).cast("int")


def temperature_band_outcomes(typed_games: DataFrame, y0: int = DEFAULT_FIRST_SEASON, y1: int = DEFAULT_LAST_SEASON) -> DataFrame:
    """Home, away and draw rates per ten-degree band [10k, 10k+9.9]."""
    return (
        typed_games.where(season_between(y0, y1) & F.col("weather_temperature").isNotNull())
        .groupBy(_band("weather_temperature", 10).alias("band_low"))
        .agg(*_outcome_counts(played()))
        .where(F.col("total_games") > 0)
        .select("band_low", "total_games", *_rates())
    )


def temperature_band_scores(typed_games: DataFrame, y0: int = DEFAULT_FIRST_SEASON, y1: int = DEFAULT_LAST_SEASON) -> DataFrame:
    """Home and away points and mean total points per ten-degree band."""
    return (
        typed_games.where(season_between(y0, y1) & F.col("weather_temperature").isNotNull())
        .groupBy(_band("weather_temperature", 10).alias("band_low"))
        .agg(
            count_if(played()).alias("total_games"),
            F.coalesce(F.sum("score_home"), F.lit(0)).cast("bigint").alias("home_points"),
            F.coalesce(F.sum("score_away"), F.lit(0)).cast("bigint").alias("away_points"),
        )
        .where(F.col("total_games") > 0)
        .select(
            "band_low",
            "total_games",
            "home_points",
            "away_points",
            ((F.col("home_points") + F.col("away_points")) / F.col("total_games")).alias("mean_points"),
        )
    )


def over_under_by_band(typed_games: DataFrame, y0: int = DEFAULT_FIRST_SEASON, y1: int = DEFAULT_LAST_SEASON) -> DataFrame:
    """Line above / below the final total per five-point line band [5k, 5k+4.9]."""
    line = F.col("over_under_line")
    return (
        typed_games.where(season_between(y0, y1) & line_quoted())
        .groupBy(_band("over_under_line", 5).alias("band_low"))
        .agg(
            count_if(played()).alias("total_games"),
            count_if(line > total_points()).alias("above"),
            count_if(line < total_points()).alias("below"),
        )
        .where(F.col("total_games") > 0)
        .select(
            "band_low",
            "total_games",
            pct(F.col("above"), F.col("total_games")).alias("line_over_total_pct"),
            pct(F.col("below"), F.col("total_games")).alias("line_under_total_pct"),
        )
    )


def _favorite_hits(games: DataFrame, key: Column) -> DataFrame:
    return (
        games.groupBy(key)
        .agg(
            count_if(played() & favorite_quoted()).alias("total_games"),
            count_if(home_favorite_won()).alias("home_hits"),
            count_if(away_favorite_won()).alias("away_hits"),
        )
        .where(F.col("total_games") > 0)
        .withColumn("hit_pct", pct(F.col("home_hits") + F.col("away_hits"), F.col("total_games")))
    )


def favorite_cover_rate_by_season(spread: DataFrame) -> DataFrame:
    """How often the favorite covered the spread, per season.

    Over played games of known teams whose favorite is one of the two sides and whose
    spread is quoted (<= 0): the favorite covers when its winning margin plus the
    spread is above 0, the game is a push when it is exactly 0, otherwise the
    underdog covers. Unlike the favorite-win reports, a favorite can win without
    covering.
    """
    fav = F.col("team_favorite_id")
    home_fav = fav == F.col("home_team_id")
    margin = F.when(home_fav, F.col("score_home") - F.col("score_away")).otherwise(
        F.col("score_away") - F.col("score_home")
    ) + F.col("spread_favorite")
    games = spread.where(
        F.col("schedule_season").isNotNull()
        & played()
        & (F.col("spread_favorite") <= 0)
        & (home_fav | (fav == F.col("away_team_id")))
    )
    return (
        games.groupBy("schedule_season")
        .agg(
            F.count(F.lit(1)).alias("quoted_games"),
            count_if(margin > 0).alias("covers"),
            count_if(margin == 0).alias("pushes"),
            count_if(margin < 0).alias("underdog_covers"),
        )
        .withColumn("cover_pct", pct(F.col("covers"), F.col("quoted_games")))
    )


def total_vs_line_by_season(typed_games: DataFrame) -> DataFrame:
    """Per season, how often the final total went over or under the over/under line
    in betting usage (total above the line is an over), and pushes.

    Over played games of all teams with a quoted line (>= 0).
    """
    line = F.col("over_under_line")
    return (
        typed_games.where(F.col("schedule_season").isNotNull() & played() & line_quoted())
        .groupBy("schedule_season")
        .agg(
            F.count(F.lit(1)).alias("quoted_games"),
            count_if(total_points() > line).alias("overs"),
            count_if(total_points() < line).alias("unders"),
            count_if(total_points() == line).alias("pushes"),
        )
        .withColumn("over_pct", pct(F.col("overs"), F.col("quoted_games")))
    )


def spread_hits_by_spread(spread: DataFrame, y0: int = DEFAULT_FIRST_SEASON, y1: int = DEFAULT_LAST_SEASON) -> DataFrame:
    """Favorite win counts and rate for every quoted spread value."""
    return _favorite_hits(
        spread.where(season_between(y0, y1) & F.col("spread_favorite").isNotNull()),
        F.col("spread_favorite").alias("spread"),
    )


def favorite_win_rate_by_season(spread: DataFrame) -> DataFrame:
    """Favorite win counts and rate per season over quoted games of known teams."""
    return _favorite_hits(spread.where(F.col("schedule_season").isNotNull()), F.col("schedule_season"))


def scoring_by_season(typed_games: DataFrame) -> DataFrame:
    """Points per game at home and away, per season and phase (raw flag)."""
    flag = F.col("schedule_playoff")
    phase = F.when(flag == "FALSE", F.lit("regular")).when(flag == "TRUE", F.lit("playoff"))
    return (
        typed_games.where(F.col("schedule_season").isNotNull() & played() & flag.isin("FALSE", "TRUE"))
        .groupBy("schedule_season", phase.alias("phase"))
        .agg(
            F.count(F.lit(1)).alias("total_games"),
            F.sum("score_home").cast("bigint").alias("home_points"),
            F.sum("score_away").cast("bigint").alias("away_points"),
        )
        .withColumn("mean_points", (F.col("home_points") + F.col("away_points")) / F.col("total_games"))
    )


def season_phase_summary(typed_games: DataFrame) -> DataFrame:
    """Rows, played games and quoted spreads and lines per season and raw play-off flag."""
    return typed_games.groupBy("schedule_season", "schedule_playoff").agg(
        F.count(F.lit(1)).alias("rows"),
        count_if(played()).alias("played"),
        count_if(favorite_quoted()).alias("spread_quoted"),
        count_if(line_quoted()).alias("line_quoted"),
    )


def head_to_head_records(spread: DataFrame, y0: int = DEFAULT_FIRST_SEASON, y1: int = DEFAULT_LAST_SEASON) -> DataFrame:
    """Won-lost-drawn record of every unordered pair of franchises."""
    a = F.least("home_team_id", "away_team_id")
    b = F.greatest("home_team_id", "away_team_id")
    a_home = F.col("home_team_id") == F.col("team_a")
    a_won = (a_home & home_won()) | (~a_home & away_won())
    b_won = (a_home & away_won()) | (~a_home & home_won())
    return (
        spread.where(season_between(y0, y1) & played() & (F.col("home_team_id") != F.col("away_team_id")))
        .select(a.alias("team_a"), b.alias("team_b"), "home_team_id", "score_home", "score_away")
        .groupBy("team_a", "team_b")
        .agg(
            F.count(F.lit(1)).alias("games"),
            count_if(a_won).alias("a_wins"),
            count_if(b_won).alias("b_wins"),
            count_if(drawn()).alias("draws"),
            count_if(a_home).alias("a_home_games"),
        )
    )


def game_classification(spread: DataFrame) -> DataFrame:
    """Each joined game's winning side and whether the favorite was the winner."""
    known = F.col("score_home").isNotNull() & F.col("score_away").isNotNull() & (empty_if_null("team_favorite_id") != "")
    hit = (
        F.when(~known, F.lit(None).cast("string"))
        .when(home_favorite_won(), F.lit("home"))
        .when(away_favorite_won(), F.lit("away"))
        .otherwise(F.lit("none"))
    )
    return spread.select(
        "schedule_season",
        "home_team_id",
        "away_team_id",
        "score_home",
        "score_away",
        outcome().alias("outcome"),
        hit.alias("favorite_hit"),
    )


def team_game_log(season_games: DataFrame, team: str) -> DataFrame:
    """One franchise's played games, both phases, seen from its side.

    The week is the season table's week as text: the typed week number for the
    regular season, the round name for play-offs.
    """
    from statline.functions.labels import normalise_team
    from statline.functions.parsing import int_text

    t = F.lit(normalise_team(team))
    at_home = F.col("home_team_id") == t
    pf = F.when(at_home, F.col("score_home")).otherwise(F.col("score_away"))
    pa = F.when(at_home, F.col("score_away")).otherwise(F.col("score_home"))
    week = F.when(F.col("phase") == "regular", int_text("schedule_week").cast("string")).otherwise(
        F.col("schedule_week")
    )
    return season_games.where(played() & (at_home | (F.col("away_team_id") == t))).select(
        "schedule_season",
        "phase",
        week.alias("schedule_week"),
        F.when(at_home, F.lit("home")).otherwise(F.lit("away")).alias("side"),
        F.when(at_home, F.col("away_team_id")).otherwise(F.col("home_team_id")).alias("opponent_id"),
        pf.alias("points_for"),
        pa.alias("points_against"),
        F.when(pf > pa, F.lit("win")).when(pf < pa, F.lit("loss")).otherwise(F.lit("draw")).alias("result"),
    )


def biggest_upsets(spread: DataFrame, top: int = 5) -> DataFrame:
    """Per season, the games the favorite lost with the widest spreads; ties at the cut kept.

    The rank of a game is 1 + the number of qualifying games of its season with a
    smaller spread. Ranks are computed over per-(season, spread) counts, which are
    small whatever the data size, and the kept (season, spread) pairs are joined back
    to the games; no window ever runs over a whole season of games.
    """
    fav = F.col("team_favorite_id")
    lost = ((fav == F.col("home_team_id")) & away_won()) | ((fav == F.col("away_team_id")) & home_won())
    upsets = spread.where(
        F.col("schedule_season").isNotNull() & played() & (F.col("spread_favorite") < 0) & lost
    )
    counts = upsets.groupBy("schedule_season", "spread_favorite").count()
    w = Window.partitionBy("schedule_season").orderBy("spread_favorite").rowsBetween(Window.unboundedPreceding, -1)
    cut = (
        counts.withColumn("rank", (F.coalesce(F.sum("count").over(w), F.lit(0)) + 1).cast("int"))
        .where(F.col("rank") <= top)
        .select("schedule_season", "spread_favorite", "rank")
    )
    # ``cut`` holds a handful of rows per season; AQE broadcasts it from its measured
    # size at run time, so the upsets are not shuffled for this join.
    return upsets.join(cut, ["schedule_season", "spread_favorite"]).select(
        "schedule_season",
        "rank",
        "home_team_id",
        "away_team_id",
        "score_home",
        "score_away",
        "team_favorite_id",
        "spread_favorite",
    )


# ---------------------------------------------------------------- reference SQL


_RATES = """count(*) AS total_games,
  count(*) FILTER (WHERE score_home > score_away) / count(*) * 100 AS home_pct,
  count(*) FILTER (WHERE score_home < score_away) / count(*) * 100 AS away_pct,
  count(*) FILTER (WHERE score_home = score_away) / count(*) * 100 AS draw_pct"""

_PLAYED = "score_home >= 0 AND score_away >= 0"

HOME_AWAY_BY_SEASON_SQL = INPUTS_SQL + f"""
SELECT phase, schedule_season, {_RATES}
FROM (SELECT 'regular' AS phase, * FROM regular UNION ALL
      SELECT 'playoff', home_team_id, score_home, score_away, away_team_id, NULL, schedule_season FROM playoffs) g
WHERE schedule_season IS NOT NULL AND {_PLAYED}
GROUP BY phase, schedule_season
"""

PLAYOFF_ROUND_OUTCOMES_SQL = INPUTS_SQL + f"""
SELECT schedule_week, {_RATES} FROM playoffs
WHERE schedule_season BETWEEN 1966 AND 2021 AND {_PLAYED} GROUP BY schedule_week
"""

WEEKLY_HOME_AWAY_SQL = INPUTS_SQL + f"""
SELECT schedule_week, {_RATES} FROM regular
WHERE schedule_season BETWEEN 1966 AND 2021 AND {_PLAYED} GROUP BY schedule_week
"""

DIVISION_HOME_AWAY_SQL = INPUTS_SQL + f"""
SELECT h.team_conference, h.team_division, {_RATES}
FROM typed g JOIN teams h ON h.name = g.team_home JOIN teams a ON a.name = g.team_away
WHERE g.schedule_playoff = 'FALSE' AND g.schedule_season BETWEEN 1966 AND 2021 AND {_PLAYED}
GROUP BY h.team_conference, h.team_division
"""

_SIDES = """
SELECT {keys}, home_team_id AS team, away_team_id AS opponent, 'home' AS side,
  score_home AS pf, score_away AS pa FROM {table} WHERE {where}
UNION ALL
SELECT {keys}, away_team_id, home_team_id, 'away', score_away, score_home FROM {table} WHERE {where}
"""

TEAM_RECORDS_ALL_TEAMS_SQL = INPUTS_SQL + """
, g AS (
  SELECT 'regular' AS phase, home_team_id, away_team_id, score_home, score_away, schedule_season FROM regular
  UNION ALL SELECT 'playoff', home_team_id, away_team_id, score_home, score_away, schedule_season FROM playoffs
), sides AS (""" + _SIDES.format(
    keys="phase", table="g", where="schedule_season BETWEEN 1966 AND 2021 AND " + _PLAYED
) + """), stats AS (
  SELECT phase, team, count(*) FILTER (WHERE side = 'home') AS h, count(*) FILTER (WHERE side = 'away') AS a,
    count(*) FILTER (WHERE side = 'home' AND pf > pa) AS hw, count(*) FILTER (WHERE side = 'away' AND pf > pa) AS aw,
    count(*) FILTER (WHERE pf = pa AND (side = 'home' OR team <> opponent)) AS d
  FROM sides GROUP BY phase, team
), wanted AS (
  SELECT p.phase, t.team_id FROM (SELECT DISTINCT upper(trim(team_id)) AS team_id FROM team_names) t,
    (SELECT 'regular' AS phase UNION ALL SELECT 'playoff') p
)
SELECT w.phase, w.team_id,
  CASE WHEN coalesce(h, 0) > 0 THEN hw / h * 100 ELSE 0.0 END AS home_pct, coalesce(h, 0) AS home_games,
  CASE WHEN coalesce(a, 0) > 0 THEN aw / a * 100 ELSE 0.0 END AS away_pct, coalesce(a, 0) AS away_games,
  CASE WHEN coalesce(h, 0) > 0 AND coalesce(a, 0) > 0 THEN d / (h + a) * 100 ELSE 0.0 END AS draw_pct
FROM wanted w LEFT JOIN stats s ON s.phase = w.phase AND s.team = w.team_id
"""

TEAM_SEASON_RECORDS_SQL = INPUTS_SQL + ", sides AS (" + _SIDES.format(
    keys="schedule_season", table="regular", where="schedule_season IS NOT NULL AND " + _PLAYED
) + """)
SELECT team AS team_id, schedule_season, count(*) AS games, count(*) FILTER (WHERE pf > pa) AS wins,
  count(*) FILTER (WHERE pf < pa) AS losses, count(*) FILTER (WHERE pf = pa) AS draws,
  CAST(sum(pf) AS BIGINT) AS points_for, CAST(sum(pa) AS BIGINT) AS points_against
FROM sides GROUP BY team, schedule_season
"""

TOP_SCORING_TEAMS_SQL = INPUTS_SQL + ", sides AS (" + _SIDES.format(
    keys="schedule_season", table="regular", where="schedule_season IS NOT NULL AND " + _PLAYED
) + """), rec AS (
  SELECT team AS team_id, schedule_season, count(*) AS games, CAST(sum(pf) AS BIGINT) AS points_for
  FROM sides GROUP BY team, schedule_season
), ranked AS (
  SELECT *, CAST(rank() OVER (PARTITION BY schedule_season ORDER BY points_for DESC) AS INTEGER) AS rank FROM rec
)
SELECT schedule_season, rank, team_id, points_for, games FROM ranked WHERE rank <= 3
"""

TEMPERATURE_BAND_OUTCOMES_SQL = INPUTS_SQL + f"""
SELECT CAST(floor(weather_temperature / 10) * 10 AS INTEGER) AS band_low,
  count(*) FILTER (WHERE {_PLAYED}) AS total_games,
  count(*) FILTER (WHERE score_home > score_away) / count(*) FILTER (WHERE {_PLAYED}) * 100 AS home_pct,
  count(*) FILTER (WHERE score_home < score_away) / count(*) FILTER (WHERE {_PLAYED}) * 100 AS away_pct,
  count(*) FILTER (WHERE score_home = score_away) / count(*) FILTER (WHERE {_PLAYED}) * 100 AS draw_pct
FROM typed WHERE schedule_season BETWEEN 1966 AND 2021 AND weather_temperature IS NOT NULL
GROUP BY 1 HAVING count(*) FILTER (WHERE {_PLAYED}) > 0
"""

TEMPERATURE_BAND_SCORES_SQL = INPUTS_SQL + f"""
SELECT CAST(floor(weather_temperature / 10) * 10 AS INTEGER) AS band_low,
  count(*) FILTER (WHERE {_PLAYED}) AS total_games,
  CAST(coalesce(sum(score_home), 0) AS BIGINT) AS home_points, CAST(coalesce(sum(score_away), 0) AS BIGINT) AS away_points,
  (coalesce(sum(score_home), 0) + coalesce(sum(score_away), 0)) / count(*) FILTER (WHERE {_PLAYED}) AS mean_points
FROM typed WHERE schedule_season BETWEEN 1966 AND 2021 AND weather_temperature IS NOT NULL
GROUP BY 1 HAVING count(*) FILTER (WHERE {_PLAYED}) > 0
"""

OVER_UNDER_BY_BAND_SQL = INPUTS_SQL + f"""
SELECT CAST(floor(over_under_line / 5) * 5 AS INTEGER) AS band_low,
  count(*) FILTER (WHERE {_PLAYED}) AS total_games,
  count(*) FILTER (WHERE over_under_line > score_home + score_away) / count(*) FILTER (WHERE {_PLAYED}) * 100
    AS line_over_total_pct,
  count(*) FILTER (WHERE over_under_line < score_home + score_away) / count(*) FILTER (WHERE {_PLAYED}) * 100
    AS line_under_total_pct
FROM typed WHERE schedule_season BETWEEN 1966 AND 2021 AND over_under_line >= 0
GROUP BY 1 HAVING count(*) FILTER (WHERE {_PLAYED}) > 0
"""

_HITS = f"""count(*) FILTER (WHERE {_PLAYED} AND spread_favorite <= 0 AND coalesce(team_favorite_id, '') <> '')
    AS total_games,
  count(*) FILTER (WHERE score_home > score_away AND team_favorite_id = home_team_id) AS home_hits,
  count(*) FILTER (WHERE score_home < score_away AND team_favorite_id = away_team_id) AS away_hits"""

SPREAD_HITS_BY_SPREAD_SQL = INPUTS_SQL + f"""
SELECT spread, total_games, home_hits, away_hits, (home_hits + away_hits) / total_games * 100 AS hit_pct
FROM (SELECT spread_favorite AS spread, {_HITS} FROM spread
      WHERE schedule_season BETWEEN 1966 AND 2021 AND spread_favorite IS NOT NULL GROUP BY spread_favorite) s
WHERE total_games > 0
"""

FAVORITE_WIN_RATE_BY_SEASON_SQL = INPUTS_SQL + f"""
SELECT schedule_season, total_games, home_hits, away_hits, (home_hits + away_hits) / total_games * 100 AS hit_pct
FROM (SELECT schedule_season, {_HITS} FROM spread WHERE schedule_season IS NOT NULL GROUP BY schedule_season) s
WHERE total_games > 0
"""

SCORING_BY_SEASON_SQL = INPUTS_SQL + f"""
SELECT schedule_season, CASE schedule_playoff WHEN 'FALSE' THEN 'regular' ELSE 'playoff' END AS phase,
  count(*) AS total_games, CAST(sum(score_home) AS BIGINT) AS home_points, CAST(sum(score_away) AS BIGINT) AS away_points,
  (sum(score_home) + sum(score_away)) / count(*) AS mean_points
FROM typed WHERE schedule_season IS NOT NULL AND {_PLAYED} AND schedule_playoff IN ('FALSE', 'TRUE')
GROUP BY 1, 2
"""

SEASON_PHASE_SUMMARY_SQL = INPUTS_SQL + f"""
SELECT schedule_season, schedule_playoff, count(*) AS rows, count(*) FILTER (WHERE {_PLAYED}) AS played,
  count(*) FILTER (WHERE spread_favorite <= 0 AND coalesce(team_favorite_id, '') <> '') AS spread_quoted,
  count(*) FILTER (WHERE over_under_line >= 0) AS line_quoted
FROM typed GROUP BY 1, 2
"""

HEAD_TO_HEAD_RECORDS_SQL = INPUTS_SQL + f"""
SELECT team_a, team_b, count(*) AS games,
  count(*) FILTER (WHERE (home_team_id = team_a AND score_home > score_away)
                      OR (away_team_id = team_a AND score_away > score_home)) AS a_wins,
  count(*) FILTER (WHERE (home_team_id = team_b AND score_home > score_away)
                      OR (away_team_id = team_b AND score_away > score_home)) AS b_wins,
  count(*) FILTER (WHERE score_home = score_away) AS draws,
  count(*) FILTER (WHERE home_team_id = team_a) AS a_home_games
FROM (SELECT *, least(home_team_id, away_team_id) AS team_a, greatest(home_team_id, away_team_id) AS team_b
      FROM spread WHERE schedule_season BETWEEN 1966 AND 2021 AND {_PLAYED} AND home_team_id <> away_team_id) s
GROUP BY team_a, team_b
"""

GAME_CLASSIFICATION_SQL = INPUTS_SQL + """
SELECT schedule_season, home_team_id, away_team_id, score_home, score_away,
  CASE WHEN score_home > score_away THEN 'home' WHEN score_home < score_away THEN 'away'
       WHEN score_home = score_away THEN 'draw' END AS outcome,
  CASE WHEN score_home IS NULL OR score_away IS NULL OR coalesce(team_favorite_id, '') = '' THEN NULL
       WHEN score_home > score_away AND team_favorite_id = home_team_id THEN 'home'
       WHEN score_home < score_away AND team_favorite_id = away_team_id THEN 'away'
       ELSE 'none' END AS favorite_hit
FROM spread
"""

TEAM_GAME_LOG_SQL = INPUTS_SQL + f"""
, t AS (SELECT min(upper(trim(team_id))) AS team FROM team_names),
g AS (
  SELECT 'regular' AS phase, home_team_id, away_team_id, score_home, score_away, schedule_season,
    CAST(schedule_week AS VARCHAR) AS schedule_week FROM regular
  UNION ALL SELECT 'playoff', home_team_id, away_team_id, score_home, score_away, schedule_season, schedule_week
  FROM playoffs
)
SELECT schedule_season, phase, schedule_week,
  CASE WHEN home_team_id = t.team THEN 'home' ELSE 'away' END AS side,
  CASE WHEN home_team_id = t.team THEN away_team_id ELSE home_team_id END AS opponent_id,
  CASE WHEN home_team_id = t.team THEN score_home ELSE score_away END AS points_for,
  CASE WHEN home_team_id = t.team THEN score_away ELSE score_home END AS points_against,
  CASE WHEN score_home = score_away THEN 'draw'
       WHEN (home_team_id = t.team) = (score_home > score_away) THEN 'win' ELSE 'loss' END AS result
FROM g, t WHERE {_PLAYED} AND (home_team_id = t.team OR away_team_id = t.team)
"""

BIGGEST_UPSETS_SQL = INPUTS_SQL + f"""
, u AS (
  SELECT * FROM spread WHERE schedule_season IS NOT NULL AND {_PLAYED} AND spread_favorite < 0
    AND ((team_favorite_id = home_team_id AND score_home < score_away)
      OR (team_favorite_id = away_team_id AND score_away < score_home))
), r AS (SELECT *, CAST(rank() OVER (PARTITION BY schedule_season ORDER BY spread_favorite) AS INTEGER) AS rank FROM u)
SELECT schedule_season, rank, home_team_id, away_team_id, score_home, score_away, team_favorite_id, spread_favorite
FROM r WHERE rank <= 5
"""

NEUTRAL_SITE_OUTCOMES_SQL = INPUTS_SQL + f"""
SELECT phase, stadium_neutral, {_RATES}
FROM (SELECT CASE schedule_playoff WHEN 'FALSE' THEN 'regular' WHEN 'TRUE' THEN 'playoff' END AS phase,
        stadium_neutral,
        TRY_CAST(regexp_extract(schedule_season, '^\\s*([+-]?[0-9]+)(\\.[0-9]*)?\\s*$', 1) AS INTEGER) AS schedule_season,
        TRY_CAST(regexp_extract(score_home, '^\\s*([+-]?[0-9]+)(\\.[0-9]*)?\\s*$', 1) AS INTEGER) AS score_home,
        TRY_CAST(regexp_extract(score_away, '^\\s*([+-]?[0-9]+)(\\.[0-9]*)?\\s*$', 1) AS INTEGER) AS score_away
      FROM game_scores) g
WHERE phase IS NOT NULL AND schedule_season BETWEEN 1966 AND 2021 AND {_PLAYED}
GROUP BY phase, stadium_neutral
"""

FAVORITE_COVER_RATE_BY_SEASON_SQL = INPUTS_SQL + f"""
, m AS (
  SELECT schedule_season,
    CASE WHEN team_favorite_id = home_team_id THEN score_home - score_away ELSE score_away - score_home END
      + spread_favorite AS margin
  FROM spread
  WHERE schedule_season IS NOT NULL AND {_PLAYED} AND spread_favorite <= 0
    AND (team_favorite_id = home_team_id OR team_favorite_id = away_team_id)
)
SELECT schedule_season, count(*) AS quoted_games, count(*) FILTER (WHERE margin > 0) AS covers,
  count(*) FILTER (WHERE margin = 0) AS pushes, count(*) FILTER (WHERE margin < 0) AS underdog_covers,
  count(*) FILTER (WHERE margin > 0) / count(*) * 100 AS cover_pct
FROM m GROUP BY schedule_season
"""

TOTAL_VS_LINE_BY_SEASON_SQL = INPUTS_SQL + f"""
SELECT schedule_season, count(*) AS quoted_games,
  count(*) FILTER (WHERE score_home + score_away > over_under_line) AS overs,
  count(*) FILTER (WHERE score_home + score_away < over_under_line) AS unders,
  count(*) FILTER (WHERE score_home + score_away = over_under_line) AS pushes,
  count(*) FILTER (WHERE score_home + score_away > over_under_line) / count(*) * 100 AS over_pct
FROM typed WHERE schedule_season IS NOT NULL AND {_PLAYED} AND over_under_line >= 0
GROUP BY schedule_season
"""
