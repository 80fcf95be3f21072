"""Stored totals from which every saved report can be answered for any seasons and band.

The totals hold, per season and value (of the temperature, spread or line), the counts and
points of all games with that value: a few thousand rows per measure, however many games
there are. A report is then the difference of two running totals in each of its seasons, so
neither its band nor its seasons need to be known when the totals are made.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statline.functions.predicates import (
    away_favorite_won, away_won, count_if, drawn, favorite_quoted, home_favorite_won, home_won, line_quoted, pct, played, total_points,
)
from statline.operators import joins

SUMS = [f"sum_{i}" for i in range(6)]
MEASURE = "decimal(5,1)"
LIMIT_TYPE = "decimal(12,1)"
REQUESTS = f"folder string, type_stat string, subject string, y0 int, y1 int, lo {LIMIT_TYPE}, hi {LIMIT_TYPE}"


@dataclass(frozen=True)
class Sources:
    """What the reports read: season games with ``phase``, the spread table and typed games."""

    season_games: DataFrame
    spread: DataFrame
    typed: DataFrame

    @staticmethod
    def joined(typed: DataFrame, teams: DataFrame) -> Sources:
        """From typed games and the cleaned team list, by team joins."""
        return Sources(joins.season_games(typed, teams), joins.build_spread(typed, teams), typed)


def totals(sources: Sources) -> DataFrame:
    """``subject, schedule_season, value`` and the six sums that the subject's reports need."""

    def per(games: DataFrame, subject: str | Column, value: str | None, *sums: Column) -> DataFrame:
        keys = [(F.lit(subject) if isinstance(subject, str) else subject).alias("subject"), "schedule_season"]
        keys.append((F.col(value) if value else F.lit(0)).cast(MEASURE).alias("value"))
        filled = [*sums, *[F.sum(F.lit(0))] * (len(SUMS) - len(sums))]
        return games.groupBy(*keys).agg(*[F.coalesce(s, F.lit(0)).cast("bigint").alias(n) for s, n in zip(filled, SUMS)])

    outcomes = [count_if(home_won()), count_if(away_won()), count_if(drawn())]
    finished = sources.season_games.where(played())
    home, own_draw = F.col("side.home"), (F.col("home_team_id") != F.col("away_team_id"))
    sides = finished.withColumn("side", F.explode(F.array(*[F.struct(F.col(f"{s}_team_id").alias("team"), F.lit(s == "home").alias("home")) for s in ("home", "away")])))
    parts = [
        per(finished, F.concat(F.lit("league "), "phase"), None, F.count("*"), *outcomes),
        # A franchise that meets itself has one draw, not two.
        per(sides, F.concat("side.team", F.lit(" "), "phase"), None, count_if(home), count_if(home & home_won()), count_if(~home), count_if(~home & away_won()), count_if(drawn() & (home | own_draw))),
        per(sources.typed, "temperature", "weather_temperature", count_if(played()), *outcomes, F.sum("score_home"), F.sum("score_away")),
        per(sources.spread, "spread", "spread_favorite", count_if(played() & favorite_quoted()), count_if(home_favorite_won()), count_if(away_favorite_won())),
        per(sources.typed, "line", "over_under_line", count_if(played() & line_quoted()), count_if(F.col("over_under_line") > total_points()), count_if(F.col("over_under_line") < total_points())),
    ]
    found = parts[0]
    for part in parts[1:]:
        found = found.unionByName(part)
    return found.where("subject is not null and schedule_season is not null and value is not null")


def _measures() -> dict[str, dict[str, Column]]:
    """The measures of each history folder, from the sums of a report."""
    n, a, b, c, d, e = map(F.col, SUMS)
    top, bottom = F.col("top"), F.col("bottom")
    rate = lambda part, whole: F.when(whole > 0, pct(part, whole)).otherwise(0.0)
    thirds = {"total_games": n, "home_pct": pct(a, n), "away_pct": pct(b, n), "draw_pct": pct(c, n)}
    return {
        "homeaway/all": thirds,
        "homeaway/teams": {"home_pct": rate(a, n), "home_games": n, "away_pct": rate(c, b), "away_games": b, "draw_pct": F.when((n > 0) & (b > 0), pct(d, n + b)).otherwise(0.0)},
        "temperature": {**thirds, "max_temp": top, "min_temp": bottom},
        "temperaturescore": {"total_games": n, "home_points": d, "away_points": e, "mean_points": F.try_divide(d + e, n), "max_temp": top, "min_temp": bottom},
        "spreadhits": {"total_games": n, "home_hits": a, "away_hits": b, "hit_pct": pct(a + b, n), "widest_spread": bottom, "narrowest_spread": top},
        "overunder": {"total_games": n, "line_over_total_pct": pct(a, n), "line_under_total_pct": pct(b, n), "max_line": top, "min_line": bottom},
    }


def answer(stored: DataFrame, requests: DataFrame) -> DataFrame:
    """``folder, type_stat, measures`` of every request that gives a row.

    ``requests`` has the columns of ``REQUESTS``, with one row per folder and label. Franchise
    records always give a row; other reports only if a game was counted.
    """
    ends = stored.agg(F.min("schedule_season").alias("first"), F.max("schedule_season").alias("last")).first()
    first, last = F.greatest("y0", F.lit(ends["first"])), F.least("y1", F.lit(ends["last"]))
    seasons = F.when(first <= last, F.sequence(first, last)).otherwise(F.array().cast("array<int>"))
    asked = requests.select("folder", "type_stat", "subject", "lo", "hi", F.explode(seasons).alias("schedule_season"))
    # A band's sums are those up to its upper limit, less those before its lower one.
    limit = lambda value, place, sign: F.struct(F.col(value).alias("value"), F.lit(place).alias("place"), F.lit(sign).alias("sign"))
    limits = asked.select("*", F.explode(F.array(limit("lo", 0, -1), limit("hi", 2, 1))).alias("limit")).select("folder", "type_stat", "subject", "schedule_season", "limit.*")
    season = Window.partitionBy("subject", "schedule_season")
    before = season.orderBy("value", "place").rowsBetween(Window.unboundedPreceding, 0)
    running = stored.withColumns({"place": F.lit(1), "sign": F.lit(0)}).unionByName(limits, allowMissingColumns=True).select(
        "folder", "type_stat", "sign", *[F.sum(s).over(before).alias(s) for s in SUMS],
        *[f(F.when(F.col("sign") == 0, F.col("value"))).over(season).alias(k) for k, f in (("top", F.max), ("bottom", F.min))],
    )
    summed = running.where("sign <> 0").groupBy("folder", "type_stat").agg(
        *[F.sum(F.col("sign") * F.coalesce(s, F.lit(0))).alias(s) for s in SUMS], F.max("top").alias("top"), F.min("bottom").alias("bottom"))
    found = requests.select("folder", "type_stat").join(summed, ["folder", "type_stat"], "left").fillna(0, SUMS)
    maps = [F.when(F.col("folder") == folder, F.create_map(*[x for k, v in own.items() for x in (F.lit(k), v.cast("double"))])) for folder, own in _measures().items()]
    return found.where((F.col("folder") == "homeaway/teams") | (F.col(SUMS[0]) > 0)).select("folder", "type_stat", F.coalesce(*maps).alias("measures"))


SEASONS = r"(\d{4})(\d{4})"
LIMIT = r"(-?(?:0|[1-9]\d*)\.\d)"
# The labels that each folder's report writes, and what they are about.
LABELS = {
    "homeaway/all": (rf"^GenHAD{SEASONS}(regular|playoff)$", None),
    "homeaway/teams": (rf"^(.+)HAD{SEASONS}(regular|playoff)$", None),
    "temperature": (rf"^TEMP{SEASONS}{LIMIT}{LIMIT}$", "temperature"),
    "temperaturescore": (rf"^TEMPSCORE{SEASONS}{LIMIT}{LIMIT}$", "temperature"),
    "spreadhits": (rf"^SPREADHITS{SEASONS}{LIMIT}{LIMIT}$", "spread"),
    "overunder": (rf"^OVERUNDER{SEASONS}{LIMIT}{LIMIT}$", "line"),
}


def read_labels(labels: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The requests that saved labels (``folder, type_stat``) stand for, and the labels that no report writes."""
    subject = y0 = y1 = lo = hi = F.lit(None)
    for folder, (pattern, about) in LABELS.items():
        group = lambda i, p=pattern: F.regexp_extract("type_stat", p, i)
        fits, at = (F.col("folder") == folder) & F.regexp_like("type_stat", F.lit(pattern)), 1
        if folder == "homeaway/teams":
            at, own = 2, F.concat(group(1), F.lit(" "), group(4))
            fits &= group(1) == F.upper(F.trim(group(1)))
        else:
            own = F.lit(about) if about else F.concat(F.lit("league "), group(3))
        subject = F.when(fits, own).otherwise(subject)
        y0, y1 = (F.when(fits, group(i).try_cast("int")).otherwise(y) for i, y in ((at, y0), (at + 1, y1)))
        hi, lo = (F.when(fits, group(i).try_cast(LIMIT_TYPE) if about else F.lit(0).cast(LIMIT_TYPE)).otherwise(x) for i, x in ((3, hi), (4, lo)))
    read = labels.select("folder", "type_stat").distinct().select("folder", "type_stat", *[c.alias(k) for k, c in (("subject", subject), ("y0", y0), ("y1", y1), ("lo", lo), ("hi", hi))])
    usable = F.col("subject").isNotNull() & F.coalesce(F.col("lo") <= F.col("hi"), F.lit(False))
    return read.where(usable), read.where(~usable).select("folder", "type_stat")
