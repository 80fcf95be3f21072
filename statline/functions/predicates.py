"""Game predicates and derived flags, as column expressions."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from statline.functions.parsing import empty_if_null

# Play-off weeks that the play-off table leaves out: the final round and week 15.
EXCLUDED_PLAYOFF_WEEKS = ("Superbowl", "15")


def season_between(y0: int, y1: int, col: str = "schedule_season") -> Column:
    """Inclusive season range; a reversed range matches nothing."""
    return (F.col(col) >= F.lit(int(y0))) & (F.col(col) <= F.lit(int(y1)))


def as_decimal_literal(x: float | int | str | Decimal) -> Column:
    return F.lit(Decimal(repr(float(x))) if not isinstance(x, Decimal) else x)


def band_limits(a: float, b: float) -> tuple[float, float]:
    """Order two band limits: (hi, lo)."""
    return (max(a, b), min(a, b))


def in_band(col: str, lo: float, hi: float) -> Column:
    """Inclusive band lo <= col <= hi, compared as decimals."""
    return (F.col(col) >= as_decimal_literal(lo)) & (F.col(col) <= as_decimal_literal(hi))


def played() -> Column:
    """Both scores present and not negative."""
    return (F.col("score_home") >= 0) & (F.col("score_away") >= 0)


def home_won() -> Column:
    return F.col("score_home") > F.col("score_away")


def away_won() -> Column:
    return F.col("score_home") < F.col("score_away")


def drawn() -> Column:
    return F.col("score_home") == F.col("score_away")


def is_regular(flag: str = "schedule_playoff") -> Column:
    """Regular-season flag: exactly 'FALSE'."""
    return F.col(flag) == F.lit("FALSE")


def is_playoff(
    flag: str = "schedule_playoff",
    week: str = "schedule_week",
    excluded_weeks: tuple[str, ...] = EXCLUDED_PLAYOFF_WEEKS,
) -> Column:
    """Play-off flag exactly 'TRUE' and the week (NULL read as '') not one of the excluded weeks."""
    return (F.col(flag) == F.lit("TRUE")) & ~empty_if_null(week).isin(*excluded_weeks)


def phase_of(excluded_weeks: tuple[str, ...] = EXCLUDED_PLAYOFF_WEEKS) -> Column:
    """'regular', 'playoff' or NULL (not in either season table)."""
    return F.when(is_regular(), F.lit("regular")).when(
        is_playoff(excluded_weeks=excluded_weeks), F.lit("playoff")
    )


def favorite_quoted() -> Column:
    """A spread was quoted: spread_favorite <= 0 and a non-empty favorite."""
    return (F.col("spread_favorite") <= 0) & (empty_if_null("team_favorite_id") != F.lit(""))


def line_quoted() -> Column:
    return F.col("over_under_line") >= 0


def home_favorite_won() -> Column:
    return home_won() & (F.col("team_favorite_id") == F.col("home_team_id"))


def away_favorite_won() -> Column:
    return away_won() & (F.col("team_favorite_id") == F.col("away_team_id"))


def for_team(team: str, side: str = "either") -> Column:
    """Games of one franchise at home, away or either; the argument is trimmed and
    upper-cased before the exact comparison with franchise ids."""
    t = F.lit(team.strip().upper())
    home, away = F.col("home_team_id") == t, F.col("away_team_id") == t
    return {"home": home, "away": away, "either": home | away}[side]


def line_vs_total() -> Column:
    """'above' or 'below' when the over/under line is above or below the final total,
    'push' when equal; NULL when the line or a score is missing."""
    line = F.col("over_under_line")
    return (
        F.when(line > total_points(), F.lit("above"))
        .when(line < total_points(), F.lit("below"))
        .when(line == total_points(), F.lit("push"))
    )


def total_points() -> Column:
    return F.col("score_home") + F.col("score_away")


def outcome() -> Column:
    """'home', 'away' or 'draw'; NULL when a score is missing."""
    return (
        F.when(home_won(), F.lit("home"))
        .when(away_won(), F.lit("away"))
        .when(drawn(), F.lit("draw"))
    )


def count_if(cond: Column) -> Column:
    """Count of rows where cond is true; 0 on empty input."""
    return F.count(F.when(cond, F.lit(1)))


def pct(part: Column, whole: Column) -> Column:
    """part / whole * 100 as a double; NULL when whole is 0."""
    return F.try_divide(part.cast("double"), whole.cast("double")) * F.lit(100.0)
