"""The ``type_stat`` label that names a saved report by its parameters."""

from __future__ import annotations


def float_text(x: float) -> str:
    """A limit printed as a float with at least one decimal place ('40.0', '-0.0')."""
    return repr(float(x))


def home_away_label(y0: int, y1: int, phase: str) -> str:
    return f"GenHAD{int(y0)}{int(y1)}{phase}"


def team_label(team: str, y0: int, y1: int, phase: str) -> str:
    return f"{team}HAD{int(y0)}{int(y1)}{phase}"


def band_label(prefix: str, y0: int, y1: int, hi: float, lo: float) -> str:
    return f"{prefix}{int(y0)}{int(y1)}{float_text(hi)}{float_text(lo)}"


def normalise_team(team: str) -> str:
    """Team argument as compared with franchise ids: trimmed and upper-cased."""
    return team.strip().upper()
