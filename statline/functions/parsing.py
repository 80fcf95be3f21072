"""Typing rules for the text columns of the scores file.

Both rules are plain column expressions, so they run inside whole-stage codegen
and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from statline.schemas import MEASURE_TYPE

# Optional sign and digits, optionally followed by a point and any number of digits,
# with surrounding white space allowed. Group 1 is the integer part.
INTEGER_TEXT = r"^\s*([+-]?[0-9]+)(\.[0-9]*)?\s*$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def int_text(c: str | Column) -> Column:
    """Integer part of a numeric text ('24.7' and '24.' -> 24, ' 7 ' -> 7).

    Anything else (empty, exponent form, junk, values beyond 32 bits) is NULL.
    """
    return F.regexp_extract(_col(c), INTEGER_TEXT, 1).try_cast(T.IntegerType())


def decimal_text(c: str | Column) -> Column:
    """Text read as a decimal(5,1): trimmed, exponent form allowed, rounded half
    away from zero to one place; NULL when not a number or beyond 9999.9."""
    return _col(c).try_cast(MEASURE_TYPE)


def is_blank(c: str | Column) -> Column:
    """NULL, or empty after trimming white space."""
    return _col(c).isNull() | F.regexp_like(_col(c), F.lit(r"^\s*$"))


def empty_if_null(c: str | Column) -> Column:
    """NULL text read as the empty string (text files cannot tell them apart)."""
    return F.coalesce(_col(c), F.lit(""))
