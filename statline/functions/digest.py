"""SHA-256 fingerprints of a text column, as hex or as decimal-byte text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def sha256_hex(c: str | Column) -> Column:
    """64 lower-case hex digits of SHA-256 over the UTF-8 bytes; NULL stays NULL."""
    return F.sha2(F.col(c) if isinstance(c, str) else c, 256)


def sha256_decimal(c: str | Column) -> Column:
    """The 32 digest bytes each written in decimal, with a '0' before bytes below 16,
    joined without separators. NULL stays NULL."""
    hexed = sha256_hex(c)
    pairs = F.transform(
        F.sequence(F.lit(0), F.lit(31)),
        lambda i: F.substring(hexed, i * 2 + 1, 2),
    )
    as_text = F.transform(
        pairs,
        lambda h: F.when(F.conv(h, 16, 10).cast("int") < 16, F.concat(F.lit("0"), F.conv(h, 16, 10))).otherwise(
            F.conv(h, 16, 10)
        ),
    )
    return F.when(hexed.isNotNull(), F.array_join(as_text, ""))
