"""Zip downloads holding the scores file.

Spark has no zip reader, so one Arrow-batched Python step opens each archive and
returns the member's text; everything after it (line splitting, CSV field parsing,
filtering) is JVM-side. Archives are independent, so the work spreads over the
archive rows; each archive is held in memory once, by one task.
"""

from __future__ import annotations

import io
import zipfile
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statline.schemas import GAME_COLUMNS, RAW_GAMES_SCHEMA

SCORES_MEMBER = "game_scores.csv"
GAMES_HEADER = ",".join(GAME_COLUMNS)


# What reading damaged, encrypted or unknown zip data raises.
DAMAGE = (zipfile.BadZipFile, zlib.error, OSError, EOFError, ValueError, NotImplementedError, RuntimeError)


def _open(content: bytes | None) -> zipfile.ZipFile | None:
    """The archive, or None when its directory cannot be read."""
    if content is None:
        return None
    try:
        return zipfile.ZipFile(io.BytesIO(bytes(content)))
    except DAMAGE:
        return None


def _read(z: zipfile.ZipFile, member: str | zipfile.ZipInfo) -> bytes | None:
    """A member's bytes, or None when this member is damaged; others may still be intact."""
    try:
        return z.read(member)
    except DAMAGE:
        return None


def _members(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        rows = []
        for name, content in zip(pdf["archive_name"], pdf["content"]):
            z = _open(content)
            intact = [i for i in z.infolist() if _read(z, i) is not None] if z else []
            if z is None or (z.infolist() and not intact):
                rows.append((name, False, None, None))
            else:
                rows.extend((name, True, i.filename, int(i.file_size)) for i in intact)
        yield pd.DataFrame(rows, columns=["archive_name", "readable", "member_name", "uncompressed_bytes"])


def archive_members(archives: DataFrame) -> DataFrame:
    """One row per intact member of an archive; one row with ``readable = false`` if nothing can be read."""
    return archives.select("archive_name", "content").mapInPandas(
        _members, "archive_name string, readable boolean, member_name string, uncompressed_bytes bigint"
    )


def _member_text(member: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for name, content in zip(pdf["archive_name"], pdf["content"]):
                z = _open(content)
                if z is None:
                    status, text = "unreadable", None
                elif member not in z.namelist():
                    status, text = "missing member", None
                elif (data := _read(z, member)) is None:
                    status, text = "damaged member", None
                else:
                    status, text = "ok", data.decode("utf-8", errors="replace")
                yield pd.DataFrame({"archive_name": [name], "status": [status], "text": [text]})

    return run


def member_texts(archives: DataFrame, member: str = SCORES_MEMBER) -> DataFrame:
    """Per archive: status ('ok', 'unreadable', 'missing member', 'damaged member') and the member's text."""
    return archives.select("archive_name", "content").mapInPandas(
        _member_text(member), "archive_name string, status string, text string"
    )


def archive_problems(texts: DataFrame) -> DataFrame:
    """Archives that add no rows: unreadable, or their scores member missing or damaged."""
    return texts.where(F.col("status") != "ok").select("archive_name", F.col("status").alias("problem"))


def parse_member_lines(texts: DataFrame, header: str = GAMES_HEADER) -> DataFrame:
    """CSV lines of the members' texts as the seventeen text columns, after ``archive_name``.

    Lines end at LF or CRLF; blank lines and lines equal to the header are skipped.
    Short lines are padded with NULL, extra fields dropped, empty fields are NULL.
    """
    lines = (
        texts.where(F.col("status") == "ok")
        .select("archive_name", F.explode(F.split("text", "\n")).alias("line"))
        .select("archive_name", F.regexp_replace("line", "\r$", "").alias("line"))
        .where((F.col("line") != "") & (F.col("line") != F.lit(header)))
    )
    parsed = F.from_csv(
        F.col("line"),
        RAW_GAMES_SCHEMA.simpleString()[len("struct<") : -1].replace(":", " "),
        {"quote": '"', "escape": '"', "mode": "PERMISSIVE", "ignoreLeadingWhiteSpace": "false",
         "ignoreTrailingWhiteSpace": "false"},
    )
    return lines.select("archive_name", parsed.alias("r")).select(
        "archive_name", *[F.nullif(F.col(f"r.{c}"), F.lit("")).alias(c) for c in GAME_COLUMNS]
    )


def read_zipped_csv(archives: DataFrame, member: str = SCORES_MEMBER) -> DataFrame:
    """The scores member of every readable archive as rows of the scores file."""
    return parse_member_lines(member_texts(archives, member))
