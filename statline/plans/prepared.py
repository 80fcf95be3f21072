"""The typed games table, prepared once per input and shared by every report.

Typing the scores file parses six text columns per row. Reports therefore read a
materialised, season-partitioned Parquet copy of the typed rows (the warehouse's
``seasons_data``) instead of re-parsing the raw text. The copy lives in the shared
work folder (``spark.checkpoint.dir``) under a fingerprint of the input files (paths,
sizes, modification times), so a changed input gets a new copy and an unchanged one
is reused, also by later sessions.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession

from statline.operators import prepare
from statline.schemas import TYPED_GAMES_SCHEMA
from statline.session import shared_root
from statline.tables import table_path

READY_MARK = "_READY"

# Prepared copies already opened in this process, by (application id, folder). A copy
# never changes once published (a changed input gets a new folder), so its file
# listing can be reused instead of being repeated for every job.
_OPENED: dict[tuple[str, int, str], DataFrame] = {}


def _hadoop(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def fingerprint(spark: SparkSession, path: str) -> str:
    """Hash of every file under ``path`` with its size and modification time."""
    fs, p = _hadoop(spark, path)
    entries = []
    files = fs.listFiles(p, True)
    while files.hasNext():
        st = files.next()
        entries.append(f"{st.getPath().toString()}|{st.getLen()}|{st.getModificationTime()}")
    return hashlib.sha256("\n".join(sorted(entries)).encode()).hexdigest()[:24]


def _read_mark(spark: SparkSession, mark) -> str:
    fs, p = mark
    stream = fs.open(p)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
        )
        return reader.readLine().strip()
    finally:
        stream.close()


def _write_mark(spark: SparkSession, mark, attempt: str) -> None:
    fs, p = mark
    out = fs.create(p, True)
    try:
        out.write(bytearray(attempt.encode("utf-8")))
    finally:
        out.close()


def typed_games_table(spark: SparkSession, folder: str) -> DataFrame:
    """Typed games of ``folder``'s scores file, from the prepared copy (built on first use).

    Each build writes a new attempt folder and then names it in the ready mark, so a
    reader only ever sees a complete copy, and concurrent builders cannot mix files.
    """
    import uuid

    from statline.plans.warehouse import write_parquet

    source = table_path(folder, "game_scores")
    # Copies are addressed by their input's fingerprint, so sessions can share them:
    # they live under the configured shared folder itself, not a session's subfolder.
    root = spark.conf.get("spark.checkpoint.dir", None) or shared_root(spark)
    location = os.path.join(root, "statline-prepared", f"seasons_data-v{prepare.TYPING_RULES}-{fingerprint(spark, source)}")
    mark = _hadoop(spark, os.path.join(location, READY_MARK))
    if not mark[0].exists(mark[1]):
        attempt = f"attempt-{uuid.uuid4().hex[:12]}"
        write_parquet(spark, prepare.type_games(spark.read.parquet(source)), os.path.join(location, attempt), ["schedule_season"])
        _write_mark(spark, mark, attempt)
    path = os.path.join(location, _read_mark(spark, mark))
    key = (spark.sparkContext.applicationId, id(spark), path)
    if key not in _OPENED:
        _OPENED[key] = spark.read.schema(TYPED_GAMES_SCHEMA).parquet(path).select(*TYPED_GAMES_SCHEMA.fieldNames())
    return _OPENED[key]
