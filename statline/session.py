"""Session-level helpers: the shared work folder and size-checked broadcasts."""

from __future__ import annotations

import os
import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest dimension (in rows) that is shipped to every task by broadcast.
BROADCAST_ROW_LIMIT = 1_000_000

# Row counts of dimensions already checked, by plan and input files (path, size,
# modification time): a changed input file gives a new key and is counted again.
_COUNTED: dict[tuple, int] = {}


def _input_key(df: DataFrame) -> tuple | None:
    """Key of a dimension's content: its plan and its input files' sizes and times.

    None (count again) when the input files cannot be listed or examined.
    """
    spark = df.sparkSession
    try:
        files = df.inputFiles()
        if not files:
            return None
        jvm = spark.sparkContext._jvm
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        stats = []
        for f in sorted(files):
            p = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(f))
            st = p.getFileSystem(conf).getFileStatus(p)
            stats.append((f, st.getLen(), st.getModificationTime()))
        return (spark.sparkContext.applicationId, df.semanticHash(), tuple(stats))
    except Exception:
        return None


def small_side(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for a broadcast join only if it holds at most ``limit`` rows.

    Meant for input dimensions (the team list), whose count is a cheap scan. The
    count reads at most ``limit + 1`` rows. Larger inputs stay unhinted, so the planner
    falls back to a shuffle join (with AQE skew handling). Small tables derived inside
    a plan are left to AQE instead, which broadcasts them from their measured shuffle
    size without computing them twice.
    """
    key = _input_key(df)
    if key is not None and key in _COUNTED:
        n = _COUNTED[key]
    else:
        n = df.limit(limit + 1).count()
        if key is not None:
            _COUNTED[key] = n
    return F.broadcast(df) if n <= limit else df


@contextmanager
def setting(spark: SparkSession, key: str, value: str):
    """Give a session setting another value for the jobs started inside."""
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.unset(key) if before is None else spark.conf.set(key, before)


OPEN_PARTITIONS = "spark.sql.maxConcurrentOutputFileWriters"


def open_partitions(spark: SparkSession):
    """Let partitioned writes keep a file open per partition value.

    Each task then writes its rows as they come, without a shuffle or a sort of all rows.
    Values beyond these many are sorted.
    """
    return setting(spark, OPEN_PARTITIONS, "200")


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for intermediate tables: ``spark.checkpoint.dir``.

    Read from the session. Only a local-mode session without one gets a fresh
    temporary folder; on a cluster a machine-local folder is not shared, so an unset
    setting is an error there.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root
    if sc.master.startswith("local"):
        import tempfile

        sc.setCheckpointDir(tempfile.mkdtemp(prefix="statline-work-"))
        return sc.getCheckpointDir()
    raise RuntimeError("no shared work folder: set spark.checkpoint.dir (or SparkContext.setCheckpointDir)")


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new, unused folder below the shared work folder for one run of a job."""
    return os.path.join(shared_root(spark), f"{label}-{uuid.uuid4().hex[:12]}")
