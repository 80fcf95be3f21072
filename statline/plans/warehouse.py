"""The warehouse: seven tables rebuilt from the team list and the scores file, plus
table-level operations (partitioned, bucketed and replace-by-partition writes,
descriptions, properties and samples)."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statline.operators.summaries import Sources
from statline.session import open_partitions

log = logging.getLogger(__name__)

# Upper bound of rows per output file; keeps files of a large partition value apart.
MAX_RECORDS_PER_FILE = 5_000_000


def _rebalanced(df: DataFrame, partition_by: list[str] | None) -> DataFrame:
    if partition_by:
        return df.hint("rebalance", *partition_by)
    return df


def read_back(spark: SparkSession, path: str, like: DataFrame, fmt: str = "parquet") -> DataFrame:
    """Read a written table with the writer's schema and column order (partition
    columns come back typed, not inferred)."""
    return spark.read.format(fmt).schema(like.schema).load(path).select(*like.columns)


def write_parquet(
    spark: SparkSession,
    df: DataFrame,
    path: str,
    partition_by: list[str] | None = None,
    mode: str = "overwrite",
    dynamic: bool = False,
) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the table read back.

    ``dynamic=True`` replaces only the partitions present in ``df``.
    """
    writer = df.write.mode(mode).option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    with open_partitions(spark):
        writer.parquet(path)
    return read_back(spark, path, df)


# ---------------------------------------------------------------- table operations


def overwrite_table(spark: SparkSession, df: DataFrame, name: str, fmt: str = "parquet") -> DataFrame:
    """Create or replace an unpartitioned catalog table from ``df`` and read it back.

    ``fmt`` is 'parquet' or 'csv' (comma-delimited text; NULL is written as ``\\N``
    as in Hive text tables, so NULL and '' both survive).
    """
    writer = df.write.mode("overwrite").format(fmt)
    if fmt == "csv":
        writer = writer.options(
            quote='"',
            escape='"',
            nullValue="\\N",
            ignoreLeadingWhiteSpace="false",
            ignoreTrailingWhiteSpace="false",
            multiLine="true",
        )
    writer.saveAsTable(name)
    return spark.table(name).select(*df.columns)


def write_partitioned(
    spark: SparkSession, df: DataFrame, path: str, partition_by: list[str], replace: DataFrame | None = None
) -> DataFrame:
    """Write ``df`` with one directory per partition value, then (optionally) write
    ``replace``, replacing only the partitions present in it. Returns the table read back."""
    write_parquet(spark, df, path, partition_by)
    if replace is not None:
        write_parquet(spark, replace, path, partition_by, dynamic=True)
    return read_back(spark, path, df)


def write_bucketed(
    spark: SparkSession,
    df: DataFrame,
    name: str,
    partition_by: list[str],
    bucket_col: str,
    buckets: int = 2,
) -> DataFrame:
    """Store ``df`` as a catalog table partitioned by ``partition_by``, each partition
    split into ``buckets`` buckets on ``bucket_col`` and sorted by it. Changing the
    bucket count rewrites the table."""
    # One task per partition and bucket, unless a large one is split.
    (
        df.hint("rebalance", *partition_by, bucket_col)
        .write.mode("overwrite")
        .format("parquet")
        .partitionBy(*partition_by)
        .bucketBy(buckets, bucket_col)
        .sortBy(bucket_col)
        .saveAsTable(name)
    )
    return spark.table(name).select(*df.columns)


def replace_partitions(spark: SparkSession, base: DataFrame, batch: DataFrame, path: str, partition_by: list[str]) -> DataFrame:
    """Write ``base``, then overwrite only the partitions that ``batch`` holds."""
    return write_partitioned(spark, base, path, partition_by, replace=batch)


def set_table_properties(spark: SparkSession, table: str, properties: dict[str, str]) -> DataFrame:
    """Set properties on a table (replacing earlier values) and list all its properties."""
    assignments = ", ".join(f"'{k}' = '{v}'" for k, v in properties.items())
    spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ({assignments})")
    return spark.sql(f"SHOW TBLPROPERTIES {table}").select("key", "value")


def sample_rows(df: DataFrame, fraction: float = 0.001, seed: int = 42) -> DataFrame:
    """A reproducible sample: a row is kept when a hash of its own values and ``seed``
    falls below ``fraction``, so copies of a row are kept or dropped together and the
    result does not depend on partitioning. ``fraction`` 1.0 keeps every row."""
    if fraction >= 1.0:
        return df
    u = F.xxhash64(F.lit(seed), *df.columns).bitwiseAND(F.lit((1 << 53) - 1)) / F.lit(float(1 << 53))
    return df.where(u < F.lit(float(fraction)))


# Order of the teams table inside each written file (not a global order).
TEAM_LOCAL_ORDER = ["team_conference", "team_division", "name"]


def sort_teams_locally(teams: DataFrame) -> DataFrame:
    """Teams ordered by conference, division and name within each task's output only."""
    return teams.sortWithinPartitions(*TEAM_LOCAL_ORDER)


def teams_in_division(spark: SparkSession, teams_path: str, conference: str = "AFC", division: str = "AFC West") -> DataFrame:
    """Team names filed under one conference and division, read from the partitioned
    teams table (only the matching partition directory is scanned)."""
    return (
        spark.read.parquet(teams_path)
        .where((F.col("team_conference") == conference) & (F.col("team_division") == division))
        .select("name", "team_id", "team_name_short")
    )


# ---------------------------------------------------------------- the warehouse

WAREHOUSE_TABLES = [
    "raw_teams",
    "spread_scores",
    "teams",
    "seasons_data",
    "spread",
    "regular_season_home_away",
    "playoff_season_home_away",
]

# Partition columns of each warehouse table.
PARTITIONS = {
    "teams": ["team_conference", "team_division"],
    "seasons_data": ["schedule_season"],
    "spread": ["schedule_season"],
    "regular_season_home_away": ["schedule_season"],
    "playoff_season_home_away": ["schedule_season"],
}


def check_input(df: DataFrame, schema) -> DataFrame:
    """The input bound by name to the declared text schema; fails before anything is
    dropped if a column is missing or the input cannot be read."""
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"input lacks columns {missing}")
    bound = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    bound.limit(1).collect()
    return bound


def table_location(location: str, table: str) -> str:
    """Folder of one warehouse table; later sessions can read it without a catalog."""
    return f"{location.rstrip('/')}/{table}"


def read_warehouse_table(spark: SparkSession, location: str, table: str) -> DataFrame:
    """One table of a rebuilt warehouse, read from its folder."""
    return spark.read.parquet(table_location(location, table))


def _save(df: DataFrame, table: str, partition_by: list[str] | None, local_order: list[str] | None, location: str) -> None:
    out = _rebalanced(df, partition_by)
    if local_order:
        out = out.sortWithinPartitions(*local_order)
    writer = out.write.mode("overwrite").format("parquet")
    writer = writer.option("maxRecordsPerFile", MAX_RECORDS_PER_FILE).option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.option("path", table_location(location, table.rpartition(".")[2])).saveAsTable(table)


def _save_all(writes: list[tuple[DataFrame, str, list[str] | None, list[str] | None]], location: str) -> None:
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=len(writes)) as pool:
        for f in [pool.submit(_save, *w, location) for w in writes]:
            f.result()


def rebuild_warehouse(
    spark: SparkSession, raw_teams: DataFrame, raw_games: DataFrame, database: str, location: str
) -> DataFrame:
    """Drop and recreate ``database`` at ``location`` and fill its seven tables.

    Inputs are checked first. Every table has its own folder below ``location`` and is
    overwritten whole, so a rerun, also by another process or after a failure part-way,
    gives identical tables. Returns each table's row count.
    """
    from statline.operators import joins, prepare
    from statline.schemas import RAW_GAMES_SCHEMA, RAW_TEAMS_SCHEMA

    teams_in = check_input(raw_teams, RAW_TEAMS_SCHEMA)
    games_in = check_input(raw_games, RAW_GAMES_SCHEMA)

    spark.sql(f"DROP DATABASE IF EXISTS {database} CASCADE")
    spark.sql(f"CREATE DATABASE {database}")

    # Tables of one step do not depend on each other; their writes run as concurrent
    # Spark jobs. Each step reads the tables the previous step wrote.
    _save_all([(teams_in, f"{database}.raw_teams", None, None), (games_in, f"{database}.spread_scores", None, None)], location)
    raw_t = spark.table(f"{database}.raw_teams")
    raw_g = spark.table(f"{database}.spread_scores")
    _save_all(
        [
            (prepare.clean_teams(raw_t), f"{database}.teams", PARTITIONS["teams"], TEAM_LOCAL_ORDER),
            (prepare.type_games(raw_g), f"{database}.seasons_data", PARTITIONS["seasons_data"], None),
        ],
        location,
    )
    typed = spark.table(f"{database}.seasons_data")
    clean = spark.table(f"{database}.teams")
    _save_all(
        [
            (joins.build_spread(typed, clean), f"{database}.spread", PARTITIONS["spread"], None),
            (joins.build_regular_season(typed, clean), f"{database}.regular_season_home_away", PARTITIONS["spread"], None),
            (joins.build_playoffs(typed, clean), f"{database}.playoff_season_home_away", PARTITIONS["spread"], None),
        ],
        location,
    )
    for t in describe_tables(spark, database).collect():
        log.info("%s.%s %s %s%s", database, t.table_name, t.column_name, t.data_type, " (partition)" if t.is_partition else "")
    return table_row_counts(spark, database)


def report_sources(spark: SparkSession, database: str) -> Sources:
    """What the saved reports read, taken from the stored tables: no report joins teams again."""
    phases = {"regular": "regular_season_home_away", "playoff": "playoff_season_home_away"}
    columns = ["home_team_id", "score_home", "score_away", "away_team_id", "schedule_season"]
    regular, playoff = (spark.table(f"{database}.{t}").select(F.lit(p).alias("phase"), *columns) for p, t in phases.items())
    return Sources(regular.unionByName(playoff), spark.table(f"{database}.spread"), spark.table(f"{database}.seasons_data"))


def table_row_counts(spark: SparkSession, database: str) -> DataFrame:
    """Rows of each warehouse table, counted in one job."""
    parts = [spark.table(f"{database}.{t}").select(F.lit(t).alias("table_name")) for t in WAREHOUSE_TABLES]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    counts = {r["table_name"]: r["count"] for r in union.groupBy("table_name").count().collect()}
    return spark.createDataFrame(
        [(t, int(counts.get(t, 0))) for t in WAREHOUSE_TABLES], "table_name string, row_count bigint"
    )


def describe_tables(spark: SparkSession, database: str) -> DataFrame:
    """Every column of every table of ``database``: type, partition role and position."""
    rows = []
    for t in spark.catalog.listTables(database):
        if t.isTemporary:  # views of the session are listed with every database
            continue
        for pos, c in enumerate(spark.catalog.listColumns(f"{database}.{t.name}"), start=1):
            rows.append((t.name, c.name, c.dataType, bool(c.isPartition), pos))
    return spark.createDataFrame(
        rows, "table_name string, column_name string, data_type string, is_partition boolean, position int"
    )
