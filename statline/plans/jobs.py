"""Jobs over a folder of input tables: each takes ``(spark, folder)`` and returns a DataFrame.

These are the entry points a scheduler or notebook calls. They read the raw inputs
(``team_names``, ``game_scores`` and the other tables) from ``folder``, run the
operators, do the job's side effects (history appends, table writes) in the
session's shared work folder, and return the result lazily where they can.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from statline.functions.digest import sha256_decimal, sha256_hex
from statline.operators import accounts as account_ops
from statline.functions.predicates import phase_of
from statline.operators import (
    approximate, betting, breakdowns, conditions, joins, limits, models, names, prepare, quality, ratings, reports, summaries,
)
from statline.operators.prepare import INPUTS_SQL as _INPUTS
from statline.plans import batch, history, stored_accounts, warehouse
from statline.session import fresh_folder, shared_root
from statline.sources import archives as archive_source
from statline.sources import jdbc
from statline.streaming.report_lines import number_runs, parse_report_lines
from statline.tables import game_scores, load_table, team_names


def history_root(spark: SparkSession) -> str:
    """Where saved report histories stay across sessions.

    ``spark.statline.history`` names the folder; without it, histories lie in the
    configured shared folder itself, not in a session's own subfolder.
    """
    named = spark.conf.get("spark.statline.history", None)
    return named or os.path.join(spark.conf.get("spark.checkpoint.dir", None) or shared_root(spark), "report-history")


def typed_games(spark: SparkSession, folder: str) -> DataFrame:
    """Typed scores file, read from its prepared season-partitioned copy."""
    from statline.plans.prepared import typed_games_table

    return typed_games_table(spark, folder)


def clean_teams(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned team list (conference fix, divisions filled or marked Old)."""
    return prepare.clean_teams(team_names(spark, folder))


def store_table(spark: SparkSession, df: DataFrame, label: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet into a new folder of the shared work folder and read it back.

    Partitioned writes need no shuffle: each task writes a file per partition value.
    """
    from statline.plans.warehouse import write_parquet

    path = fresh_folder(spark, label)
    return write_parquet(spark, df, path, partition_by)


def _saved(spark: SparkSession, result: DataFrame, folder: str) -> DataFrame:
    """Append a report to its history and return it; the (one-row) result is
    checkpointed first so saving and returning it compute it once."""
    result = result.checkpoint(eager=True)
    history.append_results(spark, result, history_root(spark), folder)
    return result


# ---------------------------------------------------------------- preparation and joins


def spread_table(spark: SparkSession, folder: str) -> DataFrame:
    """All games of known teams with franchise ids, scores, favorite and spread."""
    return joins.build_spread(typed_games(spark, folder), clean_teams(spark, folder))


def regular_table(spark: SparkSession, folder: str) -> DataFrame:
    """Regular-season games of known teams, week as an integer."""
    return joins.build_regular_season(typed_games(spark, folder), clean_teams(spark, folder))


def playoff_table(spark: SparkSession, folder: str) -> DataFrame:
    """Play-off games of known teams, except the final round and week 15."""
    return joins.build_playoffs(typed_games(spark, folder), clean_teams(spark, folder))


def type_games(spark: SparkSession, folder: str) -> DataFrame:
    """Typed scores file, stored partitioned by season."""
    return store_table(spark, prepare.type_games(game_scores(spark, folder)), "seasons-data", ["schedule_season"])


def clean_teams_table(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned team list, stored partitioned by conference and division."""
    return store_table(spark, clean_teams(spark, folder), "teams", ["team_conference", "team_division"])


def build_spread(spark: SparkSession, folder: str) -> DataFrame:
    """The spread table, stored partitioned by season."""
    return store_table(spark, spread_table(spark, folder), "spread", ["schedule_season"])


def build_regular_season(spark: SparkSession, folder: str) -> DataFrame:
    """The regular-season table, stored partitioned by season."""
    return store_table(spark, regular_table(spark, folder), "regular-season", ["schedule_season"])


def build_playoffs(spark: SparkSession, folder: str) -> DataFrame:
    """The play-off table, stored partitioned by season."""
    return store_table(spark, playoff_table(spark, folder), "playoffs", ["schedule_season"])


def enriched_games(spark: SparkSession, folder: str) -> DataFrame:
    """Every typed game with both sides' franchise, conference and division (unknown
    teams kept with NULLs), stored partitioned by season."""
    enriched = joins.enriched_games(typed_games(spark, folder), clean_teams(spark, folder))
    return store_table(spark, enriched, "enriched-games", ["schedule_season"])


# ---------------------------------------------------------------- saved reports


def report_home_away_regular(spark: SparkSession, folder: str, y0: int = 1966, y1: int = 2021) -> DataFrame:
    """How often the home team, the away team or neither won regular-season games;
    appended to the homeaway/all history."""
    return _saved(spark, reports.home_away(regular_table(spark, folder), "regular", y0, y1), "homeaway/all")


def report_home_away_playoff(spark: SparkSession, folder: str, y0: int = 1966, y1: int = 2021) -> DataFrame:
    """How often the home team, the away team or neither won play-off games; appended
    to the homeaway/all history."""
    return _saved(spark, reports.home_away(playoff_table(spark, folder), "playoff", y0, y1), "homeaway/all")


def report_team_record_regular(
    spark: SparkSession, folder: str, team: str | None = None, y0: int = 1966, y1: int = 2021
) -> DataFrame:
    """One franchise's home and away win rates and draw rate in the regular season;
    appended to the homeaway/teams history."""
    team = team if team is not None else _first_franchise(spark, folder)
    result = reports.team_record(regular_table(spark, folder), team, "regular", y0, y1)
    return _saved(spark, result, "homeaway/teams")


def report_team_record_playoff(
    spark: SparkSession, folder: str, team: str | None = None, y0: int = 1966, y1: int = 2021
) -> DataFrame:
    """One franchise's home and away win rates and draw rate in the play-offs;
    appended to the homeaway/teams history."""
    team = team if team is not None else _first_franchise(spark, folder)
    result = reports.team_record(playoff_table(spark, folder), team, "playoff", y0, y1)
    return _saved(spark, result, "homeaway/teams")


def report_temperature_outcomes(
    spark: SparkSession, folder: str, t1: float = 70, t2: float = 30, y0: int = 1966, y1: int = 2021
) -> DataFrame:
    """Home, away and draw rates of games played within a temperature band, with the
    season range's temperature extremes; appended to the temperature history."""
    return _saved(spark, reports.temperature_outcomes(typed_games(spark, folder), t1, t2, y0, y1), "temperature")


def report_temperature_scores(
    spark: SparkSession, folder: str, t1: float = 70, t2: float = 30, y0: int = 1966, y1: int = 2021
) -> DataFrame:
    """Home and away points and mean total points of games within a temperature band;
    appended to the temperaturescore history."""
    return _saved(spark, reports.temperature_scores(typed_games(spark, folder), t1, t2, y0, y1), "temperaturescore")


def report_spread_hits(
    spark: SparkSession, folder: str, s1: float = 7, s2: float = 0, y0: int = 1966, y1: int = 2021
) -> DataFrame:
    """How often the favorite won among games whose spread lies in a band (limits in
    positive points); appended to the spreadhits history."""
    return _saved(spark, reports.spread_hits(spread_table(spark, folder), s1, s2, y0, y1), "spreadhits")


def report_over_under(
    spark: SparkSession, folder: str, l1: float = 50, l2: float = 30, y0: int = 1966, y1: int = 2021
) -> DataFrame:
    """How often the over/under line was above or below the final total for lines in
    a band; appended to the overunder history."""
    return _saved(spark, reports.over_under(typed_games(spark, folder), l1, l2, y0, y1), "overunder")


def outcome_counts(spark: SparkSession, folder: str, y0: int = 1966, y1: int = 2021) -> DataFrame:
    """Raw game, home-win, away-win and draw counts of both season tables."""
    return reports.outcome_counts(joins.season_games(typed_games(spark, folder), clean_teams(spark, folder)), y0, y1)


def measure_limits(spark: SparkSession, folder: str, y0: int = 1966, y1: int = 2021) -> DataFrame:
    """Largest and smallest temperature, spread and line over a season range."""
    return limits.measure_limits(typed_games(spark, folder), clean_teams(spark, folder), y0, y1)


def measure_limits_by_season(spark: SparkSession, folder: str) -> DataFrame:
    """Largest and smallest temperature, spread and line of every season."""
    return limits.measure_limits_by_season(typed_games(spark, folder), clean_teams(spark, folder))


def _first_franchise(spark: SparkSession, folder: str) -> str:
    """Default team for the single-team reports: the first franchise id of the team list."""
    row = clean_teams(spark, folder).selectExpr("min(upper(trim(team_id))) AS t").first()
    return row["t"] or ""


# ---------------------------------------------------------------- grouped analyses


def _season_games(spark: SparkSession, folder: str) -> DataFrame:
    return joins.season_games(typed_games(spark, folder), clean_teams(spark, folder))


def home_away_by_season(spark: SparkSession, folder: str) -> DataFrame:
    """League home, away and draw rates per phase and season."""
    return breakdowns.home_away_by_season(_season_games(spark, folder))


def team_records_all_teams(spark: SparkSession, folder: str, y0: int = 1966, y1: int = 2021) -> DataFrame:
    """Every franchise's record report, both phases, in one pass."""
    return breakdowns.team_records_all_teams(_season_games(spark, folder), team_names(spark, folder), y0, y1)


def team_season_records(spark: SparkSession, folder: str) -> DataFrame:
    """Wins, losses, draws and points of every franchise in every regular season."""
    return breakdowns.team_season_records(regular_table(spark, folder))


def top_scoring_teams(spark: SparkSession, folder: str) -> DataFrame:
    """The three highest-scoring franchises of each regular season, ties included."""
    return breakdowns.top_scoring_teams(team_season_records(spark, folder))


def temperature_band_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Home, away and draw rates for every ten-degree temperature band."""
    return breakdowns.temperature_band_outcomes(typed_games(spark, folder))


def temperature_band_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Home and away points and mean total points for every ten-degree band."""
    return breakdowns.temperature_band_scores(typed_games(spark, folder))


def wind_chill_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Home and away points and mean total points for every ten-degree band of wind chill."""
    return conditions.wind_chill_scores(game_scores(spark, folder))


def over_under_by_band(spark: SparkSession, folder: str) -> DataFrame:
    """Line above/below the final total for every five-point line band."""
    return breakdowns.over_under_by_band(typed_games(spark, folder))


def spread_hits_by_spread(spark: SparkSession, folder: str) -> DataFrame:
    """Favorite win counts and rate for every quoted spread value."""
    return breakdowns.spread_hits_by_spread(spread_table(spark, folder))


def favorite_win_rate_by_season(spark: SparkSession, folder: str) -> DataFrame:
    """Favorite win counts and rate per season."""
    return breakdowns.favorite_win_rate_by_season(spread_table(spark, folder))


def favorite_cover_rate_by_season(spark: SparkSession, folder: str) -> DataFrame:
    """Favorite cover, push and underdog-cover counts per season."""
    return breakdowns.favorite_cover_rate_by_season(spread_table(spark, folder))


def total_vs_line_by_season(spark: SparkSession, folder: str) -> DataFrame:
    """Overs, unders and pushes against the over/under line per season (betting usage)."""
    return breakdowns.total_vs_line_by_season(typed_games(spark, folder))


def scoring_by_season(spark: SparkSession, folder: str) -> DataFrame:
    """Points per game at home and away per season and phase."""
    return breakdowns.scoring_by_season(typed_games(spark, folder))


def season_phase_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, played games and quoted spreads and lines per season and play-off flag."""
    return breakdowns.season_phase_summary(typed_games(spark, folder))


def head_to_head_records(spark: SparkSession, folder: str) -> DataFrame:
    """Won-lost-drawn record of every pair of franchises."""
    return breakdowns.head_to_head_records(spread_table(spark, folder))


def division_home_away(spark: SparkSession, folder: str) -> DataFrame:
    """Regular-season rates by the home team's conference and division."""
    regular = typed_games(spark, folder).where("schedule_playoff = 'FALSE'")
    return breakdowns.division_home_away(joins.with_team_ids(regular, clean_teams(spark, folder), extra=True))


def neutral_site_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Home, away and draw rates per phase, split by the neutral-site flag."""
    return breakdowns.neutral_site_outcomes(game_scores(spark, folder))


def weather_condition_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Home, away and draw rates by the weather conditions named in the details."""
    return breakdowns.weather_condition_outcomes(game_scores(spark, folder))


def playoff_round_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Home, away and draw rates for each play-off round name."""
    return breakdowns.playoff_round_outcomes(playoff_table(spark, folder))


def weekly_home_away(spark: SparkSession, folder: str) -> DataFrame:
    """Home, away and draw rates for each regular-season week."""
    return breakdowns.weekly_home_away(regular_table(spark, folder))


def game_classification(spark: SparkSession, folder: str) -> DataFrame:
    """Each joined game's winning side and whether the favorite won."""
    return breakdowns.game_classification(spread_table(spark, folder))


def team_game_log(spark: SparkSession, folder: str, team: str | None = None) -> DataFrame:
    """One franchise's played games across phases, seen from its side."""
    team = team if team is not None else _first_franchise(spark, folder)
    return breakdowns.team_game_log(_season_games(spark, folder), team)


def biggest_upsets(spark: SparkSession, folder: str) -> DataFrame:
    """Per season, the five games the favorite lost with the widest spread, ties included."""
    return breakdowns.biggest_upsets(spread_table(spark, folder))


# ---------------------------------------------------------------- data quality and sketches


def duplicate_game_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Scores-file rows delivered more than once, with their number of copies."""
    return quality.duplicate_game_rows(game_scores(spark, folder))


def column_quality_profile(spark: SparkSession, folder: str) -> DataFrame:
    """NULLs, blanks, untypable values and distinct values of each scores-file column."""
    return quality.column_quality_profile(game_scores(spark, folder))


def unknown_team_names(spark: SparkSession, folder: str) -> DataFrame:
    """Team names of the scores file that match no team-list name."""
    return quality.unknown_team_names(game_scores(spark, folder), team_names(spark, folder))


def franchise_name_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Game rows using each historical team name, with first and last season."""
    return quality.franchise_name_usage(typed_games(spark, folder), team_names(spark, folder))


def approx_points_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile of total points per season."""
    return approximate.approx_points_quantiles(typed_games(spark, folder))


def approx_distinct_matchups(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate number of distinct home-away franchise pairings per season."""
    return approximate.approx_distinct_matchups(spread_table(spark, folder))


def heavy_home_names(spark: SparkSession, folder: str) -> DataFrame:
    """Home team names hosting at least 5% of all rows, with their row counts."""
    return approximate.heavy_home_names(game_scores(spark, folder))


def repair_team_names(spark: SparkSession, folder: str) -> DataFrame:
    """The scores file with names that were only written differently put right; the
    replaced names are written to a table with their numbers of rows."""
    repaired, replaced = names.repair_team_names(game_scores(spark, folder), team_names(spark, folder))
    store_table(spark, replaced, "repaired-names")
    return repaired


def dedupe_game_rows(spark: SparkSession, folder: str) -> DataFrame:
    """One copy of every distinct scores-file row, written as a table."""
    return store_table(spark, quality.dedupe_game_rows(game_scores(spark, folder)), "games-deduplicated")


def validate_game_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows with unusable values and the reasons, written as a quarantine table."""
    return store_table(
        spark, quality.validate_game_rows(game_scores(spark, folder), team_names(spark, folder)), "games-quarantine"
    )


# ---------------------------------------------------------------- warehouse


WAREHOUSE_DATABASE = "statline_warehouse"


def rebuild_warehouse(spark: SparkSession, folder: str, database: str = WAREHOUSE_DATABASE) -> DataFrame:
    """Rebuild the seven warehouse tables from the team list and the scores file."""
    location = fresh_folder(spark, "warehouse")
    return warehouse.rebuild_warehouse(spark, team_names(spark, folder), game_scores(spark, folder), database, location)


def refresh_from_archives(spark: SparkSession, folder: str, database: str = WAREHOUSE_DATABASE) -> DataFrame:
    """Rebuild the warehouse from the scores member of the downloaded archives.

    Archives that are unreadable or lack the member are written to a problems table.
    """
    from pyspark import StorageLevel

    texts = archive_source.member_texts(load_table(spark, folder, "archives")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        archive_source.archive_problems(texts).write.mode("overwrite").parquet(fresh_folder(spark, "archive-problems"))
        games = archive_source.parse_member_lines(texts).drop("archive_name")
        location = fresh_folder(spark, "warehouse")
        counts = warehouse.rebuild_warehouse(spark, team_names(spark, folder), games, database, location)
    finally:
        texts.unpersist()
    return counts


def describe_tables(spark: SparkSession, folder: str, database: str = WAREHOUSE_DATABASE) -> DataFrame:
    """Columns, types and partition roles of the rebuilt warehouse tables."""
    rebuild_warehouse(spark, folder, database)
    return warehouse.describe_tables(spark, database)


def table_properties(spark: SparkSession, folder: str, database: str = WAREHOUSE_DATABASE) -> DataFrame:
    """Mark the raw scores table: the header line to skip and where it came from."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{fresh_folder(spark, 'warehouse')}'")
    warehouse.overwrite_table(spark, game_scores(spark, folder), f"{database}.spread_scores")
    return warehouse.set_table_properties(
        spark, f"{database}.spread_scores", {"skip.header.line.count": "1", "source": "scores file"}
    )


def overwrite_table(spark: SparkSession, folder: str, fmt: str = "parquet", database: str = "statline_tables") -> DataFrame:
    """Write the typed games twice under one name; the table keeps one copy."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{fresh_folder(spark, 'tables')}'")
    name = f"{database}.seasons_data_{fmt}"
    warehouse.overwrite_table(spark, typed_games(spark, folder), name, fmt)
    return warehouse.overwrite_table(spark, typed_games(spark, folder), name, fmt)


def write_partitioned(spark: SparkSession, folder: str) -> DataFrame:
    """Spread table by season, then seasons 2000-2010 rewritten in place."""
    spread = spread_table(spark, folder)
    return warehouse.write_partitioned(
        spark,
        spread,
        fresh_folder(spark, "spread-partitioned"),
        ["schedule_season"],
        replace=spread.where("schedule_season BETWEEN 2000 AND 2010"),
    )


def write_bucketed(spark: SparkSession, folder: str, buckets: int = 2, database: str = "statline_tables") -> DataFrame:
    """The regular-season table with season partitions split into week buckets."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{fresh_folder(spark, 'tables')}'")
    return warehouse.write_bucketed(
        spark, regular_table(spark, folder), f"{database}.regular_season_bucketed", ["schedule_season"], "schedule_week", buckets
    )


def replace_seasons(spark: SparkSession, folder: str) -> DataFrame:
    """Typed games before 1995, then a correction batch of seasons 1990-2021."""
    typed = typed_games(spark, folder)
    return warehouse.replace_partitions(
        spark,
        typed.where("schedule_season < 1995"),
        typed.where("schedule_season BETWEEN 1990 AND 2021"),
        fresh_folder(spark, "seasons-replaced"),
        ["schedule_season"],
    )


def sample_table(spark: SparkSession, folder: str, fraction: float = 0.001, seed: int = 42) -> DataFrame:
    """A reproducible sample of the scores file (0.1% by default; 1.0 for all rows)."""
    return warehouse.sample_rows(game_scores(spark, folder), fraction, seed)


def sort_teams_locally(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned team list ordered within each task by conference, division, name."""
    return warehouse.sort_teams_locally(clean_teams(spark, folder))


def teams_in_division(spark: SparkSession, folder: str, conference: str = "AFC", division: str = "AFC West") -> DataFrame:
    """Team names of one conference and division, read from the partitioned teams table."""
    path = fresh_folder(spark, "teams")
    warehouse.write_parquet(spark, clean_teams(spark, folder), path, ["team_conference", "team_division"])
    return warehouse.teams_in_division(spark, path, conference, division)


def list_teams(spark: SparkSession, folder: str) -> DataFrame:
    """Franchise ids and team names, ordered by id then name."""
    return clean_teams(spark, folder).select("team_id", "name").orderBy("team_id", "name")


# ---------------------------------------------------------------- histories


def list_saved_reports(spark: SparkSession, folder: str) -> DataFrame:
    """The saved league home/away history (lines of the report log), ordered by label."""
    return history.list_history_lines(load_table(spark, folder, "report_log"), "homeaway/all")


def saved_report_histories(spark: SparkSession, folder: str) -> DataFrame:
    """The saved reports of all six kinds (lines of the report log), ordered by kind and label."""
    return history.list_all_histories(load_table(spark, folder, "report_log"))


def report_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Every report family over the default grid, appended to the histories."""
    return batch.report_batch(spark, _report_sources(spark, folder), team_names(spark, folder), history_root(spark))


def _report_sources(spark: SparkSession, folder: str) -> summaries.Sources:
    return summaries.Sources.joined(typed_games(spark, folder), clean_teams(spark, folder))


def refresh_and_report(spark: SparkSession, folder: str, database: str = WAREHOUSE_DATABASE) -> DataFrame:
    """From new downloads to saved reports: rebuild the warehouse from the archives, answer
    the default grid from its stored tables, and append every row to the lasting histories.

    Archives that gave no rows are written to a problems table.
    """
    refresh_from_archives(spark, folder, database)
    return batch.report_batch(spark, warehouse.report_sources(spark, database), spark.table(f"{database}.raw_teams"), history_root(spark))


def refresh_saved_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Every report that was ever saved, run once on today's games and appended to its history.

    The games are read once, for totals that are stored and answer any seasons and band.
    Labels that no report writes are listed in a table of skipped labels.
    """
    valid, _ = parse_report_lines(load_table(spark, folder, "report_log"))
    requests, skipped = summaries.read_labels(valid)
    store_table(spark, skipped, "skipped-labels")
    totals = store_table(spark, summaries.totals(_report_sources(spark, folder)), "report-totals")
    rows = store_table(spark, summaries.answer(totals, store_table(spark, requests, "requested-reports")), "report-batch")
    batch.append_batch(spark, rows, history_root(spark))
    return rows


def saved_report_runs(spark: SparkSession, folder: str) -> DataFrame:
    """When each saved report was appended, and which run of its label it was."""
    return number_runs(load_table(spark, folder, "report_runs"))


# ---------------------------------------------------------------- accounts


def digest_column(spark: SparkSession, folder: str) -> DataFrame:
    """SHA-256 fingerprints of the account names, as hex and as decimal-byte text."""
    accounts = load_table(spark, folder, "accounts")
    return accounts.select("user", sha256_hex("user").alias("digest_hex"), sha256_decimal("user").alias("digest_decimal"))


def apply_account_changes(spark: SparkSession, folder: str) -> DataFrame:
    """New accounts snapshot (written with the rejected changes) after one batch of changes."""
    snapshot, rejected = account_ops.apply_account_changes(
        load_table(spark, folder, "accounts"), load_table(spark, folder, "account_changes")
    )
    rejected.write.mode("overwrite").parquet(fresh_folder(spark, "account-changes-rejected"))
    return store_table(spark, snapshot, "accounts-snapshot")


def update_stored_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Store the accounts in pieces by user and apply one batch of changes to them,
    rewriting only the pieces that it changes; rejected changes are written to a table."""
    path = fresh_folder(spark, "stored-accounts")
    stored_accounts.store_accounts(load_table(spark, folder, "accounts"), path)
    pieces, rejected = stored_accounts.update_stored_accounts(spark, path, load_table(spark, folder, "account_changes"))
    store_table(spark, rejected, "account-changes-rejected")
    return pieces


# Embedded in-memory database: visible only to this JVM, no server.
EMBEDDED_DB_URL = "jdbc:derby:memory:statline;create=true"
ACCOUNT_COLUMN_TYPES = "user VARCHAR(255)"
# Parallel reads of a database accounts table.
ACCOUNT_PARTS = 16


def export_accounts_jdbc(spark: SparkSession, folder: str, url: str = EMBEDDED_DB_URL, table: str = "ACCOUNTS") -> DataFrame:
    """Bulk-write the accounts into a database table (replacing it) and read it back."""
    jdbc.jdbc_write(load_table(spark, folder, "accounts"), url, table, column_types=ACCOUNT_COLUMN_TYPES)
    return _database_accounts(spark, url, table, jdbc.balanced_bounds(spark, url, table, "user", ACCOUNT_PARTS))


def _database_accounts(spark: SparkSession, url: str, table: str, bounds: list[str]) -> DataFrame:
    """A database accounts table, read in parallel ranges of users."""
    return jdbc.jdbc_read(spark, url, table, predicates=jdbc.key_range_predicates(spark, url, "user", bounds))


def admin_accounts(spark: SparkSession, url: str, table: str) -> DataFrame:
    """Administrators of a database accounts table, by user name, read in parallel key ranges."""
    from pyspark.sql import functions as F

    accounts = _database_accounts(spark, url, table, jdbc.balanced_bounds(spark, url, table, "user", ACCOUNT_PARTS))
    return accounts.where(F.col("admin")).select("user", "admin").orderBy("user")


def import_accounts(spark: SparkSession, url: str, table: str, parts: int = ACCOUNT_PARTS, database: str = "statline_tables") -> DataFrame:
    """Copy a database accounts table into the warehouse, in ranges of users of similar size.

    Returns the ranges with their first and last user and their number of accounts.
    """
    from pyspark.sql import functions as F

    bounds = jdbc.balanced_bounds(spark, url, table, "user", parts)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{fresh_folder(spark, 'tables')}'")
    copied = warehouse.overwrite_table(spark, _database_accounts(spark, url, table, bounds), f"{database}.accounts")
    part = sum((F.when(F.col("user") >= b, 1).otherwise(0) for b in bounds), F.lit(1))
    return copied.groupBy(part.alias("part")).agg(F.min("user").alias("first_user"), F.max("user").alias("last_user"), F.count("*").alias("accounts"))


# ---------------------------------------------------------------- downloads


def archive_members(spark: SparkSession, folder: str) -> DataFrame:
    """Members and sizes of every downloaded archive; unreadable archives flagged."""
    return archive_source.archive_members(load_table(spark, folder, "archives"))


def read_zipped_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Scores rows of all archives, stored as a table; archives adding none are
    written to a problems table. Each archive is opened once."""
    from pyspark import StorageLevel

    texts = archive_source.member_texts(load_table(spark, folder, "archives")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        archive_source.archive_problems(texts).write.mode("overwrite").parquet(fresh_folder(spark, "archive-problems"))
        return store_table(spark, archive_source.parse_member_lines(texts), "archive-rows")
    finally:
        texts.unpersist()


# ---------------------------------------------------------------- ratings and models


def team_strength_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Maximum-likelihood strength rating per franchise and the home advantage."""
    return ratings.strength_ratings(spark, spread_table(spark, folder))


def elo_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Elo rating of every franchise at the end of each season."""
    return ratings.elo_ratings(_season_games(spark, folder))


def elo_betting_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """What bets against the spread would have won or lost per season, by the Elo ratings of the time."""
    return betting.elo_betting_backtest(_phase_games(spark, folder))


def home_win_factors(spark: SparkSession, folder: str) -> DataFrame:
    """Weights of spread, temperature, neutral venues and play-offs in home wins, with standard errors."""
    return betting.home_win_factors(game_scores(spark, folder), team_names(spark, folder))


def resettle_bets(spark: SparkSession, folder: str) -> DataFrame:
    """Bets to settle again because a game's score was corrected after its first result."""
    return betting.resettle_bets(load_table(spark, folder, "game_deliveries"), team_names(spark, folder))


def rest_advantage(spark: SparkSession, folder: str) -> DataFrame:
    """Home, away and draw rates by which side had more days since its last game."""
    return conditions.rest_advantage(_phase_games(spark, folder))


def _phase_games(spark: SparkSession, folder: str) -> DataFrame:
    """Typed games of both season tables with franchise ids, ``phase`` and all their columns."""
    games = typed_games(spark, folder).withColumn("phase", phase_of()).where("phase is not null")
    return joins.with_team_ids(games, clean_teams(spark, folder))


def home_win_model(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out predictions of a home-win model (spread, line, weather, teams)."""
    games = joins.with_team_ids(typed_games(spark, folder), clean_teams(spark, folder), how="left")
    return models.home_win_model(games)


def total_points_model(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out predictions of a total-points model (line, spread, temperature)."""
    return models.total_points_model(typed_games(spark, folder))


# ---------------------------------------------------------------- reference SQL of the jobs above


REBUILD_WAREHOUSE_SQL = _INPUTS + """
SELECT 'raw_teams' AS table_name, (SELECT count(*) FROM team_names) AS row_count
UNION ALL SELECT 'spread_scores', (SELECT count(*) FROM game_scores)
UNION ALL SELECT 'teams', (SELECT count(*) FROM teams)
UNION ALL SELECT 'seasons_data', (SELECT count(*) FROM typed)
UNION ALL SELECT 'spread', (SELECT count(*) FROM spread)
UNION ALL SELECT 'regular_season_home_away', (SELECT count(*) FROM regular)
UNION ALL SELECT 'playoff_season_home_away', (SELECT count(*) FROM playoffs)
"""
OVERWRITE_TABLE_SQL = _INPUTS + "SELECT * FROM typed"
WRITE_PARTITIONED_SQL = _INPUTS + "SELECT * FROM spread"
WRITE_BUCKETED_SQL = _INPUTS + "SELECT * FROM regular"
REPLACE_SEASONS_SQL = _INPUTS + """
SELECT * FROM typed WHERE schedule_season < 1990
UNION ALL SELECT * FROM typed WHERE schedule_season BETWEEN 1990 AND 2021
"""
TEAMS_IN_DIVISION_SQL = _INPUTS + """
SELECT name, team_id, team_name_short FROM teams WHERE team_conference = 'AFC' AND team_division = 'AFC West'
"""
LIST_TEAMS_SQL = _INPUTS + "SELECT team_id, name FROM teams ORDER BY team_id, name"
LIST_SAVED_REPORTS_SQL = """
SELECT line->>'$.TypeStat' AS type_stat,
  CAST(trunc(CAST(line->>'$."Total Games"' AS DOUBLE)) AS BIGINT) AS total_games,
  CAST(line->>'$.Home' AS DOUBLE) AS home_pct, CAST(line->>'$.Away' AS DOUBLE) AS away_pct,
  CAST(line->>'$.Draw' AS DOUBLE) AS draw_pct
FROM report_log
WHERE folder = 'homeaway/all' AND json_valid(line) AND json_type(line) = 'OBJECT'
ORDER BY type_stat
"""
DIGEST_COLUMN_SQL = """
SELECT "user", sha256("user") AS digest_hex,
  CASE WHEN "user" IS NOT NULL THEN array_to_string(list_transform(range(32), lambda i:
    CASE WHEN CAST(('0x' || substr(sha256("user"), i * 2 + 1, 2)) AS INTEGER) < 16
         THEN '0' || CAST(CAST(('0x' || substr(sha256("user"), i * 2 + 1, 2)) AS INTEGER) AS VARCHAR)
         ELSE CAST(CAST(('0x' || substr(sha256("user"), i * 2 + 1, 2)) AS INTEGER) AS VARCHAR) END), '') END
    AS digest_decimal
FROM accounts
"""
EXPORT_ACCOUNTS_JDBC_SQL = 'SELECT "user", password, admin FROM accounts'
ACCOUNT_LISTING_SQL = 'SELECT "user", admin FROM accounts WHERE admin ORDER BY "user"'
