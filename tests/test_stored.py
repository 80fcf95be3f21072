"""Stored totals, stored accounts, database copies and the corrected games table."""

import os
import random

import pytest
from pyspark.sql import functions as F

from statline.operators import accounts as account_ops
from statline.operators import reports, summaries
from statline.plans import batch, history, jobs, stored_accounts
from statline.tables import load_table, team_names


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_totals_answer_any_range(spark, small_dir):
    sources = summaries.Sources.joined(jobs.typed_games(spark, small_dir), jobs.clean_teams(spark, small_dir))
    phase = lambda p: sources.season_games.where(F.col("phase") == p)
    team, rng, single = team_names(spark, small_dir).first().team_id, random.Random(6), []
    for _ in range(2):
        y0 = rng.randrange(1960, 2020)
        y1, lo, hi = rng.randrange(y0, 2025), rng.randrange(-5, 30), rng.randrange(30, 90)
        single += [("homeaway/all", reports.home_away(phase("playoff"), "playoff", y0, y1)), ("homeaway/teams", reports.team_record(phase("regular"), team, "regular", y0, y1))]
        single += [("temperature", reports.temperature_outcomes(sources.typed, lo, hi, y0, y1)), ("temperaturescore", reports.temperature_scores(sources.typed, lo, hi, y0, y1))]
        single += [("spreadhits", reports.spread_hits(sources.spread, lo / 3, 0, y0, y1)), ("overunder", reports.over_under(sources.typed, lo, hi, y0, y1))]
    single.append(("homeaway/teams", reports.team_record(phase("regular"), team, "regular", 2020, 2010)))
    want = {(folder, r.type_stat): r.asDict() for folder, df in single for r in df.collect()}
    # Made-up labels that no report writes.
    odd = [("temperature", "TEMP1990199950.0"), ("temperature", "TEMP199019995.050.0"), ("overunder", "TEMP1990199950.05.0"), ("homeaway/all", "GenHAD19901999Regular"), ("homeaway/teams", "aHAD19901999regular"), (None, "x")]
    labels = spark.createDataFrame([*want, *want, *odd], "folder string, type_stat string")
    requests, skipped = summaries.read_labels(labels)
    assert {tuple(r) for r in skipped.collect()} == set(odd)
    got = {(r.folder, r.type_stat): r.measures for r in summaries.answer(summaries.totals(sources), requests).collect()}
    assert set(got) == set(want)
    for key, row in want.items():
        assert got[key] == pytest.approx({k: float(v) for k, v in row.items() if k != "type_stat"}), key


def test_reports_of_the_stored_warehouse(spark, small_dir, scratch):
    spark.conf.set("spark.statline.history", scratch)
    try:
        first = jobs.refresh_and_report(spark, small_dir)
        raw = jobs.read_zipped_csv(spark, small_dir)
        from statline.operators import prepare

        sources = summaries.Sources.joined(prepare.type_games(raw), jobs.clean_teams(spark, small_dir))
        want = batch.run_batch(spark, sources, team_names(spark, small_dir))
        row = lambda df: {(r.folder, r.type_stat): r.measures for r in df.collect()}
        assert row(first) == row(want)
        jobs.refresh_and_report(spark, small_dir)
        # Another session finds the rows of both runs.
        listed = history.read_all_histories(spark.newSession(), scratch)
        assert listed.count() == 2 * first.count()
    finally:
        spark.conf.unset("spark.statline.history")


def test_only_changed_pieces_are_written(spark, small_dir, scratch):
    accounts, changes = load_table(spark, small_dir, "accounts"), load_table(spark, small_dir, "account_changes")
    path = os.path.join(scratch, "accounts")
    stored_accounts.store_accounts(accounts, path)
    files = lambda: {d: sorted(os.listdir(os.path.join(path, d))) for d in os.listdir(path) if d.startswith("piece=")}
    before = files()
    few = changes.orderBy("change_id").limit(12)
    gone = accounts.limit(1).select(F.lit(10**9).alias("change_id"), F.lit("delete").alias("op"), "user", F.lit(None).cast("string").alias("password"), F.lit(None).cast("boolean").alias("admin"), F.current_timestamp().alias("changed_at"))
    for some in (few, gone, changes):
        want, _ = account_ops.apply_account_changes(stored_accounts.read_accounts(spark, path).drop("piece").checkpoint(), some)
        want = want.checkpoint()
        pieces, _ = stored_accounts.update_stored_accounts(spark, path, some)
        now, after = stored_accounts.read_accounts(spark, path), files()
        assert same(now.drop("piece"), want)
        told = {r.piece: r for r in pieces.collect()}
        assert {p[6:] for p in after if after[p] != before.get(p)} == {p for p, r in told.items() if r.rewritten}
        assert {r.piece: r["count"] for r in now.groupBy("piece").count().collect()} == {p: r.accounts for p, r in told.items() if r.accounts}
        before = after
    assert 0 < sum(r.rewritten for r in told.values())


def test_runs_of_a_label(spark, small_dir):
    runs = load_table(spark, small_dir, "report_runs")
    got = jobs.saved_report_runs(spark, small_dir).collect()
    seen = {}
    first = lambda r: (r.saved_at is not None, r.saved_at or 0, r.run_id)
    for r in sorted(got, key=first):
        seen[r.folder, r.type_stat] = seen.get((r.folder, r.type_stat), 0) + 1
        assert r.run == seen[r.folder, r.type_stat]
    assert 0 < len(got) <= runs.count()
