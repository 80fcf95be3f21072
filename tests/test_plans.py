"""Physical plans: one fact scan per report, broadcast team joins, pruning and pushdown."""

import re

from statline.operators import breakdowns, joins, prepare, reports
from statline.plans import jobs
from statline.tables import team_names


def plan_text(df):
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def final_plan(df):
    df.collect()
    return plan_text(df)


def test_report_scans_games_once(spark, small_dir):
    typed = jobs.typed_games(spark, small_dir)
    plan = plan_text(reports.over_under(typed, 50, 30))
    assert len(re.findall(r"^\(\d+\) Scan parquet", plan, re.M)) == 1
    assert "PartitionFilters: [isnotnull(schedule_season" in plan


def test_team_joins_broadcast(spark, small_dir):
    typed = jobs.typed_games(spark, small_dir)
    spread = joins.build_spread(typed, prepare.clean_teams(team_names(spark, small_dir)))
    plan = plan_text(spread)
    assert plan.count("BroadcastHashJoin Inner") == 2
    assert "SortMergeJoin" not in plan
    assert re.search(r"ReadSchema: struct<team_home:string,score_home:int,score_away:int,team_away:string,"
                     r"team_favorite_id:string,spread_favorite:decimal\(5,1\)>", plan)


def test_season_filter_prunes_partitions(spark, small_dir):
    typed = jobs.typed_games(spark, small_dir)
    plan = plan_text(typed.where("schedule_season = 2000"))
    assert "PartitionFilters: [isnotnull(schedule_season" in plan and "(schedule_season#" in plan


def test_upset_cut_is_broadcast_at_run_time(spark, small_dir):
    spread = jobs.spread_table(spark, small_dir)
    plan = final_plan(breakdowns.biggest_upsets(spread))
    assert "BroadcastHashJoin" in plan


def test_grouped_analysis_single_exchange(spark, small_dir):
    typed = jobs.typed_games(spark, small_dir)
    plan = plan_text(breakdowns.temperature_band_outcomes(typed))
    assert len(re.findall(r"Exchange \(\d+\)", plan)) == 1
    assert "HashAggregate" in plan and "partial_count" in plan


def test_dimension_check_handles_partition_paths(spark, small_dir, scratch):
    from statline.plans import warehouse
    from statline.session import _input_key, small_side

    teams = prepare.clean_teams(team_names(spark, small_dir))
    path = f"{scratch}/teams"
    warehouse.write_parquet(spark, teams, path, ["team_conference", "team_division"])
    stored = spark.read.parquet(path)
    assert _input_key(stored) is not None
    assert "BroadcastExchange" in plan_text(stored.join(small_side(stored.select("name")), "name"))
    joined = joins.with_team_ids(jobs.typed_games(spark, small_dir), stored)
    assert joined.count() == joins.build_spread(jobs.typed_games(spark, small_dir), teams).count()
