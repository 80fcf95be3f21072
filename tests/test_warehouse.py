import os

from pyspark.sql import functions as F

from statline.operators import joins, prepare
from statline.plans import batch, jobs, warehouse
from statline.operators import reports
from statline.operators.summaries import Sources
from statline.tables import game_scores, team_names


def test_rebuild_twice_is_identical(spark, small_dir, scratch):
    teams, games = team_names(spark, small_dir), game_scores(spark, small_dir)
    first = warehouse.rebuild_warehouse(spark, teams, games, "wh_test", os.path.join(scratch, "a")).collect()
    snap = spark.table("wh_test.spread").collect()
    second = warehouse.rebuild_warehouse(spark, teams, games, "wh_test", os.path.join(scratch, "b")).collect()
    assert first == second
    assert sorted(snap, key=repr) == sorted(spark.table("wh_test.spread").collect(), key=repr)
    described = warehouse.describe_tables(spark, "wh_test").collect()
    parts = {(r.table_name, r.column_name) for r in described if r.is_partition}
    assert ("teams", "team_division") in parts and ("seasons_data", "schedule_season") in parts
    types = {(r.table_name, r.column_name): r.data_type for r in described}
    assert types[("seasons_data", "spread_favorite")] == "decimal(5,1)"
    assert types[("regular_season_home_away", "schedule_week")] == "int"


def test_rebuild_checks_inputs_first(spark, small_dir, scratch):
    teams = team_names(spark, small_dir)
    warehouse.rebuild_warehouse(spark, teams, game_scores(spark, small_dir), "wh_keep", os.path.join(scratch, "a"))
    try:
        warehouse.rebuild_warehouse(spark, teams, teams, "wh_keep", os.path.join(scratch, "b"))
        raise AssertionError("bad input accepted")
    except ValueError:
        pass
    assert spark.table("wh_keep.spread").count() > 0


def test_table_properties(spark, small_dir):
    rows = {r.key: r.value for r in jobs.table_properties(spark, small_dir).collect()}
    assert rows["skip.header.line.count"] == "1" and rows["source"] == "scores file"


def test_partition_pruning(spark, small_dir, scratch):
    typed = prepare.type_games(game_scores(spark, small_dir))
    path = os.path.join(scratch, "p")
    warehouse.write_parquet(spark, typed, path, ["schedule_season"])
    plan = spark.read.parquet(path).where("schedule_season = 2000")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(schedule_season" in plan and "= 2000)" in plan


def test_sample_is_reproducible(spark, small_dir):
    raw = game_scores(spark, small_dir)
    a = warehouse.sample_rows(raw, 0.1, 3)
    b = warehouse.sample_rows(raw.repartition(5), 0.1, 3)
    assert sorted(a.collect(), key=repr) == sorted(b.collect(), key=repr)
    assert warehouse.sample_rows(raw, 1.0).count() == raw.count()
    key = F.to_json(F.struct(*raw.columns)).alias("k")
    copies = raw.groupBy(key).count().withColumnRenamed("count", "all_copies")
    kept = a.groupBy(key).count()
    assert kept.join(copies, "k").where(F.col("count") != F.col("all_copies")).count() == 0


def test_batch_rows_equal_single_reports(spark, small_dir):
    typed = prepare.type_games(game_scores(spark, small_dir))
    teams = prepare.clean_teams(team_names(spark, small_dir))
    rows = {(r.folder, r.type_stat): r.measures for r in batch.run_batch(spark, Sources.joined(typed, teams), team_names(spark, small_dir)).collect()}
    checks = [
        ("temperature", reports.temperature_outcomes(typed, 49, 40)),
        ("temperaturescore", reports.temperature_scores(typed, 89, 80)),
        ("spreadhits", reports.spread_hits(joins.build_spread(typed, teams), 3.5, 3)),
        ("spreadhits", reports.spread_hits(joins.build_spread(typed, teams), 0.5, 0)),
        ("overunder", reports.over_under(typed, 44.5, 40)),
        ("homeaway/all", reports.home_away(joins.build_playoffs(typed, teams), "playoff")),
    ]
    for folder, single in checks:
        r = single.first()
        m = rows[(folder, r.type_stat)]
        for k, v in r.asDict().items():
            if k != "type_stat":
                assert abs(m[k] - float(v)) < 1e-9, (folder, k)


def test_overwrite_table_text_format(spark, small_dir, scratch):
    spark.sql(f"CREATE DATABASE wh_text LOCATION '{scratch}/db'")
    typed = prepare.type_games(game_scores(spark, small_dir))
    warehouse.overwrite_table(spark, typed, "wh_text.games", "csv")
    back = warehouse.overwrite_table(spark, typed, "wh_text.games", "csv")
    assert back.schema == typed.schema
    assert back.exceptAll(typed).count() == 0 and typed.exceptAll(back).count() == 0


def test_two_column_partitions_replace_only_written(spark, small_dir, scratch):
    teams = prepare.clean_teams(team_names(spark, small_dir))
    path = os.path.join(scratch, "teams")
    out = warehouse.write_partitioned(
        spark, teams, path, ["team_conference", "team_division"], replace=teams.where("team_division = 'Old'")
    )
    assert sorted(out.collect(), key=repr) == sorted(teams.collect(), key=repr)
    dirs = {d for d in os.listdir(path) if d.startswith("team_conference=")}
    assert dirs == {f"team_conference={r[0]}" for r in teams.select("team_conference").distinct().collect()}


def test_teams_sorted_within_files(spark, small_dir, scratch):
    teams = team_names(spark, small_dir)
    warehouse.rebuild_warehouse(spark, teams, game_scores(spark, small_dir), "wh_sorted", os.path.join(scratch, "w"))
    files = spark.table("wh_sorted.teams").withColumn("f", F.input_file_name())
    for f in [r.f for r in files.select("f").distinct().collect()]:
        names = [r.name for r in files.where(F.col("f") == f).collect()]
        assert names == sorted(names)


def test_bucket_count_does_not_change_rows(spark, small_dir, scratch):
    spark.sql(f"CREATE DATABASE wh_buckets LOCATION '{scratch}/db'")
    regular = joins.build_regular_season(
        prepare.type_games(game_scores(spark, small_dir)), prepare.clean_teams(team_names(spark, small_dir))
    )
    two = warehouse.write_bucketed(spark, regular, "wh_buckets.r", ["schedule_season"], "schedule_week", 2).collect()
    three = warehouse.write_bucketed(spark, regular, "wh_buckets.r", ["schedule_season"], "schedule_week", 3).collect()
    assert sorted(two, key=repr) == sorted(three, key=repr) == sorted(regular.collect(), key=repr)
    detail = {r.col_name: r.data_type for r in spark.sql("DESCRIBE TABLE EXTENDED wh_buckets.r").collect()}
    assert "3 buckets" in detail.get("Num Buckets", "") or detail.get("Num Buckets") == "3"


def test_rebuild_twice_with_a_view_in_the_session(spark, small_dir, scratch):
    from statline.tables import game_scores, team_names

    spark.range(3).createOrReplaceTempView("unrelated")
    teams, games = team_names(spark, small_dir), game_scores(spark, small_dir)
    first = warehouse.rebuild_warehouse(spark, teams, games, "wh_again", scratch).collect()
    # Another process has no catalog entry for the tables that already lie there.
    assert warehouse.rebuild_warehouse(spark, teams, games, "wh_other", scratch).collect() == first
    assert "unrelated" not in {r.table_name for r in warehouse.describe_tables(spark, "wh_other").collect()}
    counts = {r.table_name: r.row_count for r in first}
    assert warehouse.read_warehouse_table(spark, scratch, "spread").count() == counts["spread"]
    spark.catalog.dropTempView("unrelated")


def test_local_order_of_teams(spark, small_dir):
    from pyspark.sql import functions as F

    from statline.operators import prepare
    from statline.tables import team_names

    teams = prepare.clean_teams(team_names(spark, small_dir)).repartition(3)
    rows = warehouse.sort_teams_locally(teams).withColumn("task", F.spark_partition_id()).collect()
    for task in {r.task for r in rows}:
        own = [(r.team_conference, r.team_division, r.name) for r in rows if r.task == task]
        assert len(own) > 1 and own == sorted(own)


def test_partitioned_writes_do_not_shuffle(spark, scratch):
    from pathlib import Path

    from statline.plans import warehouse

    rows = spark.range(0, 300, 1, 3).selectExpr("id", "id % 2 AS season")
    before = spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
    assert warehouse.write_parquet(spark, rows, f"{scratch}/unshuffled", ["season"]).count() == 300
    # Each of three tasks wrote its own rows of both seasons.
    assert len(list(Path(f"{scratch}/unshuffled").glob("season=*/*.parquet"))) == 6
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == before
