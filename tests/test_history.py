import os

from statline.plans import history, jobs
from statline.operators import joins, prepare, reports
from statline.tables import game_scores, team_names


def test_append_list_purge(spark, small_dir, scratch):
    typed = prepare.type_games(game_scores(spark, small_dir))
    teams = prepare.clean_teams(team_names(spark, small_dir))
    report = reports.home_away(joins.build_regular_season(typed, teams), "regular")
    history.append_results(spark, report, scratch, "homeaway/all")
    history.append_results(spark, report, scratch, "homeaway/all")
    listed = history.list_results(spark, scratch, "homeaway/all").collect()
    assert len(listed) == 2 and listed[0] == listed[1]
    assert listed[0].type_stat == "GenHAD19662021regular"
    assert listed[0].total_games == report.first().total_games
    purged = {r.folder: (r.lines_removed, r.lines_left) for r in history.purge_results(spark, scratch).collect()}
    assert purged["homeaway/all"] == (2, 0) and purged["overunder"] == (0, 0)
    assert history.list_results(spark, scratch, "homeaway/all").count() == 0
    again = {r.folder: r.lines_removed for r in history.purge_results(spark, scratch).collect()}
    assert set(again.values()) == {0}


def test_absent_history_is_empty(spark, scratch):
    assert history.read_results(spark, scratch, "temperature").count() == 0


def test_bad_lines_skipped(spark):
    # Made-up history lines: a cut-off line, an empty one, a non-object and one lacking a key.
    lines = spark.createDataFrame(
        [
            ('{"TypeStat":"GenHAD19701971regular","Total Games":10.0,"Home":50.0,"Away":40.0,"Draw":10.0}',),
            ('{"TypeStat":"GenHAD19701971regular","Total Ga',),
            ("",),
            ("[1, 2]",),
            ('{"TypeStat":"GenHAD19701972regular","Total Games":3.0,"Home":50.0,"Away":40.0}',),
        ],
        "line string",
    )
    rows = history.parse_history_lines(lines, "homeaway/all").collect()
    assert len(rows) == 2
    assert rows[1].draw_pct is None and rows[1].total_games == 3


def test_damaged_values_and_trailing_text(spark):
    # Made-up history lines: a value that is not a number, and text after a cut-off object.
    lines = spark.createDataFrame(
        [('{"TypeStat":"A","Total Games":2.0,"Home":"n/a"}',), ('{"TypeStat":"B"} cut {"x":1}',)], "line string"
    )
    rows = history.parse_history_lines(lines, "homeaway/all").collect()
    assert [(r.type_stat, r.total_games, r.home_pct) for r in rows] == [("A", 2, None)]


def test_purge_leaves_no_line_on_disk(spark, scratch):
    lines = spark.createDataFrame([("{}",)], "line string")
    history.append_lines(spark, lines, scratch, "overunder")
    history.purge_results(spark, scratch)
    assert spark.read.option("recursiveFileLookup", True).text(os.path.join(scratch, "overunder")).count() == 0


def test_histories_outlive_a_session(spark, small_dir, scratch):
    later = spark.newSession()
    for session in (spark, later):
        session.conf.set("spark.statline.history", scratch)
        jobs.report_over_under(session, small_dir)
    assert history.list_results(later, jobs.history_root(later), "overunder").count() == 2
    spark.conf.unset("spark.statline.history")


def test_all_kinds_in_one_shape(spark):
    # Made-up history lines of three kinds and a broken one.
    lines = spark.createDataFrame(
        [
            ("spreadhits", '{"TypeStat":"S","TotalGames":4.0,"Mean":50.0,"MaxSpread":-1}'),
            ("temperaturescore", '{"TypeStat":"T","TotalGames":"4","Mean":41.5}'),
            ("homeaway/all", '{"TypeStat":"H","Total Games":7.0,"Home":60}'),
            ("homeaway/all", '{"TypeStat":'),
        ],
        "folder string, line string",
    )
    rows = history.list_all_histories(lines).collect()
    assert [(r.type_stat, r.total_games, r.hit_pct, r.mean_points, r.home_pct, r.widest_spread) for r in rows] == [
        ("H", 7, None, None, 60.0, None), ("S", 4, 50.0, None, None, -1.0), ("T", None, None, 41.5, None, None)
    ]
