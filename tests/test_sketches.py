"""Approximate and sampled answers against exact brute-force versions."""

import math
import os

import numpy as np

from statline.operators import approximate, joins, prepare
from statline.plans import warehouse
from statline.tables import game_scores, team_names


def inputs(spark, folder):
    return prepare.type_games(game_scores(spark, folder)), prepare.clean_teams(team_names(spark, folder))


def test_points_quantiles_within_rank_error(spark, data_dir):
    typed, _ = inputs(spark, os.path.join(data_dir, "sf0.01"))
    got = {r.schedule_season: r for r in approximate.approx_points_quantiles(typed).collect()}
    rows = typed.where("schedule_season IS NOT NULL AND score_home >= 0 AND score_away >= 0").select(
        "schedule_season", "score_home", "score_away").toPandas()
    rows["total"] = rows.score_home + rows.score_away
    assert set(got) == set(rows.schedule_season.unique())
    for season, g in rows.groupby("schedule_season"):
        totals = np.sort(g.total.values)
        n = len(totals)
        r = got[season]
        assert r.games == n
        for q, value in ((0.5, r.p50_points), (0.9, r.p90_points)):
            target = math.ceil(q * n)
            lo = np.searchsorted(totals, value, "left") + 1
            hi = np.searchsorted(totals, value, "right")
            assert lo <= hi, "returned value is not one of the season's totals"
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_distinct_matchups_within_five_percent(spark, data_dir):
    typed, teams = inputs(spark, os.path.join(data_dir, "sf0.01"))
    spread = joins.build_spread(typed, teams)
    got = {r.schedule_season: r for r in approximate.approx_distinct_matchups(spread).collect()}
    exact = spread.where("schedule_season IS NOT NULL").toPandas()
    for season, g in exact.groupby("schedule_season"):
        pairs = len(set(zip(g.home_team_id, g.away_team_id)))
        assert got[season].rows == len(g)
        assert abs(got[season].matchups - pairs) <= 0.05 * pairs


def test_heavy_home_names_bounds(spark, data_dir):
    raw = game_scores(spark, os.path.join(data_dir, "sf0.01"))
    got = {r.team_home: r.rows_estimate for r in approximate.heavy_home_names(raw).collect()}
    counts = raw.select("team_home").toPandas().team_home.value_counts()
    n = raw.count()
    for name, c in counts.items():
        if c >= 0.05 * n:
            assert name in got and abs(got[name] - c) <= 0.005 * n
        if c < 0.04 * n:
            assert name not in got


def test_sample_size_within_bound(spark, data_dir):
    raw = game_scores(spark, os.path.join(data_dir, "sf0.01"))
    distinct = raw.distinct().count()
    for fraction in (0.001, 0.05):
        kept = warehouse.sample_rows(raw, fraction, 11).distinct().count()
        mean = fraction * distinct
        assert abs(kept - mean) <= 4 * math.sqrt(mean * (1 - fraction))
