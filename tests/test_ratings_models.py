import math
import os

import numpy as np

from statline.operators import joins, models, prepare
from statline.tables import game_scores, team_names


def inputs(spark, folder):
    return prepare.type_games(game_scores(spark, folder)), prepare.clean_teams(team_names(spark, folder))


def newton_fit(games):
    """Reference maximum-likelihood fit by Newton's method on the game list."""
    teams = sorted({g[0] for g in games} | {g[1] for g in games})
    w = {t: 0 for t in teams}
    l = {t: 0 for t in teams}
    for h, a, home_won in games:
        (w if home_won else l)[h] += 1
        (l if home_won else w)[a] += 1
    drop = {t for t in teams if w[t] == 0 or l[t] == 0}
    games = [g for g in games if g[0] not in drop and g[1] not in drop]
    keep = sorted({g[0] for g in games} | {g[1] for g in games})
    ix = {t: i for i, t in enumerate(keep)}
    n = len(keep)
    x = np.zeros((len(games), n + 1))
    y = np.array([1.0 if g[2] else 0.0 for g in games])
    for k, (h, a, _) in enumerate(games):
        x[k, ix[h]], x[k, ix[a]], x[k, n] = 1, -1, 1
    b = np.zeros(n + 1)
    for _ in range(60):
        p = 1 / (1 + np.exp(-x @ b))
        hess = -(x.T * (p * (1 - p))) @ x
        b -= np.linalg.lstsq(hess, x.T @ (y - p), rcond=None)[0]
    scale = 400 / math.log(10)
    return {t: 1500 + scale * (b[ix[t]] - b[:n].mean()) for t in keep}, scale * b[n]


def test_home_win_model_beats_majority(spark, data_dir):
    typed, teams = inputs(spark, os.path.join(data_dir, "sf0.01"))
    games = joins.with_team_ids(typed, teams, how="left")
    every = models.home_win_model(games).toPandas()
    assert len(every) == games.where("score_home >= 0 AND score_away >= 0 AND schedule_season IS NOT NULL").count()
    pred = every[every.held_out]
    accuracy = (pred.home_won == pred.predicted).mean()
    majority = max(pred.home_won.mean(), 1 - pred.home_won.mean())
    assert len(pred) > 1000
    assert accuracy >= majority


def test_total_points_model_beats_mean(spark, data_dir):
    typed, _ = inputs(spark, os.path.join(data_dir, "sf0.01"))
    every = models.total_points_model(typed).toPandas()
    pred = every[every.held_out]
    assert 0.1 < len(pred) / len(every) < 0.3
    mse = ((pred.total_points - pred.predicted_points) ** 2).mean()
    baseline = ((pred.total_points - pred.total_points.mean()) ** 2).mean()
    assert mse < baseline
