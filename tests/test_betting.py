"""Betting questions on small seasons that can be checked by hand, and a fit against Newton's method."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from statline.plans import jobs
from statline.tables import team_names

GAME = "schedule_season int, schedule_week string, phase string, schedule_date string, home_team_id string, score_home int, score_away int, away_team_id string, team_favorite_id string, spread_favorite decimal(5,1)"


def games(spark, rows):
    text = [(s, str(w), "regular", d, h, int(a), int(b), g, f, str(x)) for s, w, d, h, a, b, g, f, x in rows]
    return spark.createDataFrame(text, GAME.replace("decimal(5,1)", "string")).withColumn("spread_favorite", F.col("spread_favorite").cast("decimal(5,1)"))


def test_repairing_twice_changes_nothing(spark, small_dir):
    from statline.operators.names import repair_team_names

    teams = team_names(spark, small_dir)
    once = jobs.repair_team_names(spark, small_dir)
    assert once.where("home_repaired or away_repaired").count() > 0
    again, replaced = repair_team_names(once.drop("home_repaired", "away_repaired"), teams)
    assert again.where("home_repaired or away_repaired").count() == 0 and replaced.count() == 0
    # Made-up names: one is alike to two listed ones and stays.
    listed = spark.createDataFrame([("San José",), ("A  B",), ("a b",)], "team_name string")
    raw = spark.createDataFrame([(" san josé ", "A B"), ("San Jose", "a b")], "team_home string, team_away string")
    assert [tuple(r) for r in repair_team_names(raw, listed)[0].collect()] == [("San José", "A B", True, False), ("San Jose", "a b", False, False)]
