"""Hand-worked reports over a small fixture of four team names and sixteen games.

Game columns not listed are empty; 'Nowhere' is deliberately missing from the team list.
"""

import pytest
from pyspark.sql import functions as F

from statline.operators import joins, prepare, reports
from statline.schemas import GAME_COLUMNS, TEAM_COLUMNS

GAMES = """\
2000,1,FALSE,Alpha,24,17,Beta,A,-3,40,70
2000,2,FALSE,Beta,10,13,Old Alpha,A,-7,44.5,50
2000,3,FALSE,Alpha,20,20,Beta,B,-2.5,40,32
2001,1,FALSE,Beta,30,7,Alpha,PICK,0,35,
2001,2,FALSE,Alpha,3,9,Beta,,,,-5
2001,3,FALSE,Alpha,,,Beta,A,-14,60,95
2001,4,FALSE,Alpha,14,,Beta,A,-1,41,60
2001,5,FALSE,Nowhere,21,0,Beta,B,-4,30,40
2002,1,FALSE,Gamma,6,6,Beta,C,-1,38,45
2002,2,FALSE,Alpha,35,14,Beta,A,-10,50,65
2002,3,FALSE,Beta,21,20,Alpha,A,-3.5,47,80
2002,4,FALSE,Beta,0,10,Alpha,A,-3,36,10
2000,Wildcard,TRUE,Alpha,27,10,Beta,A,-6,42,30
2001,Division,TRUE,Beta,14,28,Alpha,B,-3,41.5,20
2000,Superbowl,TRUE,Alpha,31,21,Beta,A,-5,50,72
2001,15,TRUE,Beta,17,16,Alpha,A,-2,33,55
"""
FIELDS = [
    "schedule_season",
    "schedule_week",
    "schedule_playoff",
    "team_home",
    "score_home",
    "score_away",
    "team_away",
    "team_favorite_id",
    "spread_favorite",
    "over_under_line",
    "weather_temperature",
]


@pytest.fixture(scope="module")
def golden(spark):
    rows = []
    for line in GAMES.strip().splitlines():
        values = dict(zip(FIELDS, line.split(",")))
        rows.append(tuple(values.get(c, "") for c in GAME_COLUMNS))
    games = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in GAME_COLUMNS))
    teams = spark.createDataFrame(
        [(n, n, i, i, "AFC", "AFC East", "AFC", "AFC East") for n, i in
         [("Alpha", "A"), ("Old Alpha", "A"), ("Beta", "B"), ("Gamma", "C")]],
        ", ".join(f"{c} string" for c in TEAM_COLUMNS),
    )
    typed = prepare.type_games(games)
    clean = prepare.clean_teams(teams)
    return typed, clean


def values(df):
    rows = df.collect()
    assert len(rows) == 1
    return [round(v, 4) if isinstance(v, float) else v for v in rows[0]]


def test_table_sizes(golden):
    typed, clean = golden
    assert typed.count() == 16
    assert joins.build_spread(typed, clean).count() == 15
    assert joins.build_regular_season(typed, clean).count() == 11
    assert joins.build_playoffs(typed, clean).count() == 2


def test_home_away(golden):
    typed, clean = golden
    assert values(reports.home_away(joins.build_regular_season(typed, clean), "regular")) == [
        "GenHAD19662021regular", 9, 44.4444, 33.3333, 22.2222]
    assert values(reports.home_away(joins.build_playoffs(typed, clean), "playoff")) == [
        "GenHAD19662021playoff", 2, 50.0, 50.0, 0.0]


@pytest.mark.parametrize(
    "team,expected",
    [
        ("A", ["AHAD19662021regular", 50.0, 4, 50.0, 4, 12.5]),
        ("B", ["BHAD19662021regular", 50.0, 4, 20.0, 5, 22.2222]),
        ("C", ["CHAD19662021regular", 0.0, 1, 0.0, 0, 0.0]),
        (" zz ", ["ZZHAD19662021regular", 0.0, 0, 0.0, 0, 0.0]),
    ],
)
def test_team_record(golden, team, expected):
    typed, clean = golden
    assert values(reports.team_record(joins.build_regular_season(typed, clean), team, "regular")) == expected


def test_team_record_playoff(golden):
    typed, clean = golden
    assert values(reports.team_record(joins.build_playoffs(typed, clean), "A", "playoff")) == [
        "AHAD19662021playoff", 100.0, 1, 100.0, 1, 0.0]


def test_temperature(golden):
    typed, _ = golden
    assert values(reports.temperature_outcomes(typed, 70, 30)) == [
        "TEMP1966202170.030.0", 8, 62.5, 12.5, 25.0, 95.0, -5.0]
    assert values(reports.temperature_scores(typed, 30, 70)) == [
        "TEMPSCORE1966202170.030.0", 8, 174, 96, 33.75, 95.0, -5.0]


def test_spread_hits(golden):
    typed, clean = golden
    assert values(reports.spread_hits(joins.build_spread(typed, clean), 7, 0)) == [
        "SPREADHITS19662021-0.0-7.0", 11, 3, 2, 45.4545, -14.0, 0.0]


def test_over_under(golden):
    typed, _ = golden
    assert values(reports.over_under(typed, 50, 30)) == [
        "OVERUNDER1966202150.030.0", 13, 53.8462, 30.7692, 60.0, 30.0]


def test_empty_ranges_give_no_row(golden):
    typed, clean = golden
    regular = joins.build_regular_season(typed, clean)
    assert reports.home_away(regular, "regular", 1900, 1901).count() == 0
    assert reports.home_away(regular, "regular", 2021, 1966).count() == 0
    assert reports.temperature_outcomes(typed, 70, 30, 1900, 1901).count() == 0
    assert reports.over_under(typed, 50, 30, 2021, 1966).count() == 0


def test_rates_sum_to_100(golden):
    typed, clean = golden
    row = reports.home_away(joins.build_regular_season(typed, clean), "regular").first()
    assert abs(row.home_pct + row.away_pct + row.draw_pct - 100.0) < 1e-9


def test_swapped_band_is_same(golden):
    typed, _ = golden
    a = reports.temperature_outcomes(typed, 70, 30).drop("type_stat").collect()
    b = reports.temperature_outcomes(typed, 30, 70).drop("type_stat").collect()
    assert a == b


def test_repeated_team_name_repeats_games(spark, golden):
    typed, clean = golden
    doubled = clean.unionByName(clean.where(F.col("name") == "Gamma"))
    assert joins.build_spread(typed, doubled).count() == 16
