"""Worked examples for match results, super overs and playoff stages."""

import datetime as dt

from pyspark.sql import functions as F

from crease.operators.matches import build_match_dimension, super_over_results
from tests.fixtures import delivery, frame, innings_rows


def _dim(spark, rows):
    return {r["match_id"]: r.asDict() for r in build_match_dimension(frame(spark, rows)).collect()}


def test_result_rules(spark):
    rows = []
    rows += innings_rows(1, 1, "Alpha", "Beta", 150) + innings_rows(1, 2, "Beta", "Alpha", 151)
    rows += innings_rows(2, 1, "Alpha", "Beta", 150) + innings_rows(2, 2, "Beta", "Alpha", 120)
    rows += innings_rows(3, 1, "Alpha", "Beta", 150) + innings_rows(3, 2, "Beta", "Alpha", 150)
    rows += innings_rows(4, 1, "Alpha", "Beta", 80)
    d = _dim(spark, rows)
    assert (d[1]["result_type"], d[1]["match_winner"], d[1]["is_chasing_win"]) == ("wickets", "Beta", 1)
    assert (d[2]["result_type"], d[2]["match_winner"], d[2]["win_narrative"]) == ("runs", "Alpha", "Won Batting First")
    assert (d[3]["result_type"], d[3]["match_winner"]) == ("tie", "Tie")
    assert (d[4]["result_type"], d[4]["match_winner"], d[4]["inn2_score"]) == ("no_result", "No Result", None)
    assert d[4]["chasing_team"] is None and d[4]["inn2_wickets"] is None


def test_super_over_decides_even_when_scores_differ(spark):
    rows = innings_rows(7, 1, "Alpha", "Beta", 150) + innings_rows(7, 2, "Beta", "Alpha", 140)
    rows += innings_rows(7, 3, "Beta", "Alpha", 12) + innings_rows(7, 4, "Alpha", "Beta", 9)
    d = _dim(spark, rows)[7]
    assert d["result_type"] == "super_over"
    assert d["match_winner"] == "Beta"
    assert d["win_narrative"] == "Won in Super Over by Beta"
    assert d["is_chasing_win"] == 1


def test_missing_fourth_innings_scores_zero_for_bowling_side(spark):
    rows = innings_rows(8, 1, "Alpha", "Beta", 150) + innings_rows(8, 2, "Beta", "Alpha", 150)
    rows += innings_rows(8, 3, "Beta", "Alpha", 0) + innings_rows(8, 5, "Beta", "Alpha", 3)
    so = super_over_results(frame(spark, rows)).collect()[0].asDict()
    assert so["so2_team"] == "Alpha" and so["so2_score"] == 0
    assert so["super_over_winner"] == "Tie (Super Over Tied)"
    assert so["later_super_overs"] == 1


def test_missing_first_innings_scores_zero(spark):
    rows = innings_rows(9, 2, "Beta", "Alpha", 30)
    d = _dim(spark, rows)[9]
    assert d["inn1_score"] == 0 and d["inn1_wickets"] == 0 and d["team1"] is None
    assert d["result_type"] == "wickets" and d["match_winner"] == "Beta"


def test_scores_skip_nulls_and_count_every_wicket_kind(spark):
    rows = [
        delivery(5, 1, 0, 1, "Alpha", "Beta", runs=None, extras=1),
        delivery(5, 1, 0, 2, "Alpha", "Beta", runs=4, extras=None, wicket_type="retired hurt"),
        delivery(5, 1, 0, 3, "Alpha", "Beta", runs=1, extras=0, wicket_type="run out"),
    ]
    d = _dim(spark, rows)[5]
    assert d["inn1_score"] == 6
    assert d["inn1_wickets"] == 2


def test_header_comes_from_first_ball_and_season_is_cut(spark):
    rows = [
        delivery(6, 1, 0, 2, "Alpha", "Beta", venue="Later Ground", season="2025/26"),
        delivery(6, 1, 0, 1, "Alpha", "Beta", venue="First Ground", season="2025/26"),
        delivery(6, 2, 0, 1, "Beta", "Alpha", venue="Other Ground", season="2025/26"),
    ]
    d = _dim(spark, rows)[6]
    assert d["venue"] == "First Ground"
    assert d["season"] == "2025"


def test_seasons_outside_the_list_are_dropped(spark):
    rows = innings_rows(10, 1, "Alpha", "Beta", 10, season="2023/24")
    rows += innings_rows(11, 1, "Alpha", "Beta", 10, season=None)
    assert build_match_dimension(frame(spark, rows)).count() == 0


def test_last_four_matches_of_a_season_are_playoffs(spark):
    rows = []
    for i in range(6):
        day = dt.date(2025, 4, 1 + i)
        rows += innings_rows(100 + i, 1, "Alpha", "Beta", 10, start_date=day)
    rows += innings_rows(200, 1, "Alpha", "Beta", 10, start_date=None)
    for i in range(3):
        rows += innings_rows(300 + i, 1, "Alpha", "Beta", 10, season="2024")
    dim = build_match_dimension(frame(spark, rows))
    stages = {r.match_id: r.match_stage for r in dim.collect()}
    assert stages[200] == "Final"
    assert stages[105] == "Qualifier 2"
    assert stages[104] == "Eliminator"
    assert stages[103] == "Qualifier 1"
    assert stages[102] == "League" and stages[100] == "League"
    assert all(stages[300 + i] == "League" for i in range(3))
    assert dim.filter(F.col("match_stage") != "League").count() == 4


def test_the_dimension_reads_the_deliveries_once(spark, tmp_path):
    path = str(tmp_path / "deliveries")
    frame(spark, innings_rows(1, 1, "Alpha", "Beta", 12)).write.parquet(path)
    plan = build_match_dimension(spark.read.parquet(path))._jdf.queryExecution().executedPlan().toString()
    assert path not in plan and "Scan ExistingRDD" in plan
