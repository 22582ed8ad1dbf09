"""Worked examples for the reports on officials' records and fielding.  All matches and players are made up."""

import datetime as dt

from crease.operators import officials
from crease.operators.deliveries import build_delivery_fact
from crease.operators.matches import build_match_dimension
from crease.operators.versions import current_match_versions
from tests.fixtures import LOADED, frame, innings_rows


def _star(spark):
    """Two matches won by Alpha; the first is loaded twice and re-issued."""
    first = innings_rows(1, 1, "Alpha", "Beta", 12) + innings_rows(1, 2, "Beta", "Alpha", 6)
    late = [r[:-1] + (LOADED + dt.timedelta(days=3),) for r in first]
    second = innings_rows(2, 1, "Beta", "Alpha", 7) + innings_rows(2, 2, "Alpha", "Beta", 8)
    rows = current_match_versions(frame(spark, first + first + late + second))
    return build_match_dimension(rows), build_delivery_fact(rows)


def _info(spark):
    rows = [(1, "T20", " ALPHA ", "Bat ", "alpha", None, ["Alpha striker", None, "Alpha striker"], []), (2, "T20", "Beta", "field", "Beta", "adjusted target", ["Beta bowler"], None)]
    return spark.createDataFrame(rows, "match_id long, match_type string, toss_winner string, toss_decision string, winner string, method string, player_of_match array<string>, umpires array<string>")


def test_toss_and_results(spark):
    dim, _ = _star(spark)
    enriched = officials.enrich_match_dimension(dim, _info(spark))
    assert {(r.match_id, r.toss_winner, r.toss_decision) for r in enriched.collect()} == {(1, "Alpha", "bat"), (2, "Beta", "field")}
    (r,) = officials.toss_impact(enriched).collect()
    assert (r.matches, r.chose_field, r.toss_wins, r.toss_win_pct, r.bat_win_pct, r.field_win_pct) == (2, 1, 1, 50.0, 100.0, 0.0)
    status = {r.match_id: r.status for r in officials.reconcile_results(dim, _info(spark)).collect()}
    assert status == {1: "agree", 2: "differ"}


def test_awards_count_each_match_once(spark):
    dim, fact = _star(spark)
    got = {r.player_name: (r.awards, r.runs, r.wickets, r["rank"]) for r in officials.award_leaders(dim, fact, _info(spark)).collect()}
    assert got == {"Alpha striker": (1, 12, 0, 1), "Beta bowler": (1, 0, 0, 1)}


def test_fielders_are_credited_once_per_dismissal(spark):
    dim, _ = _star(spark)
    log = [(1, 1, "Beta", "run out", [("Cy", None), ("Cy", True), ("Di", None), (None, True)])] * 2 + [(1, 2, "Alpha", "caught", None), (1, 3, "Beta", "caught", [("Cy", None)]), (9, 1, "Beta", "caught", [("Cy", None)])]
    table = spark.createDataFrame(log, "match_id long, innings int, fielding_team string, wicket_type string, fielders array<struct<name:string,substitute:boolean>>")
    got = {r.player_name: (r.catches, r.run_outs, r.dismissals, r.as_substitute) for r in officials.fielding_summary(dim, table).collect()}
    assert got == {"Cy": (0, 1, 1, 1), "Di": (0, 1, 1, 0)}
