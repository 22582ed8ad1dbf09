"""Worked examples for standings: the playoff race, and sides that bear one name.  All matches are made up."""

import datetime as dt

from crease.operators.deliveries import build_delivery_fact
from crease.operators.matches import build_match_dimension
from crease.operators.officials import enrich_match_dimension
from crease.operators.playoffs import playoff_pathways, season_points_table
from crease.operators.race import qualification_race
from crease.operators.sketches import approx_dataset_counts
from tests.fixtures import frame, innings_rows


def _match(match_id, day, first, second, runs):
    on = {"start_date": dt.date(2025, 4, day)}
    rows = innings_rows(match_id, 1, first, second, runs[0], **on)
    return rows + (innings_rows(match_id, 2, second, first, runs[1], balls=12, **on) if runs[1] is not None else [])


def test_teams_stay_in_the_table_on_days_they_do_not_play(spark):
    rows = _match(1, 1, "Alpha", "Beta", (12, 6)) + _match(2, 2, "Gamma", " alpha", (10, None)) + _match(3, 3, "Beta", "Gamma", (9, 9))
    rows += [r for k in range(4) for r in _match(10 + k, 20 + k, "Alpha", "Delta", (5, 1))]
    raw = frame(spark, rows)
    got = {(r["match_date"].day, r["team"]): tuple(r)[3:] for r in qualification_race(build_match_dimension(raw), build_delivery_fact(raw)).collect()}
    assert got == {
        (1, "alpha"): (1, 2, 9.0, 1),  # 12 off 6 balls against 6 off 12
        (1, "beta"): (1, 0, -9.0, 2),
        (2, "alpha"): (2, 3, 9.0, 1),
        (2, "beta"): (1, 0, -9.0, 3),
        (2, "gamma"): (1, 1, None, 2),
        (3, "alpha"): (2, 3, 9.0, 1),
        (3, "beta"): (2, 1, round(6 * 15 / 18 - 6 * 21 / 18, 9), 3),
        (3, "gamma"): (2, 2, -4.5, 2),
    }


def test_a_match_between_equal_names_counts_once(spark):
    dim = build_match_dimension(frame(spark, [r for k in range(4) for r in _match(k, k + 1, "Alpha", "Alpha", (12, 6))]))
    assert [(r["played"], r["won"]) for r in playoff_pathways(dim).collect()] == [(4, 4)]
    assert [tuple(r)[1:] for r in season_points_table(dim).collect()] == [("Alpha", 4, 4, 4, 0, 0, 8)]


def test_toss_decisions_lose_any_white_space_around_them(spark):
    dim = build_match_dimension(frame(spark, _match(1, 1, "Alpha", "Beta", (12, 6))))
    info = spark.createDataFrame([(1, "T20", "Alpha", "\t Bat \n", None, None)], "match_id long, match_type string, toss_winner string, toss_decision string, player_of_match array<string>, umpires array<string>")
    assert enrich_match_dimension(dim, info).first()["toss_decision"] == "bat"


def test_empty_names_count_as_names(spark):
    rows = innings_rows(1, 1, "Alpha", "Beta", 6, venue="") + innings_rows(2, 1, "Alpha", "Beta", 6, striker="", venue="Ground")
    assert tuple(approx_dataset_counts(frame(spark, rows)).first()) == (12, 2, 4, 2)
