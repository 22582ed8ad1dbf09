"""Adjusted ratings against a dense solution, and expected runs against plain versions."""

import itertools
import random

import numpy as np
import pytest

from crease.operators import expectation
from crease.operators.deliveries import build_delivery_fact
from crease.operators.matches import build_match_dimension
from crease.operators.opponents import PHASES, opponent_adjusted_ratings
from crease.sources.feeds import read_deliveries
from tests.fixtures import delivery, frame, innings_rows
from tests.oracle import data_dir


@pytest.mark.parametrize("shrinkage", [200.0, 2.0])
def test_ratings_equal_the_dense_solution(spark, shrinkage):
    fact = build_delivery_fact(read_deliveries(spark, data_dir("sf0.001") + "/deliveries.parquet"))
    balls = [r for r in fact.select("striker", "bowler", "match_phase", "runs_off_bat", "wides", "innings").collect() if r["innings"] in (1, 2) and not r["wides"] and r["runs_off_bat"] is not None]
    names = [("Batting", x) for x in sorted({r["striker"] for r in balls})] + [("Bowling", x) for x in sorted({r["bowler"] for r in balls})]
    place = {name: 3 + k for k, name in enumerate(names)}
    left, right = np.diag([0.0] * 3 + [shrinkage] * len(names)), np.zeros(3 + len(names))
    counts = dict.fromkeys(names, 0)
    for r in balls:
        own = [("Batting", r["striker"]), ("Bowling", r["bowler"])]
        at = [PHASES.index(r["match_phase"]), *(place[x] for x in own)]
        left[np.ix_(at, at)] += 1
        right[at] += r["runs_off_bat"]
        for x in own:
            counts[x] += 1
    solved = np.linalg.solve(left, right)
    mean = np.mean([solved[PHASES.index(r["match_phase"])] for r in balls])
    got = {(r["role"], r["player_name"]): r for r in opponent_adjusted_ratings(fact, shrinkage).collect()}
    assert {k: r["balls"] for k, r in got.items()} == counts
    for name in names:
        want = 100 * (mean + solved[place[name]])
        assert abs(got[name]["adjusted_rate"] - want) <= 1e-3 * abs(want)


def test_ratings_without_balls(spark):
    assert opponent_adjusted_ratings(build_delivery_fact(frame(spark, []))).count() == 0


def test_surface_equals_the_best_of_all_splits():
    rng = random.Random(4)
    rows, columns = 3, 4
    cells = list(itertools.product(range(rows), range(columns)))
    stairs = [s for s in itertools.product(range(columns + 1), repeat=rows) if list(s) == sorted(s, reverse=True)]
    uppers = [{c for c in cells if c[1] >= s[c[0]]} for s in stairs]
    for _ in range(40):
        counts = np.array([[rng.choice((0, 1, 2, 7)) for _ in range(columns)] for _ in range(rows)])
        sums = np.array([[int(n) * rng.randrange(9) for n in row] for row in counts])
        got = expectation.monotone_surface(counts, sums)
        for cell in cells:
            if not counts[cell]:
                assert np.isnan(got[cell])
                continue
            mean = lambda part: sum(sums[c] for c in part) / sum(counts[c] for c in part)
            want = max(min(mean(up - other) for other in uppers if cell not in other) for up in uppers if cell in up)
            assert got[cell] == pytest.approx(want)


def test_full_innings_can_expect_their_mean_total(spark):
    # Made-up innings that last 20 overs or ten wickets.
    rng, rows, totals = random.Random(1), [], []
    for match in range(12):
        over = lost = total = 0
        while over < 20 and lost < 10:
            runs, out = rng.randrange(12), rng.random() < 0.5
            rows.append(delivery(match, 1, over, 1, "Alpha", "Beta", runs=runs, wicket_type="bowled" if out else None))
            over, lost, total = over + 1, lost + out, total + runs
        totals.append(total)
        rows += innings_rows(match, 2, "Beta", "Alpha", 50)
    raw = frame(spark, rows)
    tables = build_delivery_fact(raw), build_match_dimension(raw)
    got = {(r["over_number"], r["wickets_lost"]): r for r in expectation.expected_runs_by_state(*tables).collect()}
    assert got[0, 0]["innings_seen"] == 12
    assert got[0, 0]["expected_runs"] == pytest.approx(sum(totals) / 12)


def test_par_follows_resources(spark):
    raw = read_deliveries(spark, data_dir("odd") + "/deliveries.parquet")
    tables = build_delivery_fact(raw), build_match_dimension(raw)
    left = expectation.resources(*tables)
    assert (np.diff(left, axis=0) >= 0).all() and (np.diff(left, axis=1) <= 0).all() and not left[0].any() and not left[:, 10].any()
    scores = {r["match_id"]: r["inn1_score"] for r in tables[1].collect()}
    legal = {}
    for r in tables[0].where("innings = 2 AND coalesce(wides, 0) = 0 AND coalesce(noballs, 0) = 0").groupBy("match_id", "over_number").count().collect():
        legal.setdefault(r["match_id"], {})[r["over_number"]] = r["count"]
    rows = expectation.rain_adjusted_par(*tables).collect()
    assert len(rows) > 1000
    for r in rows:
        overs = max(120 - sum(n for over, n in legal.get(r["match_id"], {}).items() if over <= r["over_number"]), 0) / 6
        value = np.interp(overs, range(21), left[:, min(r["wickets_lost"], 10)])
        assert r["par_score"] == pytest.approx(scores[r["match_id"]] * (1 - value / left[20, 0]))


def test_runs_saved_add_up_to_nothing_and_follow_the_states(spark):
    fact = build_delivery_fact(read_deliveries(spark, data_dir("odd") + "/deliveries.parquet"))
    dim = build_match_dimension(read_deliveries(spark, data_dir("odd") + "/deliveries.parquet"))
    expected = {(r[0], r[1]): r[3] for r in expectation.expected_runs_by_state(fact, dim).collect()}
    decided = {r["match_id"] for r in dim.collect() if r["result_type"] != "no_result"}
    overs = {}
    for r in fact.filter("innings = 1").collect():
        if r["match_id"] in decided:
            overs.setdefault(r["match_id"], {}).setdefault(r["over_number"], []).append(r)
    want = {}
    for played in overs.values():
        lost = 0
        for over in sorted(played):
            balls = played[over]
            after = lost + sum(r["wicket_type"] is not None for r in balls)
            if (over, lost) in expected:
                names = [r["bowler"] for r in balls]
                bowler = min(names, key=lambda x: (-names.count(x), x))
                runs = sum((r["runs_off_bat"] or 0) + (r["extras"] or 0) for r in balls)
                credit = want.setdefault(bowler, [0, 0.0])
                credit[0] += 1
                credit[1] += expected[over, lost] - runs - expected.get((over + 1, after), 0.0)
            lost = after
    got = {r["player_name"]: r for r in expectation.bowler_runs_saved(fact, dim).collect()}
    assert {k: r["overs"] for k, r in got.items()} == {k: v[0] for k, v in want.items()}
    assert all(got[k]["runs_saved"] == pytest.approx(v[1], abs=1e-5) for k, v in want.items())
    assert sum(r["runs_saved"] for r in got.values()) == pytest.approx(0, abs=1e-3)
