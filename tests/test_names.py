"""Standard spellings of teams and grounds, and names that may be misspelled."""

import itertools

import pytest

from crease.operators.names import folded_names, likely_same_names, standardize_names
from crease.sources.feeds import read_deliveries
from tests.fixtures import delivery, frame
from tests.oracle import data_dir


def test_a_second_run_changes_nothing(spark):
    raw = read_deliveries(spark, data_dir("odd") + "/deliveries.parquet")
    once = standardize_names(raw).checkpoint()
    twice = standardize_names(once)
    assert once.count() == raw.count()
    assert once.exceptAll(twice).isEmpty() and twice.exceptAll(once).isEmpty()
    assert not once.exceptAll(raw).isEmpty()


def test_most_frequent_spelling_wins_and_grounds_get_their_city(spark):
    # Made-up spellings: ties go by code point, and the busier of two namesakes gives the city.
    teams = [("Alpha", "ALPHA"), ("Alpha ", "alpha"), ("Alpha", None), ("Beta", "beta")]
    grounds = ["Oval", "oval ,  North", "Oval, North", "Oval, North", "Oval, South", None, "Park", "PARK"]
    rows = [delivery(1, 1, 0, 1, *teams[k % 4], venue=g) for k, g in enumerate(grounds)]
    got = standardize_names(frame(spark, rows)).select("batting_team", "bowling_team", "venue").collect()
    assert sorted((r[0], r[1] or "-") for r in got) == sorted([("Alpha", "Alpha")] * 4 + [("Alpha", "-")] * 2 + [("Beta", "Beta")] * 2)
    assert sorted(r[2] or "-" for r in got) == sorted(["Oval, North"] * 4 + ["Oval, South", "-", "PARK", "PARK"])


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def all_pairs(names, one_in):
    out = set()
    for (kind, a), (other, b) in itertools.combinations(sorted(names), 2):
        room = max(len(a), len(b)) // one_in
        if kind == other and abs(len(a) - len(b)) <= room and (d := edits(a, b)) <= room:
            out.add((kind, a, b, d, names[kind, a], names[kind, b]))
    return out


@pytest.mark.parametrize("one_in", [5, 3])
def test_alike_names_are_those_of_a_full_comparison(spark, one_in):
    # Made-up players: every string of up to seven letters from a short cycle, and a few long or accented ones.
    players = ["".join(x) for n in range(8) for x in itertools.product("ab", repeat=n)]
    players += ["Zoë Brückner", "Zoe Bruckner", "ZOË  BRÜCKNER", "abcdefghij" * 8, "abcdefghi" * 9, "bcdefghija" * 8]
    rows = [delivery(1, 1, 0, 1, "Northern Lights", "Nothern Lights", striker=p, non_striker=p.upper(), bowler="x") for p in players]
    raw = frame(spark, rows)
    names = {(r["kind"], r["name"]): r["rows"] for r in folded_names(raw).collect()}
    assert names["player", "zoë brückner"] == 2 and names["player", "x"] == len(rows)
    got = [tuple(r) for r in likely_same_names(raw, one_in).collect()]
    assert len(got) == len(set(got)) and set(got) == all_pairs(names, one_in)


def test_alike_names_of_the_feed(spark):
    raw = read_deliveries(spark, data_dir("odd") + "/deliveries.parquet")
    names = {(r["kind"], r["name"]): r["rows"] for r in folded_names(raw).collect()}
    assert {tuple(r) for r in likely_same_names(raw).collect()} == all_pairs(names, 5)
