"""Nested scorecards, and results as they stood at any time."""

import datetime as dt
from collections import defaultdict

from pyspark.sql import functions as F

from crease.operators.cards import match_scorecards
from crease.operators.deliveries import build_delivery_fact
from crease.operators.history import RESULT_COLUMNS, match_history
from crease.operators.matches import build_match_dimension
from crease.operators.versions import current_match_versions
from crease.sources.feeds import read_deliveries, read_match_removals
from tests.fixtures import LOADED, frame, innings_rows
from tests.oracle import data_dir, spark_rows


def _outs(rows, log):
    """Last dismissal per innings and batter, worked out row by row."""
    fielders = {}
    for f in log:
        if f.fielders:
            names = "/".join(("sub " if x.substitute else "") + (x.name or "?") for x in f.fielders)
            fielders[f.match_id, f.innings, f.ball, f.player_dismissed] = names
    forms = {
        "caught": "c {f} b {b}", "caught and bowled": "c & b {b}", "stumped": "st {f} b {b}", "bowled": "b {b}",
        "lbw": "lbw b {b}", "hit wicket": "hit wicket b {b}", "run out": "run out ({f})",
    }
    found = defaultdict(list)
    for r in rows:
        if r.player_dismissed is not None:
            f = fielders.get((r.match_id, r.innings, r.ball, r.player_dismissed), "?")
            text = forms.get(r.wicket_type, r.wicket_type)
            text = text and text.format(f=f, b=r.bowler)
            found[r.match_id, r.innings, r.player_dismissed].append((-r.ball, text is None, text))
    return {k: min(v)[2] for k, v in found.items()}


def test_scorecards_equal_a_plain_loop(spark):
    folder = data_dir("odd")
    fact = build_delivery_fact(current_match_versions(read_deliveries(spark, f"{folder}/deliveries.parquet")))
    fielding = spark.read.parquet(f"{folder}/fielding.parquet")
    rows = fact.collect()
    outs = _outs(rows, fielding.collect())
    first, runs, balls, bowled = {}, defaultdict(int), defaultdict(int), defaultdict(lambda: [None, 0])
    for r in rows:
        key = (r.match_id, r.innings)
        for place, player in enumerate((r.striker, r.non_striker)):
            first[key, player] = min(first.get((key, player), (r.ball, place)), (r.ball, place))
        runs[key, r.striker] += r.runs_off_bat or 0
        balls[key, r.striker] += not r.wides
        spell = bowled[key, r.bowler]
        spell[0] = r.ball if spell[0] is None else min(spell[0], r.ball)
        spell[1] += not r.wides and not r.noballs
    batting, bowling = defaultdict(list), defaultdict(list)
    for (key, player), entry in sorted(first.items(), key=lambda x: (x[1], x[0][1])):
        batting[key].append((player, outs.get((*key, player), "not out"), runs[key, player], balls[key, player]))
    for (key, player), (entry, legal) in sorted(bowled.items(), key=lambda x: (x[1][0], x[0][1])):
        bowling[key].append((player, legal))
    cards = match_scorecards(fact, fielding).collect()
    assert len(cards) == len(batting)
    for c in cards:
        assert [tuple(b) for b in c.batting] == batting[c.match_id, c.innings]
        assert [(b.player, b.legal_balls) for b in c.bowling] == bowling[c.match_id, c.innings]


def test_history_shows_the_results_of_any_time(spark):
    folder = data_dir("odd")
    raw = read_deliveries(spark, f"{folder}/deliveries.parquet")
    removals = read_match_removals(spark, f"{folder}/match_removals.parquet")
    history = match_history(raw, removals).cache()
    times = [r[0] for r in removals.select("requested_at").distinct().orderBy("requested_at").collect()]
    for t in (times[len(times) // 2], dt.datetime(2100, 1, 1)):
        gone = removals.where(F.col("requested_at") <= F.lit(t))
        seen = build_match_dimension(current_match_versions(raw.where(F.col("loaded_at") <= F.lit(t))))
        want = seen.join(gone, "match_id", "left_anti").select(*RESULT_COLUMNS)
        got = history.where((F.col("valid_from") <= F.lit(t)) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(t))))
        assert spark_rows(got.select(*RESULT_COLUMNS)) == spark_rows(want)


def test_only_changes_open_periods(spark):
    # Made-up match: loaded, loaded again unchanged, corrected, moved to an old season, brought back, removed, reloaded.
    day = dt.timedelta(days=1)
    loads = [(10, "2025"), (10, "2025"), (12, "2025"), (12, "1999"), (12, "2025"), (14, "2025")]
    rows = [
        r for k, (total, season) in enumerate(loads)
        for r in innings_rows(1, 1, "Alpha", "Beta", total, season=season, loaded_at=LOADED + k * day)
    ]
    removals = spark.createDataFrame([(1, LOADED + 4.5 * day, None)], "match_id long, requested_at timestamp, reason string")
    got = match_history(frame(spark, rows), removals).orderBy("valid_from").collect()
    periods = [(r.inn1_score, (r.valid_from - LOADED) / day, (r.valid_to - LOADED) / day) for r in got]
    assert periods == [(10, 0, 2), (12, 2, 3), (12, 4, 4.5)]
