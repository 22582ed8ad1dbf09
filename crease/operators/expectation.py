"""What an innings can still score, from the overs and wickets it has left.

Innings are reduced in Spark to counts per state (over, wickets lost), a few
hundred rows whatever the size of the feed.  The two models work on those counts.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crease.functions import innings_runs
from crease.operators.scoring import chase_states

OVERS, WICKETS = 20, 10


def innings_states(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Every over of the first innings of decided matches, as the state it began in.

    match_id, over_number and wickets_lost before it, the over's runs, the wickets lost
    after it, and the runs scored from that over on.
    """
    overs = (
        fact.filter(F.col("innings") == 1)
        .groupBy("match_id", "over_number")
        .agg(innings_runs(F.sum("runs_off_bat"), F.sum("extras")).alias("runs"), F.count("wicket_type").alias("_wickets"))
        .join(dim.filter(F.col("result_type") != "no_result").select("match_id"), "match_id", "left_semi")
    )
    order = Window.partitionBy("match_id").orderBy("over_number")
    after = F.sum("_wickets").over(order)
    later = F.sum("runs").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    states = overs.select("match_id", "over_number", (after - F.col("_wickets")).alias("wickets_lost"), "runs", after.alias("wickets_after"), later.alias("runs_to_come"))
    return states.filter(F.col("over_number").between(0, OVERS - 1) & (F.col("wickets_lost") < WICKETS))


def expected_runs_by_state(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Runs still to expect from each over and number of wickets lost.

    The mean runs of the over plus what the state after it can expect, worked
    out from the last over back.  Unlike the mean of what innings went on to
    score, this also learns from innings that reached a later state another way.
    """
    moves = innings_states(fact, dim).groupBy("over_number", "wickets_lost", "wickets_after").agg(F.count(F.lit(1)).alias("n"), F.sum("runs").alias("runs"))
    seen: dict[tuple[int, int], list] = {}
    for r in moves.collect():  # at most one row for each over and two numbers of wickets
        seen.setdefault((r["over_number"], r["wickets_lost"]), []).append(r)
    expected: dict[tuple[int, int], float] = {}
    for over, lost in sorted(seen, reverse=True):
        rows = seen[over, lost]
        total = sum(r["runs"] + r["n"] * expected.get((over + 1, r["wickets_after"]), 0.0) for r in rows)
        expected[over, lost] = total / sum(r["n"] for r in rows)
    out = [(*state, sum(r["n"] for r in seen[state]), float(value)) for state, value in sorted(expected.items())]
    return fact.sparkSession.createDataFrame(out, "over_number int, wickets_lost int, innings_seen long, expected_runs double")


def bowler_runs_saved(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Runs that bowlers saved against what the state of the innings let the batting side expect.

    An over saves what its state expected, less its runs and less what the state
    after it expects, so a wicket counts by the runs it costs later.  It is
    credited to the bowler of most of its balls; of equals, the first by code point.
    """
    expected = expected_runs_by_state(fact, dim).select("over_number", "wickets_lost", "expected_runs")  # at most 200 rows
    following = expected.select((F.col("over_number") - 1).alias("over_number"), F.col("wickets_lost").alias("wickets_after"), F.col("expected_runs").alias("_next"))
    saved = (
        innings_states(fact, dim)
        .join(F.broadcast(expected), ["over_number", "wickets_lost"])
        .join(F.broadcast(following), ["over_number", "wickets_after"], "left")
        .select("match_id", "over_number", (F.col("expected_runs") - F.col("runs") - F.coalesce("_next", F.lit(0.0))).alias("saved"))
    )
    bowlers = (
        fact.filter(F.col("innings") == 1)
        .groupBy("match_id", "over_number", "bowler")
        .agg(F.count(F.lit(1)).alias("balls"))
        .groupBy("match_id", "over_number")
        .agg(F.min(F.struct(-F.col("balls"), "bowler")).getField("bowler").alias("player_name"))
    )
    return saved.join(bowlers, ["match_id", "over_number"]).groupBy("player_name").agg(
        F.count(F.lit(1)).alias("overs"), F.round(F.sum("saved"), 6).alias("runs_saved")
    )


def monotone_surface(counts: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """The values nearest to the means sums / counts that never fall along either axis; NaN where nothing was counted.

    Nearest by squared error, weighted by counts, and exact: a region is split
    where its upper part exceeds its mean by most, until no split gains.  All
    comparisons are in whole numbers, so `counts` and `sums` must be whole.
    """
    rows, columns = counts.shape
    out = np.full(counts.shape, np.nan)
    regions = [[(i, j) for i in range(rows) for j in range(columns) if counts[i, j]]]
    while regions:
        region = regions.pop()
        if not region:
            continue
        n, total = (sum(int(x[c]) for c in region) for x in (counts, sums))
        excess = {c: int(sums[c]) * n - int(counts[c]) * total for c in region}
        # Upper parts are staircases: row i takes the columns from a start on that does not rise with i.
        best: list[tuple[int, list[int]]] = [(0, [])] * (columns + 1)
        for i in range(rows):
            gains = [0] * (columns + 1)
            for j in reversed(range(columns)):
                gains[j] = gains[j + 1] + excess.get((i, j), 0)
            above, following = None, [None] * (columns + 1)
            for j in reversed(range(columns + 1)):
                above = best[j] if above is None or best[j][0] > above[0] else above
                following[j] = (above[0] + gains[j], [*above[1], j])
            best = following
        gain, starts = max(best, key=lambda x: x[0])
        upper = [c for c in region if c[1] >= starts[c[0]]]
        if gain <= 0 or len(upper) == len(region):
            for c in region:
                out[c] = total / n
        else:
            regions += [upper, [c for c in region if c[1] < starts[c[0]]]]
    return out


def resources(fact: DataFrame, dim: DataFrame) -> np.ndarray:
    """Runs still expected with u overs left and w wickets lost, as an array [u, w] of 21 x 11.

    More overs left never mean fewer runs, nor do fewer wickets lost.  A state
    that no innings has been in takes the highest value of those that are no
    better; without any, 0.
    """
    states = innings_states(fact, dim).groupBy("over_number", "wickets_lost").agg(F.count(F.lit(1)).alias("n"), F.sum("runs_to_come").alias("runs"))
    counts, sums = np.zeros((OVERS, WICKETS), np.int64), np.zeros((OVERS, WICKETS), np.int64)
    for r in states.collect():  # at most one row per state
        at = OVERS - 1 - r["over_number"], WICKETS - 1 - r["wickets_lost"]
        counts[at], sums[at] = r["n"], r["runs"]
    fitted = monotone_surface(counts, sums)
    known = np.where(np.isnan(fitted), 0, fitted)
    filled = np.where(np.isnan(fitted), np.maximum.accumulate(np.maximum.accumulate(known, 0), 1), fitted)
    out = np.zeros((OVERS + 1, WICKETS + 1))
    out[1:, :WICKETS] = filled[:, ::-1]
    return out


def rain_adjusted_par(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Score that would be level after each over of a chase, given the balls and wickets left.

    The first innings' score times the share of run-scoring resources used up.
    """
    surface = resources(fact, dim)
    chases = chase_states(fact, dim).select("match_id", "over_number", "target", "cum_runs", F.col("cum_wickets").alias("wickets_lost"), "balls_left")
    by_wickets = fact.sparkSession.createDataFrame([(w, surface[:, w].tolist()) for w in range(WICKETS + 1)], "_w int, _left array<double>")
    overs = F.least(F.greatest(F.col("balls_left"), F.lit(0)), F.lit(6 * OVERS)) / 6
    whole = F.floor(overs).cast("int")
    low, high = F.get("_left", whole), F.coalesce(F.get("_left", whole + 1), F.lit(0.0))
    left = low + (overs - whole) * F.when(overs > whole, high - low).otherwise(0.0)
    start = float(surface[OVERS, 0])
    par = (F.col("target") - 1) * (1 - left / F.lit(start)) if start else F.lit(None).cast("double")
    return chases.join(F.broadcast(by_wickets), F.least("wickets_lost", F.lit(WICKETS)) == F.col("_w")).select(
        "match_id", "over_number", "cum_runs", "wickets_lost", par.alias("par_score")
    )
