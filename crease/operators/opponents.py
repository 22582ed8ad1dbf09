"""Scoring rates of batters and bowlers, adjusted for whom they played against.

Every ball's runs are explained by the level of its match phase, an effect of
the striker and an effect of the bowler, fitted together by regularised least
squares.  Balls count only through their numbers and runs per striker, bowler
and phase.  Given the bowlers' effects, each striker's best effect is a weighted
mean, so conjugate gradients run over the bowlers alone: one step joins the
counts with the bowlers, then with the strikers.  The counts are kept twice, by
striker and by bowler, so that a step shuffles a few numbers per player and not
the counts.  Effects stay in DataFrames; only sums and the three phase levels
pass through the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crease.functions import ball_faced
from crease.operators.versions import broadcast_if_short
from crease.session import shared_dir

PHASES = ("Powerplay", "Middle", "Death")
_COUNTS = [f"n{i}" for i in range(len(PHASES))]


def pair_counts(fact: DataFrame) -> DataFrame:
    """(striker, bowler, n0, n1, n2, runs): balls faced in each phase and runs off the bat."""
    balls = fact.filter(F.col("innings").isin(1, 2) & ball_faced() & F.col("runs_off_bat").isNotNull())
    return balls.groupBy("striker", "bowler").agg(
        *[F.count_if(F.col("match_phase") == p).alias(n) for p, n in zip(PHASES, _COUNTS)],
        F.sum("runs_off_bat").alias("runs"),
    )


def _striker_effects(pairs: DataFrame, levels: list[float], shrinkage: float, runs: Column) -> DataFrame:
    """(striker, a): the best effect of each striker, for the phase levels and the bowlers' effects `b` in `pairs`."""
    expected = sum(F.col(n) * (F.col("b") + F.lit(x)) for n, x in zip(_COUNTS, levels))
    balls = F.sum(sum(F.col(n) for n in _COUNTS))
    return pairs.groupBy("striker").agg((F.sum(runs - expected) / (balls + F.lit(shrinkage))).alias("a"))


def _fitted(
    by_striker: DataFrame, by_bowler: DataFrame, bowlers: DataFrame, levels: list[float], shrinkage: float, runs: Column
) -> DataFrame:
    """(bowler, f0, f1, f2): fitted runs off each bowler per phase, given effects `b` of the bowlers (checkpointed).

    `by_striker` and `by_bowler` are the same pair counts, kept together by one side.
    """
    bowlers = broadcast_if_short(bowlers)
    strikers = _striker_effects(by_striker.join(bowlers, "bowler"), levels, shrinkage, runs).checkpoint()
    both = by_bowler.join(bowlers, "bowler").join(broadcast_if_short(strikers), "striker")
    return both.groupBy("bowler").agg(
        *[F.sum(F.col(n) * (F.col("a") + F.col("b") + F.lit(x))).alias(f"f{i}") for i, (n, x) in enumerate(zip(_COUNTS, levels))]
    )


def opponent_adjusted_ratings(fact: DataFrame, shrinkage: float = 200.0, precision: float = 1e-4, max_steps: int = 200) -> DataFrame:
    """Adjusted runs per 100 balls of every striker and bowler, with the balls they are based on.

    Minimises the squared errors plus `shrinkage` times the squared effects.
    Steps go on until effects are within `precision` of the mean runs a ball, which
    the length of the gradient over `shrinkage` bounds.  Each step is checkpointed.
    An error is raised if `max_steps` do not reach that.
    """
    shared_dir(fact.sparkSession)
    pairs = pair_counts(fact).repartition("striker").checkpoint()
    by_bowler = pairs.repartition("bowler").checkpoint()
    phase_runs = fact.filter(F.col("innings").isin(1, 2) & ball_faced()).groupBy("match_phase").agg(F.sum("runs_off_bat").alias("y"))
    phase_runs = {r["match_phase"]: float(r["y"] or 0) for r in phase_runs.collect()}
    balls = [float(x or 0) for x in pairs.agg(*[F.sum(n) for n in _COUNTS]).first()]
    played = [i for i, n in enumerate(balls) if n]
    result = "role string, player_name string, balls long, adjusted_rate double"
    if not played:
        return fact.sparkSession.createDataFrame([], result)
    runs = [phase_runs.get(p, 0.0) for p in PHASES]
    levels = [y / n if n else 0.0 for y, n in zip(runs, balls)]
    wanted = precision * shrinkage * max(sum(runs) / sum(balls), precision)

    # b: effect, r: gradient, p: direction of search.  Both are scaled by the number of balls.
    weight = F.col("balls") + F.lit(shrinkage)
    totals = by_bowler.groupBy("bowler").agg(F.sum(sum(F.col(n) for n in _COUNTS)).alias("balls"), F.sum("runs").alias("runs"), F.lit(0.0).alias("b")).checkpoint()
    fit = _fitted(pairs, by_bowler, totals.select("bowler", "b"), levels, shrinkage, F.col("runs"))
    all_phases = F.col("f0") + F.col("f1") + F.col("f2")
    state = totals.join(fit, "bowler").withColumn("r", F.col("runs") - all_phases).withColumn("p", F.col("r") / weight).checkpoint()
    sums = lambda df, *columns: [float(x or 0) for x in df.agg(*[F.sum(c) for c in columns]).first()]
    fits = sums(state, "f0", "f1", "f2")
    gradient = [y - f for y, f in zip(runs, fits)]
    scaled = lambda g: [x / n if n else 0.0 for x, n in zip(g, balls)]
    direction = scaled(gradient)
    state = state.select("bowler", "balls", "b", "r", "p")
    square, inner = sums(state, F.col("r") * F.col("r"), F.col("r") * F.col("r") / weight)
    inner += sum(x * z for x, z in zip(gradient, direction))
    for _ in range(max_steps):
        if (square + sum(x * x for x in gradient)) ** 0.5 <= wanted:
            break
        image = _fitted(pairs, by_bowler, state.select("bowler", F.col("p").alias("b")), direction, shrinkage, F.lit(0.0))
        step = state.join(image, "bowler").withColumn("q", all_phases + F.lit(shrinkage) * F.col("p")).checkpoint()
        curve, *moved = sums(step, F.col("p") * F.col("q"), "f0", "f1", "f2")
        length = inner / (curve + sum(x * d for x, d in zip(moved, direction)))
        levels = [x + length * d for x, d in zip(levels, direction)]
        gradient = [g - length * m for g, m in zip(gradient, moved)]
        step = step.withColumn("b", F.col("b") + F.lit(length) * F.col("p")).withColumn("r", F.col("r") - F.lit(length) * F.col("q"))
        before = inner
        square, inner = sums(step, F.col("r") * F.col("r"), F.col("r") * F.col("r") / weight)
        inner += sum(x * z for x, z in zip(gradient, scaled(gradient)))
        direction = [z + inner / before * d for z, d in zip(scaled(gradient), direction)]
        state = step.select("bowler", "balls", "b", "r", (F.col("r") / weight + F.lit(inner / before) * F.col("p")).alias("p"))
    else:
        raise RuntimeError(f"ratings are not within {precision} after {max_steps} steps")

    mean = sum(x * n for x, n in zip(levels, balls)) / sum(balls)
    effects = _striker_effects(pairs.join(broadcast_if_short(state.select("bowler", "b")), "bowler"), levels, shrinkage, F.col("runs"))
    faced = pairs.groupBy("striker").agg(F.sum(sum(F.col(n) for n in _COUNTS)).alias("balls"))
    rate = lambda effect: (100 * (F.lit(mean) + F.col(effect))).alias("adjusted_rate")
    batting = faced.join(effects, "striker").select(F.lit("Batting").alias("role"), F.col("striker").alias("player_name"), "balls", rate("a"))
    return batting.unionByName(state.select(F.lit("Bowling").alias("role"), F.col("bowler").alias("player_name"), "balls", rate("b")))
