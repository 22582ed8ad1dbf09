"""Learned match models: chase win probability and first-innings projection.

Both train Spark ML models on every match outside a hold-out set and score
the held-out matches, so the quality figures are honest.  A match is held
out when its match_id modulo `holdout_mod` is 0.  Features are built with
DataFrame operations from the delivery fact and match dimension; training
runs on the executors (logistic regression and linear regression both fit
by distributed L-BFGS / normal equations over the partitions), so nothing
is gathered in the driver but the fitted coefficients.

Ground features for the projection (a ground's average first-innings score
and its back-half scoring) are computed from training matches only, leaving
each training match's own innings out.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crease.functions import innings_runs
from crease.operators.scoring import chase_states
from crease.session import shared_dir

HOLDOUT_MOD = 5
CHASE_FEATURES = [
    "runs_needed",
    "balls_left",
    "wickets_in_hand",
    "need_per_ball",
    "won_already",
    "out_of_balls",
    "resources",
    "target",
]


def held_out(holdout_mod: int = HOLDOUT_MOD) -> Column:
    return F.pmod(F.col("match_id"), F.lit(holdout_mod)) == 0


def chase_examples(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Match state after each over of every decided chase, with the chase's outcome.

    label is 1 when the chasing side won by wickets and 0 when it lost by
    runs; other results are left out.
    """
    labels = dim.filter(F.col("result_type").isin("wickets", "runs")).select(
        "match_id", (F.col("result_type") == "wickets").cast("double").alias("label")
    )
    s = chase_states(fact, dim).join(labels, "match_id")
    need = F.coalesce(F.col("runs_needed"), F.lit(0)).cast("double")
    left = F.greatest(F.coalesce(F.col("balls_left"), F.lit(0)), F.lit(0)).cast("double")
    hand = F.greatest(F.lit(10) - F.coalesce(F.col("cum_wickets"), F.lit(0)), F.lit(0)).cast("double")
    return s.select(
        "match_id",
        "over_number",
        "label",
        need.alias("runs_needed"),
        left.alias("balls_left"),
        hand.alias("wickets_in_hand"),
        (F.greatest(need, F.lit(0.0)) / (left + 1.0)).alias("need_per_ball"),
        (need <= 0).cast("double").alias("won_already"),
        (left <= 0).cast("double").alias("out_of_balls"),
        (hand * left / 120.0).alias("resources"),
        F.coalesce(F.col("target"), F.lit(0)).cast("double").alias("target"),
    )


def _fit_chase(train: DataFrame):
    assembler = VectorAssembler(inputCols=CHASE_FEATURES, outputCol="features")
    lr = LogisticRegression(maxIter=100, regParam=1e-4, standardization=True)
    return assembler, lr.fit(assembler.transform(train))


def _score_chase(assembler, model, rows: DataFrame) -> DataFrame:
    scored = model.transform(assembler.transform(rows))
    return scored.withColumn("win_probability", vector_to_array("probability")[1])


def chase_win_probability(fact: DataFrame, dim: DataFrame, holdout_mod: int = HOLDOUT_MOD) -> DataFrame:
    """Chasing side's win probability after each over of every held-out chase."""
    ex = chase_examples(fact, dim)
    assembler, model = _fit_chase(ex.filter(~held_out(holdout_mod)))
    return _score_chase(assembler, model, ex.filter(held_out(holdout_mod))).select(
        "match_id", F.col("over_number").cast("int").alias("over_number"), "win_probability"
    )


def _log_loss(p: Column, y: Column) -> Column:
    q = F.least(F.greatest(p, F.lit(1e-15)), F.lit(1 - 1e-15))
    return -(y * F.log(q) + (1 - y) * F.log(1 - q))


def chase_model_quality(fact: DataFrame, dim: DataFrame, holdout_mod: int = HOLDOUT_MOD) -> DataFrame:
    """Held-out mean log loss of the model and of always predicting the training win rate."""
    ex = chase_examples(fact, dim)
    train = ex.filter(~held_out(holdout_mod))
    assembler, model = _fit_chase(train)
    base_rate = train.agg(F.avg("label")).scalar()
    scored = _score_chase(assembler, model, ex.filter(held_out(holdout_mod)))
    return scored.agg(
        F.count(F.lit(1)).alias("held_out_rows"),
        F.avg(_log_loss(F.col("win_probability"), F.col("label"))).alias("model_log_loss"),
        F.avg(_log_loss(base_rate, F.col("label"))).alias("base_log_loss"),
    )


def innings_state_after(fact: DataFrame, overs: int = 10) -> DataFrame:
    """Runs and wickets of each first innings after its first `overs` overs.

    Overs count from 0, so these are over_number 0 to overs - 1.  Innings
    that ended before bowling over_number `overs` are left out.
    """
    f = fact.filter(F.col("match_id").isNotNull() & (F.col("innings") == 1))
    return (
        f.groupBy("match_id")
        .agg(
            innings_runs(
                F.sum(F.when(F.col("over_number") < overs, F.col("runs_off_bat"))),
                F.sum(F.when(F.col("over_number") < overs, F.col("extras"))),
            ).alias("runs_at"),
            F.count(F.when(F.col("over_number") < overs, F.col("wicket_type"))).alias("wickets_at"),
            F.max("over_number").alias("_last_over"),
        )
        .filter(F.col("_last_over") >= overs)
        .drop("_last_over")
    )


def ground_totals(fact: DataFrame, dim: DataFrame, overs: int = 10) -> DataFrame:
    """Per ground: matches with a first-innings score, their summed scores and summed back-half runs.

    Back-half runs are first-innings runs after the first `overs` overs.
    """
    back = (
        fact.filter(F.col("match_id").isNotNull() & (F.col("innings") == 1) & (F.col("over_number") >= overs))
        .groupBy("match_id")
        .agg(innings_runs(F.sum("runs_off_bat"), F.sum("extras")).alias("_back"))
    )
    d = dim.filter(F.col("inn1_score").isNotNull()).select("match_id", "venue", "inn1_score")
    return d.join(back, "match_id", "left").groupBy("venue").agg(
        F.count(F.lit(1)).alias("ground_n"),
        F.sum("inn1_score").cast("double").alias("ground_sum"),
        F.sum(F.coalesce("_back", F.lit(0))).cast("double").alias("ground_back_sum"),
    )


PROJECTION_FEATURES = [
    "runs_at_10",
    "wickets_at_10",
    "ground_avg_score",
    "ground_back_half_runs",
    "runs_x_wickets_in_hand",
]


def projection_examples(
    fact: DataFrame, dim: DataFrame, holdout_mod: int = HOLDOUT_MOD, prior_matches: float = 10.0
) -> DataFrame:
    """State after ten overs, ground profile from training matches, and final first-innings score.

    Ground averages come from training matches only.  A training match's
    own innings is taken out of its ground's averages (leave one out), so
    the model never sees its label through them, and every average is
    shrunk toward the overall one by `prior_matches` matches so that a
    ground seen a few times does not swing the projection.
    """
    state = innings_state_after(fact, 10)
    back_own = (
        fact.filter(F.col("match_id").isNotNull() & (F.col("innings") == 1) & (F.col("over_number") >= 10))
        .groupBy("match_id")
        .agg(innings_runs(F.sum("runs_off_bat"), F.sum("extras")).alias("_own_back"))
    )
    train_dim = dim.filter(~held_out(holdout_mod))
    grounds = ground_totals(fact.join(train_dim.select("match_id"), "match_id", "left_semi"), train_dim)
    totals = grounds.agg(
        (F.sum("ground_sum") / F.sum("ground_n")).alias("s"), (F.sum("ground_back_sum") / F.sum("ground_n")).alias("b")
    )
    all_score, all_back = totals.select("s").scalar(), totals.select("b").scalar()
    d = dim.filter(F.col("inn1_score").isNotNull()).select("match_id", "season", "venue", "inn1_score")
    ex = d.join(state, "match_id").join(back_own, "match_id", "left").join(grounds, "venue", "left")
    own = F.when(~held_out(holdout_mod), F.lit(1.0)).otherwise(F.lit(0.0))
    n = F.coalesce(F.col("ground_n").cast("double"), F.lit(0.0)) - own
    m = F.lit(prior_matches)
    avg_score = (F.coalesce("ground_sum", F.lit(0.0)) - own * F.col("inn1_score") + m * all_score) / (n + m)
    avg_back = (
        F.coalesce("ground_back_sum", F.lit(0.0)) - own * F.coalesce("_own_back", F.lit(0)) + m * all_back
    ) / (n + m)
    return ex.select(
        "match_id",
        "season",
        "venue",
        F.col("runs_at").cast("double").alias("runs_at_10"),
        F.col("wickets_at").cast("double").alias("wickets_at_10"),
        F.coalesce(avg_score, F.lit(0.0)).alias("ground_avg_score"),
        F.coalesce(avg_back, F.lit(0.0)).alias("ground_back_half_runs"),
        (F.col("runs_at") * (F.lit(10) - F.col("wickets_at"))).cast("double").alias("runs_x_wickets_in_hand"),
        F.col("inn1_score").cast("double").alias("label"),
    )


def first_innings_projection(fact: DataFrame, dim: DataFrame, holdout_mod: int = HOLDOUT_MOD) -> DataFrame:
    """Projected final first-innings score of every held-out match from its state after ten overs.

    Columns: match_id, season, venue, runs_at_10, wickets_at_10,
    projected_score (rounded to 0.1) and actual_score.
    """
    shared_dir(fact.sparkSession)
    ex = projection_examples(fact, dim, holdout_mod).checkpoint()  # a row per match, read by every pass of the fit
    assembler = VectorAssembler(inputCols=PROJECTION_FEATURES, outputCol="features")
    model = LinearRegression(regParam=1e-3).fit(assembler.transform(ex.filter(~held_out(holdout_mod))))
    scored = model.transform(assembler.transform(ex.filter(held_out(holdout_mod))))
    return scored.select(
        "match_id",
        "season",
        "venue",
        F.col("runs_at_10").cast("int").alias("runs_at_10"),
        F.col("wickets_at_10").cast("int").alias("wickets_at_10"),
        F.round(F.greatest("prediction", "runs_at_10"), 1).alias("projected_score"),
        F.col("label").cast("int").alias("actual_score"),
    )


def projection_quality(projection: DataFrame) -> DataFrame:
    """Mean absolute error of the projection and of projecting twice the ten-over score."""
    return projection.agg(
        F.count(F.lit(1)).alias("held_out_matches"),
        F.avg(F.abs(F.col("projected_score") - F.col("actual_score"))).alias("model_mae"),
        F.avg(F.abs(F.col("runs_at_10") * 2 - F.col("actual_score"))).alias("double_score_mae"),
    )
