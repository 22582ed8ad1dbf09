"""Full scorecards: one nested record per innings, ready to publish."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crease.functions import ball_faced, bowler_wicket, legal_ball, runs_conceded
from crease.operators.scoring import innings_totals

INNINGS = ["match_id", "innings"]


def _entry_order(ball: Column, place: int) -> Column:
    """A whole number that sorts by ball, then by place at the crease (0 or 1), so that its minimum is cheap."""
    return (ball * 20).cast("int") + place


def how_out(fact: DataFrame, fielding: DataFrame) -> DataFrame:
    """(match_id, innings, player, how_out) of every dismissed batter, as scorecards write it.

    A batter dismissed more than once in an innings (after retiring, say) gets
    the last dismissal.  Fielders come from the scorer's log; a missing name,
    list or row reads `?`.
    """
    keys = [*INNINGS, "ball", "player_dismissed"]
    outs = fact.where("player_dismissed IS NOT NULL").select(*keys, "wicket_type", "bowler")
    named = F.transform(
        "fielders",
        lambda f: F.concat(F.when(f["substitute"], "sub ").otherwise(""), F.coalesce(f["name"], F.lit("?"))),
    )
    # The log repeats rows; an empty list says no more than a missing one.
    log = fielding.where(F.size("fielders") > 0).groupBy(*keys).agg(F.min(F.array_join(named, "/")).alias("_names"))
    by, names, kind = F.col("bowler"), F.coalesce("_names", F.lit("?")), F.col("wicket_type")
    text = (
        F.when(kind == "caught", F.concat(F.lit("c "), names, F.lit(" b "), by))
        .when(kind == "caught and bowled", F.concat(F.lit("c & b "), by))
        .when(kind == "stumped", F.concat(F.lit("st "), names, F.lit(" b "), by))
        .when(kind == "bowled", F.concat(F.lit("b "), by))
        .when(kind.isin("lbw", "hit wicket"), F.concat(kind, F.lit(" b "), by))
        .when(kind == "run out", F.concat(F.lit("run out ("), names, F.lit(")")))
        .otherwise(kind)
    )
    last = F.min(F.struct((-F.col("ball")).alias("b"), text.isNull().alias("n"), text.alias("text")))
    return (
        outs.join(log, keys, "left")
        .groupBy(*INNINGS, F.col("player_dismissed").alias("player"))
        .agg(last["text"].alias("how_out"), F.lit(True).alias("_out"))
    )


def _in_order(rows: DataFrame, name: str, fields: list[str]) -> DataFrame:
    """One sorted list of structs per innings; at most a few dozen players bat or bowl in one."""
    listed = F.array_sort(F.collect_list(F.struct("_entry", *fields)))
    picked = F.transform(listed, lambda x: F.struct(*[x[f].alias(f) for f in fields]))
    return rows.groupBy(*INNINGS).agg(picked.alias(name))


def match_scorecards(fact: DataFrame, fielding: DataFrame) -> DataFrame:
    """One row per innings: its total, batting card and bowling card.

    Both cards list players in the order in which they first came on.
    Deliveries are summed per player before any list is built, so an innings
    never reaches a task ball by ball.
    """
    fact = fact.where("match_id IS NOT NULL")
    ball, none = F.col("ball"), F.lit(0)
    as_striker = ["striker", _entry_order(ball, 0), F.coalesce("runs_off_bat", none), ball_faced().cast("int")]
    as_partner = ["non_striker", _entry_order(ball, 1), none, none]
    ends = F.stack(F.lit(2), *as_striker, *as_partner).alias("player", "_ball", "_runs", "_faced")
    batters = (
        fact.select(*INNINGS, ends)
        .groupBy(*INNINGS, "player")
        .agg(F.min("_ball").alias("_entry"), F.sum("_runs").alias("runs"), F.sum("_faced").alias("balls"))
        .join(how_out(fact, fielding), [*INNINGS, "player"], "left")
        .withColumn("how_out", F.when(F.col("_out"), F.col("how_out")).otherwise("not out"))
    )
    bowlers = fact.groupBy(*INNINGS, F.col("bowler").alias("player")).agg(
        F.min(_entry_order(F.col("ball"), 0)).alias("_entry"),
        F.count_if(legal_ball()).alias("legal_balls"),
        F.sum(runs_conceded()).cast("long").alias("runs_conceded"),
        F.sum(bowler_wicket()).cast("long").alias("wickets"),
    )
    totals = innings_totals(fact).select(*INNINGS, "batting_team", "runs", "wickets", "overs")
    return totals.join(_in_order(batters, "batting", ["player", "how_out", "runs", "balls"]), INNINGS).join(
        _in_order(bowlers, "bowling", ["player", "legal_balls", "runs_conceded", "wickets"]), INNINGS
    )
