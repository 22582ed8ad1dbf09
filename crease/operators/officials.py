"""Reports from the officials' match records and the scorer's fielding log.

Both feeds name teams their own way, so team names are compared by their
folded forms (case and white space aside); player names compare exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crease.functions import bowler_wicket, half_up_ratio
from crease.operators.quality import fold_name

_NO_WINNER_TYPES = ("no_result", "tie")
_TIED_SUPER_OVER = "Tie (Super Over Tied)"


def enrich_match_dimension(dim: DataFrame, info: DataFrame) -> DataFrame:
    """The match dimension with match type, toss, awards and umpires; NULL where no record exists.

    The toss winner is spelled as in the dimension, and NULL if it is neither team.
    """
    decision = F.lower(F.regexp_replace("toss_decision", r"(?U)^\s+|\s+$", ""))
    records = info.select(
        "match_id",
        "match_type",
        F.col("toss_winner").alias("_toss"),
        F.when(decision.isin("bat", "field"), decision).alias("toss_decision"),
        "player_of_match",
        "umpires",
    )
    joined = dim.join(records, "match_id", "left")
    toss = fold_name(F.col("_toss"))
    winner = F.when(fold_name(F.col("team1")) == toss, F.col("team1")).when(fold_name(F.col("team2")) == toss, F.col("team2"))
    return joined.select(*dim.columns, "match_type", winner.alias("toss_winner"), "toss_decision", "player_of_match", "umpires")


def _decided() -> F.Column:
    """True where the run totals name a winner."""
    known = F.col("match_winner").isNotNull() & (F.col("match_winner") != _TIED_SUPER_OVER)
    return known & ~F.coalesce(F.col("result_type").isin(*_NO_WINNER_TYPES), F.lit(False))


def toss_impact(enriched: DataFrame) -> DataFrame:
    """Per season and ground: how often the toss winner won, and won by batting or fielding first."""
    rows = enriched.filter(_decided() & F.col("toss_winner").isNotNull() & F.col("toss_decision").isNotNull())
    rows = rows.withColumn("_won", fold_name(F.col("match_winner")) == fold_name(F.col("toss_winner")))
    field = F.col("toss_decision") == "field"
    g = rows.groupBy("season", "venue").agg(
        F.count(F.lit(1)).alias("matches"),
        F.count_if(field).alias("chose_field"),
        F.count_if("_won").alias("toss_wins"),
        F.count_if(field & F.col("_won")).alias("_field_wins"),
    )
    share = lambda wins, of: half_up_ratio(wins, of, 100, 1)
    return g.select(
        "season", "venue", "matches", "chose_field", "toss_wins",
        share(F.col("toss_wins"), F.col("matches")).alias("toss_win_pct"),
        share(F.col("toss_wins") - F.col("_field_wins"), F.col("matches") - F.col("chose_field")).alias("bat_win_pct"),
        share(F.col("_field_wins"), F.col("chose_field")).alias("field_win_pct"),
    )


def reconcile_results(dim: DataFrame, info: DataFrame) -> DataFrame:
    """Each match's winner by run totals beside the official one, and whether they agree."""
    derived = dim.select("match_id", "season", "result_type", F.when(_decided(), F.col("match_winner")).alias("derived_winner"))
    official = info.select("match_id", F.col("winner").alias("official_winner"), "method", F.lit(True).alias("_published"))
    same = fold_name(F.col("derived_winner")).eqNullSafe(fold_name(F.col("official_winner")))
    status = F.when(F.col("_published").isNull(), "unpublished").when(same, "agree").otherwise("differ")
    return derived.join(official, "match_id", "left").select(
        "match_id", "season", "result_type", "derived_winner", "official_winner", "method", status.alias("status")
    )


def award_leaders(dim: DataFrame, fact: DataFrame, info: DataFrame) -> DataFrame:
    """Player-of-the-match awards per season, with the runs and wickets of the matches that earned them.

    Ranks come from counts per number of awards, so no season is sorted in one task.
    """
    names = F.explode(F.array_distinct(F.array_compact("player_of_match")))
    awards = info.select("match_id", names.alias("player_name")).join(dim.select("match_id", "season"), "match_id")
    rows = fact.filter(F.col("innings").isin(1, 2))
    runs = rows.groupBy("match_id", F.col("striker").alias("player_name")).agg(F.sum("runs_off_bat").alias("runs"))
    wickets = rows.groupBy("match_id", F.col("bowler").alias("player_name")).agg(F.sum(bowler_wicket()).alias("wickets"))
    keys = ["match_id", "player_name"]
    g = awards.join(runs, keys, "left").join(wickets, keys, "left").groupBy("season", "player_name").agg(
        F.count(F.lit(1)).alias("awards"),
        F.coalesce(F.sum("runs"), F.lit(0)).cast("long").alias("runs"),
        F.coalesce(F.sum("wickets"), F.lit(0)).cast("long").alias("wickets"),
    )
    above = Window.partitionBy("season").orderBy(F.desc("awards")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = g.groupBy("season", "awards").agg(F.count(F.lit(1)).alias("_players"))
    ranks = ranks.select("season", "awards", (F.coalesce(F.sum("_players").over(above), F.lit(0)) + 1).cast("int").alias("rank"))
    return g.join(ranks, ["season", "awards"]).select("season", "player_name", "awards", "runs", "wickets", "rank")


def fielding_summary(dim: DataFrame, fielding: DataFrame) -> DataFrame:
    """Catches, stumpings and run outs per player, team and season, repeated log rows counted once."""
    kind = F.col("wicket_type")
    rows = fielding.filter(F.col("innings").isin(1, 2) & kind.isin("caught", "caught and bowled", "stumped", "run out")).distinct()
    named = F.filter("fielders", lambda f: f["name"].isNotNull())
    credits = rows.select("*", named.alias("_named")).select(
        "match_id", "fielding_team", "wicket_type", "_named", F.explode(F.array_distinct(F.transform("_named", lambda f: f["name"]))).alias("player_name")
    )
    substitute = F.exists("_named", lambda f: (f["name"] == F.col("player_name")) & F.coalesce(f["substitute"], F.lit(False)))
    return (
        credits.withColumn("_sub", substitute)
        .join(dim.select("match_id", "season"), "match_id")
        .groupBy("season", "player_name", F.col("fielding_team").alias("team_name"))
        .agg(
            F.count_if(kind.isin("caught", "caught and bowled")).alias("catches"),
            F.count_if(kind == "stumped").alias("stumpings"),
            F.count_if(kind == "run out").alias("run_outs"),
            F.count(F.lit(1)).alias("dismissals"),
            F.count_if("_sub").alias("as_substitute"),
        )
    )
