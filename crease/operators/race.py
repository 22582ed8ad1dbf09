"""The race for the playoffs: league standings after every match day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crease.functions import legal_ball
from crease.functions.ranking import rank_binned
from crease.functions.reference_sql import legal_sql
from crease.operators.deliveries import DELIVERY_FACT_SQL
from crease.operators.matches import MATCH_DIMENSION_SQL, SUPER_OVER_TIE
from crease.operators.quality import FOLD_SQL, fold_name

_FIGURES = ("played", "points", "scored", "faced", "conceded", "bowled")


def _team_matches(dim: DataFrame, fact: DataFrame) -> DataFrame:
    """One row per team and league match: points, and runs and balls on both sides."""
    legal = F.count_if(legal_ball() & (F.col("innings") == 1)), F.count_if(legal_ball() & (F.col("innings") == 2))
    balls = fact.filter(F.col("innings").isin(1, 2)).groupBy("match_id").agg(legal[0].alias("_b1"), legal[1].alias("_b2"))
    league = dim.filter((F.col("match_stage") == "League") & F.col("match_date").isNotNull())
    league = league.withColumns({"_t1": fold_name(F.col("team1")), "_t2": fold_name(F.col("team2")), "_win": fold_name(F.col("match_winner"))})
    league = league.filter(F.col("_t1") != F.col("_t2")).join(balls, "match_id", "left")
    counts = F.col("result_type") != "no_result"
    used = lambda i: F.when(counts, F.when(F.col(f"inn{i}_wickets") >= 10, 120).otherwise(F.coalesce(f"_b{i}", F.lit(0)))).otherwise(0)
    scored = lambda i: F.when(counts, F.coalesce(f"inn{i}_score", F.lit(0))).otherwise(0)
    shared = F.col("result_type").isin("tie", "no_result") | (F.col("match_winner") == SUPER_OVER_TIE)

    def side(own: int, other: int) -> F.Column:
        points = F.when(shared, 1).when(F.col("_win") == F.col(f"_t{own}"), 2).otherwise(0)
        return F.struct(
            F.col(f"_t{own}").alias("team"), F.lit(1).alias("played"), points.alias("points"),
            scored(own).alias("scored"), used(own).alias("faced"), scored(other).alias("conceded"), used(other).alias("bowled"),
        )

    return league.select("season", "match_date", F.inline(F.array(side(1, 2), side(2, 1))))


def qualification_race(dim: DataFrame, fact: DataFrame) -> DataFrame:
    """Points, net run rate and position of every team after each match day of the league stage.

    A team stands in the table from its first match on, also on days on which
    it does not play.  An innings that lost ten wickets counts as 120 balls;
    matches without a result give points but no run rate.
    """
    days = _team_matches(dim, fact).groupBy("season", "match_date", "team").agg(*[F.sum(c).alias(c) for c in _FIGURES]).checkpoint()
    career = Window.partitionBy("season", "team").orderBy("match_date")
    so_far = days.select(
        "season", "team", "match_date", F.lead("match_date").over(career).alias("_next"),
        *[F.sum(c).over(career.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias(c) for c in _FIGURES],
    )
    # A season has at most as many match days as the calendar, so its list of days is small.
    calendar = days.groupBy("season").agg(F.array_sort(F.collect_set("match_date")).alias("_days"))
    until = F.filter("_days", lambda d: (d >= F.col("match_date")) & (F.col("_next").isNull() | (d < F.col("_next"))))
    table = so_far.join(F.broadcast(calendar), "season").withColumn("match_date", F.explode(until))
    rate = F.round(6 * F.try_divide("scored", "faced") - 6 * F.try_divide("conceded", "bowled"), 9)
    table = table.withColumn("net_run_rate", rate).select("season", "match_date", "team", "played", "points", "net_run_rate")
    ranked = rank_binned(table, ["season", "match_date"], F.struct("points", "net_run_rate"), F.col("points"), rank_col="position")
    return ranked.select("season", "match_date", "team", "played", "points", "net_run_rate", "position")


QUALIFICATION_RACE_SQL = f"""
WITH b AS (
  SELECT match_id, count(*) FILTER (WHERE innings = 1 AND {legal_sql()}) AS b1,
         count(*) FILTER (WHERE innings = 2 AND {legal_sql()}) AS b2
  FROM ({DELIVERY_FACT_SQL}) AS f GROUP BY match_id
), m AS (
  SELECT *, {FOLD_SQL.format(x='team1')} AS t1, {FOLD_SQL.format(x='team2')} AS t2, {FOLD_SQL.format(x='match_winner')} AS win,
         result_type <> 'no_result' AS counts,
         result_type IN ('tie', 'no_result') OR match_winner = '{SUPER_OVER_TIE}' AS shared,
         CASE WHEN inn1_wickets >= 10 THEN 120 ELSE coalesce(b1, 0) END AS u1,
         CASE WHEN inn2_wickets >= 10 THEN 120 ELSE coalesce(b2, 0) END AS u2
  FROM ({MATCH_DIMENSION_SQL}) AS d LEFT JOIN b USING (match_id)
  WHERE match_stage = 'League' AND match_date IS NOT NULL
), s AS (
  SELECT season, match_date, t1 AS team, t1, t2, win, counts, shared, inn1_score AS rs, u1 AS bf, coalesce(inn2_score, 0) AS rc, u2 AS bb FROM m
  UNION ALL SELECT season, match_date, t2, t1, t2, win, counts, shared, coalesce(inn2_score, 0), u2, inn1_score, u1 FROM m
), r AS (SELECT * FROM s WHERE t1 <> t2),
days AS (SELECT DISTINCT season, match_date FROM r),
t AS (
  SELECT d.season, d.match_date, r.team, count(*) AS played,
         CAST(sum(CASE WHEN shared THEN 1 WHEN win = r.team THEN 2 ELSE 0 END) AS BIGINT) AS points,
         round(6 * (sum(rs) FILTER (WHERE counts)) / nullif(sum(bf) FILTER (WHERE counts), 0)
             - 6 * (sum(rc) FILTER (WHERE counts)) / nullif(sum(bb) FILTER (WHERE counts), 0), 9) AS net_run_rate
  FROM days AS d JOIN r ON r.season = d.season AND r.match_date <= d.match_date
  GROUP BY d.season, d.match_date, r.team
)
SELECT *, CAST(rank() OVER (PARTITION BY season, match_date ORDER BY points DESC, net_run_rate DESC NULLS LAST) AS INTEGER) AS position FROM t
"""
