"""Ground reports: scoring, chasing bias, par scores and phase scoring.

The season-and-ground table is the venue view of the analytics database.
Averages and percentages round half up from exact sums, and the labels
read the unrounded values with inclusive limits, so an average of 194.95
shows as 195.0 but is still a balanced surface.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.functions import half_up_ratio, hundredths_ratio, legal_ball
from crease.functions.ranking import rank_desc_binned
from crease.functions.reference_sql import half_up_sql, hundredths_sql, legal_sql
from crease.operators.deliveries import DELIVERY_FACT_SQL
from crease.operators.matches import MATCH_DIMENSION_SQL


def _venue_sums(dim: DataFrame, keys: list[str]) -> DataFrame:
    return dim.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_matches"),
        F.sum("inn1_score").alias("_s1"),
        F.count("inn1_score").alias("_c1"),
        F.sum("inn2_score").alias("_s2"),
        F.count("inn2_score").alias("_c2"),
        F.sum("is_chasing_win").alias("_wins"),
    )


def pitch_archetype(high: int = 195, low: int = 165):
    """Label from the unrounded first-innings mean, compared exactly."""
    s, c = F.col("_s1"), F.col("_c1")
    return (
        F.when((c > 0) & (s >= c * high), "High-Scoring Track")
        .when((c > 0) & (s <= c * low), "Low-Scoring / Bowling Track")
        .otherwise("Balanced Surface")
    )


def venue_chase_bias(strong: int = 60, weak: int = 40):
    """Label from the unrounded chasing win percentage, compared exactly."""
    w, m = F.col("_wins") * 100, F.col("_matches")
    return (
        F.when(w >= m * strong, "Strong Chasing Advantage")
        .when(w <= m * weak, "Defending Advantage")
        .otherwise("Neutral / Toss Independent")
    )


def venue_intelligence(dim: DataFrame) -> DataFrame:
    """Per season and ground: matches, innings averages, chase rate and labels.

    Grounds compare exactly, so spellings are separate groups and NULL is a
    group.  Ties and no-results count in the chase rate's denominator; a
    missing second innings is left out of its average.
    """
    g = _venue_sums(dim, ["season", "venue"])
    return g.select(
        "season",
        "venue",
        F.col("_matches").alias("total_matches"),
        half_up_ratio(F.col("_s1"), F.col("_c1"), 1, 1).alias("avg_1st_innings_score"),
        half_up_ratio(F.col("_s2"), F.col("_c2"), 1, 1).alias("avg_2nd_innings_score"),
        half_up_ratio(F.col("_wins"), F.col("_matches"), 100, 1).alias("chasing_win_pct"),
        pitch_archetype().alias("pitch_archetype"),
        venue_chase_bias().alias("venue_chase_bias"),
    )


def venue_par_scores(dim: DataFrame) -> DataFrame:
    """Per ground over all seasons: par score, chase average, gap and chase rate.

    Computed over the matches directly, not from per-season averages.  The
    gap is the difference of the two rounded averages.
    """
    g = _venue_sums(dim, ["venue"])
    t1 = hundredths_ratio(F.col("_s1"), F.col("_c1"), 1, 1)
    t2 = hundredths_ratio(F.col("_s2"), F.col("_c2"), 1, 1)
    return g.select(
        "venue",
        F.col("_matches").alias("matches"),
        (t1 / 10.0).alias("avg_inn1"),
        (t2 / 10.0).alias("avg_inn2"),
        ((t1 - t2) / 10.0).alias("innings_gap"),
        half_up_ratio(F.col("_wins"), F.col("_matches"), 100, 1).alias("chasing_win_pct"),
    )


def venue_season_ranking(dim: DataFrame) -> DataFrame:
    """Grounds ranked within each season by first-innings average, highest first.

    Equal unrounded averages share a rank.  The rank is computed in integer
    bins of the average, so no task holds a whole season's grounds.
    """
    g = _venue_sums(dim, ["season", "venue"])
    mean = F.col("_s1") / F.col("_c1")
    ranked = rank_desc_binned(g, ["season"], F.when(F.col("_c1") > 0, mean), 1.0, "rank")
    return ranked.select(
        "season",
        "venue",
        F.col("_matches").alias("total_matches"),
        half_up_ratio(F.col("_s1"), F.col("_c1"), 1, 1).alias("avg_1st_innings_score"),
        "rank",
    )


def venue_phase_scoring(fact: DataFrame) -> DataFrame:
    """Run rate and balls per wicket at each ground in each match phase.

    Only the two regular innings count.  The busiest grounds are handled by
    the map-side combine of the aggregate, so a hot ground costs no more
    than one partial row per task.
    """
    g = (
        fact.filter(F.col("innings").isin(1, 2))
        .groupBy("venue", "match_phase")
        .agg(
            F.sum("total_runs").alias("runs"),
            F.count_if(legal_ball()).alias("legal_balls"),
            F.count("wicket_type").alias("wickets"),
        )
    )
    return g.select(
        "venue",
        "match_phase",
        "runs",
        "legal_balls",
        "wickets",
        half_up_ratio(F.col("runs"), F.col("legal_balls"), 6, 2).alias("run_rate"),
        half_up_ratio(F.col("legal_balls"), F.col("wickets"), 1, 2).alias("balls_per_wicket"),
    )


def chase_outcome_by_target(dim: DataFrame, width: int = 20) -> DataFrame:
    """How often chases succeed per season and band of first-innings score.

    Only decided matches (won by runs or by wickets) count.
    """
    decided = dim.filter(F.col("result_type").isin("wickets", "runs"))
    band = (F.floor(F.col("inn1_score") / F.lit(width)) * width).cast("int")
    g = decided.groupBy("season", band.alias("band_start")).agg(
        F.count(F.lit(1)).alias("matches"),
        F.count_if(F.col("result_type") == "wickets").alias("chases_won"),
    )
    return g.withColumn(
        "chase_win_pct", half_up_ratio(F.col("chases_won"), F.col("matches"), 100, 1)
    )


_VENUE_SUMS_SQL = """
count(*) AS m, sum(inn1_score) AS s1, count(inn1_score) AS c1,
sum(inn2_score) AS s2, count(inn2_score) AS c2, sum(is_chasing_win) AS wins
"""

VENUE_INTELLIGENCE_SQL = f"""
WITH g AS (
  SELECT season, venue, {_VENUE_SUMS_SQL}
  FROM ({MATCH_DIMENSION_SQL}) AS d GROUP BY season, venue
)
SELECT season, venue, m AS total_matches,
       {half_up_sql('s1', 'c1', 1, 1)} AS avg_1st_innings_score,
       {half_up_sql('s2', 'c2', 1, 1)} AS avg_2nd_innings_score,
       {half_up_sql('wins', 'm', 100, 1)} AS chasing_win_pct,
       CASE WHEN s1 * 1.0 / c1 >= 195 THEN 'High-Scoring Track'
            WHEN s1 * 1.0 / c1 <= 165 THEN 'Low-Scoring / Bowling Track'
            ELSE 'Balanced Surface' END AS pitch_archetype,
       CASE WHEN wins * 100.0 / m >= 60 THEN 'Strong Chasing Advantage'
            WHEN wins * 100.0 / m <= 40 THEN 'Defending Advantage'
            ELSE 'Neutral / Toss Independent' END AS venue_chase_bias
FROM g
"""

VENUE_PAR_SCORES_SQL = f"""
WITH g AS (
  SELECT venue, {_VENUE_SUMS_SQL} FROM ({MATCH_DIMENSION_SQL}) AS d GROUP BY venue
)
SELECT venue, m AS matches,
       {hundredths_sql('s1', 'c1', 1, 1)} / 10.0 AS avg_inn1,
       {hundredths_sql('s2', 'c2', 1, 1)} / 10.0 AS avg_inn2,
       ({hundredths_sql('s1', 'c1', 1, 1)} - {hundredths_sql('s2', 'c2', 1, 1)}) / 10.0 AS innings_gap,
       {half_up_sql('wins', 'm', 100, 1)} AS chasing_win_pct
FROM g
"""

VENUE_SEASON_RANKING_SQL = f"""
WITH g AS (
  SELECT season, venue, {_VENUE_SUMS_SQL}
  FROM ({MATCH_DIMENSION_SQL}) AS d GROUP BY season, venue
)
SELECT a.season, a.venue, a.m AS total_matches,
       {half_up_sql('a.s1', 'a.c1', 1, 1)} AS avg_1st_innings_score,
       CAST(1 + (SELECT count(*) FROM g AS b
                 WHERE b.season = a.season AND b.s1 * a.c1 > a.s1 * b.c1) AS INTEGER) AS rank
FROM g AS a
"""

VENUE_PHASE_SCORING_SQL = f"""
WITH g AS (
  SELECT venue, match_phase, sum(total_runs) AS runs,
         count(*) FILTER (WHERE {legal_sql()}) AS legal_balls,
         count(wicket_type) AS wickets
  FROM ({DELIVERY_FACT_SQL}) AS f WHERE innings IN (1, 2)
  GROUP BY venue, match_phase
)
SELECT venue, match_phase, runs, legal_balls, wickets,
       {half_up_sql('runs', 'legal_balls', 6, 2)} AS run_rate,
       {half_up_sql('legal_balls', 'wickets', 1, 2)} AS balls_per_wicket
FROM g
"""

CHASE_OUTCOME_BY_TARGET_SQL = f"""
WITH g AS (
  SELECT season, CAST(floor(inn1_score / 20) * 20 AS INTEGER) AS band_start,
         count(*) AS matches, count(*) FILTER (WHERE result_type = 'wickets') AS chases_won
  FROM ({MATCH_DIMENSION_SQL}) AS d
  WHERE result_type IN ('wickets', 'runs')
  GROUP BY 1, 2
)
SELECT season, band_start, matches, chases_won,
       {half_up_sql('chases_won', 'matches', 100, 1)} AS chase_win_pct
FROM g
"""
