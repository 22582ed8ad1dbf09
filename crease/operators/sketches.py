"""Approximate counts, quartiles and heavy hitters in one pass over the feed.

Distinct counts use Theta sketches: each task folds its rows into a sketch
of at most `nominal_entries` hashes, and the sketches merge in the final
aggregate, so no value list ever crosses the network.  A Theta sketch keeps
every hash until it holds `nominal_entries` of them, so counts below that
are exact; above it the relative standard error is 1/sqrt(nominal_entries),
0.8% at the default 2**14.  Names from several columns are counted together
by merging one sketch per column rather than exploding the rows.

Quartiles use percentile_approx, whose per-task summaries merge the same
way; every returned value is one of the inputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.operators.deliveries import DELIVERY_FACT_SQL

LG_NOMINAL_ENTRIES = 14
PLAYER_COLUMNS = ("striker", "non_striker", "bowler")
TEAM_COLUMNS = ("batting_team", "bowling_team")


def sketch(col: str, lg: int) -> F.Column:
    """Sketch of a column's values; as text after a mark, since sketches leave out empty strings."""
    return F.theta_sketch_agg(F.concat(F.lit("="), F.col(col).cast("string")), lg)


def _union_estimate(sketches: list[F.Column], lg: int) -> F.Column:
    acc = sketches[0]
    for s in sketches[1:]:
        acc = F.theta_union(acc, s, lg)
    return F.theta_sketch_estimate(acc).cast("long")


def approx_dataset_counts(raw: DataFrame, lg_nominal_entries: int = LG_NOMINAL_ENTRIES) -> DataFrame:
    """Exact row count and sketched distinct matches, players and grounds.

    Players are the names seen as striker, non-striker or bowler, counted
    once however many roles they play; NULLs are not counted.
    """
    lg = lg_nominal_entries
    sketches = raw.agg(
        F.count(F.lit(1)).alias("rows"),
        sketch("match_id", lg).alias("_m"),
        sketch("venue", lg).alias("_v"),
        *[sketch(c, lg).alias(f"_p{i}") for i, c in enumerate(PLAYER_COLUMNS)],
    )
    return sketches.select(
        "rows",
        _union_estimate([F.col("_m")], lg).alias("distinct_matches"),
        _union_estimate([F.col(f"_p{i}") for i in range(len(PLAYER_COLUMNS))], lg).alias("distinct_players"),
        _union_estimate([F.col("_v")], lg).alias("distinct_venues"),
    )


def approx_distinct_players_by_season(
    fact: DataFrame, lg_nominal_entries: int = LG_NOMINAL_ENTRIES
) -> DataFrame:
    """Sketched distinct players and teams per season of the delivery fact."""
    lg = lg_nominal_entries
    g = fact.groupBy("season").agg(
        *[sketch(c, lg).alias(f"_p{i}") for i, c in enumerate(PLAYER_COLUMNS)],
        *[sketch(c, lg).alias(f"_t{i}") for i, c in enumerate(TEAM_COLUMNS)],
    )
    return g.select(
        "season",
        _union_estimate([F.col(f"_p{i}") for i in range(len(PLAYER_COLUMNS))], lg).alias("players"),
        _union_estimate([F.col(f"_t{i}") for i in range(len(TEAM_COLUMNS))], lg).alias("teams"),
    )


def approx_innings_score_quantiles(dim: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Quartiles of first-innings scores and the median chase score per ground.

    Grounds are grouped by their exact name, NULL as a group of its own, and
    kept when at least one first innings has a score.  matches counts every
    match at the ground.  The rank error of each value is at most
    1/accuracy of the ground's scores.
    """
    q = dim.groupBy("venue").agg(
        F.count(F.lit(1)).alias("matches"),
        F.count("inn1_score").alias("_scored"),
        F.percentile_approx("inn1_score", [0.25, 0.5, 0.75], accuracy).alias("_inn1"),
        F.percentile_approx("inn2_score", 0.5, accuracy).alias("inn2_p50"),
    )
    return q.filter(F.col("_scored") > 0).select(
        "venue",
        "matches",
        F.col("_inn1")[0].cast("int").alias("inn1_p25"),
        F.col("_inn1")[1].cast("int").alias("inn1_p50"),
        F.col("_inn1")[2].cast("int").alias("inn1_p75"),
        F.col("inn2_p50").cast("int").alias("inn2_p50"),
    )


def approx_top_run_scorers(raw: DataFrame, phi: float = 0.0005) -> DataFrame:
    """Batters whose runs off the bat exceed phi of all runs in the feed.

    Runs are summed per striker with a map-side partial aggregate, so even a
    batter holding a large share of all rows costs one partial row per task.
    The total is a scalar subquery over the same per-striker sums, so the
    feed is scanned once.  The sums are exact, which meets every bound of a
    heavy-hitter sketch with phi: all batters above phi of the total appear,
    none below half of it, and no estimate is above the true runs.
    """
    if not 0 < phi < 1:
        raise ValueError("phi must lie between 0 and 1")
    per = raw.groupBy(F.col("striker").alias("player_name")).agg(
        F.sum(F.coalesce(F.col("runs_off_bat"), F.lit(0))).cast("long").alias("runs_estimate")
    )
    total = per.agg(F.sum("runs_estimate")).scalar()
    return per.filter(F.col("runs_estimate") > F.lit(phi) * total)


# Reference SQL: the exact values the estimates approximate.  The distinct
# counts are exact below 2**14 names and, at test sizes, equal these.
APPROX_DATASET_COUNTS_SQL = """
SELECT count(*) AS rows,
       count(DISTINCT match_id) AS distinct_matches,
       (SELECT count(DISTINCT p) FROM (
          SELECT striker AS p FROM deliveries UNION ALL SELECT non_striker FROM deliveries
          UNION ALL SELECT bowler FROM deliveries) AS names) AS distinct_players,
       count(DISTINCT venue) AS distinct_venues
FROM deliveries
"""

APPROX_DISTINCT_PLAYERS_BY_SEASON_SQL = f"""
WITH f AS ({DELIVERY_FACT_SQL}),
p AS (SELECT season, striker AS name FROM f UNION ALL SELECT season, non_striker FROM f
      UNION ALL SELECT season, bowler FROM f),
t AS (SELECT season, batting_team AS name FROM f UNION ALL SELECT season, bowling_team FROM f),
ps AS (SELECT season, count(DISTINCT name) AS players FROM p GROUP BY season),
ts AS (SELECT season, count(DISTINCT name) AS teams FROM t GROUP BY season)
SELECT ps.season, ps.players, ts.teams FROM ps JOIN ts ON ps.season IS NOT DISTINCT FROM ts.season
"""

EXACT_TOP_RUN_SCORERS_SQL = """
WITH per AS (SELECT striker AS player_name, sum(coalesce(runs_off_bat, 0)) AS runs
             FROM deliveries GROUP BY striker),
tot AS (SELECT sum(runs) AS r FROM per)
SELECT player_name, CAST(runs AS BIGINT) AS runs_estimate FROM per, tot
WHERE player_name IS NOT NULL AND runs > 0.0005 * r
"""
