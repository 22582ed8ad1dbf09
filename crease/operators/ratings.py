"""Team strength ratings (Elo) updated match by match in date order.

Each rated match moves both teams' ratings by K times the gap between the
result and the result the current ratings expected.  The update needs the
ratings as they stand after every earlier match, so the matches form one
ordered chain and cannot be rated in parallel.

The job keeps Spark doing everything else: the per-team counts and dates
are a plain aggregation, and the matches are sorted by a range-partitioned
shuffle and written to the shared checkpoint folder in `chunk_matches`
slices.  The chain then walks the slices in order, one task per slice,
carrying only the ratings (one number per team) from one slice to the next;
no task or driver ever holds more than one slice of matches.  A lost
executor re-runs only its slice, from the checkpoint.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

START_RATING = 1500.0
K_FACTOR = 20.0


def rated_matches(dim: DataFrame) -> DataFrame:
    """Matches that take part, with team1's actual score s (1 win, 0 loss, 0.5 otherwise)."""
    s = (
        F.when(F.col("match_winner") == F.col("team1"), F.lit(1.0))
        .when(F.col("match_winner") == F.col("team2"), F.lit(0.0))
        .otherwise(F.lit(0.5))
    )
    return dim.filter(
        F.col("match_date").isNotNull()
        & F.col("team1").isNotNull()
        & F.col("team2").isNotNull()
        & (F.col("team1") != F.col("team2"))
        & ~F.col("result_type").eqNullSafe(F.lit("no_result"))
    ).select("match_date", "match_id", "team1", "team2", s.alias("s"))


def _rate_slice(ratings: dict, start: float, k: float):
    def run(rows):
        state = dict(ratings)
        touched = set()
        for r in rows:
            r1 = state.get(r.team1, start)
            r2 = state.get(r.team2, start)
            e = 1.0 / (1.0 + 10.0 ** ((r2 - r1) / 400.0))
            d = k * (r.s - e)
            state[r.team1] = r1 + d
            state[r.team2] = r2 - d
            touched.add(r.team1)
            touched.add(r.team2)
        return [(t, state[t]) for t in touched]

    return run


def team_elo_ratings(
    dim: DataFrame,
    k: float = K_FACTOR,
    start: float = START_RATING,
    chunk_matches: int = 500_000,
) -> DataFrame:
    """One row per rated team: rating after all matches, matches rated, last match date.

    Matches are taken in match_date then match_id order; no-results are
    skipped.  Every team starts at `start`.
    """
    spark = dim.sparkSession
    m = rated_matches(dim).checkpoint(eager=True)
    sides = m.select(F.col("team1").alias("team"), "match_date").unionByName(
        m.select(F.col("team2").alias("team"), "match_date")
    )
    stats = sides.groupBy("team").agg(
        F.count(F.lit(1)).alias("matches_rated"), F.max("match_date").alias("last_match_date")
    )
    n = m.count()
    slices = max(1, math.ceil(n / chunk_matches))
    ordered = (
        m.repartitionByRange(slices, "match_date", "match_id")
        .sortWithinPartitions("match_date", "match_id")
        .checkpoint(eager=True)
    )
    rdd = ordered.rdd
    ratings: dict = {}
    for p in range(rdd.getNumPartitions()):
        for team, rating in spark.sparkContext.runJob(rdd, _rate_slice(ratings, start, k), [p]):
            ratings[team] = rating
    schema = T.StructType([T.StructField("team", T.StringType()), T.StructField("rating", T.DoubleType())])
    final = spark.createDataFrame(list(ratings.items()), schema)
    return final.join(stats, "team").select("team", "rating", "matches_rated", "last_match_date")
