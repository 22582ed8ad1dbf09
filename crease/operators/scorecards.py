"""Scorecard audits: republished totals, key clashes, orphans and run leakage.

Scorecards come from an independent scorer, one row per innings as
published, and may be republished later with a changed total.  The current
version of an innings is its latest publication.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crease.functions import innings_runs, utc_date
from crease.operators.versions import distinct_deliveries

SCORECARD_COLUMNS = ["match_id", "innings", "batting_team", "runs", "wickets", "overs", "published_at"]


def latest_scorecards(scorecards: DataFrame) -> DataFrame:
    """One current row per (match_id, innings).

    Latest published_at wins; equal times go to the larger runs, then the
    larger wickets (NULL lowest), then the smaller batting_team and overs.
    An innings has only a handful of publications, so the window is small.
    """
    order = Window.partitionBy("match_id", "innings").orderBy(
        F.col("published_at").desc_nulls_last(),
        F.col("runs").desc_nulls_last(),
        F.col("wickets").desc_nulls_last(),
        F.col("batting_team").asc_nulls_last(),
        F.col("overs").asc_nulls_last(),
    )
    return (
        scorecards.withColumn("_r", F.row_number().over(order))
        .filter(F.col("_r") == 1)
        .select(*SCORECARD_COLUMNS)
    )


def duplicate_scorecard_keys(scorecards: DataFrame) -> DataFrame:
    """(match_id, innings) keys published more than once, with their copies."""
    return (
        scorecards.groupBy("match_id", "innings")
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") > 1)
    )


def orphan_scorecards(scorecards: DataFrame, raw: DataFrame) -> DataFrame:
    """Scorecard rows whose match has no deliveries at all, repeats kept."""
    matches = raw.select("match_id").filter(F.col("match_id").isNotNull()).distinct()
    return scorecards.join(matches, "match_id", "left_anti").select(*SCORECARD_COLUMNS)


def reconcile_runs(raw: DataFrame, scorecards: DataFrame) -> DataFrame:
    """Innings totals from the deliveries against the published scorecards.

    Every raw row counts, all seasons.  The published total is the latest
    publication, equal times going to the larger total.  Either side may be
    missing; leakage is NULL then.
    """
    fact_runs = (
        raw.filter(F.col("match_id").isNotNull() & F.col("innings").isin(1, 2))
        .groupBy("match_id", "innings")
        .agg(innings_runs(F.sum("runs_off_bat"), F.sum("extras")).alias("fact_runs"))
    )
    published = (
        scorecards.filter(F.col("innings").isin(1, 2))
        .groupBy("match_id", "innings")
        .agg(F.max(F.struct("published_at", "runs")).getField("runs").alias("scorecard_runs"))
    )
    return fact_runs.join(published, ["match_id", "innings"], "full_outer").withColumn(
        "leakage", F.col("fact_runs") - F.col("scorecard_runs")
    )


def scorecard_as_of_load(raw: DataFrame, scorecards: DataFrame) -> DataFrame:
    """Innings totals of every match file load beside the scorecard in force when it was loaded.

    Exact repeats collapse within a load.  Of scorecards published at the same
    time, the one with more runs holds, as in `latest_scorecards`.

    Only the newest scorecard of each innings and day is carried forward to later
    days, and a load meets single scorecards of its own day alone.  So no task
    sorts all loads and scorecards of a match, however often it is published.
    """
    keys = ["match_id", "innings", "day"]
    loads = (
        distinct_deliveries(raw.filter(F.col("match_id").isNotNull()))
        .groupBy("match_id", "source_file", "loaded_at", "innings")
        .agg(innings_runs(F.sum("runs_off_bat"), F.sum("extras")).cast("long").alias("load_runs"))
        .withColumn("day", utc_date(F.col("loaded_at")))
    )
    published = (
        scorecards.groupBy("match_id", "innings", "published_at")
        .agg(F.max("runs").alias("runs"))
        .select("match_id", "innings", utc_date(F.col("published_at")).alias("day"), F.struct("published_at", "runs").alias("card"))
    )
    daily = published.groupBy(*keys).agg(F.max("card").alias("card"))
    asked = loads.select(*keys, F.lit(None).cast(daily.schema["card"].dataType).alias("card")).distinct()
    before = Window.partitionBy("match_id", "innings").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        daily.unionByName(asked)
        .groupBy(*keys)
        .agg(F.max("card").alias("card"))
        .select(*keys, F.max("card").over(before).alias("earlier"))
    )
    same_day = (
        loads.select(*keys, "loaded_at").distinct()
        .join(published, keys)
        .filter(F.col("card.published_at") <= F.col("loaded_at"))
        .groupBy(*keys, "loaded_at")
        .agg(F.max("card").alias("today"))
    )
    card = F.coalesce("today", "earlier")
    return (
        loads.join(carried, keys, "left")
        .join(same_day, [*keys, "loaded_at"], "left")
        .select(
            "match_id", "source_file", "loaded_at", "innings", "load_runs",
            card["runs"].alias("scorecard_runs"), card["published_at"].alias("published_at"),
            (F.col("load_runs") - card["runs"]).alias("leakage"),
        )
    )


LATEST_SCORECARDS_SQL = """
SELECT match_id, innings, batting_team, runs, wickets, overs, published_at FROM (
  SELECT *, row_number() OVER (PARTITION BY match_id, innings
      ORDER BY published_at DESC NULLS LAST, runs DESC NULLS LAST, wickets DESC NULLS LAST,
               batting_team ASC NULLS LAST, overs ASC NULLS LAST) AS r
  FROM scorecards) WHERE r = 1
"""

SCORECARD_AS_OF_LOAD_SQL = """
WITH l AS (
  SELECT match_id, source_file, loaded_at, innings,
         CAST(coalesce(sum(runs_off_bat), 0) + coalesce(sum(extras), 0) AS BIGINT) AS load_runs
  FROM (SELECT DISTINCT * FROM deliveries WHERE match_id IS NOT NULL)
  GROUP BY match_id, source_file, loaded_at, innings
)
SELECT l.*, s.runs AS scorecard_runs, s.published_at, load_runs - s.runs AS leakage
FROM l LEFT JOIN scorecards AS s
  ON s.match_id = l.match_id AND s.innings = l.innings AND s.published_at <= l.loaded_at
QUALIFY row_number() OVER (PARTITION BY l.match_id, source_file, loaded_at, l.innings
                           ORDER BY s.published_at DESC, s.runs DESC) = 1
"""

DUPLICATE_SCORECARD_KEYS_SQL = """
SELECT match_id, innings, count(*) AS copies FROM scorecards
GROUP BY match_id, innings HAVING count(*) > 1
"""

ORPHAN_SCORECARDS_SQL = """
SELECT s.* FROM scorecards AS s
WHERE NOT EXISTS (SELECT 1 FROM deliveries AS d WHERE d.match_id = s.match_id)
"""

RECONCILE_RUNS_SQL = """
WITH f AS (
  SELECT match_id, innings,
         CAST(coalesce(sum(runs_off_bat), 0) + coalesce(sum(extras), 0) AS BIGINT) AS fact_runs
  FROM deliveries WHERE match_id IS NOT NULL AND innings IN (1, 2)
  GROUP BY match_id, innings
), s AS (
  SELECT match_id, innings, arg_max(runs, (published_at, runs)) AS scorecard_runs
  FROM scorecards WHERE innings IN (1, 2) GROUP BY match_id, innings
)
SELECT coalesce(f.match_id, s.match_id) AS match_id, coalesce(f.innings, s.innings) AS innings,
       f.fact_runs, s.scorecard_runs, f.fact_runs - s.scorecard_runs AS leakage
FROM f FULL OUTER JOIN s ON f.match_id = s.match_id AND f.innings = s.innings
"""
