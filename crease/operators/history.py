"""Every version of each match's result, with the period in which it was in force."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crease.operators.deliveries import keep_seasons
from crease.operators.matches import match_summary, with_match_result
from crease.operators.versions import distinct_deliveries
from crease.schemas import DEFAULT_SEASONS, DIM_COLUMNS, RAW_COLUMNS

RESULT_COLUMNS = [c for c in DIM_COLUMNS if c != "match_stage"]


def load_results(raw: DataFrame, seasons: Iterable[str] = DEFAULT_SEASONS) -> DataFrame:
    """(match_id, loaded_at, result) of every load; `result` is NULL if no row lies in the chosen seasons."""
    rows = raw.where("match_id IS NOT NULL").select(*RAW_COLUMNS)
    # Each load is summed up as if it were a match of its own.
    load = F.struct("match_id", "loaded_at")
    summary = with_match_result(match_summary(keep_seasons(distinct_deliveries(rows), seasons).withColumn("match_id", load)))
    results = summary.select(
        "match_id.match_id",
        "match_id.loaded_at",
        F.struct(*[F.col(f"match_id.{c}" if c == "match_id" else c).alias(c) for c in RESULT_COLUMNS]).alias("result"),
    )
    loads = rows.select("match_id", "loaded_at").distinct()
    return loads.join(results, ["match_id", "loaded_at"], "left")


def match_history(raw: DataFrame, removals: DataFrame, seasons: Iterable[str] = DEFAULT_SEASONS) -> DataFrame:
    """The match dimension's result columns with valid_from (included) and valid_to (excluded, NULL while in force).

    A load that changes nothing opens no period.  A removal ends a match for
    good, even if it is loaded again.  To see the results as a report of time t
    saw them, keep the rows with valid_from <= t and valid_to NULL or > t.
    The windows run over loads, of which a match has a few, not over deliveries.
    """
    by_load = Window.partitionBy("match_id").orderBy("loaded_at")
    changes = (
        load_results(raw, seasons)
        .withColumn("_before", F.lag("result").over(by_load))
        # Before its first load a match has no result either.
        .where(~F.col("result").eqNullSafe(F.col("_before")))
        .withColumn("_next", F.lead("loaded_at").over(by_load))
    )
    removed = removals.groupBy("match_id").agg(F.min("requested_at").alias("_removed"))
    return (
        changes.where("result IS NOT NULL")
        .join(removed, "match_id", "left")
        .where("_removed IS NULL OR loaded_at < _removed")
        .select("result.*", F.col("loaded_at").alias("valid_from"), F.least("_next", "_removed").alias("valid_to"))
    )
