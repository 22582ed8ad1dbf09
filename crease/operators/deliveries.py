"""The delivery fact: every kept raw delivery with four derived columns.

Building the fact is a filter and a projection, so it never shuffles; the
season filter is written so that Parquet can skip row groups.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crease.functions import season_key
from crease.schemas import DEFAULT_SEASONS, FACT_COLUMNS


def season_filter(seasons: Iterable[str]) -> Column:
    """Predicate keeping rows whose season starts with one of `seasons`.

    The prefix test is what Parquet can push down; the exact test on the
    first four characters keeps the meaning precise.
    """
    seasons = [str(s) for s in seasons]
    if not seasons:
        return F.lit(False)
    prefix = F.col("season").startswith(seasons[0])
    for s in seasons[1:]:
        prefix = prefix | F.col("season").startswith(s)
    return prefix & season_key().isin(*seasons)


def keep_seasons(raw: DataFrame, seasons: Iterable[str] = DEFAULT_SEASONS) -> DataFrame:
    """Raw rows of the chosen seasons, with season cut to four characters.

    '2025/26' counts as '2025'; a NULL season is dropped.  Repeated rows and
    re-issued files all stay.
    """
    return raw.filter(season_filter(seasons)).withColumn("season", season_key())


def with_delivery_metrics(df: DataFrame) -> DataFrame:
    """Adds over_number, match_phase, is_pressure_ball and total_runs.

    Overs count from 0, so overs 16 to 20 are over_number 15 to 19.  The
    phase ignores the innings, so super-over balls are Powerplay.  The
    pressure flag marks the last five overs of the second innings.
    """
    over = F.floor(F.col("ball")).cast("int")
    return df.withColumns(
        {
            "over_number": over,
            "match_phase": F.when(over < 6, "Powerplay")
            .when(over >= 15, "Death")
            .otherwise("Middle"),
            "is_pressure_ball": F.when((F.col("innings") == 2) & (over >= 15), 1).otherwise(0),
            "total_runs": F.col("runs_off_bat") + F.col("extras"),
        }
    )


def build_delivery_fact(raw: DataFrame, seasons: Iterable[str] = DEFAULT_SEASONS) -> DataFrame:
    """The delivery fact of the chosen seasons: one row per kept raw row."""
    return with_delivery_metrics(keep_seasons(raw, seasons)).select(*FACT_COLUMNS)


# Reference SQL (DuckDB dialect, over a table or view named deliveries) for
# the kept rows and the delivery fact with the default seasons.
KEPT_DELIVERIES_SQL = """
SELECT * REPLACE (substr(season, 1, 4) AS season)
FROM deliveries
WHERE substr(season, 1, 4) IN ('2024', '2025', '2026')
"""

DELIVERY_FACT_SQL = f"""
SELECT *,
       CAST(floor(ball) AS INTEGER) AS over_number,
       CASE WHEN floor(ball) < 6 THEN 'Powerplay'
            WHEN floor(ball) >= 15 THEN 'Death'
            ELSE 'Middle' END AS match_phase,
       CASE WHEN innings = 2 AND floor(ball) >= 15 THEN 1 ELSE 0 END AS is_pressure_ball,
       runs_off_bat + extras AS total_runs
FROM ({KEPT_DELIVERIES_SQL}) AS kept
"""
