"""Typed readers for the raw delivery feed and its two side feeds.

Each reader applies the declared schema instead of inferring one, so a file
that drifts from the declaration fails at read time rather than silently
changing a column's type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crease.schemas import RAW_SCHEMA, REMOVAL_SCHEMA, SCORECARD_SCHEMA


def read_deliveries(spark: SparkSession, path: str) -> DataFrame:
    """Raw deliveries from Parquet, with the declared raw schema."""
    return spark.read.schema(RAW_SCHEMA).parquet(path)


def read_scorecards(spark: SparkSession, path: str) -> DataFrame:
    """Published innings totals from Parquet."""
    return spark.read.schema(SCORECARD_SCHEMA).parquet(path)


def read_match_removals(spark: SparkSession, path: str) -> DataFrame:
    """Match deletion requests from Parquet."""
    return spark.read.schema(REMOVAL_SCHEMA).parquet(path)
