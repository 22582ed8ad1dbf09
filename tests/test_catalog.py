"""Stored tables: replacing, views, deletions; and how good the estimates and models are."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from crease.plans import jobs
from crease.schemas import FACT_COLUMNS
from crease.session import ensure_database
from crease.sources import catalog
from tests.fixtures import frame, innings_rows
from tests.oracle import data_dir


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.mark.parametrize("options", [{}, {"partition_by": ["season", "part"], "bucket_by": (4, "id"), "sort_by": ["id"]}])
def test_a_failed_write_leaves_the_old_table(spark, options):
    table = f"{ensure_database(spark, 'replacing')}.scores{len(options)}"
    season = F.when(F.col("id") % 3 == 0, "2025/26").when(F.col("id") % 3 == 1, "2024")
    first = spark.range(30).select("id", season.alias("season"), (F.col("id") % 2).alias("part"))
    catalog.replace_table(spark, first, table, **options)
    assert rows_of(spark.table(table)) == rows_of(first)
    broken = first.withColumn("id", F.when(F.col("id") == 29, F.raise_error(F.lit("unreadable row")).cast("long")).otherwise(F.col("id")))
    with pytest.raises(PySparkException):
        catalog.replace_table(spark, broken, table, **options)
    assert rows_of(spark.table(table)) == rows_of(first)
    second = first.where("season <> '2024'").withColumn("id", F.col("id") + 100)
    catalog.replace_table(spark, second, table, **options)
    assert rows_of(spark.table(table)) == rows_of(second)
    assert spark.table(table).where("season = '2025/26'").count() == 10


def test_views_equal_their_reports(spark):
    folder = data_dir("sf0.001")
    jobs.publish_analytic_views(spark, folder, "published")
    assert rows_of(spark.table(f"published.{catalog.VENUE_VIEW}")) == rows_of(jobs.venue_intelligence(spark, folder))
    assert rows_of(spark.table(f"published.{catalog.PRESSURE_VIEW}")) == rows_of(jobs.death_pressure_summary(spark, folder))


def test_lookup_layout_returns_the_fact(spark):
    folder = data_dir("sf0.001")
    for _ in range(2):
        stored = jobs.write_fact_lookup_layout(spark, folder, "layout")
        assert stored.columns == list(FACT_COLUMNS)
        assert rows_of(stored) == rows_of(jobs.build_delivery_fact(spark, folder))


def test_deleted_matches_leave_both_tables(spark):
    rows = [r for match in (1, 2, 3) for r in innings_rows(match, 1, "Reds", "Blues", 30) + innings_rows(match, 2, "Blues", "Reds", 20)]
    catalog.store_star_tables(spark, frame(spark, rows), "deleting")
    asked = spark.createDataFrame([(2,), (2,), (9,), (None,)], "match_id long")
    assert rows_of(catalog.cascade_delete(spark, "deleting", asked)) == [("dim_matches", 3, 1, 2), ("fact_deliveries", 36, 12, 24)]
    files = sorted(spark.table("deleting.fact_deliveries").inputFiles())
    assert rows_of(catalog.cascade_delete(spark, "deleting", asked)) == [("dim_matches", 2, 0, 2), ("fact_deliveries", 24, 0, 24)]
    assert sorted(spark.table("deleting.fact_deliveries").inputFiles()) == files
    assert spark.table("deleting.fact_deliveries").where("match_id = 2").count() == 0


def test_models_beat_their_baselines(spark):
    folder = data_dir("sf0.01")
    chase = jobs.chase_model_quality(spark, folder).first()
    assert chase["model_log_loss"] <= 0.8 * chase["base_log_loss"]
    projection = jobs.projection_quality(spark, folder).first()
    assert projection["model_mae"] < projection["double_score_mae"]
