"""Stored star tables: build, load into typed tables, publish views, lay out, delete.

Tables are managed tables of a catalog database.  A job that replaces a
table writes the new version under a new name first and then swaps it in,
so a failed run never leaves a half-written table behind, and a table is
never overwritten while it is being read.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.operators.deliveries import DELIVERY_FACT_SQL, build_delivery_fact
from crease.operators.matches import MATCH_DIMENSION_SQL, build_match_dimension
from crease.operators.quality import QUARANTINE_INVALID_DELIVERIES_SQL, split_valid
from crease.schemas import (
    DEFAULT_SEASONS,
    DIM_DEFAULTS,
    DIM_FIELDS,
    DIM_MAX_LENGTH,
    FACT_COLUMNS,
    FACT_DEFAULTS,
    FACT_MAX_LENGTH,
    FACT_STORED_COLUMNS,
    FACT_SCHEMA,
    sql_type,
)
from crease.session import ensure_database

log = logging.getLogger(__name__)

DIM_TABLE = "dim_matches"
FACT_TABLE = "fact_deliveries"


def dimension_order(dim: DataFrame) -> DataFrame:
    """The dimension sorted by season, match date (NULL last) and match id."""
    return dim.orderBy(F.col("season").asc(), F.col("match_date").asc_nulls_last(), F.col("match_id").asc())


def replace_table(spark: SparkSession, df: DataFrame, table: str, **write_options) -> None:
    """Writes df as `table`, replacing any earlier version.

    The table is written under a staging name and renamed once the write is
    done, so a failed run leaves the old table in place.  The partitions of a
    partitioned table are then registered where the rename moved them.
    `write_options` may hold partition_by, bucket_by (n, column), sort_by and
    Parquet options.
    """
    db, name = table.split(".", 1)
    target = f"{db}.`_{name}_{uuid.uuid4().hex[:12]}`"
    writer = df.write.format("parquet").mode("errorifexists")
    if write_options.get("partition_by"):
        writer = writer.partitionBy(*write_options["partition_by"])
    if write_options.get("bucket_by"):
        n, col = write_options["bucket_by"]
        writer = writer.bucketBy(n, col)
        if write_options.get("sort_by"):
            writer = writer.sortBy(*write_options["sort_by"])
    for k, v in write_options.get("options", {}).items():
        writer = writer.option(k, v)
    writer.saveAsTable(target)
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.sql(f"ALTER TABLE {target} RENAME TO {table}")
    if write_options.get("partition_by"):
        spark.sql(f"MSCK REPAIR TABLE {table}")


def _row_counts(spark: SparkSession, database: str, tables: Iterable[str]) -> DataFrame:
    parts = [
        spark.table(f"{database}.{t}").agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(t).alias("table_name"), "row_count"
        )
        for t in tables
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def store_star_tables(
    spark: SparkSession,
    raw: DataFrame,
    database: str,
    seasons: Iterable[str] = DEFAULT_SEASONS,
    location: str | None = None,
) -> DataFrame:
    """Builds and stores the dimension and the fact; returns their row counts.

    The dimension is stored sorted by season, date and match id.  Running
    twice on the same input gives the same tables.
    """
    seasons = list(seasons)
    ensure_database(spark, database, location)
    replace_table(spark, dimension_order(build_match_dimension(raw, seasons)), f"{database}.{DIM_TABLE}")
    replace_table(spark, build_delivery_fact(raw, seasons), f"{database}.{FACT_TABLE}")
    counts = _row_counts(spark, database, [DIM_TABLE, FACT_TABLE])
    for row in counts.collect():
        log.info("stored %s.%s with %d rows", database, row.table_name, row.row_count)
    return counts


def _ddl_columns(fields, max_length: dict, defaults: dict) -> str:
    cols = []
    for name, dtype in fields:
        # Text lengths are declared in the comment only: enforcing them would
        # reject rows, and constraint_violations reports them instead.
        comment = f" COMMENT 'declared VARCHAR({max_length[name]})'" if name in max_length else ""
        default = f" DEFAULT {defaults[name]}" if name in defaults else ""
        cols.append(f"`{name}` {sql_type(dtype)}{default}{comment}")
    return ",\n  ".join(cols)


def create_star_tables(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Creates the database if missing and recreates both typed, empty tables."""
    ensure_database(spark, database, location)
    fact_fields = [(f.name, f.dataType) for f in FACT_SCHEMA.fields if f.name in FACT_STORED_COLUMNS]
    for table, fields, lengths, defaults in (
        (DIM_TABLE, DIM_FIELDS, DIM_MAX_LENGTH, DIM_DEFAULTS),
        (FACT_TABLE, fact_fields, FACT_MAX_LENGTH, FACT_DEFAULTS),
    ):
        spark.sql(f"DROP TABLE IF EXISTS `{database}`.`{table}`")
        spark.sql(
            f"CREATE TABLE `{database}`.`{table}` (\n  {_ddl_columns(fields, lengths, defaults)}\n) USING parquet"
        )


def load_star_tables(
    spark: SparkSession,
    raw: DataFrame,
    database: str,
    seasons: Iterable[str] = DEFAULT_SEASONS,
    location: str | None = None,
) -> DataFrame:
    """Recreates the typed tables and loads the built dimension and fact by name.

    Defaults apply only to columns a load omits, so NULLs stay NULL; no row
    is rejected.  Returns (table_name, column_count, row_count).
    """
    seasons = list(seasons)
    create_star_tables(spark, database, location)
    view = f"_load_{uuid.uuid4().hex[:12]}"
    for table, df in (
        (DIM_TABLE, build_match_dimension(raw, seasons)),
        (FACT_TABLE, build_delivery_fact(raw, seasons).select(*FACT_STORED_COLUMNS)),
    ):
        df.createOrReplaceTempView(view)
        spark.sql(f"INSERT INTO `{database}`.`{table}` BY NAME SELECT * FROM `{view}`")
    spark.catalog.dropTempView(view)
    parts = []
    for table in (DIM_TABLE, FACT_TABLE):
        t = spark.table(f"`{database}`.`{table}`")
        parts.append(
            t.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(table).alias("table_name"), F.lit(len(t.columns)).alias("column_count"), "row_count"
            )
        )
    return parts[0].unionByName(parts[1])


def _half_up(num: str, den: str, scale: int, places: int) -> str:
    f = 10**places
    return (
        f"CAST(CASE WHEN {den} IS NULL OR {den} = 0 OR {num} IS NULL THEN NULL "
        f"ELSE ({num} * {2 * scale * f} + {den}) div (2 * {den}) END AS DOUBLE) / {float(f)}"
    )


def venue_view_sql(database: str) -> str:
    """Spark SQL of the venue view over the stored dimension."""
    return f"""
SELECT season, venue, count(*) AS total_matches,
       {_half_up('sum(inn1_score)', 'count(inn1_score)', 1, 1)} AS avg_1st_innings_score,
       {_half_up('sum(inn2_score)', 'count(inn2_score)', 1, 1)} AS avg_2nd_innings_score,
       {_half_up('sum(is_chasing_win)', 'count(*)', 100, 1)} AS chasing_win_pct,
       CASE WHEN sum(inn1_score) >= 195 * count(inn1_score) THEN 'High-Scoring Track'
            WHEN sum(inn1_score) <= 165 * count(inn1_score) THEN 'Low-Scoring / Bowling Track'
            ELSE 'Balanced Surface' END AS pitch_archetype,
       CASE WHEN 100 * sum(is_chasing_win) >= 60 * count(*) THEN 'Strong Chasing Advantage'
            WHEN 100 * sum(is_chasing_win) <= 40 * count(*) THEN 'Defending Advantage'
            ELSE 'Neutral / Toss Independent' END AS venue_chase_bias
FROM `{database}`.`{DIM_TABLE}`
GROUP BY season, venue
"""


def pressure_view_sql(database: str, min_deliveries: int = 15) -> str:
    """Spark SQL of the death-over pressure view over the stored fact."""
    conceded = "runs_off_bat + coalesce(wides, 0) + coalesce(noballs, 0)"
    credited = (
        "CASE WHEN wicket_type IS NOT NULL AND wicket_type NOT IN "
        "('run out', 'retired hurt', 'retired out', 'obstructing the field') THEN 1 ELSE 0 END"
    )
    fact = f"`{database}`.`{FACT_TABLE}`"
    return f"""
SELECT season, 'Batting' AS role_type, striker AS player_name, batting_team AS team_name,
       count(*) AS deliveries, CAST(sum(runs_off_bat) AS BIGINT) AS runs_metric,
       {_half_up('sum(runs_off_bat)', 'count(*)', 100, 2)} AS primary_rate,
       CAST(sum(CASE WHEN runs_off_bat IN (4, 6) THEN 1 ELSE 0 END) AS BIGINT) AS boundaries_or_wickets
FROM {fact} WHERE is_pressure_ball = 1
GROUP BY season, striker, batting_team HAVING count(*) >= {min_deliveries}
UNION ALL
SELECT season, 'Bowling', bowler, bowling_team, count(*), CAST(sum({conceded}) AS BIGINT),
       {_half_up(f'sum({conceded})', 'count(*)', 6, 2)},
       CAST(sum({credited}) AS BIGINT)
FROM {fact} WHERE is_pressure_ball = 1
GROUP BY season, bowler, bowling_team HAVING count(*) >= {min_deliveries}
"""


VENUE_VIEW = "view_venue_intelligence"
PRESSURE_VIEW = "view_death_pressure_summary"


def register_views(spark: SparkSession, database: str) -> list[str]:
    """Creates or replaces the two named views over the stored star tables."""
    spark.sql(f"CREATE OR REPLACE VIEW `{database}`.`{VENUE_VIEW}` AS {venue_view_sql(database)}")
    spark.sql(f"CREATE OR REPLACE VIEW `{database}`.`{PRESSURE_VIEW}` AS {pressure_view_sql(database)}")
    return [f"{database}.{VENUE_VIEW}", f"{database}.{PRESSURE_VIEW}"]


def write_lookup_layout(
    spark: SparkSession, fact: DataFrame, table: str, buckets: int = 64
) -> DataFrame:
    """Stores the fact for lookups by season, phase, match and striker.

    Partitions by season and match_phase prune whole folders; buckets on
    match_id, sorted within each file, let match lookups read one bucket and
    skip row groups by their statistics; a Parquet bloom filter on striker
    lets a player lookup skip row groups that lack the name.  The rebalance
    hint groups rows by bucket before the write, so each task writes few
    files, while AQE may still split a hot match over several tasks.
    """
    layout = fact.hint("rebalance", "match_id")
    replace_table(
        spark,
        layout,
        table,
        partition_by=["season", "match_phase"],
        bucket_by=(buckets, "match_id"),
        sort_by=["match_id"],
        options={"parquet.bloom.filter.enabled#striker": "true"},
    )
    return spark.table(table).select(*FACT_COLUMNS)


def cascade_delete(spark: SparkSession, database: str, removals: DataFrame) -> DataFrame:
    """Deletes the requested matches from the stored dimension and fact.

    Every requested match_id goes, however often it was requested; ids with
    no match are ignored and fact rows without a match_id stay.  A table that
    holds requested matches is rewritten under a new name and swapped in; one
    without any is left as it is.  Returns per table the rows before, deleted
    and after; a rerun deletes nothing.
    """
    ids = removals.select("match_id").filter(F.col("match_id").isNotNull()).distinct()
    out = []
    for table in (DIM_TABLE, FACT_TABLE):
        name = f"{database}.{table}"
        current = spark.table(name)
        before = current.count()
        deleted = current.join(ids, "match_id", "left_semi").count()
        if deleted:
            kept = current.join(ids, "match_id", "left_anti").select(*current.columns)
            replace_table(spark, dimension_order(kept) if table == DIM_TABLE else kept, name)
        out.append((table, before, deleted, before - deleted))
    return spark.createDataFrame(
        out, "table_name string, rows_before bigint, rows_deleted bigint, rows_after bigint"
    )


def quarantine_deliveries(spark: SparkSession, raw: DataFrame, database: str) -> DataFrame:
    """Writes valid raw rows to a clean table and failing rows, with reasons, to a quarantine table.

    Returns the quarantine table.  Valid plus quarantined rows are the input.
    """
    ensure_database(spark, database)
    clean, bad = split_valid(raw)
    replace_table(spark, clean, f"{database}.clean_deliveries")
    replace_table(spark, bad, f"{database}.quarantined_deliveries")
    return spark.table(f"{database}.quarantined_deliveries")


# Reference SQL over the raw tables, stating what each stored-table job returns.
STORED_STAR_COUNTS_SQL = f"""
SELECT 'dim_matches' AS table_name, count(*) AS row_count FROM ({MATCH_DIMENSION_SQL}) AS d
UNION ALL
SELECT 'fact_deliveries', count(*) FROM ({DELIVERY_FACT_SQL}) AS f
"""

LOADED_STAR_COUNTS_SQL = f"""
SELECT 'dim_matches' AS table_name, 16 AS column_count, count(*) AS row_count FROM ({MATCH_DIMENSION_SQL}) AS d
UNION ALL
SELECT 'fact_deliveries', 26, count(*) FROM ({DELIVERY_FACT_SQL}) AS f
"""

CASCADE_DELETE_COUNTS_SQL = f"""
WITH gone AS (SELECT DISTINCT match_id FROM match_removals WHERE match_id IS NOT NULL),
d AS ({MATCH_DIMENSION_SQL}),
f AS ({DELIVERY_FACT_SQL}),
counts AS (
  SELECT 'dim_matches' AS table_name, count(*) AS rows_before,
         count(*) FILTER (WHERE match_id IN (SELECT match_id FROM gone)) AS rows_deleted FROM d
  UNION ALL
  SELECT 'fact_deliveries', count(*),
         count(*) FILTER (WHERE match_id IN (SELECT match_id FROM gone)) FROM f
)
SELECT table_name, rows_before, rows_deleted, rows_before - rows_deleted AS rows_after FROM counts
"""

LOOKUP_LAYOUT_SQL = DELIVERY_FACT_SQL

QUARANTINED_DELIVERIES_SQL = QUARANTINE_INVALID_DELIVERIES_SQL
