"""How many players of a season return in later ones, from small stored summaries.

Each load day leaves one sketch of its players per season.  Sketches merge, and
merging one twice changes nothing, so a new day only adds rows and earlier days
are never read again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.functions import season_key, utc_date
from crease.operators.sketches import LG_NOMINAL_ENTRIES, PLAYER_COLUMNS, sketch
from crease.session import ensure_database

SUMMARIES = "season_players"


def add_player_summaries(raw: DataFrame, database: str) -> str:
    """Stores the players of each load day and season from the latest stored day on; returns the table.

    `raw` may be the whole feed or newly loaded rows alone.  The latest stored day
    is read again, as more files may have come in that day.
    """
    spark = raw.sparkSession
    table = f"{ensure_database(spark, database)}.{SUMMARIES}"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} (load_day DATE, season STRING, players BINARY) USING parquet")
    latest = spark.table(table).agg(F.unix_date(F.max("load_day")).alias("d")).first()["d"]
    rows = raw.filter(F.col("season").isNotNull())
    if latest is not None:
        since = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(days=latest)
        rows = rows.filter(F.col("loaded_at") >= F.lit(since))
    lg = LG_NOMINAL_ENTRIES
    days = rows.groupBy(utc_date(F.col("loaded_at")).alias("load_day"), season_key().alias("season")).agg(
        *[sketch(c, lg).alias(c) for c in PLAYER_COLUMNS]
    )
    striker, non_striker, bowler = PLAYER_COLUMNS
    players = F.theta_union(F.theta_union(striker, non_striker, lg), bowler, lg)
    days.select("load_day", "season", players.alias("players")).write.insertInto(table)
    return table


def season_player_retention(spark: SparkSession, table: str) -> DataFrame:
    """Estimated players of each season, and how many of them are found in each later season.

    `table` holds the summaries.  Counts are exact up to 2**14 players in two
    seasons together and within about 1 % of that number above.
    """
    seasons = spark.table(table).groupBy("season").agg(F.theta_union_agg("players", LG_NOMINAL_ENTRIES).alias("players"))
    names = [r["season"] for r in spark.table(table).select("season").distinct().collect()]  # one per year
    known = F.array(*[F.lit(x) for x in names]).cast("array<string>")
    pairs = seasons.withColumn("later_season", F.explode(F.filter(known, lambda x: x > F.col("season"))))
    later = seasons.select(F.col("season").alias("later_season"), F.col("players").alias("later"))
    both = F.theta_intersection("players", "later")
    return pairs.join(later, "later_season").select(
        "season", "later_season",
        F.theta_sketch_estimate("players").cast("long").alias("players"),
        F.theta_sketch_estimate(both).cast("long").alias("retained"),
    )
