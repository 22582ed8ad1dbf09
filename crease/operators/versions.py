"""Match versions in the raw feed: current rows and what re-issues changed.

A match file can be loaded twice at the same time (exact repeats) or
re-issued later with corrections.  The current version of a match is the
rows of its latest load, with exact repeats collapsed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crease.functions import innings_runs
from crease.schemas import RAW_COLUMNS
from crease.session import shared_dir


#: Bits kept per innings of a load, 64 to a number: one for each ball up to over 51.
_BALL_BITS = 512
#: A list of loads or innings up to this long is sent to every executor, so that deliveries stay where they are read.
_SHORT_LIST = 4_000_000
_LOAD = ["match_id", "loaded_at"]
_INNINGS = [*_LOAD, "innings"]


def loaded_innings(raw: DataFrame) -> DataFrame:
    """(match_id, loaded_at, innings, same_ball); same_ball is false only if every ball number occurs once.

    An innings sets one bit per ball number, so it has fewer bits than rows as
    soon as two rows share a number, as exact repeats always do.
    """
    slot = F.pmod((F.col("ball") * 10).cast("int"), F.lit(_BALL_BITS))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), slot % 64)
    words = [F.bit_or(F.when(F.floor(slot / 64) == i, bit)) for i in range(_BALL_BITS // 64)]
    found = sum((F.coalesce(F.bit_count(w), F.lit(0)) for w in words), F.lit(0))
    return raw.groupBy(*_INNINGS).agg((found < F.count(F.lit(1))).alias("same_ball"))


def broadcast_if_short(listed: DataFrame) -> DataFrame:
    """`listed` (checkpointed, so that counting is cheap) with a broadcast hint, unless it is too long for one."""
    return F.broadcast(listed) if listed.count() <= _SHORT_LIST else listed


def _listed(rows: DataFrame, listed: DataFrame, keys: list[str], how: str, *also) -> DataFrame:
    """Semi or anti join of `rows` with a checkpointed list on `keys`, NULL equal to NULL, and on the conditions `also`."""
    listed = broadcast_if_short(listed.withColumnsRenamed({k: f"_{k}" for k in keys}))
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    return rows.join(listed, [*same, *also], how)


def split_repeats(raw: DataFrame, innings: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The rows that have no exact repeat, and those that may have one; `innings` is loaded_innings(raw), if at hand.

    A row may have a repeat if its load has the same ball of the same innings
    twice.  That takes a few numbers per innings to find out, so the first
    part, which is most of a feed, is never shuffled.
    """
    shared_dir(raw.sparkSession)
    raw = raw.select(*RAW_COLUMNS)
    innings = loaded_innings(raw) if innings is None else innings
    number = F.coalesce("ball", F.lit(-1))
    balls = (
        _listed(raw, innings.filter("same_ball").select(*_INNINGS).checkpoint(), _INNINGS, "left_semi")
        .groupBy(*_INNINGS, number.alias("_number"))
        .agg(F.count(F.lit(1)).alias("_rows"))
        .filter("_rows > 1")
        .groupBy(*_INNINGS)
        .agg(F.collect_list("_number").alias("_numbers"))
        .checkpoint()
    )
    repeated = F.array_contains("_numbers", number)
    return _listed(raw, balls, _INNINGS, "left_anti", repeated), _listed(raw, balls, _INNINGS, "left_semi", repeated)


def distinct_deliveries(raw: DataFrame, innings: DataFrame | None = None) -> DataFrame:
    """The raw rows with exact repeats collapsed; `innings` as in split_repeats."""
    single, repeated = split_repeats(raw, innings)
    return single.unionByName(repeated.distinct().checkpoint())


def current_match_versions(raw: DataFrame) -> DataFrame:
    """The rows of each match's latest load, exact repeats collapsed.

    The loads are listed when this is called.  Rows of older loads are then
    dropped where they are read, and only rows that may be repeats are
    shuffled, so reports over the result read just the columns they need.
    """
    shared_dir(raw.sparkSession)
    rows = raw.filter(F.col("match_id").isNotNull() & F.col("loaded_at").isNotNull())
    latest = F.max("loaded_at").over(Window.partitionBy("match_id"))
    innings = loaded_innings(rows).withColumn("_old", F.col("loaded_at") < latest).checkpoint()
    old = innings.filter("_old").select(*_LOAD).distinct().checkpoint()
    return distinct_deliveries(_listed(rows, old, _LOAD, "left_anti"), innings.filter("NOT _old"))


def reissued_match_changes(raw: DataFrame) -> DataFrame:
    """Per re-issued match and innings: totals in its first and latest load.

    Repeats are collapsed within each load.  A match is re-issued when its
    rows carry more than one loaded_at.
    """
    per_load = distinct_deliveries(raw.filter(F.col("match_id").isNotNull())).groupBy("match_id", "loaded_at", "innings").agg(
        innings_runs(F.sum("runs_off_bat"), F.sum("extras")).alias("_runs"),
        F.count(F.lit(1)).alias("_rows"),
    )
    spans = (
        per_load.groupBy("match_id")
        .agg(
            F.min("loaded_at").alias("old_loaded_at"),
            F.max("loaded_at").alias("new_loaded_at"),
        )
        .filter(F.col("old_loaded_at") < F.col("new_loaded_at"))
    )
    ends = per_load.join(spans, "match_id").filter(
        (F.col("loaded_at") == F.col("old_loaded_at")) | (F.col("loaded_at") == F.col("new_loaded_at"))
    )
    old = F.col("loaded_at") == F.col("old_loaded_at")
    new = F.col("loaded_at") == F.col("new_loaded_at")
    return ends.groupBy("match_id", "innings", "old_loaded_at", "new_loaded_at").agg(
        F.max(F.when(old, F.col("_runs"))).alias("old_runs"),
        F.max(F.when(new, F.col("_runs"))).alias("new_runs"),
        F.coalesce(F.max(F.when(old, F.col("_rows"))), F.lit(0)).alias("old_rows"),
        F.coalesce(F.max(F.when(new, F.col("_rows"))), F.lit(0)).alias("new_rows"),
    ).select(
        "match_id", "innings", "old_runs", "new_runs", "old_rows", "new_rows", "old_loaded_at", "new_loaded_at"
    )


_ALL_RAW = ", ".join(RAW_COLUMNS)

CURRENT_MATCH_VERSIONS_SQL = f"""
SELECT DISTINCT {_ALL_RAW} FROM deliveries AS d
WHERE match_id IS NOT NULL
  AND loaded_at = (SELECT max(loaded_at) FROM deliveries AS m WHERE m.match_id = d.match_id)
"""


def over_current_matches(sql: str) -> str:
    """Reference SQL over deliveries, restated over the current version of each match."""
    return f"WITH deliveries AS ({CURRENT_MATCH_VERSIONS_SQL}) SELECT * FROM ({sql}) AS current"


REISSUED_MATCH_CHANGES_SQL = f"""
WITH d AS (SELECT DISTINCT {_ALL_RAW} FROM deliveries WHERE match_id IS NOT NULL),
l AS (
  SELECT match_id, loaded_at, innings,
         CAST(coalesce(sum(runs_off_bat), 0) + coalesce(sum(extras), 0) AS BIGINT) AS runs,
         count(*) AS rows
  FROM d GROUP BY match_id, loaded_at, innings
),
s AS (
  SELECT match_id, min(loaded_at) AS old_loaded_at, max(loaded_at) AS new_loaded_at
  FROM l GROUP BY match_id HAVING min(loaded_at) < max(loaded_at)
)
SELECT l.match_id, l.innings,
       max(runs) FILTER (WHERE loaded_at = old_loaded_at) AS old_runs,
       max(runs) FILTER (WHERE loaded_at = new_loaded_at) AS new_runs,
       coalesce(max(rows) FILTER (WHERE loaded_at = old_loaded_at), 0) AS old_rows,
       coalesce(max(rows) FILTER (WHERE loaded_at = new_loaded_at), 0) AS new_rows,
       old_loaded_at, new_loaded_at
FROM l JOIN s USING (match_id)
WHERE loaded_at IN (old_loaded_at, new_loaded_at)
GROUP BY l.match_id, l.innings, old_loaded_at, new_loaded_at
"""
