"""Data health checks and audits of the raw feed and the star tables.

The database that the star tables were designed for enforced keys, NOT NULL
and text lengths on load.  Spark's tables do not, so these jobs report the
rows that such rules would have rejected, and profile the feed's known
faults: repeated rows, late and re-issued files, drifting match headers and
name spellings.  All of them are aggregates with map-side combining; none
collects a group of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crease.functions import legal_ball, utc_date
from crease.functions.ranking import rank_binned
from crease.functions.reference_sql import legal_sql, utc_date_sql
from crease.operators.deliveries import DELIVERY_FACT_SQL
from crease.operators.matches import MATCH_DIMENSION_SQL
from crease.operators.versions import split_repeats
from crease.schemas import (
    DIM_COLUMNS,
    DIM_MAX_LENGTH,
    DIM_NOT_NULL,
    FACT_MAX_LENGTH,
    FACT_NOT_NULL,
    RAW_COLUMNS,
)


def _unpivot(one_row: DataFrame, names: Sequence[str], name_col: str, value_col: str) -> DataFrame:
    """Turns a one-row aggregate into (name, value) rows."""
    pairs = [F.struct(F.lit(n).alias(name_col), F.col(f"`{n}`").alias(value_col)) for n in names]
    return one_row.select(F.inline(F.array(*pairs)))


def dataset_counts(dim: DataFrame, fact: DataFrame) -> DataFrame:
    """One row: dimension rows, fact rows and distinct matches in the fact."""
    a = dim.agg(F.count(F.lit(1)).alias("matches"))
    b = fact.agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_distinct("match_id").alias("distinct_matches"),
    )
    return a.unionByName(b, allowMissingColumns=True).agg(
        F.max("matches").alias("matches"),
        F.max("deliveries").alias("deliveries"),
        F.max("distinct_matches").alias("distinct_matches"),
    )


def null_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_name, null_count) for each listed column, zeros included."""
    one = df.agg(*[F.count_if(F.col(f"`{c}`").isNull()).alias(c) for c in columns])
    return _unpivot(one, columns, "column_name", "null_count")


def dimension_null_profile(dim: DataFrame, columns: Sequence[str] = DIM_COLUMNS) -> DataFrame:
    return null_profile(dim, columns)


def raw_null_profile(raw: DataFrame) -> DataFrame:
    """NULLs per column of the raw feed, with the total row count."""
    one = raw.agg(
        F.count(F.lit(1)).alias("_total"),
        *[F.count_if(F.col(c).isNull()).alias(c) for c in RAW_COLUMNS],
    )
    recs = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(c).alias("null_count"),
            F.col("_total").alias("total_rows"),
        )
        for c in RAW_COLUMNS
    ]
    return one.select(F.inline(F.array(*recs)))


def distinct_teams(dim: DataFrame) -> DataFrame:
    """Teams that batted first, with their position in code-point order.

    The position is computed in bins of the name's first two characters, so
    the team list is never sorted in one task.
    """
    teams = dim.select(F.col("team1").alias("team")).filter(F.col("team").isNotNull()).distinct()
    return rank_binned(
        teams, [], F.col("team"), F.substring("team", 1, 2), descending=False, rank_col="position"
    )


def result_breakdown(dim: DataFrame) -> DataFrame:
    """Matches per result type, with the display position, most frequent first.

    There are five result types, so the final ordering window is tiny.
    """
    g = (
        dim.filter(F.col("result_type").isNotNull())
        .groupBy("result_type")
        .agg(F.count(F.lit(1)).alias("matches"))
    )
    order = Window.orderBy(F.col("matches").desc(), F.col("result_type").asc())
    return g.withColumn("position", F.row_number().over(order).cast("int"))


def health_report(dim: DataFrame, fact: DataFrame) -> DataFrame:
    """Counts, key NULLs, the team list and the result mix, in long form."""
    counts = _unpivot(
        dataset_counts(dim, fact), ["matches", "deliveries", "distinct_matches"], "item", "value"
    ).withColumn("check_name", F.lit("counts"))
    nulls = null_profile(dim, ["match_id", "season", "venue", "match_winner"]).select(
        F.lit("nulls").alias("check_name"),
        F.col("column_name").alias("item"),
        F.col("null_count").alias("value"),
    )
    teams = (
        dim.select(F.col("team1").alias("item"))
        .filter(F.col("item").isNotNull())
        .distinct()
        .select(F.lit("teams").alias("check_name"), "item", F.lit(None).cast("long").alias("value"))
    )
    results = result_breakdown(dim).select(
        F.lit("results").alias("check_name"),
        F.col("result_type").alias("item"),
        F.col("matches").alias("value"),
    )
    cols = ["check_name", "item", "value"]
    return counts.select(*cols).unionByName(nulls).unionByName(teams).unionByName(results)


def _rule_rows(df: DataFrame, table: str, not_null, max_length: dict, key: str | None) -> DataFrame:
    aggs: list[Column] = []
    names: list[tuple[str, str, str]] = []
    for c in not_null:
        alias = f"nn_{c}"
        aggs.append(F.count_if(F.col(c).isNull()).alias(alias))
        names.append((alias, c, "not_null"))
    for c, n in max_length.items():
        alias = f"len_{c}"
        aggs.append(F.count_if(F.char_length(F.col(c)) > n).alias(alias))
        names.append((alias, c, f"max_length_{n}"))
    if key is not None:
        aggs.append((F.count(key) - F.count_distinct(key)).alias("pk"))
        names.append(("pk", key, "primary_key"))
    one = df.agg(*aggs)
    recs = [
        F.struct(
            F.lit(table).alias("table_name"),
            F.lit(c).alias("column_name"),
            F.lit(r).alias("rule"),
            F.col(a).cast("long").alias("violations"),
        )
        for a, c, r in names
    ]
    return one.select(F.inline(F.array(*recs)))


def constraint_violations(dim: DataFrame, fact: DataFrame) -> DataFrame:
    """Rows breaking each declared NOT NULL, text-length or key rule.

    Lengths count Unicode characters.  The key rule counts rows sharing a
    match_id beyond the first of each.
    """
    return _rule_rows(dim, "dim_matches", DIM_NOT_NULL, DIM_MAX_LENGTH, "match_id").unionByName(
        _rule_rows(fact, "fact_deliveries", FACT_NOT_NULL, FACT_MAX_LENGTH, None)
    )


def orphan_deliveries(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Fact rows whose match_id is NULL or missing from the dimension.

    An anti join: Spark broadcasts the match ids when they are small and
    otherwise shuffles both sides, splitting a hot match with AQE.
    """
    return fact.join(dim.select("match_id"), "match_id", "left_anti").select(*fact.columns)


def exact_duplicate_deliveries(raw: DataFrame) -> DataFrame:
    """Distinct raw rows that occur more than once, with their copy count.

    All 24 columns take part, NULL equal to NULL, so a re-issued file is
    not a copy of its first issue.
    """
    return (
        split_repeats(raw)[1]
        .groupBy(*RAW_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") > 1)
    )


HEADER_COLUMNS = ("season", "start_date", "venue")


def inconsistent_match_headers(raw: DataFrame) -> DataFrame:
    """Matches whose rows disagree on season, start date or venue.

    Each row is expanded into one (column, value) pair per header column;
    the distinct pairs are counted per match, NULL counting as one value.
    """
    pairs = [
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
        for c in HEADER_COLUMNS
    ]
    values = (
        raw.filter(F.col("match_id").isNotNull())
        .select("match_id", F.inline(F.array(*pairs)))
        .distinct()
    )
    return (
        values.groupBy("match_id", "column_name")
        .agg(F.count(F.lit(1)).alias("distinct_values"))
        .filter(F.col("distinct_values") > 1)
    )


def match_loads(raw: DataFrame) -> DataFrame:
    """One row per load (match_id, source_file, loaded_at) with its rows."""
    return (
        raw.filter(F.col("match_id").isNotNull() & F.col("start_date").isNotNull())
        .groupBy("match_id", "source_file", "loaded_at")
        .agg(F.min("start_date").alias("start_date"), F.count(F.lit(1)).alias("rows"))
    )


def late_match_loads(raw: DataFrame, max_days: int = 7) -> DataFrame:
    """Loads that arrived more than max_days calendar days after the match began."""
    loads = match_loads(raw).withColumn(
        "delay_days", F.datediff(utc_date(F.col("loaded_at")), F.col("start_date"))
    )
    return loads.filter(F.col("delay_days") > max_days).select(
        "match_id", "source_file", "loaded_at", "start_date", "delay_days", "rows"
    )


def load_audit(raw: DataFrame, late_after_days: int = 7) -> DataFrame:
    """Per UTC load day: files, rows, exact repeats and late files.

    Three aggregates in a row, each much smaller than the last: the copies of
    rows that may have some, then loads, then load days.
    """
    single, repeated = split_repeats(raw)
    copies = repeated.groupBy(*RAW_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    distinct_rows = single.withColumn("_copies", F.lit(1).cast("long")).unionByName(copies)
    loads = distinct_rows.groupBy("source_file", "loaded_at").agg(
        F.sum("_copies").alias("_rows"),
        F.count(F.lit(1)).alias("_distinct"),
        F.min("start_date").alias("_first_start"),
    )
    day = utc_date(F.col("loaded_at"))
    return (
        loads.withColumn("load_date", day)
        .groupBy("load_date")
        .agg(
            F.count(F.lit(1)).alias("files"),
            F.sum("_rows").alias("rows"),
            F.sum(F.col("_rows") - F.col("_distinct")).alias("repeated_rows"),
            F.count_if(F.datediff(F.col("load_date"), F.col("_first_start")) > late_after_days).alias(
                "late_files"
            ),
        )
    )


_SPACES = r"\s+"


@F.pandas_udf(T.StringType())
def fold_name(names: pd.Series) -> pd.Series:
    """Case-folded, trimmed name with single inner spaces and none before commas."""
    folded = names.str.casefold().str.strip().str.replace(_SPACES, " ", regex=True)
    return folded.str.replace(" ,", ",", regex=False)


def name_variants(raw: DataFrame) -> DataFrame:
    """Team and ground names that differ only in case or white space.

    Deliveries are read once and reduced to row counts per pair of teams and
    ground, which are checkpointed; only the distinct names go through the
    folding function.  A row whose two teams fold alike counts once for that
    name.
    """
    counts = raw.groupBy("batting_team", "bowling_team", "venue").agg(F.count(F.lit(1)).alias("_rows")).checkpoint()
    pairs = counts.groupBy("batting_team", "bowling_team").agg(F.sum("_rows").alias("_rows"))
    venues = counts.filter(F.col("venue").isNotNull()).groupBy("venue").agg(F.sum("_rows").alias("_rows"))
    names = (
        pairs.select(F.explode(F.array("batting_team", "bowling_team")).alias("name"))
        .unionByName(venues.select(F.col("venue").alias("name")))
        .filter(F.col("name").isNotNull())
        .distinct()
    )
    folded = names.withColumn("folded", fold_name(F.col("name")))
    bat = folded.select(F.col("name").alias("batting_team"), F.col("folded").alias("_fb"))
    bowl = folded.select(F.col("name").alias("bowling_team"), F.col("folded").alias("_fw"))
    team_pairs = pairs.join(bat, "batting_team", "left").join(bowl, "bowling_team", "left")
    team_rows = (
        team_pairs.select(
            "_rows", F.explode(F.array_distinct(F.array_compact(F.array("_fb", "_fw")))).alias("folded_name")
        )
        .groupBy("folded_name")
        .agg(F.sum("_rows").alias("rows"))
        .withColumn("kind", F.lit("team"))
    )
    team_spellings = (
        team_pairs.select(
            F.explode(
                F.array(
                    F.struct(F.col("_fb").alias("folded_name"), F.col("batting_team").alias("raw")),
                    F.struct(F.col("_fw").alias("folded_name"), F.col("bowling_team").alias("raw")),
                )
            ).alias("s")
        )
        .select("s.*")
        .filter(F.col("raw").isNotNull())
        .withColumn("kind", F.lit("team"))
    )
    venue_named = venues.join(
        folded.select(F.col("name").alias("venue"), F.col("folded").alias("folded_name")), "venue"
    )
    venue_rows = (
        venue_named.groupBy("folded_name").agg(F.sum("_rows").alias("rows")).withColumn("kind", F.lit("venue"))
    )
    venue_spellings = venue_named.select(
        "folded_name", F.col("venue").alias("raw"), F.lit("venue").alias("kind")
    )
    spellings = (
        team_spellings.unionByName(venue_spellings)
        .groupBy("kind", "folded_name")
        .agg(F.array_sort(F.collect_set("raw")).alias("variants"))
        .filter(F.size("variants") >= 2)
    )
    rows = team_rows.unionByName(venue_rows)
    return spellings.join(rows, ["kind", "folded_name"]).select("kind", "folded_name", "variants", "rows")


QUARANTINE_CHECKS = (
    "null_match_id",
    "null_season",
    "null_runs",
    "bad_innings",
    "extras_mismatch",
    "too_long",
)

NAME_COLUMNS = (
    "batting_team",
    "bowling_team",
    "striker",
    "non_striker",
    "bowler",
    "player_dismissed",
    "other_player_dismissed",
)


def _itemised_extras() -> Column:
    parts = ["wides", "noballs", "byes", "legbyes", "penalty"]
    total = F.lit(0)
    for p in parts:
        total = total + F.coalesce(F.col(p), F.lit(0))
    return total


def validation_reasons(max_venue: int = 255, max_name: int = 100) -> Column:
    """Sorted names of the checks a raw row fails; empty when it is valid."""
    too_long = F.coalesce(F.char_length("venue") > max_venue, F.lit(False))
    for c in NAME_COLUMNS:
        too_long = too_long | F.coalesce(F.char_length(c) > max_name, F.lit(False))
    checks = {
        "null_match_id": F.col("match_id").isNull(),
        "null_season": F.col("season").isNull(),
        "null_runs": F.col("runs_off_bat").isNull() | F.col("extras").isNull(),
        "bad_innings": ~F.coalesce(F.col("innings").between(1, 6), F.lit(False)),
        "extras_mismatch": F.col("extras").isNotNull() & (F.col("extras") != _itemised_extras()),
        "too_long": too_long,
    }
    flagged = [F.when(cond, F.lit(name)) for name, cond in sorted(checks.items())]
    return F.array_compact(F.array(*flagged))


def split_valid(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows, quarantined rows with reasons); together they are the input."""
    tagged = raw.withColumn("reasons", validation_reasons())
    clean = tagged.filter(F.size("reasons") == 0).drop("reasons")
    bad = tagged.filter(F.size("reasons") > 0)
    return clean, bad


def quarantined_deliveries(raw: DataFrame) -> DataFrame:
    return split_valid(raw)[1]


def reconcile_extras(fact: DataFrame) -> DataFrame:
    """Per innings: recorded extras, their itemised sum and disagreeing rows."""
    return (
        fact.filter(F.col("match_id").isNotNull())
        .groupBy("match_id", "innings")
        .agg(
            F.sum("extras").alias("extras"),
            F.sum(_itemised_extras()).alias("itemised"),
            F.count_if(F.coalesce(F.col("extras"), F.lit(0)) != _itemised_extras()).alias("bad_rows"),
        )
    )


def reconcile_ball_counts(fact: DataFrame) -> DataFrame:
    """Per innings: deliveries, legal balls and overs with a wrong ball count.

    An over is irregular with more than six legal balls, or fewer when it is
    not the innings' highest over.  Deliveries are first reduced per over,
    so the innings window sees at most a few dozen rows.
    """
    overs = (
        fact.filter(F.col("match_id").isNotNull() & F.col("innings").isin(1, 2))
        .groupBy("match_id", "innings", "over_number")
        .agg(F.count(F.lit(1)).alias("_rows"), F.count_if(legal_ball()).alias("_legal"))
    )
    last = F.max("over_number").over(Window.partitionBy("match_id", "innings"))
    flagged = overs.withColumn(
        "_irregular",
        (F.col("_legal") > 6) | ((F.col("_legal") < 6) & (F.col("over_number") < last)),
    )
    return flagged.groupBy("match_id", "innings").agg(
        F.sum("_rows").alias("deliveries"),
        F.sum("_legal").alias("legal_balls"),
        F.count_if("_irregular").alias("irregular_overs"),
    )


# Reference SQL (DuckDB dialect) for the checks above.
_ALL_RAW = ", ".join(RAW_COLUMNS)

DATASET_COUNTS_SQL = f"""
SELECT (SELECT count(*) FROM ({MATCH_DIMENSION_SQL}) AS d) AS matches,
       count(*) AS deliveries, count(DISTINCT match_id) AS distinct_matches
FROM ({DELIVERY_FACT_SQL}) AS f
"""

DIMENSION_NULL_PROFILE_SQL = f"""
WITH d AS ({MATCH_DIMENSION_SQL})
SELECT column_name, CAST(null_count AS BIGINT) AS null_count FROM (
  SELECT {", ".join(f"count(*) FILTER (WHERE {c} IS NULL) AS {c}" for c in DIM_COLUMNS)} FROM d
) UNPIVOT INCLUDE NULLS (null_count FOR column_name IN ({", ".join(DIM_COLUMNS)}))
"""

RAW_NULL_PROFILE_SQL = f"""
SELECT column_name, CAST(null_count AS BIGINT) AS null_count,
       (SELECT count(*) FROM deliveries) AS total_rows FROM (
  SELECT {", ".join(f"count(*) FILTER (WHERE {c} IS NULL) AS {c}" for c in RAW_COLUMNS)} FROM deliveries
) UNPIVOT INCLUDE NULLS (null_count FOR column_name IN ({_ALL_RAW}))
"""

DISTINCT_TEAMS_SQL = f"""
WITH t AS (SELECT DISTINCT team1 AS team FROM ({MATCH_DIMENSION_SQL}) AS d WHERE team1 IS NOT NULL)
SELECT team, CAST(rank() OVER (ORDER BY team COLLATE "binary") AS INTEGER) AS position FROM t
"""

RESULT_BREAKDOWN_SQL = f"""
WITH g AS (
  SELECT result_type, count(*) AS matches FROM ({MATCH_DIMENSION_SQL}) AS d
  WHERE result_type IS NOT NULL GROUP BY result_type
)
SELECT result_type, matches,
       CAST(row_number() OVER (ORDER BY matches DESC, result_type) AS INTEGER) AS position
FROM g
"""

HEALTH_REPORT_SQL = f"""
WITH d AS ({MATCH_DIMENSION_SQL}), f AS ({DELIVERY_FACT_SQL})
SELECT 'counts' AS check_name, 'matches' AS item, (SELECT count(*) FROM d) AS value
UNION ALL SELECT 'counts', 'deliveries', (SELECT count(*) FROM f)
UNION ALL SELECT 'counts', 'distinct_matches', (SELECT count(DISTINCT match_id) FROM f)
UNION ALL SELECT 'nulls', 'match_id', (SELECT count(*) FROM d WHERE match_id IS NULL)
UNION ALL SELECT 'nulls', 'season', (SELECT count(*) FROM d WHERE season IS NULL)
UNION ALL SELECT 'nulls', 'venue', (SELECT count(*) FROM d WHERE venue IS NULL)
UNION ALL SELECT 'nulls', 'match_winner', (SELECT count(*) FROM d WHERE match_winner IS NULL)
UNION ALL SELECT DISTINCT 'teams', team1, CAST(NULL AS BIGINT) FROM d WHERE team1 IS NOT NULL
UNION ALL SELECT 'results', result_type, count(*) FROM d WHERE result_type IS NOT NULL GROUP BY result_type
"""


def _rules_sql(table: str, source: str, not_null, max_length: dict, key: str | None) -> str:
    parts = [
        f"SELECT '{table}' AS table_name, '{c}' AS column_name, 'not_null' AS rule, "
        f"count(*) FILTER (WHERE {c} IS NULL) AS violations FROM {source}"
        for c in not_null
    ]
    parts += [
        f"SELECT '{table}', '{c}', 'max_length_{n}', count(*) FILTER (WHERE length({c}) > {n}) FROM {source}"
        for c, n in max_length.items()
    ]
    if key:
        parts.append(
            f"SELECT '{table}', '{key}', 'primary_key', count({key}) - count(DISTINCT {key}) FROM {source}"
        )
    return "\nUNION ALL ".join(parts)


CONSTRAINT_VIOLATIONS_SQL = f"""
WITH d AS ({MATCH_DIMENSION_SQL}), f AS ({DELIVERY_FACT_SQL})
SELECT table_name, column_name, rule, CAST(violations AS BIGINT) AS violations FROM (
{_rules_sql("dim_matches", "d", DIM_NOT_NULL, DIM_MAX_LENGTH, "match_id")}
UNION ALL
{_rules_sql("fact_deliveries", "f", FACT_NOT_NULL, FACT_MAX_LENGTH, None)}
)
"""

ORPHAN_DELIVERIES_SQL = f"""
WITH d AS ({MATCH_DIMENSION_SQL})
SELECT f.* FROM ({DELIVERY_FACT_SQL}) AS f
WHERE f.match_id IS NULL OR NOT EXISTS (SELECT 1 FROM d WHERE d.match_id = f.match_id)
"""

EXACT_DUPLICATE_DELIVERIES_SQL = f"""
SELECT {_ALL_RAW}, count(*) AS copies FROM deliveries
GROUP BY ALL HAVING count(*) > 1
"""

INCONSISTENT_MATCH_HEADERS_SQL = """
WITH v AS (
  SELECT DISTINCT match_id, 'season' AS column_name, season AS value FROM deliveries WHERE match_id IS NOT NULL
  UNION SELECT DISTINCT match_id, 'start_date', CAST(start_date AS VARCHAR) FROM deliveries WHERE match_id IS NOT NULL
  UNION SELECT DISTINCT match_id, 'venue', venue FROM deliveries WHERE match_id IS NOT NULL
)
SELECT match_id, column_name, count(*) AS distinct_values FROM v
GROUP BY match_id, column_name HAVING count(*) > 1
"""

LATE_MATCH_LOADS_SQL = f"""
WITH l AS (
  SELECT match_id, source_file, loaded_at, min(start_date) AS start_date, count(*) AS rows
  FROM deliveries WHERE match_id IS NOT NULL AND start_date IS NOT NULL
  GROUP BY match_id, source_file, loaded_at
)
SELECT match_id, source_file, loaded_at, start_date,
       CAST({utc_date_sql('loaded_at')} - start_date AS INTEGER) AS delay_days, rows
FROM l WHERE {utc_date_sql('loaded_at')} - start_date > 7
"""

LOAD_AUDIT_SQL = f"""
WITH d AS (SELECT {_ALL_RAW}, count(*) AS copies FROM deliveries GROUP BY ALL),
l AS (
  SELECT source_file, loaded_at, sum(copies) AS rows, count(*) AS distinct_rows,
         min(start_date) AS first_start
  FROM d GROUP BY source_file, loaded_at
)
SELECT {utc_date_sql('loaded_at')} AS load_date, count(*) AS files,
       CAST(sum(rows) AS BIGINT) AS rows, CAST(sum(rows - distinct_rows) AS BIGINT) AS repeated_rows,
       count(*) FILTER (WHERE {utc_date_sql('loaded_at')} - first_start > 7) AS late_files
FROM l GROUP BY 1
"""

_ITEMISED_SQL = (
    "(coalesce(wides, 0) + coalesce(noballs, 0) + coalesce(byes, 0)"
    " + coalesce(legbyes, 0) + coalesce(penalty, 0))"
)

_LONG_SQL = " OR ".join(
    ["coalesce(length(venue) > 255, false)"]
    + [f"coalesce(length({c}) > 100, false)" for c in NAME_COLUMNS]
)

QUARANTINE_INVALID_DELIVERIES_SQL = f"""
WITH t AS (
  SELECT *, list_filter([
      CASE WHEN NOT coalesce(innings BETWEEN 1 AND 6, false) THEN 'bad_innings' END,
      CASE WHEN extras IS NOT NULL AND extras <> {_ITEMISED_SQL} THEN 'extras_mismatch' END,
      CASE WHEN match_id IS NULL THEN 'null_match_id' END,
      CASE WHEN runs_off_bat IS NULL OR extras IS NULL THEN 'null_runs' END,
      CASE WHEN season IS NULL THEN 'null_season' END,
      CASE WHEN {_LONG_SQL} THEN 'too_long' END], lambda x: x IS NOT NULL) AS reasons
  FROM deliveries
)
SELECT * FROM t WHERE len(reasons) > 0
"""

RECONCILE_EXTRAS_SQL = f"""
SELECT match_id, innings, CAST(sum(extras) AS BIGINT) AS extras,
       CAST(sum({_ITEMISED_SQL}) AS BIGINT) AS itemised,
       count(*) FILTER (WHERE coalesce(extras, 0) <> {_ITEMISED_SQL}) AS bad_rows
FROM ({DELIVERY_FACT_SQL}) AS f WHERE match_id IS NOT NULL
GROUP BY match_id, innings
"""

RECONCILE_BALL_COUNTS_SQL = f"""
WITH o AS (
  SELECT match_id, innings, over_number, count(*) AS rows,
         count(*) FILTER (WHERE {legal_sql()}) AS legal
  FROM ({DELIVERY_FACT_SQL}) AS f
  WHERE match_id IS NOT NULL AND innings IN (1, 2)
  GROUP BY match_id, innings, over_number
), t AS (SELECT *, max(over_number) OVER (PARTITION BY match_id, innings) AS last_over FROM o)
SELECT match_id, innings, CAST(sum(rows) AS BIGINT) AS deliveries, CAST(sum(legal) AS BIGINT) AS legal_balls,
       count(*) FILTER (WHERE legal > 6 OR (legal < 6 AND over_number < last_over)) AS irregular_overs
FROM t GROUP BY match_id, innings
"""

# DuckDB has no full case folding; lower() agrees with it on names without
# characters such as the sharp s, which is what the test tables hold.
FOLD_SQL = "replace(regexp_replace(trim(lower({x})), '\\\\s+', ' ', 'g'), ' ,', ',')"

NAME_VARIANTS_SQL = f"""
WITH t AS (
  SELECT batting_team AS a, bowling_team AS b, count(*) AS n FROM deliveries GROUP BY 1, 2
), tf AS (
  SELECT a, b, n, {FOLD_SQL.format(x='a')} AS fa, {FOLD_SQL.format(x='b')} AS fb FROM t
), team_rows AS (
  SELECT f AS folded_name, sum(n) AS rows FROM (
    SELECT fa AS f, n FROM tf WHERE fa IS NOT NULL
    UNION ALL SELECT fb, n FROM tf WHERE fb IS NOT NULL AND (fa IS NULL OR fb <> fa)
  ) GROUP BY f
), team_sp AS (
  SELECT f AS folded_name, list_sort(list(DISTINCT r)) AS variants FROM (
    SELECT fa AS f, a AS r FROM tf WHERE a IS NOT NULL UNION ALL SELECT fb, b FROM tf WHERE b IS NOT NULL
  ) GROUP BY f
), v AS (
  SELECT venue, count(*) AS n, {FOLD_SQL.format(x='venue')} AS f FROM deliveries
  WHERE venue IS NOT NULL GROUP BY venue
)
SELECT 'team' AS kind, folded_name, variants, CAST(rows AS BIGINT) AS rows
FROM team_sp JOIN team_rows USING (folded_name) WHERE len(variants) >= 2
UNION ALL
SELECT 'venue', f, list_sort(list(venue)), CAST(sum(n) AS BIGINT) FROM v GROUP BY f HAVING count(*) >= 2
"""
