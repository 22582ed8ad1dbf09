"""The match dimension: one row per match, derived from its deliveries.

The build runs in two aggregation steps.  The first groups kept deliveries
by match, innings and the header and team values, with numeric aggregates
only, so Spark runs it as a hash aggregate with a map-side combine; it leaves
about two rows per match.  The second step groups those rows by match and
picks the "first row" values (by innings, then ball, then smallest value)
with struct minima, which is cheap at that size.  Results and playoff stages
are column expressions and one top-k window over match rows.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crease.functions import innings_runs
from crease.operators.deliveries import KEPT_DELIVERIES_SQL, keep_seasons
from crease.schemas import DEFAULT_SEASONS, DIM_COLUMNS, PLAYOFF_STAGES_FROM_LAST
from crease.session import shared_dir

SUPER_OVER_TIE = "Tie (Super Over Tied)"


def innings_rollup(kept: DataFrame) -> DataFrame:
    """Deliveries reduced per match, innings, header values and teams.

    One row per distinct (match_id, innings, season, start_date, venue,
    batting_team, bowling_team) with the first ball of that group, the two
    run sums, the wicket count and the row count.  Rows with a NULL match_id
    belong to no match and are left out.
    """
    return (
        kept.filter(F.col("match_id").isNotNull())
        .groupBy(
            "match_id",
            "innings",
            "season",
            "start_date",
            "venue",
            "batting_team",
            "bowling_team",
        )
        .agg(
            F.min("ball").alias("first_ball"),
            F.sum("runs_off_bat").alias("bat_runs"),
            F.sum("extras").alias("extra_runs"),
            F.count("wicket_type").alias("wickets"),
            F.count(F.lit(1)).alias("rows"),
        )
    )


def _first(value: str, innings: int | None = None) -> Column:
    """Value of the first row: earliest innings, then ball, then smallest value.

    NULL values sort after real ones at the same position.  With `innings`
    set, only that innings is looked at, and the result is NULL when the
    innings has no rows.
    """
    key = F.struct(
        F.col("innings").alias("i"),
        F.col("first_ball").alias("b"),
        F.col(value).isNull().alias("n"),
        F.col(value).alias("v"),
    )
    if innings is not None:
        key = F.when(F.col("innings") == innings, key)
    return F.min(key).getField("v")


def _total(innings: int) -> Column:
    """Runs of one innings, NULL when it has no rows."""
    return F.sum(
        F.when(
            F.col("innings") == innings,
            innings_runs(F.col("bat_runs"), F.col("extra_runs")),
        )
    )


def _wickets(innings: int) -> Column:
    return F.sum(F.when(F.col("innings") == innings, F.col("wickets")))


def _has(innings: int) -> Column:
    return F.coalesce(F.max(F.col("innings") == innings), F.lit(False))


def match_summary(kept: DataFrame) -> DataFrame:
    """Per match: header, teams, innings totals and first super over.

    A missing first innings scores 0 with 0 wickets and no teams; a missing
    second innings leaves its score, wickets and chasing team NULL.  The
    super over is innings 3 and 4; a missing innings 4 scores 0 and its side
    is innings 3's bowling team.
    """
    rolled = innings_rollup(kept)
    agg = rolled.groupBy("match_id").agg(
        _first("season").alias("season"),
        _first("start_date").alias("match_date"),
        _first("venue").alias("venue"),
        _first("batting_team", 1).alias("team1"),
        _first("bowling_team", 1).alias("team2"),
        _first("batting_team", 2).alias("chasing_team"),
        _total(1).alias("_inn1"),
        _wickets(1).alias("_wk1"),
        _total(2).alias("_inn2"),
        _wickets(2).alias("_wk2"),
        _has(2).alias("has_second_innings"),
        _has(3).alias("has_super_over"),
        _first("batting_team", 3).alias("so1_team"),
        _first("bowling_team", 3).alias("_so1_bowling"),
        _first("batting_team", 4).alias("_so2_batting"),
        _total(3).alias("_so1"),
        _total(4).alias("_so2"),
    )
    so = F.col("has_super_over")
    return agg.select(
        "match_id",
        "season",
        "match_date",
        "venue",
        "team1",
        "team2",
        F.coalesce(F.col("_inn1"), F.lit(0)).cast("int").alias("inn1_score"),
        F.coalesce(F.col("_wk1"), F.lit(0)).cast("int").alias("inn1_wickets"),
        "chasing_team",
        F.col("_inn2").cast("int").alias("inn2_score"),
        F.col("_wk2").cast("int").alias("inn2_wickets"),
        "has_second_innings",
        "has_super_over",
        F.when(so, F.col("so1_team")).alias("so1_team"),
        F.when(so, F.col("_so1")).cast("int").alias("so1_score"),
        F.when(so, F.coalesce(F.col("_so2_batting"), F.col("_so1_bowling"))).alias("so2_team"),
        F.when(so, F.coalesce(F.col("_so2"), F.lit(0))).cast("int").alias("so2_score"),
    )


def super_over_winner(summary: DataFrame) -> Column:
    """Side with the higher first-super-over total, or the tie label."""
    return (
        F.when(~F.col("has_super_over"), F.lit(None).cast("string"))
        .when(F.col("so2_score") > F.col("so1_score"), F.col("so2_team"))
        .when(F.col("so1_score") > F.col("so2_score"), F.col("so1_team"))
        .otherwise(F.lit(SUPER_OVER_TIE))
    )


def with_match_result(summary: DataFrame) -> DataFrame:
    """Adds match_winner, result_type, win_narrative and is_chasing_win.

    The first rule that holds decides: any super over, then a missing second
    innings, then the higher score.  No rain rule applies, so a chase that
    stops short is a win for the side batting first.
    """
    so_winner = super_over_winner(summary)
    so = F.col("has_super_over")
    no_second = ~F.col("has_second_innings")
    chased = F.col("inn2_score") > F.col("inn1_score")
    defended = F.col("inn1_score") > F.col("inn2_score")
    winner = (
        F.when(so, so_winner)
        .when(no_second, F.lit("No Result"))
        .when(chased, F.col("chasing_team"))
        .when(defended, F.col("team1"))
        .otherwise(F.lit("Tie"))
    )
    result_type = (
        F.when(so, F.lit("super_over"))
        .when(no_second, F.lit("no_result"))
        .when(chased, F.lit("wickets"))
        .when(defended, F.lit("runs"))
        .otherwise(F.lit("tie"))
    )
    narrative = (
        F.when(so, F.concat(F.lit("Won in Super Over by "), so_winner))
        .when(no_second, F.lit("Match Abandoned"))
        .when(chased, F.lit("Won Batting Second"))
        .when(defended, F.lit("Won Batting First"))
        .otherwise(F.lit("Match Tied"))
    )
    chasing_win = (
        F.when(so, F.when(so_winner == F.col("chasing_team"), 1).otherwise(0))
        .when(no_second, 0)
        .when(chased, 1)
        .otherwise(0)
    )
    return summary.withColumns(
        {
            "match_winner": winner,
            "result_type": result_type,
            "win_narrative": narrative,
            "is_chasing_win": chasing_win.cast("int"),
        }
    )


def playoff_labels(matches: DataFrame, stages_from_last: Iterable[str] = PLAYOFF_STAGES_FROM_LAST) -> DataFrame:
    """(match_id, match_stage) of each season's last matches.

    Matches are ordered by match_date with NULL dates last, then match_id.
    Only seasons with at least as many matches as stages get labels.  The
    row_number filter lets Spark keep a per-partition top-k before the
    shuffle, so no task ever sees a whole season; a season has enough matches
    exactly when its top-k is full, so no separate count is needed.  The
    result has at most len(stages) rows per season.
    """
    stages = list(stages_from_last)
    k = len(stages)
    order = Window.partitionBy("season").orderBy(
        F.col("match_date").desc_nulls_first(), F.col("match_id").desc()
    )
    last = (
        matches.select("season", "match_date", "match_id")
        .withColumn("from_last", F.row_number().over(order))
        .filter(F.col("from_last") <= k)
    )
    full = Window.partitionBy("season")
    stage = F.element_at(F.array(*[F.lit(s) for s in stages]), F.col("from_last"))
    return (
        last.withColumn("_found", F.count(F.lit(1)).over(full))
        .filter(F.col("_found") >= k)
        .select("match_id", stage.alias("match_stage"))
    )


def with_playoff_stage(matches: DataFrame, stages_from_last: Iterable[str] = PLAYOFF_STAGES_FROM_LAST) -> DataFrame:
    """Adds match_stage: a playoff stage for each season's last matches, else League.

    Label before filtering anything finer than the season, since positions
    depend on all of a season's matches.  The labels hold at most four rows
    per season, so they are broadcast to the match rows.
    """
    labels = playoff_labels(matches, stages_from_last)
    return matches.join(F.broadcast(labels), "match_id", "left").withColumn(
        "match_stage", F.coalesce(F.col("match_stage"), F.lit("League"))
    )


def build_match_dimension(raw: DataFrame, seasons: Iterable[str] = DEFAULT_SEASONS) -> DataFrame:
    """The match dimension of the chosen seasons, in its 16 declared columns.

    The deliveries are read once, when this is called: their match rows, under
    a hundredth of the feed, are checkpointed to the folder that all executors
    share, and playoff stages and every later report start from there.
    """
    shared_dir(raw.sparkSession)
    summary = match_summary(keep_seasons(raw, seasons)).checkpoint()
    return with_playoff_stage(with_match_result(summary)).select(*DIM_COLUMNS)


def super_over_results(raw: DataFrame, seasons: Iterable[str] = DEFAULT_SEASONS) -> DataFrame:
    """First super over of each match that had one, with its winner.

    later_super_overs counts the distinct innings above 4 (second and later
    super overs), which the result rules ignore.
    """
    kept = keep_seasons(raw, seasons)
    summary = match_summary(kept).filter(F.col("has_super_over"))
    later = (
        kept.filter(F.col("match_id").isNotNull() & (F.col("innings") > 4))
        .groupBy("match_id")
        .agg(F.count_distinct("innings").cast("int").alias("later_super_overs"))
    )
    return (
        summary.join(later, "match_id", "left")
        .select(
            "match_id",
            "so1_team",
            "so1_score",
            "so2_team",
            "so2_score",
            super_over_winner(summary).alias("super_over_winner"),
            F.coalesce(F.col("later_super_overs"), F.lit(0)).alias("later_super_overs"),
        )
    )


# Reference SQL (DuckDB dialect) for the match summary, results, stages and
# the dimension, written row by row from the kept deliveries.
def _first_sql(value: str, innings: int | None = None) -> str:
    if innings is None:
        return f"first({value} ORDER BY innings, ball, {value} NULLS LAST)"
    return f"first({value} ORDER BY ball, {value} NULLS LAST) FILTER (WHERE innings = {innings})"


def _runs_sql(innings: int) -> str:
    return (
        f"coalesce(sum(runs_off_bat) FILTER (WHERE innings = {innings}), 0)"
        f" + coalesce(sum(extras) FILTER (WHERE innings = {innings}), 0)"
    )


MATCH_SUMMARY_SQL = f"""
WITH m AS (
  SELECT match_id,
         {_first_sql('season')} AS season,
         {_first_sql('start_date')} AS match_date,
         {_first_sql('venue')} AS venue,
         {_first_sql('batting_team', 1)} AS team1,
         {_first_sql('bowling_team', 1)} AS team2,
         {_first_sql('batting_team', 2)} AS chasing_team,
         {_first_sql('batting_team', 3)} AS so1_team,
         {_first_sql('bowling_team', 3)} AS so1_bowling,
         {_first_sql('batting_team', 4)} AS so2_batting,
         count(*) FILTER (WHERE innings = 1) AS n1,
         count(*) FILTER (WHERE innings = 2) AS n2,
         count(*) FILTER (WHERE innings = 3) AS n3,
         count(*) FILTER (WHERE innings = 4) AS n4,
         {_runs_sql(1)} AS r1, {_runs_sql(2)} AS r2,
         {_runs_sql(3)} AS r3, {_runs_sql(4)} AS r4,
         count(wicket_type) FILTER (WHERE innings = 1) AS w1,
         count(wicket_type) FILTER (WHERE innings = 2) AS w2
  FROM ({KEPT_DELIVERIES_SQL}) AS kept
  WHERE match_id IS NOT NULL
  GROUP BY match_id
)
SELECT match_id, season, match_date, venue, team1, team2,
       CAST(r1 AS INTEGER) AS inn1_score,
       CAST(w1 AS INTEGER) AS inn1_wickets,
       chasing_team,
       CAST(CASE WHEN n2 > 0 THEN r2 END AS INTEGER) AS inn2_score,
       CAST(CASE WHEN n2 > 0 THEN w2 END AS INTEGER) AS inn2_wickets,
       n2 > 0 AS has_second_innings,
       n3 > 0 AS has_super_over,
       CASE WHEN n3 > 0 THEN so1_team END AS so1_team,
       CAST(CASE WHEN n3 > 0 THEN r3 END AS INTEGER) AS so1_score,
       CASE WHEN n3 > 0 THEN coalesce(so2_batting, so1_bowling) END AS so2_team,
       CAST(CASE WHEN n3 > 0 THEN r4 END AS INTEGER) AS so2_score
FROM m
"""

MATCH_RESULTS_SQL = f"""
WITH s AS ({MATCH_SUMMARY_SQL}),
w AS (
  SELECT *,
         CASE WHEN NOT has_super_over THEN NULL
              WHEN so2_score > so1_score THEN so2_team
              WHEN so1_score > so2_score THEN so1_team
              ELSE 'Tie (Super Over Tied)' END AS so_winner
  FROM s
)
SELECT *,
       CASE WHEN has_super_over THEN so_winner
            WHEN NOT has_second_innings THEN 'No Result'
            WHEN inn2_score > inn1_score THEN chasing_team
            WHEN inn1_score > inn2_score THEN team1
            ELSE 'Tie' END AS match_winner,
       CASE WHEN has_super_over THEN 'super_over'
            WHEN NOT has_second_innings THEN 'no_result'
            WHEN inn2_score > inn1_score THEN 'wickets'
            WHEN inn1_score > inn2_score THEN 'runs'
            ELSE 'tie' END AS result_type,
       CASE WHEN has_super_over THEN 'Won in Super Over by ' || so_winner
            WHEN NOT has_second_innings THEN 'Match Abandoned'
            WHEN inn2_score > inn1_score THEN 'Won Batting Second'
            WHEN inn1_score > inn2_score THEN 'Won Batting First'
            ELSE 'Match Tied' END AS win_narrative,
       CAST(CASE WHEN has_super_over THEN (CASE WHEN so_winner = chasing_team THEN 1 ELSE 0 END)
                 WHEN NOT has_second_innings THEN 0
                 WHEN inn2_score > inn1_score THEN 1
                 ELSE 0 END AS INTEGER) AS is_chasing_win
FROM w
"""

MATCH_DIMENSION_SQL = f"""
WITH r AS ({MATCH_RESULTS_SQL}),
p AS (
  SELECT *,
         row_number() OVER (PARTITION BY season ORDER BY match_date DESC NULLS FIRST, match_id DESC) AS from_last,
         count(*) OVER (PARTITION BY season) AS season_matches
  FROM r
)
SELECT match_id, season, match_date, venue, team1, team2, inn1_score, inn1_wickets,
       chasing_team, inn2_score, inn2_wickets, match_winner, result_type, win_narrative,
       is_chasing_win,
       CASE WHEN season_matches < 4 THEN 'League'
            WHEN from_last = 1 THEN 'Final'
            WHEN from_last = 2 THEN 'Qualifier 2'
            WHEN from_last = 3 THEN 'Eliminator'
            WHEN from_last = 4 THEN 'Qualifier 1'
            ELSE 'League' END AS match_stage
FROM p
"""

CLASSIFY_MATCH_RESULTS_SQL = f"""
SELECT match_id, match_winner, result_type, win_narrative, is_chasing_win
FROM ({MATCH_RESULTS_SQL}) AS r
"""

LABEL_PLAYOFF_STAGES_SQL = f"""
SELECT match_id, season, match_date, match_stage FROM ({MATCH_DIMENSION_SQL}) AS d
"""

SUPER_OVER_RESULTS_SQL = f"""
WITH r AS ({MATCH_RESULTS_SQL}),
later AS (
  SELECT match_id, CAST(count(DISTINCT innings) AS INTEGER) AS later_super_overs
  FROM ({KEPT_DELIVERIES_SQL}) AS kept
  WHERE match_id IS NOT NULL AND innings > 4
  GROUP BY match_id
)
SELECT r.match_id, so1_team, so1_score, so2_team, so2_score, so_winner AS super_over_winner,
       coalesce(later.later_super_overs, 0) AS later_super_overs
FROM r LEFT JOIN later USING (match_id)
WHERE has_super_over
"""
