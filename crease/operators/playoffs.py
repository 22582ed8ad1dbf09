"""Playoff and league reports over the match dimension.

A match has a real winner when match_winner equals one of its two teams;
the placeholders for ties and no-results never do.  Playoff matches are
the four per season labelled by the stage rule, so the playoff sets are
bounded by four rows per season and are broadcast when joined to the fact.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crease.functions import bowler_wicket
from crease.functions.reference_sql import bowler_wicket_sql
from crease.operators.deliveries import DELIVERY_FACT_SQL
from crease.operators.matches import MATCH_DIMENSION_SQL, SUPER_OVER_TIE
from crease.schemas import DEFAULT_SEASONS, PLAYOFF_STAGES

STAR_ATTRIBUTES = ("match_date", "team1", "team2", "match_winner", "result_type", "match_stage")


def _loser() -> Column:
    return (
        F.when(F.col("match_winner") == F.col("team1"), F.col("team2"))
        .when(F.col("match_winner") == F.col("team2"), F.col("team1"))
    )


def _real_winner() -> Column:
    return F.coalesce(
        (F.col("match_winner") == F.col("team1")) | (F.col("match_winner") == F.col("team2")), F.lit(False)
    )


def playoff_standings(dim: DataFrame) -> DataFrame:
    """Positions 1 to 4 per season from the Final, Qualifier 2 and Eliminator."""
    stage = F.col("match_stage")
    pos = F.struct
    entries = (
        F.when(
            stage == "Final",
            F.array(
                pos(F.lit(1).alias("position"), F.col("match_winner").alias("team")),
                pos(F.lit(2).alias("position"), _loser().alias("team")),
            ),
        )
        .when(stage == "Qualifier 2", F.array(pos(F.lit(3).alias("position"), _loser().alias("team"))))
        .when(stage == "Eliminator", F.array(pos(F.lit(4).alias("position"), _loser().alias("team"))))
    )
    return (
        dim.filter(stage.isin("Final", "Qualifier 2", "Eliminator") & _real_winner())
        .select("season", F.inline(entries))
        .select("season", F.col("position").cast("int"), "team")
    )


def playoff_matrix(dim: DataFrame, seasons: Iterable[str] = DEFAULT_SEASONS) -> DataFrame:
    """Standings as a team-by-season grid of each team's best position."""
    seasons = [str(s) for s in seasons]
    return (
        playoff_standings(dim)
        .filter(F.col("season").isin(*seasons))
        .groupBy("team")
        .pivot("season", seasons)
        .agg(F.min("position"))
    )


def playoff_pathways(dim: DataFrame) -> DataFrame:
    """Each team's playoff stages in order of play, with matches played and won."""
    sides = F.array_distinct(F.array(F.col("team1"), F.col("team2")))
    played = (
        dim.filter(F.col("match_stage") != "League")
        .select("season", "match_id", "match_date", "match_stage", "match_winner", F.explode(sides).alias("team"))
        .filter(F.col("team").isNotNull())
    )
    step = F.struct(
        F.col("match_date").isNull().alias("n"), F.col("match_date").alias("d"),
        F.col("match_id").alias("m"), F.col("match_stage").alias("s"),
    )
    return played.groupBy("season", "team").agg(
        F.count(F.lit(1)).alias("played"),
        F.count_if(F.col("match_winner") == F.col("team")).alias("won"),
        F.array_join(F.transform(F.array_sort(F.collect_list(step)), lambda x: x.getField("s")), " > ").alias(
            "pathway"
        ),
    )


def season_points_table(dim: DataFrame) -> DataFrame:
    """League table per season: played, won, lost, tied, no result and points.

    A match whose sides bear the same name counts once for that name.
    """
    sides = F.array_distinct(
        F.array(
            F.struct(F.col("team1").alias("team"), F.col("team2").alias("other")),
            F.struct(F.col("team2").alias("team"), F.col("team1").alias("other")),
        )
    )
    rows = dim.select("season", "match_winner", "result_type", F.inline(sides)).filter(F.col("team").isNotNull())
    tied = (F.col("result_type") == "tie") | (F.col("match_winner") == SUPER_OVER_TIE)
    g = rows.groupBy("season", "team").agg(
        F.count(F.lit(1)).alias("played"),
        F.count_if(F.col("match_winner") == F.col("team")).alias("won"),
        F.count_if(F.col("match_winner") == F.col("other")).alias("lost"),
        F.count_if(tied).alias("tied"),
        F.count_if(F.col("result_type") == "no_result").alias("no_result"),
    )
    return g.withColumn("points", 2 * F.col("won") + F.col("tied") + F.col("no_result"))


def head_to_head(dim: DataFrame) -> DataFrame:
    """Meetings and wins for every pair of teams, all seasons and stages."""
    met = dim.filter(
        F.col("team1").isNotNull() & F.col("team2").isNotNull() & (F.col("team1") != F.col("team2"))
    ).select(
        F.least("team1", "team2").alias("team_a"), F.greatest("team1", "team2").alias("team_b"), "match_winner"
    )
    g = met.groupBy("team_a", "team_b").agg(
        F.count(F.lit(1)).alias("matches"),
        F.count_if(F.col("match_winner") == F.col("team_a")).alias("team_a_wins"),
        F.count_if(F.col("match_winner") == F.col("team_b")).alias("team_b_wins"),
    )
    return g.withColumn("undecided", F.col("matches") - F.col("team_a_wins") - F.col("team_b_wins"))


def knockout_deliveries(fact: DataFrame, dim: DataFrame, stages: Iterable[str] = PLAYOFF_STAGES) -> DataFrame:
    """Fact rows of playoff matches; the playoff set is at most four matches per season."""
    playoff = dim.filter(F.col("match_stage").isin(*list(stages))).select("match_id")
    return fact.join(F.broadcast(playoff), "match_id", "left_semi")


def knockout_runs(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Runs off the bat per batter and team in playoff matches, per season."""
    return (
        knockout_deliveries(fact, dim)
        .groupBy("season", F.col("striker").alias("player_name"), F.col("batting_team").alias("team_name"))
        .agg(F.sum("runs_off_bat").alias("runs"))
    )


def knockout_dismissals(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Playoff dismissals per bowler and team: all kinds and bowler-credited."""
    return (
        knockout_deliveries(fact, dim)
        .groupBy("season", F.col("bowler").alias("player_name"), F.col("bowling_team").alias("team_name"))
        .agg(
            F.count("wicket_type").alias("dismissals"),
            F.sum(bowler_wicket()).cast("long").alias("bowler_wickets"),
        )
    )


def star_slice(fact: DataFrame, dim: DataFrame, predicate: Column | None = None) -> DataFrame:
    """Fact rows of the matches satisfying a dimension predicate, with match attributes.

    The default keeps matches won by the chasing side.  season and venue
    stay those of the fact row.  Spark picks the join strategy at run time;
    a hot match is split by AQE's skew handling.
    """
    if predicate is None:
        predicate = F.col("is_chasing_win") == 1
    chosen = dim.filter(predicate).select("match_id", *STAR_ATTRIBUTES)
    return fact.join(chosen, "match_id", "inner")


_DIM = f"({MATCH_DIMENSION_SQL}) AS d"
_REAL = "(match_winner = team1 OR match_winner = team2)"
_LOSER_SQL = "CASE WHEN match_winner = team1 THEN team2 WHEN match_winner = team2 THEN team1 END"

PLAYOFF_STANDINGS_SQL = f"""
WITH d AS (SELECT * FROM {_DIM} WHERE {_REAL})
SELECT season, 1 AS position, match_winner AS team FROM d WHERE match_stage = 'Final'
UNION ALL SELECT season, 2, {_LOSER_SQL} FROM d WHERE match_stage = 'Final'
UNION ALL SELECT season, 3, {_LOSER_SQL} FROM d WHERE match_stage = 'Qualifier 2'
UNION ALL SELECT season, 4, {_LOSER_SQL} FROM d WHERE match_stage = 'Eliminator'
"""

PLAYOFF_MATRIX_SQL = f"""
WITH s AS ({PLAYOFF_STANDINGS_SQL})
SELECT team,
       min(position) FILTER (WHERE season = '2024') AS "2024",
       min(position) FILTER (WHERE season = '2025') AS "2025",
       min(position) FILTER (WHERE season = '2026') AS "2026"
FROM s WHERE season IN ('2024', '2025', '2026') GROUP BY team
"""

PLAYOFF_PATHWAYS_SQL = f"""
WITH p AS (
  SELECT season, match_id, match_date, match_stage, match_winner, team1 AS team FROM {_DIM} WHERE match_stage <> 'League'
  UNION ALL
  SELECT season, match_id, match_date, match_stage, match_winner, team2 FROM {_DIM}
  WHERE match_stage <> 'League' AND team2 IS DISTINCT FROM team1
)
SELECT season, team, count(*) AS played, count(*) FILTER (WHERE match_winner = team) AS won,
       string_agg(match_stage, ' > ' ORDER BY match_date NULLS LAST, match_id) AS pathway
FROM p WHERE team IS NOT NULL GROUP BY season, team
"""

SEASON_POINTS_TABLE_SQL = f"""
WITH r AS (
  SELECT season, match_winner, result_type, team1 AS team, team2 AS other FROM {_DIM}
  UNION ALL SELECT season, match_winner, result_type, team2, team1 FROM {_DIM} WHERE team2 IS DISTINCT FROM team1
), g AS (
  SELECT season, team, count(*) AS played,
         count(*) FILTER (WHERE match_winner = team) AS won,
         count(*) FILTER (WHERE match_winner = other) AS lost,
         count(*) FILTER (WHERE result_type = 'tie' OR match_winner = 'Tie (Super Over Tied)') AS tied,
         count(*) FILTER (WHERE result_type = 'no_result') AS no_result
  FROM r WHERE team IS NOT NULL GROUP BY season, team
)
SELECT *, 2 * won + tied + no_result AS points FROM g
"""

HEAD_TO_HEAD_SQL = f"""
WITH m AS (
  SELECT least(team1, team2) AS team_a, greatest(team1, team2) AS team_b, match_winner FROM {_DIM}
  WHERE team1 IS NOT NULL AND team2 IS NOT NULL AND team1 <> team2
)
SELECT team_a, team_b, count(*) AS matches,
       count(*) FILTER (WHERE match_winner = team_a) AS team_a_wins,
       count(*) FILTER (WHERE match_winner = team_b) AS team_b_wins,
       count(*) - count(*) FILTER (WHERE match_winner = team_a) - count(*) FILTER (WHERE match_winner = team_b)
         AS undecided
FROM m GROUP BY team_a, team_b
"""

KNOCKOUT_DELIVERIES_SQL = f"""
SELECT f.* FROM ({DELIVERY_FACT_SQL}) AS f
WHERE f.match_id IN (SELECT match_id FROM {_DIM}
                     WHERE match_stage IN ('Qualifier 1', 'Eliminator', 'Qualifier 2', 'Final'))
"""

KNOCKOUT_RUNS_SQL = f"""
SELECT season, striker AS player_name, batting_team AS team_name, CAST(sum(runs_off_bat) AS BIGINT) AS runs
FROM ({KNOCKOUT_DELIVERIES_SQL}) AS k GROUP BY 1, 2, 3
"""

KNOCKOUT_DISMISSALS_SQL = f"""
SELECT season, bowler AS player_name, bowling_team AS team_name, count(wicket_type) AS dismissals,
       CAST(sum({bowler_wicket_sql()}) AS BIGINT) AS bowler_wickets
FROM ({KNOCKOUT_DELIVERIES_SQL}) AS k GROUP BY 1, 2, 3
"""

STAR_SLICE_SQL = f"""
SELECT f.*, d.match_date, d.team1, d.team2, d.match_winner, d.result_type, d.match_stage
FROM ({DELIVERY_FACT_SQL}) AS f JOIN {_DIM} ON f.match_id = d.match_id
WHERE d.is_chasing_win = 1
"""
