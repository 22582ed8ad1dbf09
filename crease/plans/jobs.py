"""One function per report, each taking a session and a folder of feed tables.

The folder holds deliveries.parquet and, for the jobs that need them,
scorecards.parquet and match_removals.parquet.  Each job builds the star
tables it needs lazily from the raw feed, so Spark plans the whole chain at
once and prunes what the report does not read.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.operators import cards as CA
from crease.operators import deliveries as D
from crease.operators import expectation as EX
from crease.operators import history as H
from crease.operators import matches as M
from crease.operators import models as ML
from crease.operators import names as N
from crease.operators import officials as OF
from crease.operators import opponents as OP
from crease.operators import players as PL
from crease.operators import playoffs as PO
from crease.operators import pressure as P
from crease.operators import quality as Q
from crease.operators import race as RA
from crease.operators import ratings as RT
from crease.operators import retention as RE
from crease.operators import scorecards as SC
from crease.operators import scoring as S
from crease.operators import sketches as SK
from crease.operators import venues as V
from crease.operators import versions as VE
from crease.session import ensure_database, shared_dir
from crease.sources import catalog as CAT
from crease.sources import files as FILES
from crease.sources.feeds import read_deliveries, read_match_removals, read_scorecards
from crease.streaming import updates as UP


def raw_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    return read_deliveries(spark, os.path.join(folder, "deliveries.parquet"))


def scorecards(spark: SparkSession, folder: str) -> DataFrame:
    return read_scorecards(spark, os.path.join(folder, "scorecards.parquet"))


def match_removals(spark: SparkSession, folder: str) -> DataFrame:
    return read_match_removals(spark, os.path.join(folder, "match_removals.parquet"))


def fact(spark: SparkSession, folder: str) -> DataFrame:
    return D.build_delivery_fact(raw_deliveries(spark, folder))


def dim(spark: SparkSession, folder: str) -> DataFrame:
    return M.build_match_dimension(raw_deliveries(spark, folder))


def current_fact(spark: SparkSession, folder: str) -> DataFrame:
    """The delivery fact over the current version of each match, so no match counts twice."""
    return D.build_delivery_fact(current_match_versions(spark, folder))


def current_dim(spark: SparkSession, folder: str) -> DataFrame:
    return M.build_match_dimension(current_match_versions(spark, folder))


def current_star(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """current_fact and current_dim from one look for re-issued and repeated rows."""
    rows = current_match_versions(spark, folder)
    return D.build_delivery_fact(rows), M.build_match_dimension(rows)


def match_info(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(os.path.join(folder, "match_info.parquet"))


def fielding(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(os.path.join(folder, "fielding.parquet"))


# Star tables and match results.
def build_delivery_fact(spark: SparkSession, folder: str) -> DataFrame:
    return fact(spark, folder)


def build_match_dimension(spark: SparkSession, folder: str) -> DataFrame:
    return dim(spark, folder)


def classify_match_results(spark: SparkSession, folder: str) -> DataFrame:
    summary = M.match_summary(D.keep_seasons(raw_deliveries(spark, folder)))
    return M.with_match_result(summary).select(
        "match_id", "match_winner", "result_type", "win_narrative", "is_chasing_win"
    )


def label_playoff_stages(spark: SparkSession, folder: str) -> DataFrame:
    summary = M.match_summary(D.keep_seasons(raw_deliveries(spark, folder)))
    return M.with_playoff_stage(summary.select("match_id", "season", "match_date")).select(
        "match_id", "season", "match_date", "match_stage"
    )


def super_over_results(spark: SparkSession, folder: str) -> DataFrame:
    return M.super_over_results(raw_deliveries(spark, folder))


# Ground reports.
def venue_intelligence(spark: SparkSession, folder: str) -> DataFrame:
    return V.venue_intelligence(dim(spark, folder))


def venue_par_scores(spark: SparkSession, folder: str) -> DataFrame:
    return V.venue_par_scores(dim(spark, folder))


def venue_season_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return V.venue_season_ranking(dim(spark, folder))


def venue_phase_scoring(spark: SparkSession, folder: str) -> DataFrame:
    return V.venue_phase_scoring(fact(spark, folder))


def chase_outcome_by_target(spark: SparkSession, folder: str) -> DataFrame:
    return V.chase_outcome_by_target(dim(spark, folder))


# Death-over pressure.
def death_pressure_summary(spark: SparkSession, folder: str) -> DataFrame:
    return P.death_pressure_summary(fact(spark, folder))


def death_batting(spark: SparkSession, folder: str) -> DataFrame:
    return P.death_batting(fact(spark, folder))


def death_bowling(spark: SparkSession, folder: str) -> DataFrame:
    return P.death_bowling(fact(spark, folder))


# Data health and audits.
def dataset_counts(spark: SparkSession, folder: str) -> DataFrame:
    return Q.dataset_counts(dim(spark, folder), fact(spark, folder))


def health_report(spark: SparkSession, folder: str) -> DataFrame:
    return Q.health_report(dim(spark, folder), fact(spark, folder))


def dimension_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    return Q.dimension_null_profile(dim(spark, folder))


def raw_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    return Q.raw_null_profile(raw_deliveries(spark, folder))


def distinct_teams(spark: SparkSession, folder: str) -> DataFrame:
    return Q.distinct_teams(dim(spark, folder))


def result_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    return Q.result_breakdown(dim(spark, folder))


def constraint_violations(spark: SparkSession, folder: str) -> DataFrame:
    return Q.constraint_violations(dim(spark, folder), fact(spark, folder))


def orphan_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    return Q.orphan_deliveries(fact(spark, folder), dim(spark, folder))


def exact_duplicate_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    return Q.exact_duplicate_deliveries(raw_deliveries(spark, folder))


def inconsistent_match_headers(spark: SparkSession, folder: str) -> DataFrame:
    return Q.inconsistent_match_headers(raw_deliveries(spark, folder))


def late_match_loads(spark: SparkSession, folder: str) -> DataFrame:
    return Q.late_match_loads(raw_deliveries(spark, folder))


def load_audit(spark: SparkSession, folder: str) -> DataFrame:
    return Q.load_audit(raw_deliveries(spark, folder))


def name_variants(spark: SparkSession, folder: str) -> DataFrame:
    return Q.name_variants(raw_deliveries(spark, folder))


def reconcile_extras(spark: SparkSession, folder: str) -> DataFrame:
    return Q.reconcile_extras(fact(spark, folder))


def reconcile_ball_counts(spark: SparkSession, folder: str) -> DataFrame:
    return Q.reconcile_ball_counts(fact(spark, folder))


# Scorecards and match versions.
def latest_scorecards(spark: SparkSession, folder: str) -> DataFrame:
    return SC.latest_scorecards(scorecards(spark, folder))


def duplicate_scorecard_keys(spark: SparkSession, folder: str) -> DataFrame:
    return SC.duplicate_scorecard_keys(scorecards(spark, folder))


def orphan_scorecards(spark: SparkSession, folder: str) -> DataFrame:
    return SC.orphan_scorecards(scorecards(spark, folder), raw_deliveries(spark, folder))


def reconcile_runs(spark: SparkSession, folder: str) -> DataFrame:
    return SC.reconcile_runs(raw_deliveries(spark, folder), scorecards(spark, folder))


def current_match_versions(spark: SparkSession, folder: str) -> DataFrame:
    return VE.current_match_versions(raw_deliveries(spark, folder))


def reissued_match_changes(spark: SparkSession, folder: str) -> DataFrame:
    return VE.reissued_match_changes(raw_deliveries(spark, folder))


# Scoring.
def over_velocity(spark: SparkSession, folder: str) -> DataFrame:
    return S.over_velocity(fact(spark, folder))


def phase_run_rates(spark: SparkSession, folder: str) -> DataFrame:
    return S.phase_run_rates(fact(spark, folder))


def boundary_dependency(spark: SparkSession, folder: str) -> DataFrame:
    return S.boundary_dependency(fact(spark, folder))


def dot_ball_share(spark: SparkSession, folder: str) -> DataFrame:
    return S.dot_ball_share(fact(spark, folder))


def extras_conceded(spark: SparkSession, folder: str) -> DataFrame:
    return S.extras_conceded(fact(spark, folder))


def dismissal_mix(spark: SparkSession, folder: str) -> DataFrame:
    return S.dismissal_mix(fact(spark, folder))


def innings_totals(spark: SparkSession, folder: str) -> DataFrame:
    return S.innings_totals(fact(spark, folder))


def over_progression(spark: SparkSession, folder: str) -> DataFrame:
    return S.over_progression(fact(spark, folder))


def fall_of_wickets(spark: SparkSession, folder: str) -> DataFrame:
    return S.fall_of_wickets(current_fact(spark, folder))


def chase_required_rate(spark: SparkSession, folder: str) -> DataFrame:
    raw = raw_deliveries(spark, folder)
    return S.chase_required_rate(D.build_delivery_fact(raw), M.build_match_dimension(raw))


def season_summary(spark: SparkSession, folder: str) -> DataFrame:
    return S.season_summary(dim(spark, folder), fact(spark, folder))


# Players.
def batter_summary(spark: SparkSession, folder: str) -> DataFrame:
    return PL.batter_summary(fact(spark, folder))


def bowler_summary(spark: SparkSession, folder: str) -> DataFrame:
    return PL.bowler_summary(fact(spark, folder))


def batter_phase_profile(spark: SparkSession, folder: str) -> DataFrame:
    return PL.batter_phase_profile(fact(spark, folder))


def batter_bowler_matchups(spark: SparkSession, folder: str) -> DataFrame:
    return PL.batter_bowler_matchups(fact(spark, folder))


def partnerships(spark: SparkSession, folder: str) -> DataFrame:
    return PL.partnerships(fact(spark, folder))


def batting_position_profile(spark: SparkSession, folder: str) -> DataFrame:
    return PL.batting_position_profile(current_fact(spark, folder))


def bowler_spells(spark: SparkSession, folder: str) -> DataFrame:
    return PL.bowler_spells(current_fact(spark, folder))


def top_individual_innings(spark: SparkSession, folder: str) -> DataFrame:
    return PL.top_individual_innings(fact(spark, folder))


def best_bowling_figures(spark: SparkSession, folder: str) -> DataFrame:
    return PL.best_bowling_figures(fact(spark, folder))


def player_team_history(spark: SparkSession, folder: str) -> DataFrame:
    return PL.player_team_history(fact(spark, folder))


# Playoffs, league tables and star slices.
def playoff_standings(spark: SparkSession, folder: str) -> DataFrame:
    return PO.playoff_standings(dim(spark, folder))


def playoff_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return PO.playoff_matrix(dim(spark, folder))


def playoff_pathways(spark: SparkSession, folder: str) -> DataFrame:
    return PO.playoff_pathways(dim(spark, folder))


def season_points_table(spark: SparkSession, folder: str) -> DataFrame:
    return PO.season_points_table(dim(spark, folder))


def head_to_head(spark: SparkSession, folder: str) -> DataFrame:
    return PO.head_to_head(dim(spark, folder))


def knockout_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    return PO.knockout_deliveries(fact(spark, folder), dim(spark, folder))


def knockout_runs(spark: SparkSession, folder: str) -> DataFrame:
    return PO.knockout_runs(fact(spark, folder), dim(spark, folder))


def knockout_dismissals(spark: SparkSession, folder: str) -> DataFrame:
    return PO.knockout_dismissals(fact(spark, folder), dim(spark, folder))


def star_slice(spark: SparkSession, folder: str) -> DataFrame:
    return PO.star_slice(fact(spark, folder), dim(spark, folder))


# Stored tables.  Each job keeps its tables in its own catalog database.
def build_star_tables(spark: SparkSession, folder: str, database: str = "crease_star") -> DataFrame:
    """Builds and stores both star tables; returns (table_name, row_count)."""
    return CAT.store_star_tables(spark, raw_deliveries(spark, folder), database)


def load_star_tables(spark: SparkSession, folder: str, database: str = "crease_analytics") -> DataFrame:
    """Recreates the typed analytics tables and loads them by column name."""
    return CAT.load_star_tables(spark, raw_deliveries(spark, folder), database)


def publish_analytic_views(spark: SparkSession, folder: str, database: str = "crease_views") -> DataFrame:
    """Stores the star tables and publishes the venue and pressure views over them.

    Returns one row per view with its name and row count.
    """
    CAT.store_star_tables(spark, raw_deliveries(spark, folder), database)
    views = CAT.register_views(spark, database)
    parts = [
        spark.table(v).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(v).alias("view_name"), "row_count")
        for v in views
    ]
    return parts[0].unionByName(parts[1])


def write_fact_lookup_layout(spark: SparkSession, folder: str, database: str = "crease_lookup") -> DataFrame:
    """Stores the fact in the lookup layout and returns it as read back."""
    ensure_database(spark, database)
    return CAT.write_lookup_layout(spark, fact(spark, folder), f"{database}.fact_deliveries")


def cascade_delete_matches(spark: SparkSession, folder: str, database: str = "crease_cascade") -> DataFrame:
    """Stores the star tables, then deletes the requested matches from both."""
    CAT.store_star_tables(spark, raw_deliveries(spark, folder), database)
    return CAT.cascade_delete(spark, database, match_removals(spark, folder))


def quarantine_invalid_deliveries(spark: SparkSession, folder: str, database: str = "crease_intake") -> DataFrame:
    """Splits the raw feed into clean and quarantined tables; returns the quarantine."""
    return CAT.quarantine_deliveries(spark, raw_deliveries(spark, folder), database)


def merge_match_updates(
    spark: SparkSession, folder: str, database: str | None = None, batches: int = 3
) -> DataFrame:
    """Merges the feed into stored tables in `batches` slices of loads; returns the stored dimension.

    Each call without `database` starts from an empty database of its own.
    """
    return UP.merge_match_updates(
        spark, raw_deliveries(spark, folder), match_removals(spark, folder), database, batches
    )


# One-pass estimates over the whole feed.
def approx_dataset_counts(spark: SparkSession, folder: str) -> DataFrame:
    return SK.approx_dataset_counts(raw_deliveries(spark, folder))


def approx_distinct_players_by_season(spark: SparkSession, folder: str) -> DataFrame:
    return SK.approx_distinct_players_by_season(fact(spark, folder))


def approx_innings_score_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return SK.approx_innings_score_quantiles(dim(spark, folder))


def approx_top_run_scorers(spark: SparkSession, folder: str) -> DataFrame:
    return SK.approx_top_run_scorers(raw_deliveries(spark, folder))


# Delivery files and CSV export.
def read_raw_delivery_csv(spark: SparkSession, path: str) -> DataFrame:
    """Raw delivery CSV files under `path`, typed by the declared raw schema."""
    return FILES.read_delivery_csv(spark, path)


def read_delivery_zip_archives(spark: SparkSession, path: str) -> DataFrame:
    """Deliveries in the all_matches.csv member of every ZIP archive under `path`."""
    return FILES.read_delivery_zip_archives(spark, path)


def export_star_csv(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Exports both star tables as CSV folders and returns the dimension read back.

    `target` defaults to an exports folder under the shared checkpoint folder.
    """
    where = target or os.path.join(shared_dir(spark), "exports", "star_csv")
    dim_back, _ = FILES.export_star_csv(spark, dim(spark, folder), fact(spark, folder), where)
    return dim_back


# Ratings and learned models.
def team_elo_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return RT.team_elo_ratings(dim(spark, folder))


def chase_win_probability(spark: SparkSession, folder: str) -> DataFrame:
    return ML.chase_win_probability(fact(spark, folder), dim(spark, folder))


def first_innings_projection(spark: SparkSession, folder: str) -> DataFrame:
    return ML.first_innings_projection(*current_star(spark, folder))


def chase_model_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out log loss of the chase model beside always predicting the training win rate."""
    return ML.chase_model_quality(fact(spark, folder), dim(spark, folder))


def projection_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out error of the first-innings projection beside doubling the ten-over score."""
    return ML.projection_quality(ML.first_innings_projection(*current_star(spark, folder)))


def bowler_phase_workload(spark: SparkSession, folder: str) -> DataFrame:
    return PL.bowler_phase_workload(current_fact(spark, folder))


def merge_delivery_fact(
    spark: SparkSession, folder: str, database: str | None = None, batches: int = 3
) -> DataFrame:
    """Merges the feed into stored tables in `batches` slices of loads; returns the delivery fact."""
    return UP.merge_delivery_fact(
        spark, raw_deliveries(spark, folder), match_removals(spark, folder), database, batches
    )


# Officials' records and fielding.
def enrich_match_dimension(spark: SparkSession, folder: str) -> DataFrame:
    return OF.enrich_match_dimension(current_dim(spark, folder), match_info(spark, folder))


def toss_impact(spark: SparkSession, folder: str) -> DataFrame:
    return OF.toss_impact(enrich_match_dimension(spark, folder))


def reconcile_results(spark: SparkSession, folder: str) -> DataFrame:
    return OF.reconcile_results(current_dim(spark, folder), match_info(spark, folder))


def award_leaders(spark: SparkSession, folder: str) -> DataFrame:
    rows, matches = current_star(spark, folder)
    return OF.award_leaders(matches, rows, match_info(spark, folder))


def fielding_summary(spark: SparkSession, folder: str) -> DataFrame:
    return OF.fielding_summary(current_dim(spark, folder), fielding(spark, folder))


# Standard names, adjusted ratings, the playoff race and what an innings can still score.
def standardize_names(spark: SparkSession, folder: str) -> DataFrame:
    return N.standardize_names(raw_deliveries(spark, folder))


def opponent_adjusted_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return OP.opponent_adjusted_ratings(current_fact(spark, folder))


def qualification_race(spark: SparkSession, folder: str) -> DataFrame:
    rows, matches = current_star(spark, folder)
    return RA.qualification_race(matches, rows)


def expected_runs_by_state(spark: SparkSession, folder: str) -> DataFrame:
    return EX.expected_runs_by_state(*current_star(spark, folder))


def rain_adjusted_par(spark: SparkSession, folder: str) -> DataFrame:
    return EX.rain_adjusted_par(*current_star(spark, folder))


def batter_form(spark: SparkSession, folder: str) -> DataFrame:
    return PL.batter_form(current_fact(spark, folder))


def bowler_runs_saved(spark: SparkSession, folder: str) -> DataFrame:
    return EX.bowler_runs_saved(*current_star(spark, folder))


# Misspelled names, scorecards at load time and returning players.
def likely_same_names(spark: SparkSession, folder: str) -> DataFrame:
    return N.likely_same_names(raw_deliveries(spark, folder))


def scorecard_as_of_load(spark: SparkSession, folder: str) -> DataFrame:
    return SC.scorecard_as_of_load(raw_deliveries(spark, folder), scorecards(spark, folder))


def season_player_retention(spark: SparkSession, folder: str, database: str | None = None) -> DataFrame:
    """Adds the folder's new load days to the summaries stored in `database`, and answers from them."""
    database = database or f"crease_retention_{uuid.uuid4().hex[:10]}"
    return RE.season_player_retention(spark, RE.add_player_summaries(raw_deliveries(spark, folder), database))


def match_scorecards(spark: SparkSession, folder: str) -> DataFrame:
    return CA.match_scorecards(current_fact(spark, folder), fielding(spark, folder))


def match_history(spark: SparkSession, folder: str) -> DataFrame:
    return H.match_history(raw_deliveries(spark, folder), match_removals(spark, folder))
