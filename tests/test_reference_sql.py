"""Every job with reference SQL agrees with it, on the small and the odd tables."""

import importlib

import pytest

from crease.operators.deliveries import build_delivery_fact
from crease.operators.matches import build_match_dimension
from crease.sources.feeds import read_deliveries, read_match_removals, read_scorecards
from tests.oracle import assert_same, data_dir, duck

CASES = [
    ("crease.operators.deliveries", "build_delivery_fact", "DELIVERY_FACT_SQL", "raw"),
    ("crease.operators.matches", "build_match_dimension", "MATCH_DIMENSION_SQL", "raw"),
    ("crease.operators.matches", "super_over_results", "SUPER_OVER_RESULTS_SQL", "raw"),
    ("crease.operators.venues", "venue_intelligence", "VENUE_INTELLIGENCE_SQL", "dim"),
    ("crease.operators.venues", "venue_par_scores", "VENUE_PAR_SCORES_SQL", "dim"),
    ("crease.operators.venues", "venue_season_ranking", "VENUE_SEASON_RANKING_SQL", "dim"),
    ("crease.operators.venues", "venue_phase_scoring", "VENUE_PHASE_SCORING_SQL", "fact"),
    ("crease.operators.venues", "chase_outcome_by_target", "CHASE_OUTCOME_BY_TARGET_SQL", "dim"),
    ("crease.operators.pressure", "death_pressure_summary", "DEATH_PRESSURE_SUMMARY_SQL", "fact"),
    ("crease.operators.pressure", "death_batting", "DEATH_BATTING_SQL", "fact"),
    ("crease.operators.pressure", "death_bowling", "DEATH_BOWLING_SQL", "fact"),
    ("crease.operators.quality", "dataset_counts", "DATASET_COUNTS_SQL", "dimfact"),
    ("crease.operators.quality", "dimension_null_profile", "DIMENSION_NULL_PROFILE_SQL", "dim"),
    ("crease.operators.quality", "raw_null_profile", "RAW_NULL_PROFILE_SQL", "raw"),
    ("crease.operators.quality", "distinct_teams", "DISTINCT_TEAMS_SQL", "dim"),
    ("crease.operators.quality", "result_breakdown", "RESULT_BREAKDOWN_SQL", "dim"),
    ("crease.operators.quality", "health_report", "HEALTH_REPORT_SQL", "dimfact"),
    ("crease.operators.quality", "constraint_violations", "CONSTRAINT_VIOLATIONS_SQL", "dimfact"),
    ("crease.operators.quality", "orphan_deliveries", "ORPHAN_DELIVERIES_SQL", "fd"),
    ("crease.operators.quality", "exact_duplicate_deliveries", "EXACT_DUPLICATE_DELIVERIES_SQL", "raw"),
    ("crease.operators.quality", "inconsistent_match_headers", "INCONSISTENT_MATCH_HEADERS_SQL", "raw"),
    ("crease.operators.quality", "late_match_loads", "LATE_MATCH_LOADS_SQL", "raw"),
    ("crease.operators.quality", "load_audit", "LOAD_AUDIT_SQL", "raw"),
    ("crease.operators.quality", "quarantined_deliveries", "QUARANTINE_INVALID_DELIVERIES_SQL", "raw"),
    ("crease.operators.quality", "reconcile_extras", "RECONCILE_EXTRAS_SQL", "fact"),
    ("crease.operators.quality", "reconcile_ball_counts", "RECONCILE_BALL_COUNTS_SQL", "fact"),
    ("crease.operators.scorecards", "latest_scorecards", "LATEST_SCORECARDS_SQL", "sc"),
    ("crease.operators.scorecards", "duplicate_scorecard_keys", "DUPLICATE_SCORECARD_KEYS_SQL", "sc"),
    ("crease.operators.scorecards", "orphan_scorecards", "ORPHAN_SCORECARDS_SQL", "scraw"),
    ("crease.operators.scorecards", "reconcile_runs", "RECONCILE_RUNS_SQL", "rawsc"),
    ("crease.operators.scorecards", "scorecard_as_of_load", "SCORECARD_AS_OF_LOAD_SQL", "rawsc"),
    ("crease.operators.players", "batter_form", "BATTER_FORM_SQL", "fact"),
    ("crease.operators.versions", "current_match_versions", "CURRENT_MATCH_VERSIONS_SQL", "raw"),
    ("crease.operators.versions", "reissued_match_changes", "REISSUED_MATCH_CHANGES_SQL", "raw"),
    ("crease.operators.scoring", "over_velocity", "OVER_VELOCITY_SQL", "fact"),
    ("crease.operators.scoring", "phase_run_rates", "PHASE_RUN_RATES_SQL", "fact"),
    ("crease.operators.scoring", "boundary_dependency", "BOUNDARY_DEPENDENCY_SQL", "fact"),
    ("crease.operators.scoring", "dot_ball_share", "DOT_BALL_SHARE_SQL", "fact"),
    ("crease.operators.scoring", "extras_conceded", "EXTRAS_CONCEDED_SQL", "fact"),
    ("crease.operators.scoring", "dismissal_mix", "DISMISSAL_MIX_SQL", "fact"),
    ("crease.operators.scoring", "innings_totals", "INNINGS_TOTALS_SQL", "fact"),
    ("crease.operators.scoring", "over_progression", "OVER_PROGRESSION_SQL", "fact"),
    ("crease.operators.scoring", "fall_of_wickets", "FALL_OF_WICKETS_SQL", "fact"),
    ("crease.operators.scoring", "chase_required_rate", "CHASE_REQUIRED_RATE_SQL", "fd"),
    ("crease.operators.scoring", "season_summary", "SEASON_SUMMARY_SQL", "dimfact"),
    ("crease.operators.players", "batter_summary", "BATTER_SUMMARY_SQL", "fact"),
    ("crease.operators.players", "bowler_summary", "BOWLER_SUMMARY_SQL", "fact"),
    ("crease.operators.players", "batter_phase_profile", "BATTER_PHASE_PROFILE_SQL", "fact"),
    ("crease.operators.players", "batter_bowler_matchups", "BATTER_BOWLER_MATCHUPS_SQL", "fact"),
    ("crease.operators.players", "partnerships", "PARTNERSHIPS_SQL", "fact"),
    ("crease.operators.players", "bowler_spells", "BOWLER_SPELLS_SQL", "fact"),
    ("crease.operators.players", "batting_position_profile", "BATTING_POSITION_PROFILE_SQL", "fact"),
    ("crease.operators.players", "top_individual_innings", "TOP_INDIVIDUAL_INNINGS_SQL", "fact"),
    ("crease.operators.players", "best_bowling_figures", "BEST_BOWLING_FIGURES_SQL", "fact"),
    ("crease.operators.players", "player_team_history", "PLAYER_TEAM_HISTORY_SQL", "fact"),
    ("crease.operators.playoffs", "playoff_standings", "PLAYOFF_STANDINGS_SQL", "dim"),
    ("crease.operators.playoffs", "playoff_matrix", "PLAYOFF_MATRIX_SQL", "dim"),
    ("crease.operators.playoffs", "playoff_pathways", "PLAYOFF_PATHWAYS_SQL", "dim"),
    ("crease.operators.playoffs", "season_points_table", "SEASON_POINTS_TABLE_SQL", "dim"),
    ("crease.operators.playoffs", "head_to_head", "HEAD_TO_HEAD_SQL", "dim"),
    ("crease.operators.playoffs", "knockout_deliveries", "KNOCKOUT_DELIVERIES_SQL", "fd"),
    ("crease.operators.playoffs", "knockout_runs", "KNOCKOUT_RUNS_SQL", "fd"),
    ("crease.operators.playoffs", "knockout_dismissals", "KNOCKOUT_DISMISSALS_SQL", "fd"),
    ("crease.operators.playoffs", "star_slice", "STAR_SLICE_SQL", "fd"),
    ("crease.operators.quality", "name_variants", "NAME_VARIANTS_SQL", "raw"),
    ("crease.operators.names", "standardize_names", "STANDARDIZE_NAMES_SQL", "raw"),
    ("crease.operators.race", "qualification_race", "QUALIFICATION_RACE_SQL", "dimfact"),
]

SCALES = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=SCALES)
def tables(request, spark):
    folder = data_dir(request.param)
    raw = read_deliveries(spark, f"{folder}/deliveries.parquet")
    t = {
        "raw": raw,
        "fact": build_delivery_fact(raw),
        "dim": build_match_dimension(raw),
        "sc": read_scorecards(spark, f"{folder}/scorecards.parquet"),
        "rm": read_match_removals(spark, f"{folder}/match_removals.parquet"),
    }
    return t, duck(folder)


INPUTS = {
    "raw": ("raw",), "fact": ("fact",), "dim": ("dim",), "fd": ("fact", "dim"),
    "dimfact": ("dim", "fact"), "sc": ("sc",), "scraw": ("sc", "raw"), "rawsc": ("raw", "sc"),
}


@pytest.mark.parametrize("module,function,sql,inputs", CASES, ids=[c[1] for c in CASES])
def test_matches_reference_sql(tables, module, function, sql, inputs):
    t, con = tables
    mod = importlib.import_module(module)
    df = getattr(mod, function)(*[t[k] for k in INPUTS[inputs]])
    assert_same(df, con, getattr(mod, sql))
