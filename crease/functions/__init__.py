"""Column expressions shared by the jobs: cricket rules and exact rounding."""

from crease.functions.cricket import (
    ball_faced,
    bowler_wicket,
    innings_runs,
    is_boundary,
    legal_ball,
    overs_text,
    runs_conceded,
    season_key,
)
from crease.functions.numeric import half_up_ratio, hundredths_ratio, utc_date

__all__ = [
    "ball_faced",
    "bowler_wicket",
    "half_up_ratio",
    "hundredths_ratio",
    "innings_runs",
    "is_boundary",
    "legal_ball",
    "overs_text",
    "runs_conceded",
    "season_key",
    "utc_date",
]
