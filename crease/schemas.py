"""Declared schemas of the raw feed, the star tables and the side feeds.

The raw feed has the 22 columns of the per-match CSV files plus two load
columns.  The delivery fact adds four derived columns.  The match dimension
has 16 columns.  The declarations below also carry the storage rules of the
analytics database (text lengths, NOT NULL columns and defaults), which the
audit jobs check and the loader applies.
"""

from __future__ import annotations

from pyspark.sql import types as T

RAW_FIELDS: list[tuple[str, T.DataType]] = [
    ("match_id", T.LongType()),
    ("season", T.StringType()),
    ("start_date", T.DateType()),
    ("venue", T.StringType()),
    ("innings", T.IntegerType()),
    ("ball", T.DecimalType(4, 1)),
    ("batting_team", T.StringType()),
    ("bowling_team", T.StringType()),
    ("striker", T.StringType()),
    ("non_striker", T.StringType()),
    ("bowler", T.StringType()),
    ("runs_off_bat", T.IntegerType()),
    ("extras", T.IntegerType()),
    ("wides", T.IntegerType()),
    ("noballs", T.IntegerType()),
    ("byes", T.IntegerType()),
    ("legbyes", T.IntegerType()),
    ("penalty", T.IntegerType()),
    ("wicket_type", T.StringType()),
    ("player_dismissed", T.StringType()),
    ("other_wicket_type", T.StringType()),
    ("other_player_dismissed", T.StringType()),
    ("source_file", T.StringType()),
    ("loaded_at", T.TimestampType()),
]

RAW_COLUMNS = [name for name, _ in RAW_FIELDS]
RAW_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in RAW_FIELDS])

DERIVED_FACT_FIELDS: list[tuple[str, T.DataType]] = [
    ("over_number", T.IntegerType()),
    ("match_phase", T.StringType()),
    ("is_pressure_ball", T.IntegerType()),
    ("total_runs", T.IntegerType()),
]
FACT_COLUMNS = RAW_COLUMNS + [name for name, _ in DERIVED_FACT_FIELDS]
FACT_SCHEMA = T.StructType(
    [T.StructField(n, t, True) for n, t in RAW_FIELDS + DERIVED_FACT_FIELDS]
)

DIM_FIELDS: list[tuple[str, T.DataType]] = [
    ("match_id", T.LongType()),
    ("season", T.StringType()),
    ("match_date", T.DateType()),
    ("venue", T.StringType()),
    ("team1", T.StringType()),
    ("team2", T.StringType()),
    ("inn1_score", T.IntegerType()),
    ("inn1_wickets", T.IntegerType()),
    ("chasing_team", T.StringType()),
    ("inn2_score", T.IntegerType()),
    ("inn2_wickets", T.IntegerType()),
    ("match_winner", T.StringType()),
    ("result_type", T.StringType()),
    ("win_narrative", T.StringType()),
    ("is_chasing_win", T.IntegerType()),
    ("match_stage", T.StringType()),
]
DIM_COLUMNS = [name for name, _ in DIM_FIELDS]
DIM_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in DIM_FIELDS])

SCORECARD_SCHEMA = T.StructType(
    [
        T.StructField("match_id", T.LongType(), True),
        T.StructField("innings", T.IntegerType(), True),
        T.StructField("batting_team", T.StringType(), True),
        T.StructField("runs", T.IntegerType(), True),
        T.StructField("wickets", T.IntegerType(), True),
        T.StructField("overs", T.StringType(), True),
        T.StructField("published_at", T.TimestampType(), True),
    ]
)

REMOVAL_SCHEMA = T.StructType(
    [
        T.StructField("match_id", T.LongType(), True),
        T.StructField("requested_at", T.TimestampType(), True),
        T.StructField("reason", T.StringType(), True),
    ]
)

# Seasons that the star tables cover unless a caller chooses others.
DEFAULT_SEASONS = ("2024", "2025", "2026")

# Dismissal kinds that are not credited to the bowler.
NON_BOWLER_DISMISSALS = ("run out", "retired hurt", "retired out", "obstructing the field")

# Playoff stage names, from the last match of a season backwards.
PLAYOFF_STAGES_FROM_LAST = ("Final", "Qualifier 2", "Eliminator", "Qualifier 1")
PLAYOFF_STAGES = ("Qualifier 1", "Eliminator", "Qualifier 2", "Final")

# Storage rules of the analytics database: NOT NULL columns, text lengths
# and defaults, per table.  The fact table stores 26 columns: the load
# columns source_file and loaded_at stay out of the database.
DIM_NOT_NULL = ("season", "match_date", "venue", "team1", "team2")
DIM_MAX_LENGTH = {
    "season": 10,
    "venue": 255,
    "team1": 100,
    "team2": 100,
    "chasing_team": 100,
    "match_winner": 100,
    "result_type": 20,
    "win_narrative": 100,
    "match_stage": 30,
}
DIM_DEFAULTS = {"is_chasing_win": "0", "match_stage": "'League'"}

FACT_STORED_COLUMNS = [c for c in FACT_COLUMNS if c not in ("source_file", "loaded_at")]
FACT_NOT_NULL = (
    "match_id",
    "innings",
    "ball",
    "batting_team",
    "bowling_team",
    "striker",
    "non_striker",
    "bowler",
    "runs_off_bat",
    "extras",
    "over_number",
    "match_phase",
    "is_pressure_ball",
    "total_runs",
)
FACT_MAX_LENGTH = {
    "season": 10,
    "venue": 255,
    "batting_team": 100,
    "bowling_team": 100,
    "striker": 100,
    "non_striker": 100,
    "bowler": 100,
    "wicket_type": 50,
    "player_dismissed": 100,
    "other_wicket_type": 50,
    "other_player_dismissed": 100,
    "match_phase": 20,
}
FACT_DEFAULTS = {
    "runs_off_bat": "0",
    "extras": "0",
    "wides": "0",
    "noballs": "0",
    "byes": "0",
    "legbyes": "0",
    "penalty": "0",
}


def sql_type(dtype: T.DataType, max_length: int | None = None) -> str:
    """SQL type name of a column in the analytics database."""
    if isinstance(dtype, T.StringType):
        return f"VARCHAR({max_length})" if max_length else "STRING"
    return dtype.simpleString().upper()
