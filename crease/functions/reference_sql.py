"""Text helpers for the reference SQL that tests run in DuckDB.

They spell out the same exact half-up rounding as crease.functions.numeric,
in integer arithmetic, so the two sides agree to the last bit.
"""

from __future__ import annotations


def hundredths_sql(num: str, den: str, scale: int = 1, places: int = 2) -> str:
    """scale * num / den rounded half up, times 10**places, as BIGINT SQL."""
    f = 10**places
    n = f"CAST({num} AS BIGINT)"
    d = f"CAST({den} AS BIGINT)"
    return (
        f"(CASE WHEN {d} IS NULL OR {d} = 0 OR {n} IS NULL THEN NULL "
        f"WHEN {n} < 0 THEN -((abs({n}) * {2 * scale * f} + {d}) // (2 * {d})) "
        f"ELSE ({n} * {2 * scale * f} + {d}) // (2 * {d}) END)"
    )


def half_up_sql(num: str, den: str, scale: int = 1, places: int = 2) -> str:
    """scale * num / den rounded half up to `places`, as DOUBLE SQL."""
    return f"(CAST({hundredths_sql(num, den, scale, places)} AS DOUBLE) / {float(10**places)})"


def legal_sql() -> str:
    return "(coalesce(wides, 0) = 0 AND coalesce(noballs, 0) = 0)"


def faced_sql() -> str:
    return "(coalesce(wides, 0) = 0)"


def bowler_wicket_sql() -> str:
    return (
        "(CASE WHEN wicket_type IS NOT NULL AND wicket_type NOT IN "
        "('run out', 'retired hurt', 'retired out', 'obstructing the field') THEN 1 ELSE 0 END)"
    )


def runs_conceded_sql() -> str:
    return "(runs_off_bat + coalesce(wides, 0) + coalesce(noballs, 0))"


def overs_sql(balls: str) -> str:
    return (
        f"(CASE WHEN {balls} % 6 = 0 THEN CAST({balls} // 6 AS VARCHAR) "
        f"ELSE CAST({balls} // 6 AS VARCHAR) || '.' || CAST({balls} % 6 AS VARCHAR) END)"
    )


def utc_date_sql(ts: str) -> str:
    return f"(DATE '1970-01-01' + CAST(epoch_us({ts}) // 86400000000 AS INTEGER))"
