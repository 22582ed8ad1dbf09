"""Cricket rules as column expressions.

All of them read the raw column names of the delivery feed, so they apply to
raw rows and to fact rows alike.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from crease.schemas import NON_BOWLER_DISMISSALS


def season_key(season: Column | str = "season") -> Column:
    """First four characters of the season label: '2025/26' becomes '2025'."""
    c = F.col(season) if isinstance(season, str) else season
    return F.substring(c.cast("string"), 1, 4)


def legal_ball() -> Column:
    """True for a ball that counts towards the over: no wide and no no-ball."""
    return (F.coalesce(F.col("wides"), F.lit(0)) == 0) & (
        F.coalesce(F.col("noballs"), F.lit(0)) == 0
    )


def ball_faced() -> Column:
    """True for a ball the striker faced: anything but a wide."""
    return F.coalesce(F.col("wides"), F.lit(0)) == 0


def is_boundary() -> Column:
    """1 when the striker hit a four or a six, else 0."""
    return F.when(F.col("runs_off_bat").isin(4, 6), 1).otherwise(0)


def bowler_wicket() -> Column:
    """1 for a dismissal credited to the bowler, else 0.

    Every recorded kind counts except run outs, retirements and obstructing
    the field; an unknown kind is credited.
    """
    w = F.col("wicket_type")
    return F.when(w.isNotNull() & ~w.isin(*NON_BOWLER_DISMISSALS), 1).otherwise(0)


def runs_conceded() -> Column:
    """Runs charged to the bowler: bat runs plus wides and no-balls.

    Byes, leg byes and penalties are not the bowler's.  A NULL runs_off_bat
    makes the term NULL, so a sum skips that row.
    """
    return (
        F.col("runs_off_bat")
        + F.coalesce(F.col("wides"), F.lit(0))
        + F.coalesce(F.col("noballs"), F.lit(0))
    )


def innings_runs(bat_sum: Column, extras_sum: Column) -> Column:
    """Team runs from the two summed run columns, each NULL read as 0."""
    return F.coalesce(bat_sum, F.lit(0)) + F.coalesce(extras_sum, F.lit(0))


def overs_text(legal_balls: Column) -> Column:
    """Legal balls written as overs: 117 balls is '19.3', 120 is '20'."""
    o = F.floor(legal_balls / 6).cast("long").cast("string")
    b = F.pmod(legal_balls, F.lit(6))
    return F.when(legal_balls.isNull(), None).when(b == 0, o).otherwise(
        F.concat(o, F.lit("."), b.cast("string"))
    )
