"""Small hand-made delivery rows for worked examples.

Every name, match and number here is made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import decimal

from crease.schemas import RAW_COLUMNS, RAW_SCHEMA

LOADED = dt.datetime(2025, 4, 2, 10, 0, 0)


def ball(over: int, n: int) -> decimal.Decimal:
    return decimal.Decimal(f"{over}.{n}")


def delivery(match_id, innings, over, n, bat, bowl, runs=0, extras=0, **kw):
    row = {c: None for c in RAW_COLUMNS}
    row.update(
        match_id=match_id,
        season=kw.pop("season", "2025"),
        start_date=kw.pop("start_date", dt.date(2025, 4, 1)),
        venue=kw.pop("venue", "Test Ground, Nowhere"),
        innings=innings,
        ball=ball(over, n),
        batting_team=bat,
        bowling_team=bowl,
        striker=kw.pop("striker", f"{bat} striker"),
        non_striker=kw.pop("non_striker", f"{bat} partner"),
        bowler=kw.pop("bowler", f"{bowl} bowler"),
        runs_off_bat=runs,
        extras=extras,
        source_file=f"{match_id}.csv",
        loaded_at=kw.pop("loaded_at", LOADED),
    )
    row.update(kw)
    return tuple(row[c] for c in RAW_COLUMNS)


def innings_rows(match_id, innings, bat, bowl, total, balls=6, **kw):
    """One innings scoring `total` runs off the bat over `balls` deliveries."""
    rows = []
    per = [total // balls] * balls
    per[-1] += total - sum(per)
    for i, r in enumerate(per):
        rows.append(delivery(match_id, innings, i // 6, i % 6 + 1, bat, bowl, runs=r, **kw))
    return rows


def frame(spark, rows):
    return spark.createDataFrame(rows, RAW_SCHEMA)
