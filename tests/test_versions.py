"""Current versions of matches: exact repeats go, rows that differ stay, and deliveries are not shuffled."""

import datetime as dt
from collections import Counter

import pytest

from crease.operators import versions
from crease.operators.quality import exact_duplicate_deliveries, load_audit
from tests.fixtures import LOADED, delivery, frame, innings_rows

LATER = LOADED + dt.timedelta(days=1)


def _rows():
    first = innings_rows(1, 1, "A", "B", 30, balls=12)
    # Ball 0.1 of match 2 comes three times: twice alike, once with another striker.
    twice = delivery(2, 1, 0, 1, "A", "B", runs=1)
    other = delivery(2, 1, 0, 1, "A", "B", runs=1, striker="A third")
    long = innings_rows(3, 1, "C", "D", 400, balls=360)
    again = innings_rows(1, 1, "A", "B", 31, balls=12, loaded_at=LATER)
    nulls = [delivery(None, None, 0, 1, "A", "B")] * 2
    return first + [twice, twice, other] + long + again + again[:1] + nulls, again + [twice, other] + long


@pytest.mark.parametrize("short_list", [1_000_000, 0])
def test_repeats_go_and_rows_that_differ_stay(spark, monkeypatch, short_list):
    monkeypatch.setattr(versions, "_SHORT_LIST", short_list)
    rows, current = _rows()
    raw = frame(spark, rows)
    assert Counter(map(tuple, versions.current_match_versions(raw).collect())) == Counter(current)
    assert Counter(map(tuple, versions.distinct_deliveries(raw).collect())) == Counter(set(rows))
    copies = {tuple(r)[:-1]: r["copies"] for r in exact_duplicate_deliveries(raw).collect()}
    assert copies == {r: n for r, n in Counter(rows).items() if n > 1}
    assert sum(r["repeated_rows"] for r in load_audit(raw).collect()) == len(rows) - len(set(rows))


def test_reports_read_only_their_columns_of_current_matches(spark, tmp_path):
    frame(spark, _rows()[0]).write.parquet(str(tmp_path / "deliveries"))
    current = versions.current_match_versions(spark.read.parquet(str(tmp_path / "deliveries")))
    runs = current.groupBy("match_id").sum("runs_off_bat")
    plan = runs._jdf.queryExecution().executedPlan().toString()
    read = [line for line in plan.splitlines() if "FileScan" in line]
    assert read and not any("striker" in line or "venue" in line for line in read)
