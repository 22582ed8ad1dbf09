"""Returning players, estimated from stored summaries."""

import datetime as dt
import uuid

import pytest

from crease.operators.retention import add_player_summaries, season_player_retention
from crease.sources.feeds import read_deliveries
from tests.fixtures import delivery, frame
from tests.oracle import data_dir


def exact(raw):
    players = {}
    for r in raw.select("season", "striker", "non_striker", "bowler").distinct().collect():
        if r["season"] is not None:
            players.setdefault(r["season"][:4], set()).update(r[1:])
    return {(a, b, len(players[a]), len(players[a] & players[b])) for a in players for b in players if a < b}


def test_summaries_added_day_by_day_answer_like_the_whole_feed(spark):
    raw = read_deliveries(spark, data_dir("odd") + "/deliveries.parquet")
    cut = dt.datetime(2024, 6, 1, 12)
    database = f"crease_test_{uuid.uuid4().hex[:10]}"
    add_player_summaries(raw.filter(raw["loaded_at"] < cut), database)
    early = spark.table(f"{database}.season_players").count()
    table = add_player_summaries(raw, database)
    assert 0 < early < spark.table(table).count()
    add_player_summaries(raw, database)
    assert {tuple(r) for r in season_player_retention(spark, table).collect()} == exact(raw)


def test_many_players_stay_within_the_stated_error(spark):
    # Made-up names: 60,000 players, of whom a third return.
    base = frame(spark, [delivery(1, 1, 0, 1, "A", "B")]).drop("striker", "season")
    ids = spark.range(80000).selectExpr("if(id < 40000, '2024', '2025/26') AS season", "concat('p', if(id < 60000, id, id - 40000)) AS striker")
    table = add_player_summaries(base.crossJoin(ids), f"crease_test_{uuid.uuid4().hex[:10]}")
    [row] = season_player_retention(spark, table).collect()
    assert row["players"] == pytest.approx(40002, rel=0.05)
    assert row["retained"] == pytest.approx(20002, abs=0.05 * 60002)


def test_no_seasons(spark):
    raw = frame(spark, [delivery(1, 1, 0, 1, "A", "B", season=None)])
    assert season_player_retention(spark, add_player_summaries(raw, f"crease_test_{uuid.uuid4().hex[:10]}")).isEmpty()
