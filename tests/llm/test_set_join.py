"""Groups of similar shingle sets, against all pairs."""

import random
import re

import pytest
from pyspark.sql import functions as F

from crease.llm import set_join
from tests.llm.test_simhash import groups


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[k : k + 5]) for k in range(max(len(words) - 4, 1))} if words else set()


def linked(a, b, similarity=80):
    return bool(a) and 100 * len(a & b) >= similarity * len(a | b)


def plain(texts, similarity=80):
    sets = {doc: shingles(t) for doc, t in texts.items()}
    names = groups([(a, b) for a in sets for b in sets if a < b and linked(sets[a], sets[b], similarity)], sets)
    return {doc: (len(sets[doc]), names[doc]) for doc in sets}


@pytest.fixture(scope="module")
def copies():
    """Made-up texts: chains of near copies, a passage in many texts, some at the limit of similarity, and short ones."""
    rng = random.Random(2)
    prose = lambda n: [f"w{rng.randrange(5000)}" for _ in range(n)]
    passage, texts = prose(70), [None, "", " \n", "one", "One", "one two three four", "a b c d e", "a b c d e f"]
    for n in (8, 9, 12, 40, 300):
        words = prose(n)
        for _ in range(14):
            texts.append(" ".join(words))
            words = list(words)
            words[rng.randrange(n)] = prose(1)[0]
    texts += [" ".join(passage + prose(k % 30)) for k in range(60)]
    texts += [" ".join(prose(60_000))]
    return {3 * k: t for k, t in enumerate(texts)}


def test_groups_equal_all_pairs(spark, copies):
    docs = spark.createDataFrame([(*r, 1, "kept") for r in copies.items()], "doc_id long, text string, n int, set_id string").repartition(5)
    for similarity in (80, 60):
        found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in set_join.similar_sets(docs, similarity=similarity).collect()}
        assert found == plain(copies, similarity)


def test_other_texts_are_dropped_before_they_move(spark):
    texts = spark.range(2000).select("id", F.concat(F.lit("text "), "id").alias("text"))
    listed = texts.where("id < 100").select(F.xxhash64("text").alias("text_hash"))
    likely = set_join._likely(texts, listed)
    assert likely.where("id < 100").count() == 100 and likely.count() < 110
    plan = likely._jdf.queryExecution().optimizedPlan().toString()
    assert "strategy=broadcast" in plan


def test_missing_and_repeated_ids(spark):
    text = " ".join(f"word{k}" for k in range(30))
    rows = [(None, text), (None, text + " more"), (5, text), (5, "other words"), (9, text + " still"), (None, "alone here"), (None, None)]
    found = set_join.similar_sets(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(((r["doc_id"], r["component_id"]) for r in found), key=str) == sorted([(None, 5), (None, 5), (5, 5), (5, 5), (9, 5), (None, None), (None, None)], key=str)
    assert set_join.similar_sets(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize("similarity", [50, 70, 80, 95])
def test_linked_sets_share_a_signature(similarity, monkeypatch):
    monkeypatch.setattr(set_join, "FREQUENT", (3, 6))
    rng = random.Random(similarity)
    sets, noise = [], (100 - similarity) / 250
    for n in (4, 5, 6, 9, 15, 17, 40, 130):
        base = rng.sample(range(200), n)
        for _ in range(25):
            own = [x for x in base if rng.random() > noise] + rng.sample(range(200, 260), rng.randrange(1 + int(n * noise)))
            sets.append(frozenset(own))
    sets = [s for s in set(sets) if s]
    counts = {x: sum(x in s for s in sets) for s in sets for x in s}

    def keys(s):
        ranked = sorted((counts[x], x) for x in s if counts[x] > 1)
        return set_join.signatures(len(s), [c for c, _ in ranked], [x for _, x in ranked], similarity)

    signed = [keys(s) for s in sets]
    pairs = [(i, j) for i in range(len(sets)) for j in range(i) if linked(sets[i], sets[j], similarity)]
    assert len(pairs) > 50
    assert all(signed[i] & signed[j] for i, j in pairs)
