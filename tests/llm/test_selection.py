"""Benchmark passages, source mixing, URL verdicts and nearest neighbours."""

import re
from urllib.parse import urljoin

import numpy as np
import pytest
from pyspark.sql import functions as F

from crease.llm import decontamination, mixture, neighbours, url_filter


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def longest_matches(text, name, item):
    """(start, end, item, start in the item) of matches of ten words, or of the whole item, that go no further."""
    found = []
    for p in range(len(text)):
        for q in range(len(item)):
            if text[p] == item[q] and not (p and q and text[p - 1] == item[q - 1]):
                n = next((k for k, (a, b) in enumerate(zip(text[p:], item[q:])) if a != b), min(len(text) - p, len(item) - q))
                if n >= min(len(item), 10):
                    found.append((p, p + n, name and str(name), q))
    return found


@pytest.mark.parametrize("block_bytes", [1 << 20, 300])
def test_benchmark_passages(spark, documents, texts, block_bytes):
    long = max(texts.values(), key=len)
    items = [(1, long[500:700]), (2, "A"), (3, None), (4, "..."), (5, long[650:800].upper()), (1, long[3000:3100]), (None, long[4000:4100])]
    windows = {}
    for name, text in items:
        w = words(text)
        for k in range(max(len(w) - 9, 1) if w else 0):
            windows.setdefault(tuple(w[k : k + 10]), set()).add(name)
    bench = spark.createDataFrame(items, "item_id long, text string").coalesce(1)
    found = {r["doc_id"]: r for r in decontamination.benchmark_hits(documents, bench, block_bytes=block_bytes).collect()}
    for doc, text in texts.items():
        w, hit, names = words(text), set(), set()
        for size in {len(x) for x in windows}:
            for k in range(len(w) - size + 1):
                if own := windows.get(tuple(w[k : k + size])):
                    hit |= set(range(k, k + size))
                    names |= {n and str(n) for n in own}
        r = found.pop(doc)
        assert (r["n_words"], set(r["hit"]), set(r["items"])) == (len(w), hit, names)
        longest = [m for name, text in items for m in longest_matches(w, name, words(text))]
        assert sorted(map(tuple, r["matches"]), key=str) == sorted(longest, key=str)
    assert not found
    assert decontamination.contamination(documents, bench.where("false")).where("contaminated").count() == 0


def test_shares_stop_at_the_limit_and_are_shared_again():
    assert mixture.shares([100, 100, 100], [1, 1, 1], 3) == [100, 100, 100]
    assert mixture.shares([10, 100, 190], [8, 1, 1], 3) == [30, 135, 135]
    assert mixture.shares([0, 0], [5, 2], 3) == [0, 0]


def test_mix_meets_its_targets(documents, texts):
    rows = mixture.mix(documents).collect()
    source = {r["doc_id"]: r["source"] for r in documents.collect()}
    size = {doc: len(re.findall(r"[^\x20\x09-\x0D]+", t)) for doc, t in texts.items()}
    taken = {}
    for r in rows:
        assert r["size"] == size[r["doc_id"]] and 0 <= r["taken"] <= 3 * r["size"]
        assert len(r["positions"]) == (-(-r["taken"] // r["size"]) if r["size"] else 0)
        assert r["positions"] == sorted(r["positions"]) and all(0 <= p < 1 for p in r["positions"])
        taken.setdefault(source[r["doc_id"]], [r["target"], 0])[1] += r["taken"]
    assert len(rows) == len(texts)
    assert all(abs(target - got) <= 1 for target, got in taken.values())
    assert sum(target for target, _ in taken.values()) == pytest.approx(sum(size.values()))
    assert sorted(map(tuple, rows), key=str) == sorted(map(tuple, mixture.mix(documents).collect()), key=str)
    order = [r["position"] for r in mixture.training_set(documents).collect()]
    assert order == sorted(order) and len(order) == sum(len(r["positions"]) for r in rows)


def test_mix_of_very_many_sources(spark):
    docs = spark.range(100_500).selectExpr("id AS doc_id", "repeat('word ', cast(id % 7 AS int)) AS text", "lpad(id, 6, '0') AS source")
    sizes = [k % 7 for k in range(100_500)]
    want = mixture.shares(sizes, [mixture.WEIGHTS[k % 3] for k in range(100_500)], 3)
    got = {r["doc_id"]: (r["target"], r["taken"]) for r in mixture.mix(docs).select("doc_id", "target", "taken").collect()}
    assert len(got) == len(sizes)
    assert all(got[k] == (pytest.approx(t), round(t)) for k, t in enumerate(want))


def test_blocks_reach_aliases_unless_one_is_allowed(spark):
    rules = [url_filter.Rule("bad.test", "/", "block"), url_filter.Rule("bad.test", "/ok/", "allow")]
    link = '<link rel="canonical" href="{}">'
    rows = [
        (1, "http://a.test/x#top", link.format("https://b.test/y")),
        (2, "http://b.test/y", '<META http-equiv=refresh content="0; url=http://www.BAD.test/z">'),
        (3, "https://c.test/d/e", link.format("f")),
        (4, "https://c.test/d/f?q=1#x", ""),
        (5, "http://d.test/", link.format("http://bad.test/ok/1")),
        (6, "http://bad.test/ok/2", link.format("http://bad.test/q")),
        (7, None, None),
        (8, "no scheme", link.format("/x")),
        (9, "http://notbad.test/", ""),
    ]
    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in url_filter.judge_urls(spark.createDataFrame(rows, "page_id long, url string, html string"), rules).collect()}
    assert got[1] == ("a.test", "/x", None, "block") and got[2] == ("b.test", "/y", None, "block")
    assert [got[k][3] for k in (3, 4, 5, 6, 7, 8, 9)] == ["allow"] * 7
    assert got[6][2] == "bad.test/ok/" and got[7][:2] == got[8][:2] == ("", "")


def test_neighbours_match_all_pairs(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(1500, 12)).astype(np.float32)
    vectors[100:400] = vectors[100]
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
    odd = [(2000, None), (2050, [0.0] * 12), (2100, [None] + [1.0] * 11), (2150, [float("nan")] * 12), (2200, [1.0, 2.0]), (2250, [2.0, 4.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    got = {}
    for r in neighbours.nearest(table, table.where("vec_id % 50 = 0"), shard_rows=400).collect():
        got.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
    assert got.keys() == {*range(0, 1500, 50), 2200, 2250}
    assert [x[1] for x in got[2200]] == [2250]
    wide = vectors.astype(float)
    wide /= np.linalg.norm(wide, axis=1)[:, None]
    right = 0
    for q in range(0, 1500, 50):
        near = np.round(wide @ wide[q], 12)
        near[q] = -2
        best = np.lexsort((np.arange(1500), -near))[:5].tolist()
        found = [x[1] for x in sorted(got[q])]
        right += len(set(best) & set(found))
        if 100 <= q < 400:
            assert found == best
    assert right >= 0.9 * 5 * 30


def test_vectors_of_many_lengths(spark):
    rows = [(100 * n + k, [1.0] * n + [float(k)]) for n in range(1, 41) for k in range(3)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = {}
    for r in neighbours.nearest(table, table).collect():
        got.setdefault(r["query_id"], []).append(r["vec_id"])
    assert {q: sorted(x) for q, x in got.items()} == {q: [x for x in range(q // 100 * 100, q // 100 * 100 + 3) if x != q] for q, _ in rows}


def test_links_resolve_as_in_browsers(spark):
    pages = ["http://a.test", "http://shop.test/", "http://a.test/x/y?p=1#t", "http://a.test/x/y/", "https://A.test/x?u=/b/c", "http://a.test/a/b/c/d"]
    links = ["index.html", ".net/x", "#top", "?p=2", "../z", "../../../z", "./", ".", "..", "/a/./b/../c", "//b.test/q?r", "https://c.test", "g?y=../x", "g/../h", "x?a=1&amp;b=2", "mailto:x@y.test", "a/b/"]
    rows = [(p, x) for p in pages for x in links]
    found = url_filter.page_key(url_filter.resolved(F.col("link"), F.col("url"))).alias("found")
    got = {(r["url"], r["link"]): r["found"] for r in spark.createDataFrame(rows, "url string, link string").select("url", "link", found).collect()}
    joined = spark.createDataFrame([(*r, urljoin(r[0], r[1].replace("&amp;", "&"))) for r in rows], "url string, link string, joined string")
    want = {(r["url"], r["link"]): r["want"] for r in joined.select("url", "link", url_filter.page_key(F.col("joined")).alias("want")).collect()}
    assert got == want
    assert got["http://a.test", "index.html"] == "//a.test/index.html" and got["http://a.test/x/y?p=1#t", "?p=2"] == "//a.test/x/y?p=2"
