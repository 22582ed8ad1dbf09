"""Missing and repeated ids, nulls in any column, clashing column names and empty tables."""

import pytest

from crease.llm import blocks, decontamination, language, licences, mixture, neighbours, quality, run_index, simhash, url_filter

CLASHES = "codes string, carried string, position string, hit string, _good string, _lang string, text_hash string, root string, rest string"


@pytest.fixture(scope="module")
def odd(spark):
    """Made-up texts under missing and repeated ids, with columns that share names with the operators' own."""
    prose = " ".join(f"river{k % 17} stone{k % 23} light" for k in range(60))
    rows = [(None, prose, "en", "a"), (None, prose, "en", "a"), (None, None, None, None), (1, prose, "en", "a"), (1, prose, "en", "a")]
    rows += [(2, "123 456", None, None), (2, "la maison dans la vieille ville", "fr", "b"), (3, None, "fr", None), (4, "", None, "b"), (5, "the old house by the sea", "en", "b")]
    return spark.createDataFrame([(*r, *["x"] * 9) for r in rows], f"doc_id long, text string, lang string, source string, {CLASHES}").repartition(3)


def rows_of(df):
    return sorted(((r["doc_id"], r["text"]) for r in df.collect()), key=str)


def test_every_row_gets_a_result(spark, odd):
    labels = spark.createDataFrame([(1, 1), (1, 1), (None, 0), (5, 0), (2, None)], "doc_id long, quality int")
    bench = spark.createDataFrame([(1, "the old house by the sea"), (None, None)], "item_id long, text string")
    for found in (
        run_index.without_repeats(odd),
        blocks.without_repeated_windows(odd),
        simhash.near_duplicates(odd),
        language.predict_languages(odd, odd),
        quality.score_quality(odd, labels),
        decontamination.contamination(odd, bench),
        mixture.mix(odd),
    ):
        assert sorted((r["doc_id"] for r in found.collect()), key=str) == sorted([None] * 3 + [1, 1, 2, 2, 3, 4, 5], key=str)
    assert licences.scan_licences(odd).count() == 0


def test_rows_without_an_id_keep_their_text(odd):
    for found in (run_index.without_repeats(odd), blocks.without_repeated_windows(odd)):
        assert {r["n_removed"] for r in found.where("doc_id IS NULL").collect()} == {0}


def test_filters_judge_rows_that_share_an_id_apart(spark, odd):
    known = language.known_language_only(odd, odd)
    assert known.schema == odd.schema
    assert rows_of(known) == rows_of(odd.where(r"text rlike '[a-z]'"))
    bench = spark.createDataFrame([(1, "dans la vieille"), (2, "by the sea")], "item_id long, text string")
    for size in (1 << 20, 5):
        clean = decontamination.uncontaminated(odd, bench, block_bytes=size)
        assert clean.schema == odd.schema
        assert rows_of(clean) == rows_of(odd.where("text IS NULL OR NOT (text LIKE '%vieille%' OR text LIKE '%sea')"))


def test_benchmark_size_does_not_change_the_rows(spark, odd):
    bench = spark.createDataFrame([(1, "dans la vieille"), (2, "by the sea"), (3, "river3 stone3 light")], "item_id long, text string").coalesce(1)
    found = [decontamination.benchmark_hits(odd, bench, block_bytes=size).collect() for size in (1 << 20, 5)]
    whole, parts = (sorted((str(r["doc_id"]), r["n_words"], sorted(r["hit"]), sorted(r["items"])) for r in rows) for rows in found)
    assert len(whole) == odd.count() and parts == whole


def test_one_row_of_each_group(odd):
    kept = simhash.one_of_each(odd)
    assert kept.columns == odd.columns
    ids = [(doc, (text or "")[:5]) for doc, text in rows_of(kept)]
    assert ids == [(1, "river"), (2, "123 4"), (2, "la ma"), (3, ""), (5, "the o")]


def test_training_set_has_a_row_for_each_copy(odd):
    want = sorted(((r["doc_id"], p) for r in mixture.mix(odd).collect() for p in r["positions"]), key=str)
    found = mixture.training_set(odd)
    assert set(found.columns) == set(odd.columns)
    assert sorted(((r["doc_id"], r["position"]) for r in found.collect()), key=str) == want


def test_vectors_that_repeat_an_id(spark):
    vectors = [(None, [1.0, 0.0]), (50, [1.0, 0.0]), (50, [1.0, 0.0]), (1, [1.0, 0.1]), (1, [1.0, 0.1]), (1, [0.0, 1.0]), (2, [1.0, 0.5])]
    table = spark.createDataFrame(vectors, "vec_id long, embedding array<double>")
    found = neighbours.nearest(table, table.where("vec_id % 50 = 0")).collect()
    assert sorted((r["query_id"], r["rank"], r["vec_id"]) for r in found) == [(50, 1, 1), (50, 2, 2)]
    assert neighbours.nearest(table.where("false"), table.where("false")).count() == 0


def test_pages_without_an_id(spark):
    rows = [(None, "http://a.test/x", None), (1, None, "x"), (1, None, "x"), (None, None, None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = url_filter.judge_urls(pages, [url_filter.Rule("a.test", "/", "block")]).collect()
    assert sorted((str(r["page_id"]), r["host"], r["verdict"]) for r in got) == [("1", "", "allow"), ("1", "", "allow"), ("None", "", "allow"), ("None", "a.test", "block")]


def test_empty_tables(spark, odd):
    none = odd.where("false")
    bench = spark.createDataFrame([], "item_id long, text string")
    found = [simhash.one_of_each(none), language.known_language_only(none, none), decontamination.uncontaminated(none, bench), mixture.training_set(none), run_index.deduplicated(none)]
    assert [df.count() for df in found] == [0] * 5
