"""The stages that turn raw documents into a training set, on documents with planted copies and passages."""

import random

import corpus_pipeline
from crease.llm.storage import stored
from tests.oracle import data_dir


def test_planted_documents_go_and_clean_ones_stay(spark, tmp_path):
    folder = data_dir("sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    spark.read.parquet(f"{folder}/benchmark.parquet").write.parquet(str(tmp_path / "benchmark.parquet"))
    item = max((r["text"] for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect() if r["text"]), key=len)
    first = docs.where("length(text) > 400 AND lang IS NOT NULL").orderBy("doc_id").first()

    # Made up for the test: fresh prose from the words of a real document, its copy, a benchmark passage and odd texts.
    rng, words = random.Random(3), first["text"].split()
    prose = lambda n: " ".join(rng.choice(words) for _ in range(n))
    clean, passage = prose(300), prose(80)
    planted = {
        10**9: clean,
        10**9 + 1: clean,
        10**9 + 2: f"{prose(200)} {item} {prose(200)}",
        10**9 + 3: f"{prose(200)} {passage} {prose(100)}",
        10**9 + 4: f"{prose(150)} {passage} {prose(150)}",
        10**9 + 5: None,
        10**9 + 6: "12 34 ...",
    }
    rows = [tuple({**first.asDict(), "doc_id": k, "text": t, "n_chars": len(t or "")}[c] for c in docs.columns) for k, t in planted.items()]
    kept = docs.unionByName(spark.createDataFrame(rows, docs.schema))

    after = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stored(stage(spark, kept, str(tmp_path)))
        assert kept.columns == docs.columns
        after[name] = {r["doc_id"] - 10**9: r["text"] for r in kept.where(f"doc_id >= {10**9}").collect()}
    assert after["language_id"].keys() == {0, 1, 2, 3, 4}
    assert after["simhash_near_dedup"].keys() == {0, 2, 3, 4}
    assert passage in after["suffix_array_dedup"][3] and passage[1:-1] not in after["suffix_array_dedup"][4]
    assert after["benchmark_decontamination"].keys() == {0, 3, 4}
    assert after["benchmark_decontamination"][0] == clean
    mixed = corpus_pipeline.STAGES[-1][1](spark, kept, str(tmp_path))
    ids = {r["doc_id"] for r in mixed.select("doc_id").collect()}
    assert ids and ids <= {r["doc_id"] for r in kept.select("doc_id").collect()}
