"""The operators applied to a folder of tables, one function of (spark, folder) each."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm import blocks, clustering, decontamination, language, licences, mixture, neighbours, quality, run_index, set_join, simhash, url_filter, vector_codes
from crease.llm.ngrams import held_out


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones."""
    docs = table(spark, folder, "documents")
    found = language.predict_languages(docs, docs.where(~held_out("doc_id")))
    return found.select("doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and group of near copies of every document."""
    found = simhash.near_duplicates(table(spark, folder, "documents"), shingle=4, distance=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages of ten words in every document."""
    return decontamination.contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"), window=10)


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document the training mix takes, in training order."""
    return mixture.by_position(mixture.mix(table(spark, folder, "documents")).drop("row_hash"))


def repeated_bytes_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the 50-byte strings of earlier ones."""
    return run_index.without_repeats(table(spark, folder, "documents"), length=50).drop("kept_text")


#: Hosts and paths that are blocked or allowed; the longest that fits decides.
URL_RULES = [
    url_filter.Rule("net", "/", "block"),
    url_filter.Rule("example.net", "/en/", "allow"),
    url_filter.Rule("example.com", "/de/", "block"),
    url_filter.Rule("org", "/fr/", "allow"),
]


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is blocked, by a rule or through an alias."""
    return url_filter.judge_urls(table(spark, folder, "pages"), URL_RULES)


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Every paragraph of the documents that speaks of a licence, with its family."""
    return licences.scan_licences(table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from four fifths of the labels."""
    labels = table(spark, folder, "labels")
    found = quality.score_quality(table(spark, folder, "documents"), labels.where(~held_out("doc_id")))
    return found.select("doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def repeated_windows_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without 35-word sequences that stand in several places."""
    return blocks.without_repeated_windows(table(spark, folder, "documents"), window=35).drop("kept_text")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding."""
    vectors = table(spark, folder, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The k-means cluster of every embedding, with how tight each cluster and the whole clustering is."""
    found = clustering.clusters(table(spark, folder, "embeddings"), k=8, rounds=10, scale=1024, dimensions=64)
    inertia = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    inertia = inertia.crossJoin(F.broadcast(inertia.agg(F.sum("cluster_inertia").alias("inertia"))))
    digest = F.sha2(F.array_join("centroid", ","), 256)
    return found.join(F.broadcast(inertia), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", digest.alias("centroid_sha256"))


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding as eight entry numbers, with the error that leaves, also by label."""
    found, books = vector_codes.compressed(table(spark, folder, "embeddings"), parts=8, entries=16, rounds=6, scale=4096, label_col="label")
    by_label = found.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    code = F.array_join(F.transform("codes", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))), "")
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return found.join(by_label, F.col("label").eqNullSafe(F.col("of_label"))).select("vec_id", code.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group of every document among those that share four fifths of their five-word runs."""
    return set_join.similar_sets(table(spark, folder, "documents"), shingle=5, similarity=80)
