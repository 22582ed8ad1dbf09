"""Turns raw documents into a training set.

Each stage takes what the one before it kept: documents in a known language,
one of each group of near copies, texts without long passages of earlier
documents, nothing that holds benchmark passages, and at last the documents in
training order, mixed to the target weights of their sources.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm import decontamination, language, mixture, run_index, simhash
from crease.llm.queries import table
from crease.llm.storage import stored


def recognise_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents in which no language is recognised."""
    return language.known_language_only(docs, docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near copies."""
    return simhash.one_of_each(docs, shingle=4, distance=4)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Removes 50-byte strings that an earlier document has from the texts."""
    cleaned = run_index.deduplicated(docs, length=50)
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else cleaned


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold a passage of the benchmark."""
    return decontamination.uncontaminated(docs, table(spark, sf_dir, "benchmark"), window=10)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """A row for each copy of a document that the mix takes, in training order."""
    return mixture.training_set(docs)


STAGES = [
    ("language_id", recognise_language),
    ("simhash_near_dedup", drop_near_copies),
    ("suffix_array_dedup", remove_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_passages),
    ("source_mixture", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents; each stage reads what the last one wrote."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
