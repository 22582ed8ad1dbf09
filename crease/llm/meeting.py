"""Brings equal codes of different documents together without a row per code.

A task deals the codes of a piece of text to as many buckets as the session has
shuffle partitions, one row per bucket, each holding arrays.  Equal codes meet
in one partition, where numpy handles them together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMA = "bucket int, docs array<long>, counts array<int>, codes array<int>"


def bucket_count(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def lists(values: np.ndarray, starts: np.ndarray, kind: pa.DataType) -> pa.ListArray:
    """values[starts[i]:starts[i + 1]] as the i-th list."""
    return pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(values, kind))


def by_bucket(hashes: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """(order, starts): a stable order of the hashes by bucket and where each bucket begins."""
    bucket = (hashes % np.uint64(buckets)).astype(np.uint16 if buckets <= 1 << 16 else np.uint32)
    order = np.argsort(bucket, kind="stable")
    return order, np.searchsorted(bucket[order], np.arange(buckets + 1))


def runs(values: np.ndarray, breaks: np.ndarray) -> np.ndarray:
    """Where runs of equal values begin, with a new run at each of `breaks` too."""
    new = np.ones(len(values), bool)
    new[1:] = values[1:] != values[:-1]
    new[breaks[breaks < len(values)]] = True
    return np.flatnonzero(new)


def deal(hashes: np.ndarray, rows: np.ndarray, ids: np.ndarray, flags: np.ndarray | None, buckets: int) -> pa.RecordBatch:
    """One row per bucket: its documents, how many codes each has there, and the codes.

    A code is the upper half of a hash; its lowest bit is the flag, if there are any.
    """
    order, starts = by_bucket(hashes, buckets)
    codes = (hashes[order] >> np.uint64(32)).astype(np.uint32)
    if flags is not None:
        codes = (codes & np.uint32(0xFFFFFFFE)) | flags[order]
    first = runs(rows[order], starts)
    counts = np.diff(np.append(first, len(order)))
    per_bucket = np.searchsorted(first, starts)
    return pa.record_batch(
        [pa.array(np.arange(buckets), pa.int32()), lists(ids[rows[order][first]], per_bucket, pa.int64()), lists(counts, per_bucket, pa.int32()), lists(codes.view(np.int32), starts, pa.int32())],
        ["bucket", "docs", "counts", "codes"],
    )


def flat(batches: list[pa.RecordBatch], column: str) -> np.ndarray:
    """All list items of a column over all batches."""
    return np.concatenate([b.column(column).flatten().to_numpy(zero_copy_only=False) for b in batches])


def returned(docs: np.ndarray, values: list[np.ndarray], buckets: int) -> pa.RecordBatch:
    """One row per bucket of documents: ids, how many values each has, and the values, given in any order."""
    bucket = docs.astype(np.uint64) % np.uint64(buckets)
    order = np.lexsort((docs, bucket))
    starts = np.searchsorted(bucket[order], np.arange(buckets + 1))
    docs = docs[order]
    first = runs(docs, starts)
    per_bucket = np.searchsorted(first, starts)
    columns = [lists(v[order], starts, pa.from_numpy_dtype(v.dtype)) for v in values]
    return pa.record_batch(
        [pa.array(np.arange(buckets), pa.int32()), lists(docs[first], per_bucket, pa.int64()), lists(np.diff(np.append(first, len(docs))), per_bucket, pa.int32()), *columns],
        ["bucket", "docs", "counts", *(f"v{k}" for k in range(len(values)))],
    )


def gathered(parts: DataFrame, **columns: str) -> DataFrame:
    """One row per document with all values returned for it, as one array for each of `columns` (name and item type)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]
        if not held:
            return
        docs = np.repeat(flat(held, "docs"), flat(held, "counts"))
        values = [flat(held, f"v{k}") for k in range(len(columns))]
        held.clear()
        order = np.argsort(docs, kind="stable")
        docs, values = docs[order], [v[order] for v in values]
        first = np.append(runs(docs, np.zeros(0, np.int64)), len(docs))
        for k in range(0, len(first) - 1, 10_000):
            own = first[k : k + 10_001]
            yield pa.record_batch([pa.array(docs[own[:-1]]), *(lists(v[own[0] : own[-1]], own - own[0], pa.from_numpy_dtype(v.dtype)) for v in values)], ["doc_id", *columns])

    spread = parts.where(F.size("docs") > 0).repartitionById(bucket_count(parts.sparkSession), "bucket")
    return spread.mapInArrow(run, ", ".join(["doc_id long", *(f"{name} array<{kind}>" for name, kind in columns.items())]))


def return_schema(*kinds: str) -> str:
    return ", ".join(["bucket int, docs array<long>, counts array<int>", *(f"v{k} array<{kind}>" for k, kind in enumerate(kinds))])


def meet(dealt: DataFrame, chosen) -> DataFrame:
    """(doc_id, codes): the codes of each document that `chosen` picks out of all that meet.

    `chosen` gets codes in ascending order with their documents and returns a mask.
    """
    buckets = bucket_count(dealt.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]
        if not held:
            return
        codes = flat(held, "codes").view(np.uint32)
        docs = np.repeat(flat(held, "docs"), flat(held, "counts"))
        held.clear()
        order = np.argsort(codes)
        codes, docs = codes[order], docs[order]
        del order
        keep = chosen(codes, docs)
        yield returned(docs[keep], [codes[keep].view(np.int32)], buckets)

    spread = dealt.where(F.size("codes") > 0).repartitionById(buckets, "bucket")
    return gathered(spread.mapInArrow(run, return_schema("int")), codes="int")
