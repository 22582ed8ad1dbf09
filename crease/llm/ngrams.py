"""Hashed byte and word n-grams, and bounded samples of labelled texts to learn from."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crease.llm.storage import stored
from crease.llm.text import LOWER, SPACE, rolling_hashes, word_bounds, word_hashes

_MIX = np.uint32(0x9E3779B1)


def byte_ngrams(data: np.ndarray, offsets: np.ndarray, size: int, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """(slots, row starts): the slot of every run of `size` bytes within a row, A-Z lower-cased."""
    n = max(len(data) - size + 1, 0)
    low = LOWER[data].astype(np.uint32)
    code = np.full(n, size, np.uint32)
    for k in range(size):
        code *= np.uint32(0x01000193)
        code ^= low[k : k + n]
    code *= _MIX
    code >>= np.uint32(32 - bits)
    last = np.maximum(offsets[1:] - size + 1, offsets[:-1])
    keep = np.zeros(len(data) + 1, np.int8)
    np.add.at(keep, offsets[:-1], 1)
    np.add.at(keep, last, -1)
    inside = np.cumsum(keep, dtype=np.int8)[:n] > 0
    return code[inside], np.concatenate(([0], np.cumsum(last - offsets[:-1])))


def word_ngrams(data: np.ndarray, offsets: np.ndarray, bits: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """(slots, row starts) of all words and of all pairs of neighbours, A-Z lower-cased.

    A pair of equal words has one slot whatever the word, so that stuttering
    text looks alike in every language.
    """
    low = LOWER[data]
    starts, ends, rows = word_bounds(~SPACE[low], offsets)
    words = word_hashes(low, starts, ends)
    pairs = rolling_hashes(words, 2)
    if len(pairs):
        pairs = np.where(words[1:] == words[:-1], np.uint64(0), pairs)
    inside = np.ones(len(pairs), bool)
    between = rows[1:-1] - 1
    inside[between[(between >= 0) & (between < len(pairs))]] = False
    before = np.concatenate(([0], np.cumsum(inside)))
    shift = np.uint64(64 - bits)
    return [
        ((words >> shift).astype(np.uint32), rows),
        ((pairs[inside] >> shift).astype(np.uint32), before[np.minimum(rows, len(pairs))]),
    ]


def row_sums(values: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Sum of values[rows[i]:rows[i + 1]] for each i, along the first axis."""
    total = np.zeros((len(values) + 1, *values.shape[1:]))
    np.cumsum(values, axis=0, dtype=np.float64, out=total[1:])
    return total[rows[1:]] - total[rows[:-1]]


def held_out(id_col: Column | str) -> Column:
    """True for the fifth of all ids that nothing is learned from."""
    return F.crc32(F.col(id_col).cast("string") if isinstance(id_col, str) else id_col.cast("string")) % 5 == 0


def labelled_sample(df: DataFrame, label: str, per_class: int, id_col: str = "doc_id") -> DataFrame:
    """At most `per_class` rows of each label, chosen by a hash of the id, the same on every run.

    Frequent labels are thinned before rows are ranked, so only about
    twice the sample is shuffled, unless there are too many labels to broadcast.
    """
    df = df.where(F.col(label).isNotNull())
    counts = stored(df.groupBy(F.col(label).alias("_label")).agg(F.count("*").alias("_count")))
    draw = F.pmod(F.xxhash64(id_col), F.lit(1 << 30)) / float(1 << 30)
    thinned = df.join(counts, F.col(label) == F.col("_label")).where(draw < F.lit(2.0 * per_class + 50) / F.col("_count")).drop("_label", "_count")
    order = Window.partitionBy(label).orderBy(F.xxhash64(id_col), id_col)
    return thinned.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= per_class).drop("_rank")
