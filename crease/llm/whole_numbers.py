"""Vectors as whole numbers, so that distances, sums and ties are exact on every machine."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Products and sums of whole numbers up to this size stay exact in double precision for up to 512 components.
_EXACT = 1 << 21


def largest(dimensions: int) -> int:
    """The largest component for which squared distances between two vectors fit 63 bits."""
    return int((2**61 / dimensions) ** 0.5) // 2


def scaled(vectors: DataFrame, id_col: str, vector_col: str, scale: int, dimensions: int, *carried: Column) -> DataFrame:
    """(vec_id, x, and what is carried): floor(scale * component) of every usable vector.

    Usable vectors have an id, `dimensions` components, none of them null or
    not finite, and none so large that a squared distance overflows.
    """
    fits = F.forall(vector_col, lambda c: c.isNotNull() & (F.abs(c.cast("double")) * scale <= largest(dimensions)))
    whole = F.transform(vector_col, lambda c: F.floor(c.cast("double") * scale).cast("long"))
    usable = F.col(id_col).isNotNull() & (F.size(vector_col) == dimensions) & fits
    return vectors.where(F.coalesce(usable, F.lit(False))).select(F.col(id_col).cast("long").alias("vec_id"), whole.alias("x"), *carried)


def matrix(column: pa.ListArray, rows: int) -> np.ndarray:
    """A column of lists of equal length as one row each."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(rows, -1)


def squared_distances(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Exact squared distance of every row of `x` to every centre."""
    if max(np.abs(x).max(initial=0), np.abs(centres).max(initial=0)) <= _EXACT and x.shape[1] <= 512:
        a, b = x.astype(np.float64), centres.astype(np.float64)
        return ((a * a).sum(1)[:, None] - 2 * (a @ b.T) + (b * b).sum(1)).astype(np.int64)
    return np.stack([((x - c) ** 2).sum(1) for c in centres], 1)


def own_distances(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Exact squared distance of every row of `x` to the same row of `centres`."""
    return ((x - centres) ** 2).sum(1)


def group_sums(x: np.ndarray, group: np.ndarray, groups: int) -> np.ndarray:
    """Exact sum of the rows of `x` in each group."""
    order = np.argsort(group, kind="stable")
    first = np.searchsorted(group[order], np.arange(groups))
    total = np.concatenate((np.zeros((1, x.shape[1]), np.int64), np.cumsum(x[order], axis=0)))
    return total[np.append(first[1:], len(x))] - total[first]


def with_summary(batches: Iterable[pa.RecordBatch], assign, added: int, largest_of: int) -> Iterator[pa.RecordBatch]:
    """What `assign` makes of each batch, and as a last row of the task the figures over all its vectors.

    `assign` returns a batch and two arrays: figures to add up and figures of
    which the largest counts.  They come in the columns `total` and `largest`,
    which are null in all other rows, so a round needs no second pass for them.
    """
    total, most, schema = np.zeros(added, np.int64), np.zeros(largest_of, np.int64), None
    for batch in batches:
        if not batch.num_rows:
            continue
        out, sums, tops = assign(batch)
        total += sums
        most = np.maximum(most, tops)
        none = pa.nulls(out.num_rows, pa.list_(pa.int64()))
        out = out.append_column("total", none).append_column("largest", none)
        schema = out.schema
        yield out
    if schema is not None:
        ends = {"total": pa.array([total], pa.list_(pa.int64())), "largest": pa.array([most], pa.list_(pa.int64()))}
        yield pa.record_batch([ends.get(f.name, pa.nulls(1, f.type)) for f in schema], schema=schema)


def summary(table: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The figures of all tasks that wrote `table`, merged by Spark: one number for each place."""

    def merged(column: str, how) -> np.ndarray:
        places = table.where(F.col(column).isNotNull()).select(F.posexplode(column).alias("place", "value"))
        return np.array([r[1] for r in sorted(places.groupBy("place").agg(how("value")).collect())], np.int64)

    return merged("total", F.sum), merged("largest", F.max)


def means(centres: np.ndarray, counts: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """floor(sum / count) of each group; an empty group keeps its centre."""
    return np.where(counts[:, None] > 0, sums // np.maximum(counts, 1)[:, None], centres)
