"""K-means over whole-number vectors that skips most distances by geometric drift bounds.

Every vector keeps its cluster, an upper bound of its distance to that centroid
and a lower bound of its distance to any other.  While the upper bound stays
below the lower one, the vector stays where it is and no distance is computed.

When centroids move, lower bounds must be loosened.  The plain way is by the
full drift of the centroid that moved most.  But all vectors of a cluster lie in
a sphere, and a centroid that moves sideways or away comes hardly nearer to
it.  In the plane through the sphere's centre and the old and new place of the
other centroid, a tighter limit follows from the projection on the line of
movement.  Vectors whose bounds then overlap are compared with all centroids.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.llm import whole_numbers as W
from crease.llm.storage import Latest

#: Bounds are widened by this share, far more than doubles lose, so that ties are always compared exactly.
_SLACK = 1e-9

_STATE = "vec_id long, x array<long>, cluster int, upper double, lower double, total array<long>, largest array<long>"


def drift_limits(old: np.ndarray, new: np.ndarray, radii: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(drift, loosening): how far each centroid moved, and by how much lower bounds in each cluster must fall.

    For a vector x in the sphere of radius r around c, and another centroid that
    moves from p to q, |x-p| - |x-q| equals (|x-p|^2 - |x-q|^2) / (|x-p| + |x-q|).
    The numerator is linear in x, largest on the sphere's rim in the direction of
    movement; the denominator is at least |c-p| + |c-q| - 2r.
    """
    old, new = old.astype(np.float64), new.astype(np.float64)
    drift = np.sqrt(((new - old) ** 2).sum(1))
    along = np.einsum("ijd,jd->ij", old[:, None] - (old + new)[None] / 2, new - old)
    numerator = 2 * (along + radii[:, None] * drift)
    apart = lambda a, b: np.sqrt(((a[:, None] - b[None]) ** 2).sum(2))
    denominator = apart(old, old) + apart(old, new) - 2 * radii[:, None]
    tight = np.where(denominator > 0, np.maximum(numerator, 0) / np.where(denominator > 0, denominator, 1), np.inf)
    limits = np.minimum(tight, drift)
    np.fill_diagonal(limits, 0)
    return drift * (1 + _SLACK), limits.max(1, initial=0) * (1 + _SLACK)


def scan(x: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(nearest centroid, distance to it, distance to the next), ties to the smaller number."""
    squared = W.squared_distances(x, centroids)
    cluster = squared.argmin(1)
    rows = np.arange(len(x))
    upper = np.sqrt(squared[rows, cluster].astype(np.float64))
    squared[rows, cluster] = np.iinfo(np.int64).max
    return cluster, upper, np.sqrt(squared.min(1).astype(np.float64))


def reassign(x: np.ndarray, cluster: np.ndarray, upper: np.ndarray, lower: np.ndarray, centroids: np.ndarray) -> int:
    """Moves vectors to their nearest centroid, given bounds that hold for these centroids; returns how many were scanned."""
    apart = np.sqrt(W.squared_distances(centroids, centroids).astype(np.float64))
    np.fill_diagonal(apart, np.inf)
    safe = np.maximum(lower, apart.min(1)[cluster] / 2) * (1 - _SLACK)
    open_ = np.flatnonzero(upper * (1 + _SLACK) >= safe)
    upper[open_] = np.sqrt(W.own_distances(x[open_], centroids[cluster[open_]]).astype(np.float64))
    open_ = open_[upper[open_] * (1 + _SLACK) >= safe[open_]]
    if len(open_):
        cluster[open_], upper[open_], lower[open_] = scan(x[open_], centroids)
    return len(open_)


def _figures(x: np.ndarray, cluster: np.ndarray, upper: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Number and sum of each cluster's vectors, and the radius of its sphere, rounded up."""
    radii = np.zeros(k, np.int64)
    np.maximum.at(radii, cluster, np.ceil(upper * (1 + _SLACK)).astype(np.int64))
    return np.concatenate((np.bincount(cluster, minlength=k), W.group_sums(x, cluster, k).ravel())), radii


def _round(vectors: DataFrame, centroids: np.ndarray, before: np.ndarray | None, radii: np.ndarray | None) -> DataFrame:
    """The vectors assigned to `centroids`, with bounds, from their state under the centroids `before`."""
    k, d = centroids.shape
    limits = None if before is None else drift_limits(before, centroids, radii)

    def assign(batch: pa.RecordBatch) -> tuple[pa.RecordBatch, np.ndarray, np.ndarray]:
        x = W.matrix(batch.column("x"), batch.num_rows)
        if limits is None:
            cluster, upper, lower = scan(x, centroids)
        else:
            cluster, upper, lower = (batch.column(c).to_numpy().copy() for c in ("cluster", "upper", "lower"))
            drift, loosening = limits
            upper += drift[cluster]
            lower -= loosening[cluster]
            reassign(x, cluster, upper, lower, centroids)
        out = pa.record_batch([batch.column("vec_id"), batch.column("x"), pa.array(cluster, pa.int32()), pa.array(upper), pa.array(lower)], ["vec_id", "x", "cluster", "upper", "lower"])
        return out, *_figures(x, cluster, upper, k)

    return vectors.mapInArrow(lambda batches: W.with_summary(batches, assign, k * (d + 1), k), _STATE)


def clusters(vectors: DataFrame, k: int = 8, rounds: int = 10, scale: int = 1024, dimensions: int = 64, seed: int = 3, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(vec_id, cluster, distance, centroid): the k-means cluster of every usable vector.

    Components count as floor(scale * component), so results are exact and the
    same on every run.  The first centroids are the vectors whose ids hash
    lowest.  Each round assigns all vectors, ties to the smaller cluster, and
    moves every centroid that has vectors to the floor of their mean; one more
    assignment follows.  `distance` is squared, to the final `centroid`.

    Vectors take part if they have an id, exactly `dimensions` components, none
    null or not finite, and none so large that distances overflow 63 bits.
    Rows that repeat an id or a vector each count and each get a row.  Fewer
    vectors than `k` make fewer clusters; an empty table gives an empty result.

    Each round reads the vectors with their bounds once and writes them once,
    without a shuffle.  Only one sum per cluster passes through the driver.
    """
    items = W.scaled(vectors, id_col, vector_col, scale, dimensions)
    hashed = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = items.orderBy(hashed, "x").limit(k).collect()
    result = "vec_id long, cluster int, distance long, centroid array<long>"
    if not first:
        return vectors.sparkSession.createDataFrame([], result)
    centroids = np.array([r["x"] for r in first], np.int64)
    latest, before, radii, state = Latest(), None, None, items
    for _ in range(rounds):
        state = latest.stored(_round(state, centroids, before, radii))
        sums, radii = W.summary(state)
        n = len(centroids)
        before, centroids = centroids, W.means(centroids, sums[:n], sums[n:].reshape(n, -1))
        state = state.where("vec_id IS NOT NULL")
    state = latest.stored(_round(state, centroids, before, radii)).where("vec_id IS NOT NULL")

    def final(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster = batch.column("cluster").to_numpy()
            distance = W.own_distances(W.matrix(batch.column("x"), batch.num_rows), centroids[cluster]) if batch.num_rows else np.zeros(0, np.int64)
            own = pa.array(list(centroids), pa.list_(pa.int64())).take(pa.array(cluster))
            yield pa.record_batch([batch.column("vec_id"), batch.column("cluster"), pa.array(distance), own], ["vec_id", "cluster", "distance", "centroid"])

    return state.select("vec_id", "x", "cluster").mapInArrow(final, result)
