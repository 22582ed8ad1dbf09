"""Compresses vectors to short codes, one entry number of a codebook for each part of a vector.

The codebooks are learned by k-means in which every entry is a ball: its centre
and the radius of the parts assigned to it.  Only entries whose midplane cuts
the ball can take parts from it; these are its neighbours.  A part nearer to its
entry than half the way to the closest neighbour lies in the stable core and is
not compared at all.  Around the core lie rings, one for each further
neighbour, and a part is compared with just the neighbours whose ring it
reaches.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.llm import whole_numbers as W
from crease.llm.storage import Latest


def neighbours(entries: np.ndarray, radii: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each entry, the others that can take parts from its ball, nearest first, and their squared distances to it."""
    squared = W.squared_distances(entries, entries)
    out = []
    for i, row in enumerate(squared):
        order = np.argsort(row, kind="stable")
        order = order[(order != i) & (np.sqrt(row[order].astype(np.float64)) <= 2 * radii[i])]
        out.append((order, row[order]))
    return out


def reassign(x: np.ndarray, code: np.ndarray, entries: np.ndarray, radii: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """(codes, squared distances, comparisons): moves each part from its entry `code` to the nearest one, ties to the lower number.

    `radii` bound the distance of the parts of each ball from its centre.  An
    entry at distance D from the own one is farther from a part than the own one
    if D is more than twice the part's distance, so it is left out.
    """
    distance = W.own_distances(x, entries[code])
    best, nearest, compared = code.copy(), distance.copy(), 0
    order = np.argsort(code, kind="stable")
    first = np.searchsorted(code[order], np.arange(len(entries) + 1))
    for i, (others, squared) in enumerate(neighbours(entries, radii)):
        left = order[first[i] : first[i + 1]]
        for j, apart in zip(others, squared):
            left = left[4 * distance[left] >= apart]
            if not len(left):
                break
            compared += len(left)
            found = ((x[left] - entries[j]) ** 2).sum(1)
            nearer = (found < nearest[left]) | ((found == nearest[left]) & (j < best[left]))
            best[left[nearer]], nearest[left[nearer]] = j, found[nearer]
    return best, nearest, compared


def compressed(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096, dimensions: int | None = None, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str | None = None) -> tuple[DataFrame, np.ndarray]:
    """(codes, codebooks): the entry number of every part of every usable vector, and all entries.

    The codes have columns vec_id, codes (one number per part), error (squared
    distances between parts and their entries, added up) and, if `label_col` is
    given, label.  The codebooks are an array of parts x entries x components.

    Components count as floor(scale * component), so results are exact and the
    same on every run.  Each codebook starts as that part of the vectors with
    the smallest ids.  Each round assigns all parts, ties to the lower entry,
    and moves every used entry to the floor of its parts' mean; one more
    assignment follows.

    Vectors take part if they have an id and `dimensions` components, none
    null, not finite or so large that distances overflow 63 bits.  Without
    `dimensions`, the smallest id whose vector `parts` can divide sets them.
    Rows that repeat an id or a vector each count and each get a row.  Fewer
    vectors than `entries` make smaller codebooks; without any usable vector
    the result is empty.

    Each round reads the vectors with their codes once and writes them once,
    without a shuffle.  Only one sum per entry passes through the driver.
    """
    labelled = label_col is not None
    kind = f", label {vectors.schema[label_col].dataType.simpleString()}" if labelled else ""
    schema = f"vec_id long, codes array<int>, error long{kind}"
    if dimensions is None:
        fits = vectors.where(F.col(id_col).isNotNull() & (F.size(vector_col) > 0) & (F.size(vector_col) % parts == 0))
        fits = fits.where(F.forall(vector_col, lambda c: c.isNotNull() & (F.abs(c.cast("double")) < float("inf"))))
        sizes = fits.select(F.min(F.struct(F.col(id_col).alias("id"), F.size(vector_col).alias("size"))).alias("x")).first()["x"]
        dimensions = sizes["size"] if sizes else parts
    items = W.scaled(vectors, id_col, vector_col, scale, dimensions, *([F.col(label_col).alias("label")] if labelled else []))
    first = items.orderBy("vec_id", "x").limit(entries).collect()
    width = dimensions // parts
    if not first:
        return vectors.sparkSession.createDataFrame([], schema), np.zeros((parts, 0, width), np.int64)
    books = np.array([r["x"] for r in first], np.int64).reshape(len(first), parts, width).swapaxes(0, 1)
    k = len(first)
    state_schema = f"vec_id long, x array<long>, codes array<int>, error long{kind}, total array<long>, largest array<long>"

    def assigned(state: DataFrame, books: np.ndarray, radii: np.ndarray | None) -> DataFrame:
        def assign(batch: pa.RecordBatch) -> tuple[pa.RecordBatch, np.ndarray, np.ndarray]:
            n = batch.num_rows
            x = W.matrix(batch.column("x"), n)
            codes, error, counts, sums, tops = np.zeros((n, parts), np.int64), np.zeros(n, np.int64), [], [], []
            known = None if radii is None else W.matrix(batch.column("codes"), n)
            for p in range(parts):
                part = np.ascontiguousarray(x[:, p * width : (p + 1) * width])
                if known is None:
                    squared = W.squared_distances(part, books[p])
                    code = squared.argmin(1)
                    distance = squared[np.arange(n), code]
                else:
                    code, distance, _ = reassign(part, known[:, p], books[p], radii[p])
                codes[:, p] = code
                error += distance
                counts.append(np.bincount(code, minlength=k))
                sums.append(W.group_sums(part, code, k).ravel())
                top = np.zeros(k, np.int64)
                np.maximum.at(top, code, distance)
                tops.append(top)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(n + 1) * parts, pa.int32()), pa.array(codes.ravel(), pa.int32()))
            own = {"vec_id": batch.column("vec_id"), "x": batch.column("x"), "codes": lists, "error": pa.array(error)}
            own |= {"label": batch.column("label")} if labelled else {}
            return pa.record_batch(list(own.values()), list(own)), np.concatenate(counts + sums), np.concatenate(tops)

        return state.mapInArrow(lambda batches: W.with_summary(batches, assign, parts * k * (width + 1), parts * k), state_schema)

    latest, radii, state = Latest(), None, items
    for _ in range(rounds):
        table = latest.stored(assigned(state, books, radii))
        sums, tops = W.summary(table)
        counts, sums = sums[: parts * k].reshape(parts, k), sums[parts * k :].reshape(parts, k, width)
        moved = np.stack([W.means(*x) for x in zip(books, counts, sums)])
        drift = np.sqrt(((moved - books).astype(np.float64) ** 2).sum(2))
        radii = (np.sqrt(tops.reshape(parts, k).astype(np.float64)) + drift) * (1 + 1e-9)
        books, state = moved, table.where("vec_id IS NOT NULL")
    table = latest.stored(assigned(state, books, radii)).where("vec_id IS NOT NULL")
    return table.select("vec_id", "codes", "error", *(["label"] if labelled else [])), books
