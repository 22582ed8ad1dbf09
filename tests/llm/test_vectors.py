"""Clusters and codes of vectors, against plain loops over whole numbers."""

import hashlib
import math

import numpy as np
import pytest

from crease.llm import clustering, vector_codes
from crease.llm import whole_numbers as W


@pytest.fixture(scope="module")
def rows():
    """Made-up vectors in loose groups, with ties, repeats, repeated and missing ids, and unusable ones."""
    rng = np.random.default_rng(11)
    middles = rng.normal(size=(6, 8))
    good = [(int(i), (middles[i % 6] + rng.normal(size=8) / 4).tolist(), int(i) % 3) for i in range(300)]
    good += [(300 + i, good[i][1], None) for i in range(20)] + [(7, good[9][1], 1)] + [(400 + i, [float(i % 2)] * 8, 5) for i in range(6)]
    bad = [(None, good[0][1], 1), (501, None, 1), (502, [], 1), (503, [1.0] * 7, 1), (504, [1.0] * 7 + [None], 1)]
    bad += [(505, [1.0] * 7 + [math.nan], 1), (506, [1.0] * 7 + [math.inf], 1), (507, [1e30] * 8, 1)]
    return good, bad


def frame(spark, rows):
    """The rows as a table with columns whose names the operators use themselves."""
    return spark.createDataFrame([(*r, "kept", 1) for r in rows], "vec_id long, embedding array<double>, label int, x string, cluster int").repartition(3)


def lloyd(x, centres, rounds):
    """Plain k-means with floored means: (centre of each row, squared distances, centres)."""
    centres = centres.copy()
    for k in range(rounds + 1):
        squared = ((x[:, None] - centres[None]) ** 2).sum(2)
        nearest = squared.argmin(1)
        for j in range(len(centres) if k < rounds else 0):
            if (nearest == j).any():
                centres[j] = x[nearest == j].sum(0) // (nearest == j).sum()
    return nearest, squared.min(1), centres


def test_clusters_equal_plain_loop(spark, rows):
    good, bad = rows
    x = np.floor(np.array([r[1] for r in good]) * 64).astype(int)
    order = sorted(range(len(good)), key=lambda i: (hashlib.sha256(f"3:{good[i][0]}".encode()).hexdigest(), x[i].tolist()))[:5]
    cluster, distance, centres = lloyd(x, x[order], 7)
    want = sorted((good[i][0], int(cluster[i]), int(distance[i]), centres[cluster[i]].tolist()) for i in range(len(good)))
    found = clustering.clusters(frame(spark, good + bad), k=5, rounds=7, scale=64, dimensions=8)
    assert sorted((*r[:3], list(r[3])) for r in found.collect()) == want


def test_codes_equal_plain_loop(spark, rows):
    good, bad = rows
    good = sorted(good, key=lambda r: (r[0], r[1]))
    x = np.floor(np.array([r[1] for r in good]) * 64).astype(int)
    parts = [lloyd(x[:, p : p + 2], x[:6, p : p + 2], 5) for p in range(0, 8, 2)]
    want = sorted((good[i][0], [int(p[0][i]) for p in parts], int(sum(p[1][i] for p in parts)), str(good[i][2])) for i in range(len(good)))
    found, books = vector_codes.compressed(frame(spark, good + bad), parts=4, entries=6, rounds=5, scale=64, label_col="label")
    assert sorted((r[0], list(r[1]), r[2], str(r[3])) for r in found.collect()) == want
    assert books.tolist() == [p[2].tolist() for p in parts]


def test_few_and_no_vectors(spark, rows):
    good, bad = rows
    few = clustering.clusters(frame(spark, good[:2]), k=5, rounds=2, dimensions=8)
    assert sorted((r["vec_id"], r["distance"]) for r in few.collect()) == [(0, 0), (1, 0)]
    assert {r["error"] for r in vector_codes.compressed(frame(spark, good[:2]), parts=4)[0].collect()} == {0}
    none = frame(spark, bad[:3])
    assert clustering.clusters(none, dimensions=8).count() == 0
    assert vector_codes.compressed(none)[0].count() == 0


def test_drift_limits_hold_and_are_tighter_than_drift():
    rng = np.random.default_rng(4)
    old = rng.normal(size=(6, 5)) * 100
    new = old + rng.normal(size=(6, 5)) * 5
    radii = np.full(6, 30.0)
    drift, limits = clustering.drift_limits(old, new, radii)
    for i in range(6):
        away = rng.normal(size=(4000, 5))
        x = old[i] + away / np.linalg.norm(away, axis=1, keepdims=True) * rng.uniform(0, radii[i], (4000, 1))
        nearer = np.linalg.norm(x[:, None] - old, axis=2) - np.linalg.norm(x[:, None] - new, axis=2)
        assert np.delete(nearer, i, axis=1).max() <= limits[i]
        assert limits[i] <= np.delete(drift, i).max()
    assert limits.sum() < 0.9 * sum(np.delete(drift, i).max() for i in range(6))


def test_bounds_spare_most_comparisons():
    rng = np.random.default_rng(8)
    centres = rng.integers(-1000, 1000, (8, 16))
    x = centres[rng.integers(0, 8, 5000)] + rng.integers(-90, 90, (5000, 16))
    moved = centres + rng.integers(-5, 6, centres.shape)
    cluster, upper, lower = clustering.scan(x, centres)
    drift, limits = clustering.drift_limits(centres, moved, np.array([upper[cluster == k].max() for k in range(8)]))
    upper, lower = upper + drift[cluster], lower - limits[cluster]
    assert clustering.reassign(x, cluster, upper, lower, moved) < 500
    assert (cluster == W.squared_distances(x, moved).argmin(1)).all()

    distance = W.own_distances(x, moved[cluster])
    radii = np.sqrt([distance[cluster == k].max() for k in range(8)])
    code, nearest, compared = vector_codes.reassign(x, cluster, moved, radii)
    assert (code == cluster).all() and (nearest == distance).all() and compared < 5000


def test_large_components_stay_exact():
    x = np.array([[W.largest(4)] * 4, [-W.largest(4)] * 4, [3, 0, 0, 1]])
    want = [[sum((int(a) - int(b)) ** 2 for a, b in zip(p, q)) for q in x] for p in x]
    assert W.squared_distances(x, x).tolist() == want
