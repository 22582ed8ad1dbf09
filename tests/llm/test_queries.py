"""What the operators return for a whole folder of tables: columns, formats and digests."""

import hashlib
import math
import zlib

import numpy as np
import pytest

from crease.llm import queries
from tests.llm.test_vectors import lloyd
from tests.oracle import data_dir


def embeddings(spark, folder):
    """(vec_id, label, vector) of the usable embeddings, by id."""
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "label", "embedding").collect()
    return sorted(((i, label, list(v)) for i, label, v in rows if v and all(c is not None and math.isfinite(c) for c in v)), key=lambda r: (r[0], r[2]))


def digest(values):
    return hashlib.sha256(",".join(str(int(v)) for v in np.ravel(values)).encode()).hexdigest()


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_vector_codes_and_clusters(spark, scale):
    rows = [r for r in embeddings(spark, data_dir(scale)) if len(r[2]) == 64]
    wide = np.array([r[2] for r in rows], float)

    x = np.floor(wide * 4096).astype(int)
    parts = [lloyd(x[:, p : p + 8], x[:16, p : p + 8], 6) for p in range(0, 64, 8)]
    errors, by_label = sum(p[1] for p in parts), {}
    for (_, label, _), e in zip(rows, errors):
        by_label[label] = by_label.get(label, 0) + int(e)
    books = digest([p[2] for p in parts])
    want = sorted((r[0], "".join(f"{p[0][i]:02x}" for p in parts), int(errors[i]), by_label[r[1]], books) for i, r in enumerate(rows))
    found = queries.compressed_vectors(spark, data_dir(scale))
    assert found.columns == ["vec_id", "code", "error", "label_error", "codebooks_sha256"]
    assert sorted(map(tuple, found.collect())) == want

    x = np.floor(wide * 1024).astype(int)
    first = sorted(range(len(rows)), key=lambda i: (hashlib.sha256(f"3:{rows[i][0]}".encode()).hexdigest(), x[i].tolist()))[:8]
    cluster, distance, centres = lloyd(x, x[first], 10)
    inertia = [int(distance[cluster == k].sum()) for k in range(8)]
    want = sorted((r[0], int(k), int(d), inertia[k], sum(inertia), digest(centres[k])) for r, k, d in zip(rows, cluster, distance))
    found = queries.vector_clusters(spark, data_dir(scale))
    assert found.columns == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]
    assert sorted(map(tuple, found.collect())) == want


def test_scores_fingerprints_and_groups(spark):
    folder = data_dir("sf0.001")
    ids = sorted(r["doc_id"] for r in queries.table(spark, folder, "documents").select("doc_id").collect())
    scores = queries.document_quality(spark, folder).collect()
    assert sorted(r["doc_id"] for r in scores) == ids
    for r in scores:
        assert r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 5 == 0)
        assert 0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.3)
    prints = queries.near_duplicate_groups(spark, folder).collect()
    assert sorted(r["doc_id"] for r in prints) == ids
    assert all(len(r["fingerprint"]) == 16 and r["fingerprint"] == f"{int(r['fingerprint'], 16):016x}" and r["component_id"] <= r["doc_id"] for r in prints)
    groups = queries.similar_documents(spark, folder)
    assert groups.columns == ["doc_id", "n_shingles", "component_id"] and groups.count() == len(ids)
