"""Nearest neighbours by cosine, with a hierarchical small-world graph per shard.

Vectors are dealt at random to shards of bounded size.  Each shard's graph is
stored as flat arrays of neighbours.  Blocks of queries visit every shard, walk
down its layers and search the lowest one with a beam, and the shards' answers
are merged by exact scores.
"""

from __future__ import annotations


import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crease.llm.storage import stored

SHARD_ROWS = 8192
QUERY_ROWS = 4096
DEGREE = 16
BEAM = 96
_CANDIDATES = 64
_STEP = 256
_EXPAND = 4


def usable(vector: Column) -> Column:
    """True for vectors with a direction: not null, all components finite, not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _choose(unit: np.ndarray, own: np.ndarray, near: np.ndarray, sims: np.ndarray) -> np.ndarray:
    """Of each row's candidates, nearest first, those nearer to it than to any chosen before; -1 fills up."""
    between = unit[near] @ unit[near].transpose(0, 2, 1)
    chosen = np.zeros(near.shape, bool)
    for k in range(near.shape[1]):
        crowded = (np.where(chosen, between[:, :, k], -2) >= sims[:, k : k + 1]).any(1)
        chosen[:, k] = ~crowded & (chosen.sum(1) < DEGREE) & (near[:, k] != own) & (sims[:, k] > -2)
    order = np.argsort(~chosen, axis=1, kind="stable")[:, :DEGREE]
    return np.where(np.take_along_axis(chosen, order, 1), np.take_along_axis(near, order, 1), -1)


def build_layer(unit: np.ndarray, members: np.ndarray) -> np.ndarray:
    """Neighbours (rows x 2 * DEGREE, -1 where free) of one layer's members among themselves."""
    links = np.full((len(unit), 2 * DEGREE), -1, np.int32)
    own = unit[members]
    k = min(_CANDIDATES, len(members) - 1)
    if k < 1:
        return links
    for start in range(0, len(members), _STEP):
        rows = np.arange(start, min(start + _STEP, len(members)))
        sims = own[rows] @ own.T
        sims[np.arange(len(rows)), rows] = -3
        near = np.argpartition(-sims, k - 1, axis=1)[:, :k]
        found = np.take_along_axis(sims, near, 1)
        order = np.argsort(-found, axis=1, kind="stable")
        near, found = np.take_along_axis(near, order, 1), np.take_along_axis(found, order, 1)
        chosen = _choose(unit, members[rows], members[near], found)
        links[members[rows], : chosen.shape[1]] = chosen
    source, place = np.nonzero(links[:, :DEGREE] >= 0)
    target = links[source, place]
    order = np.argsort(target, kind="stable")
    source, target = source[order], target[order]
    rank = np.arange(len(target)) - np.searchsorted(target, target)
    fits = rank < DEGREE
    links[target[fits], DEGREE + rank[fits]] = source[fits]
    return links


def _unit(vectors: np.ndarray) -> np.ndarray:
    wide = vectors.astype(np.float64)
    wide /= np.abs(wide).max(1, keepdims=True)
    return (wide / np.sqrt((wide**2).sum(1, keepdims=True))).astype(np.float32)


def build_graph(ids: np.ndarray, vectors: np.ndarray, keep: int) -> dict[str, np.ndarray]:
    """The graph over the distinct vectors, each with its `keep` smallest ids."""
    distinct, kind = np.unique(vectors, axis=0, return_inverse=True)
    order = np.lexsort((ids, kind.ravel()))
    ids, kind = ids[order], kind.ravel()[order]
    once = np.concatenate(([True], (ids[1:] != ids[:-1]) | (kind[1:] != kind[:-1])))
    ids, kind = ids[once], kind[once]
    first = np.searchsorted(kind, np.arange(len(distinct) + 1))
    kept = np.concatenate([np.arange(a, min(a + keep, b)) for a, b in zip(first[:-1], first[1:])])
    counts = np.minimum(np.diff(first), keep)
    unit = _unit(distinct)
    draw = np.random.default_rng(len(distinct)).random(len(distinct))
    level = np.minimum(-np.log(np.maximum(draw, 1e-12)) / np.log(DEGREE), 8).astype(int)
    layers = [build_layer(unit, np.flatnonzero(level >= k)) for k in range(level.max() + 1)]
    return {"ids": ids[kept], "counts": counts, "vectors": distinct.ravel(), "links": np.concatenate([x.ravel() for x in layers]), "entry": np.array([int(np.argmax(level))])}


def search(graph: dict[str, np.ndarray], queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """(nodes, known): up to `beam` near nodes of each query, and a mask of places that hold one."""
    n = len(graph["counts"])
    unit, asked = _unit(graph["vectors"].reshape(n, -1)), _unit(queries)
    layers = graph["links"].reshape(-1, n, 2 * DEGREE)
    rows = np.arange(len(asked))
    if n <= beam:
        return np.broadcast_to(np.arange(n), (len(asked), n)), np.ones((len(asked), n), bool)
    here = np.repeat(graph["entry"], len(asked))
    for links in layers[:0:-1]:
        while True:
            near = np.concatenate((here[:, None], links[here]), 1)
            sims = np.where(near >= 0, np.einsum("qd,qkd->qk", asked, unit[near]), -2)
            best = near[rows, sims.argmax(1)]
            if (best == here).all():
                break
            here = best
    nodes = np.full((len(asked), beam), -1)
    sims = np.full((len(asked), beam), -3.0, np.float32)
    nodes[:, 0], sims[:, 0] = here, np.einsum("qd,qd->q", asked, unit[here])
    done = nodes < 0
    seen = np.zeros((len(asked), n + 1), bool)
    seen[rows, here] = seen[:, n] = True
    while not done.all():
        pick = np.argsort(np.where(done, np.float32(3), -sims), axis=1, kind="stable")[:, :_EXPAND]
        open_ = ~np.take_along_axis(done, pick, 1)
        np.put_along_axis(done, pick, True, 1)
        near = np.where(open_[:, :, None], layers[0][np.take_along_axis(nodes, pick, 1)], -1).reshape(len(asked), -1)
        near = np.sort(np.where(near < 0, n, near), axis=1)
        near[:, 1:][near[:, 1:] == near[:, :-1]] = n
        near[seen[rows[:, None], near]] = n
        seen[rows[:, None], near] = True
        found = np.where(near < n, np.einsum("qd,qkd->qk", asked, unit[np.minimum(near, n - 1)]), np.float32(-3))
        nodes, sims = np.concatenate((nodes, np.where(near < n, near, -1)), 1), np.concatenate((sims, found), 1)
        done = np.concatenate((done, near == n), 1)
        best = np.argpartition(-sims, beam - 1, axis=1)[:, :beam]
        nodes, sims, done = (np.take_along_axis(x, best, 1) for x in (nodes, sims, done))
    return nodes, nodes >= 0


def cosines(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Cosine of each row of `a` with the same row of `b`, in double precision, alike for equal rows."""
    a, b = a.astype(np.float64), b.astype(np.float64)
    return (a * b).sum(1) / (np.sqrt((a * a).sum(1)) * np.sqrt((b * b).sum(1)))


def _answers(graph: dict[str, np.ndarray], ids: np.ndarray, queries: np.ndarray, k: int, beam: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query ids, vector ids, scores): the best `k` of one shard for each query, itself left out."""
    vectors = graph["vectors"].reshape(len(graph["counts"]), -1)
    first = np.cumsum(graph["counts"]) - graph["counts"]
    out = []
    for start in range(0, len(ids), _STEP):
        own = slice(start, start + _STEP)
        nodes, known = search(graph, queries[own], beam)
        query, place = np.nonzero(known)
        node = nodes[query, place]
        score = cosines(queries[own][query], vectors[node])
        count = graph["counts"][node]
        query, score = np.repeat(query, count), np.repeat(score, count)
        found = graph["ids"][np.repeat(first[node] - np.cumsum(count) + count, count) + np.arange(count.sum())]
        other = found != ids[own][query]
        query, score, found = query[other], score[other], found[other]
        order = np.lexsort((found, -score, query))
        query, score, found = query[order], score[order], found[order]
        best = np.arange(len(query)) - np.searchsorted(query, query) < k
        out.append((ids[own][query[best]], found[best], score[best]))
    return tuple(map(np.concatenate, zip(*out)))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, beam: int = BEAM, shard_rows: int = SHARD_ROWS, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): the `k` vectors nearest to each query, by cosine, itself left out.

    Ties go to the smaller id.  Vectors that are null or zero or hold a null, NaN or
    infinite component take no part, on either side.  Vectors of different
    length are never compared.  A query with fewer candidates gets them all.
    Rows without an id take no part; those that repeat an id and its vector
    count once.  An id with several vectors is as near as the nearest of them.
    """
    read = lambda df: df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("v")).where(F.col("id").isNotNull() & usable(F.col("v"))).withColumn("size", F.size("v"))
    items, asked = read(vectors), read(queries).distinct()
    # n different lengths take at least n * n / 2 components, so even 100 TB hold few enough of them to broadcast.
    shards = F.broadcast(stored(items.groupBy("size").agg(F.ceil(F.count("*") / shard_rows).cast("int").alias("shards"))))

    def build(key: tuple, table: pa.Table) -> pa.Table:
        flat = table.column("v").combine_chunks().flatten().to_numpy(zero_copy_only=False)
        graph = build_graph(table.column("id").to_numpy(), flat.reshape(table.num_rows, -1), k + 1)
        return pa.table({"size": pa.array([key[0].as_py()], pa.int32()), "shard": pa.array([key[1].as_py()], pa.int32()), **{name: pa.array([x], pa.list_(pa.from_numpy_dtype(x.dtype))) for name, x in graph.items()}})

    kind = items.schema["v"].dataType.elementType.simpleString()
    dealt = items.join(shards, "size").withColumn("shard", F.pmod(F.xxhash64("id"), F.col("shards")).cast("int")).drop("shards")
    graphs = stored(dealt.groupBy("size", "shard").applyInArrow(build, f"size int, shard int, ids array<long>, counts array<long>, vectors array<{kind}>, links array<int>, entry array<long>"))

    blocks = asked.withColumn("block", F.pmod(F.xxhash64("id", F.lit(1)), F.lit(max(-(-asked.count() // QUERY_ROWS), 1))))
    blocks = blocks.groupBy("size", "block").agg(F.collect_list(F.struct("id", "v")).alias("queries"))
    visits = blocks.join(shards, "size").select("size", "block", F.col("queries.id").alias("query_ids"), F.flatten("queries.v").alias("query_vectors"), F.explode(F.sequence(F.lit(0), F.col("shards") - 1)).alias("shard"))

    def answer(key: tuple, table: pa.Table) -> pa.Table:
        out = []
        for i in range(table.num_rows):
            graph = {c: table.column(c)[i].values.to_numpy() for c in ("ids", "counts", "vectors", "links", "entry")}
            ids = table.column("query_ids")[i].values.to_numpy()
            out.append(_answers(graph, ids, table.column("query_vectors")[i].values.to_numpy().reshape(len(ids), -1), k, beam))
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*out)))))

    found = visits.join(graphs, ["size", "shard"]).groupBy("size", "shard", "block").applyInArrow(answer, "query_id long, vec_id long, score double")
    found = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
