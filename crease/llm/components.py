"""Connected components of a graph that no single machine holds.

Randomised contraction: in each round every node joins the neighbour (or
itself) that a fresh hash ranks first, and edges inside the merged groups
disappear.  The expected number of nodes left falls by a constant factor per
round whatever the shape of the graph, so long chains need few rounds, and a
node with very many neighbours costs one partial aggregate per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.llm.storage import stored


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Returns (node, root) for every node on an edge; nodes share a root if a path joins them.

    Edges may repeat, point either way or join a node to itself.  Edges with a
    null end are ignored.
    """
    edges = edges.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a IS NOT NULL AND b IS NOT NULL")
    edges, rounds = stored(edges), []
    while not edges.isEmpty():
        rank = lambda x: F.struct(F.xxhash64(x, F.lit(len(rounds))).alias("rank"), F.col(x).alias("node"))
        ends = F.explode(F.array(F.struct(F.col("a").alias("node"), F.least(rank("a"), rank("b")).alias("best")), F.struct(F.col("b").alias("node"), F.least(rank("a"), rank("b")).alias("best"))))
        joined = stored(edges.select(ends.alias("x")).groupBy("x.node").agg(F.min("x.best").getField("node").alias("root")))
        rounds.append(joined)
        to_a, to_b = joined.toDF("a", "root_a"), joined.toDF("b", "root_b")
        edges = stored(edges.join(to_a, "a").join(to_b, "b").where("root_a <> root_b").select(F.least("root_a", "root_b").alias("a"), F.greatest("root_a", "root_b").alias("b")).distinct())
    if not rounds:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    found = rounds[-1]
    for joined in reversed(rounds[:-1]):
        found = joined.toDF("node", "via").join(found.toDF("via", "root"), "via", "left").select("node", F.coalesce("root", "via").alias("root"))
    return found
