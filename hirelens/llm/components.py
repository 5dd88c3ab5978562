"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import scratch_path

#: Nodes with more edges than this, and more than one in ``MAX_HUBS`` of all edges, are hubs.
MIN_HUB, MAX_HUBS = 1000, 100_000


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (a, b); the root is the smallest node it reaches.

    Alternates two steps until nothing changes: link a node's larger
    neighbours to its smallest one, then its smaller neighbours. Both keep the
    components and the number of edges in bounds, and need a number of rounds
    that grows with the logarithm of the graph. Each round is written below
    the checkpoint folder, so a lost executor costs one round at most. The edges
    of a node with very many stay where they are: its smallest neighbour is sent
    to them instead.
    """
    spark = edges.sparkSession
    edges = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    state = None
    while True:
        path = scratch_path(spark, "components")
        edges.distinct().write.parquet(path)
        edges = spark.read.parquet(path)
        before, state = state, edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionAll(
                edges.select("b", "b").distinct())
        limit = max(MIN_HUB, state[0] // MAX_HUBS)
        edges = _link_smaller(_link_larger(edges, limit), limit)


def _link_larger(edges: DataFrame, limit: int) -> DataFrame:
    both = edges.unionAll(edges.select("b", "a"))
    return _with_smallest(both, limit).where("b > a").select(
        F.col("b").alias("a"), F.least("a", "m").alias("b")).distinct()


def _link_smaller(edges: DataFrame, limit: int) -> DataFrame:
    linked = _with_smallest(edges, limit).where("b != m").select(F.col("m").alias("b"), F.col("b").alias("a"))
    return linked.select("a", "b").unionAll(edges.groupBy("a").agg(F.min("b").alias("b")))


def _with_smallest(edges: DataFrame, limit: int) -> DataFrame:
    """(a, b, m): each edge with the smallest neighbour ``m`` of ``a``."""
    smallest = edges.groupBy("a").agg(F.min("b").alias("m"), F.count("*").alias("n"))
    # At most 2 * MAX_HUBS nodes can have more than ``limit`` edges, however large the graph.
    hubs = F.broadcast(smallest.where(F.col("n") > limit).drop("n"))
    others = edges.join(hubs, "a", "left_anti").join(smallest.drop("n"), "a")
    return edges.join(hubs, "a").unionByName(others)
