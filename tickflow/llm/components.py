"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.llm.groups import saved


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``edges (a, b)``; the root is the smallest node.

    Alternates two rewirings until nothing changes: each node hands its larger
    neighbours, then its smaller ones, to its smallest neighbour. Both keep components
    intact, and the graph becomes a set of stars after a number of rounds that grows with
    the logarithm of its size. A round's minima and edges are tables of their own, so the
    joins between them can be split where a node has very many neighbours.
    """
    edges = saved(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    before = _state(edges)
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = saved(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m")), "minima")
        larger = (both.where("b > a").join(smallest, "a")
                  .select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b").distinct())
        larger = saved(larger, "edges")
        smallest = saved(larger.groupBy("a").agg(F.min("b").alias("m")), "minima")
        smaller = (larger.join(smallest, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                   .unionByName(smallest.select("a", F.col("m").alias("b"))))
        edges = saved(smaller.distinct(), "edges")
        after = _state(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
