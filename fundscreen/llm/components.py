"""Connected components of a graph of any size, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundscreen.llm.common import written


def large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to its smallest neighbour (or itself)."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("low"))
    return both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()


def small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest; every edge has a > b."""
    smallest = edges.groupBy("a").agg(F.min("b").alias("low"))
    moved = edges.join(smallest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.unionByName(smallest.select("a", F.col("low").alias("b"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node with an edge but the roots; a root is its component's smallest node.

    ``edges`` has two integer columns ``a`` and ``b`` in any order, repeats allowed. Each
    round is written to the shared folder; the number of rounds grows with the logarithm of
    the longest path.
    """

    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20)"))).first())

    current = written(edges.where("a <> b").select("a", "b").distinct(), "links")
    before, after = None, state(current)
    while after[0] and before != after:
        current = written(small_star(large_star(current)), "links")
        before, after = after, state(current)
    return current.select(F.col("a").alias("node"), F.col("b").alias("root"))
