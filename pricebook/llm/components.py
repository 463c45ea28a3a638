"""Connected components of a graph given as edges, by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricebook import config


def _star(edges: DataFrame, near: DataFrame) -> DataFrame:
    """Link every neighbour of a node to the node's smallest neighbour. ``near`` has each edge from the node's side."""
    least = near.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return (near.join(least, "u").select(F.col("v").alias("a"), F.col("m").alias("b"))
            .union(least.select(F.col("u").alias("a"), F.col("m").alias("b"))).where("a != b")
            .select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from each node: ``node`` and ``component``.

    ``edges`` has two columns of integer nodes; direction, loops and repeats don't
    matter. Each round turns the graph into flatter stars: first larger
    neighbours, then smaller ones, move to a node's smallest neighbour. The
    number of rounds grows with the logarithm of the number of nodes.
    """
    config.scratch_root(edges.sparkSession)
    a, b = (F.col(c) for c in edges.columns)
    edges = edges.where(a != b).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct().checkpoint()
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v") % (1 << 40))).first()
        if state == before or not state[0]:
            break
        before = state
        # Neighbours larger than the node move; an edge to a smaller one only tells where to.
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        edges = (both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .distinct())
        edges = _star(edges, edges).checkpoint()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        edges.select("v", "v").distinct())
