"""Connected components of a graph kept as a table of edges, by alternating large-star and small-star."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlake.llm.common import stored


def _star(edges: DataFrame, name: str) -> DataFrame:
    """Link the neighbours ``v`` of every ``u`` to the smallest of them and ``u``.

    The smallest neighbour is a grouped minimum, combined before the shuffle; the join that brings it
    back reads two stored tables, so adaptive execution splits the rows of a node with many neighbours.
    """
    least = stored(edges.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m")), f"{name}-least")
    return edges.join(least, "u")


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Whether every node has one link at most to a smaller node, and that one has none."""
    below = edges.groupBy("u").agg((F.min("v") < F.max("v")).alias("several"))
    ends = below.unionByName(edges.select(F.col("v").alias("u"), F.lit(None).cast("boolean").alias("several")))
    odd = ends.groupBy("u").agg(F.max("several").alias("several"), F.count("several").alias("below"), F.count("*").alias("n"))
    return odd.where("several OR (below > 0 AND n > below)").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the undirected edges ``(u, v)``; the component is its smallest node.

    Edges with a null end and loops are ignored, repeated edges count once. An empty table gives no rows.
    """
    edges = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).where("u > v").distinct()
    edges = stored(edges, "edges")
    while not _is_forest_of_stars(edges):
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _star(both, "large").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u > v").distinct()
        small = _star(stored(large, "large"), "small")
        small = small.select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(small.select("u", F.col("m").alias("v")))
        edges = stored(small.where("u > v").distinct(), "small")
    roots = edges.select(F.col("v").alias("node")).distinct().withColumn("component", F.col("node"))
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)
