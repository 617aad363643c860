"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citysense.session import cut_lineage


def _hook(edges: DataFrame, smaller_only: bool) -> DataFrame:
    """Tie each node's neighbours (all larger ones, or the smaller ones and itself) to the
    smallest of them. Hubs are split by the join, so no node's neighbours meet in one task."""
    if smaller_only:
        near = edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
    else:
        near = edges.select(F.col("a").alias("node"), F.col("b").alias("other")).union(edges.select("b", "a"))
    least = near.groupBy("node").agg(F.min("other").alias("low"))
    low = F.least("node", "low")
    tied = near.join(least, "node").select(F.col("other").alias("a"), low.alias("b"), "node")
    if smaller_only:
        tied = tied.select("a", "b").union(least.select("node", "low"))
    else:
        tied = tied.where("a > node").select("a", "b")
    return tied.where("a <> b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """For each node of edges (a, b) the smallest node that it is connected to: node, component.

    Alternates between tying larger and smaller neighbours to the smallest one until all edges
    are stars; that takes a number of rounds that grows with the logarithm of the longest path.
    Nodes without edges don't appear."""
    edges = cut_lineage(edges.select(F.col("a").cast("long"), F.col("b").cast("long")).where("a <> b").distinct())
    before = None
    while True:
        edges = cut_lineage(_hook(_hook(edges, False), True))
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
