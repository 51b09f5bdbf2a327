"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enrichkit.session import cut_lineage


def _least_neighbour(edges: DataFrame) -> DataFrame:
    """Per node ``a`` the smallest node it touches; a hub is reduced before the shuffle."""
    return edges.groupBy("a").agg(F.min("b").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node of its neighbourhood."""
    both = edges.select("a", "b").unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    hubs = _least_neighbour(both).select("a", F.least("a", "least").alias("least"))
    linked = both.where(F.col("b") > F.col("a")).join(hubs, "a")
    return linked.select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node's smaller neighbours, and the node, to the smallest of them."""
    hubs = _least_neighbour(edges)
    moved = edges.join(hubs, "a").where(F.col("b") != F.col("least")).select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.unionAll(hubs.select("a", F.col("least").alias("b"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges(a, b)``; the component is its smallest node.

    Alternates two star steps until the edges stay the same, which takes a
    number of steps that grows with the logarithm of the longest chain. No
    step gathers a node's neighbours: minima are pre-aggregated and edges are
    re-linked by joins, which adaptive execution splits where a hub is hot.
    Self-loops and repeated edges are allowed; nodes that only touch
    themselves are not returned.
    """
    edges = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, before = cut_lineage(edges, "edges"), None
    while True:
        digest = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if digest == before or not digest[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        before = digest
        edges = cut_lineage(_small_star(_large_star(edges)), "edges")
