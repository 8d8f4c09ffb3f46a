"""Connected components of a large graph, by turning every component into a star."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from censuskit.llm.shared import written


def _star(edges: DataFrame) -> DataFrame:
    """Hang the neighbours of every node ``a`` on the smallest of them (columns a, b)."""
    least = edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return edges.join(least, "a")


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of the edges ``a``, ``b`` (64-bit integers).

    Each round joins every node to the smallest neighbour, first on the side of
    the larger nodes, then on that of the smaller ones; rounds grow with the
    logarithm of the graph.  Nodes without an edge to another node are left out.
    """
    edges = written(edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _star(both).filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        hung = _star(large.distinct())
        small = hung.select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b")).filter("a <> b").distinct()
        edges = written(small, "edges")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
