"""Connected components of a graph held as a table of edges.

Every edge is repeatedly replaced by edges towards the smallest neighbour,
first for the larger neighbours of each node, then for the smaller ones,
until each component is a star around its smallest node. The number of
rounds grows with the logarithm of the longest chain. Smallest neighbours
come from aggregations with map-side combining, so a node with very many
neighbours is never gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kilnmart.sources.store import cut_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (columns ``a``, ``b``).

    ``component`` is the smallest node that can be reached. Edges may come in
    either direction, repeated or as loops; those with a NULL end are ignored.
    """
    stars = cut_lineage(
        edges.where("a IS NOT NULL AND b IS NOT NULL")
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
    )
    nodes = stars.select(F.col("a").alias("node")).union(stars.select("b")).distinct()
    stars = stars.where("a <> b")
    before = None
    while (state := _state(stars)) != before:
        before = state
        stars = cut_lineage(_small_star(_large_star(stars)))
    return nodes.join(stars.withColumnRenamed("a", "node"), "node", "left").select(
        "node", F.coalesce("b", "node").alias("component")
    )


def _state(edges: DataFrame):
    total = F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
    return edges.agg(F.count(F.lit(1)), total).first()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its smallest one (or to itself)."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("least"))
    # Larger neighbours of a node are the upper ends of the edges it ends.
    return (
        edges.join(least.withColumnRenamed("a", "b"), "b")
        .select("a", F.least("b", "least").alias("b"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    lower = edges.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return lower.where("a <> b").unionByName(least.withColumnRenamed("least", "b")).distinct()
