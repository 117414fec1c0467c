"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.llm.storage import saved


def connected(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of the edges ``a, b``; the id is the smallest node.

    Each round points the neighbours of every node at the smallest of them,
    first the larger ones, then the smaller ones, until the graph consists of
    stars (Kiveris et al., "Connected Components in MapReduce and Beyond").
    Smallest neighbours are aggregated before they are joined, so a node with
    very many neighbours needs no task of its own.
    """
    edges = saved(edges.where("a <> b").select(F.greatest("a", "b").alias("a"),
                                               F.least("a", "b").alias("b")).distinct(), "edges")
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = (both.join(least, "a").where("b > a and b <> least")
                 .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a")
        after = saved(
            small.where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
            .unionByName(least.select("a", F.col("least").alias("b"))).distinct(), "edges")
        same = after.count() == edges.count() and after.join(edges, ["a", "b"], "anti").isEmpty()
        edges = after
        if same:
            break
    return (edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component"))
                         .distinct()))
