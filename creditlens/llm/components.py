"""Connected components of a graph held as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.functions.lineage import materialised


def _both_ways(links: DataFrame) -> DataFrame:
    return links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _hang_on_smallest(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours (``b > a``) to the smallest neighbour of ``a``, or to ``a`` itself."""
    smallest = links.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    return links.join(smallest, "a")


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every node that has a link to another node.

    ``links`` has the columns ``a`` and ``b`` of one orderable type; links with a null end and links of a node to itself
    count for nothing, repeated and reversed ones once. Returns ``node`` and ``component``, the smallest node reachable.

    Alternates the large-star and small-star steps, which keep the number of links from growing and need about log(n)
    rounds. A node's links are never gathered: the smallest neighbour is an aggregate, and the join that follows can be
    split where one node has very many links.
    """
    links = links.select("a", "b").where("a <> b")
    links = materialised(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while True:
        # Done when every link leads from a node to a smallest one: no target has a smaller neighbour of its own,
        # and no node has two targets.
        targets = links.select(F.col("b").alias("a")).distinct()
        chained = links.join(targets, "a", "left_semi")
        forked = links.groupBy("a").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
        if chained.isEmpty() and forked.isEmpty():
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                targets.select(F.col("a").alias("node"), F.col("a").alias("component"))
            )
        large = _hang_on_smallest(_both_ways(links)).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = large.where("a <> b").distinct()
        hung = _hang_on_smallest(large)
        small = hung.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            hung.select("a", F.col("least").alias("b"))
        )
        links = materialised(small.where("a <> b").distinct())
