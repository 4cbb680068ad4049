"""Connected components of a distributed list of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """Label each node of `links` (a, b) with the smallest node it can reach.

    Alternates two steps until nothing changes: every node passes its smallest
    neighbour to its larger neighbours, then to its smaller ones. The links turn into stars
    around the smallest nodes in a number of steps that grows with the logarithm of the longest
    chain. Links and labels stay distributed, and each step is cut from the earlier ones by a
    checkpoint. Returns (node, component), without nodes that have no link.
    """
    links = (links.filter("a <> b").select(F.greatest("a", "b").alias("a"),
                                           F.least("a", "b").alias("b"))
             .distinct().checkpoint())
    before = None
    while True:
        links = _to_smallest(links, larger=True)
        links = _to_smallest(links, larger=False).checkpoint()
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select("b", "b").distinct())


def _to_smallest(links: DataFrame, larger: bool) -> DataFrame:
    """Link each node's larger (or smaller) neighbours, and itself, to its smallest neighbour."""
    around = links
    if larger:
        around = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = around.groupBy("a").agg(F.min("b").alias("low")).withColumn(
        "low", F.least("a", "low"))
    kept = around.filter("b > a") if larger else around
    moved = kept.join(smallest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    if not larger:
        moved = moved.union(smallest.select("a", F.col("low")))
    return moved.filter("a > b").distinct()
