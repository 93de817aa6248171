"""Connected components of a distributed graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockpulse.llm.common import stored


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is connected to, for every node that links (a, b) name.

    Each step tells every node's neighbours the smallest node it knows: first those above it, then those below
    it. Paths so shrink to stars in about the logarithm of their length. All steps are joins and sums over written
    tables; no component is gathered anywhere.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))
                   .where("hi <> lo").distinct(), "links")
    while True:
        both = edges.unionByName(edges.select(F.col("lo").alias("hi"), F.col("hi").alias("lo")))
        least = both.groupBy("hi").agg(F.min("lo").alias("min")).select("hi", F.least("hi", "min").alias("min"))
        # Neighbours above a node go to the smallest node around it.
        large = both.join(least, "hi").where("lo > hi").select(F.col("lo").alias("hi"), F.col("min").alias("lo")).distinct()
        large = stored(large, "links")
        least = large.groupBy("hi").agg(F.min("lo").alias("min"))
        # Neighbours below a node, and the node itself, go to the smallest of them.
        small = large.join(least, "hi")
        small = (small.where("lo <> min").select(F.col("lo").alias("hi"), F.col("min").alias("lo"))
                 .unionByName(least.select("hi", F.col("min").alias("lo"))).distinct())
        small = stored(small, "links")
        if small.exceptAll(edges).isEmpty() and edges.exceptAll(small).isEmpty():
            break
        edges = small
    return edges.select(F.col("hi").alias("node"), F.col("lo").alias("component")).unionByName(
        edges.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct())
