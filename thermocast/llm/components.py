"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermocast.llm.columns import kept


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); the component is its smallest node.

    Each round first links every larger neighbour of a node to the smallest
    node around it, then does so among the smaller ones. Links only ever move
    towards the smallest node, and their number never grows, until each
    component is a star. Rounds grow with the logarithm of the longest path.
    """
    edges = kept(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                 .where("a > b").distinct())
    while True:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a")
        small = small.select(F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b")).alias("a"),
                             F.col("low").alias("b")).where("a > b").distinct()
        after = kept(small)
        stars = after.groupBy("a").agg(F.count("*").alias("n")).where("n > 1").select("a").limit(1)
        chained = after.select("a").join(after.select(F.col("b").alias("a")), "a", "left_semi").limit(1)
        edges = after
        if not stars.unionAll(chained).head(1):
            break
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
