"""Connected components of a graph whose links are rows of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealflow.llm.tables import saved


def _hook(links: DataFrame) -> DataFrame:
    """Link every node and its neighbours, as (a, b) with a > b, to the smallest of them all."""
    both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    # Written, so that the join reads two plain shuffles, of which Spark can split a node with many links.
    least = saved(both.groupBy("a").agg(F.least("a", F.min("b")).alias("least")), "least-neighbours")
    moved = both.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.unionAll(least).filter("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node reaches: (node, root).

    ``links`` has two columns of whole numbers; direction, repeats and links of
    a node with itself don't matter. Each round hooks all neighbours of a node to
    the smallest, until all links lead to a root; chains shorten by half or more.
    """
    a, b = links.columns
    links = saved(links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).filter("a > b").distinct(), "links")
    while True:
        # Done once every node has one link and no node is at both ends.
        several = links.groupBy("a").count().filter("count > 1")
        if several.isEmpty() and links.join(links.select(F.col("b").alias("a")).distinct(), "a", "left_semi").isEmpty():
            break
        links = saved(_hook(links), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionAll(
        links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
