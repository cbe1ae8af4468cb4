"""Connected components of a link table, by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from couponspark.session import cut_lineage


def _both_ways(links: DataFrame) -> DataFrame:
    return links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _to_lowest(neighbours: DataFrame) -> DataFrame:
    """Adds to every row (a, b) the smallest of a and all its b."""
    lowest = neighbours.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return neighbours.join(lowest, "a")


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """(node, component) for every node in `links`; component is the smallest node that can be reached.

    Each round hangs all neighbours of a node on their smallest one, first those above the node, then
    those below it, so that chains halve; it ends when every node hangs on the smallest of its component.
    """
    links = cut_lineage(links.select(F.least(a, b).alias("b"), F.greatest(a, b).alias("a")).where("a != b").select("a", "b").distinct())
    while True:
        above = _to_lowest(_both_ways(links)).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        above = above.distinct()  # (node, smaller node)
        below = _to_lowest(above)
        star = below.where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b")).union(below.select("a", F.col("low").alias("b")))
        star = cut_lineage(star.distinct())
        # Done when no node hangs on two others, or on one that itself hangs on another.
        if star.groupBy("a").count().where("count > 1").isEmpty() and star.alias("x").join(star.select(F.col("a").alias("b")), "b", "left_semi").isEmpty():
            break
        links = star
    roots = star.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return star.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
