"""Connected components of an edge table by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (columns a and b); a component is named by its smallest node.

    Each step links a node's neighbours to its smallest one, until the edges form stars (Kiveris
    and others, 2014).  Minima are combined before the shuffle and joined back, so a node with very
    many neighbours is never gathered in one task.  Only counts reach the driver.
    """
    stars = cut_lineage(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .distinct())
    seen = None
    while True:
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return (stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
                    .unionByName(stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()))
        seen = state
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = (both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .where("a <> b").distinct())
        lowest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(lowest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b")
                 .unionByName(lowest.withColumnRenamed("m", "b")))
        stars = cut_lineage(small.distinct())
