"""Connected components of links that are too many for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.corpus import stored


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node reaches: columns node and component.

    ``links`` has columns a and b.  Every node points at a smaller one; in each round its larger neighbours are
    linked to its smallest neighbour, then its smaller ones are, until only stars are left.  The rounds grow with
    the logarithm of the longest path.  Each is written to the shared folder.
    """
    def smallest(edges: DataFrame) -> DataFrame:
        least = edges.groupBy("a").agg(F.min("b").alias("least"))
        return edges.join(least, "a")

    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct(), "links")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = smallest(both).filter("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct()
        small = smallest(large)
        edges = stored(small.select(F.col("b").alias("a"), F.col("least").alias("b")).filter("a > b")
                       .unionByName(small.select("a", F.col("least").alias("b"))).distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = now
