"""Connected components of a graph of links, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlab.workarea import RunArea


def smallest_reachable(links: DataFrame, area: RunArea) -> DataFrame:
    """The smallest node that each linked node reaches: columns node, component.

    ``links`` has the columns a and b. Every round hangs the larger neighbours of a node,
    then the smaller ones, on the smallest node it sees; the number of rounds grows with
    the logarithm of the longest path. Minima are combined before each shuffle, and links
    stay on the executors, each round written to the shared folder.
    """
    ordered = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    edges, before, turn = area.write(ordered, "links_0"), None, 0
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        before, turn = state, turn + 1
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a > b").distinct()
        large = area.write(large, f"links_{turn}_large")
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
        edges = area.write(small.where("a > b").distinct(), f"links_{turn}")
