"""Connected components of a graph held in Spark tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.stages import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); the component is its smallest node.

    Every step links the neighbours of a node to the smallest of them, first
    those above the node and then those below, until nothing changes. The number
    of steps grows with the logarithm of the graph, edges never grow in number,
    and only a checksum of the edges reaches the driver.
    """
    links = stored(edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to")).filter("node > to").distinct())
    before = None
    while (state := links.agg(F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first()) != before:
        before = state
        # Both directions: the neighbours above a node go to its smallest neighbour.
        around = links.union(links.select(F.col("to"), F.col("node")))
        smallest = around.groupBy("node").agg(F.min("to").alias("low")).withColumn("low", F.least("node", "low"))
        above = links.withColumnsRenamed({"to": "hub", "node": "end"}).join(smallest.withColumnRenamed("node", "hub"), "hub").select(F.col("end").alias("node"), F.col("low").alias("to"))
        above = above.distinct()
        # The neighbours below a node, and the node itself, go to the smallest of them.
        lowest = above.groupBy("node").agg(F.min("to").alias("low"))
        below = above.join(lowest, "node").filter("to > low").select(F.col("to").alias("node"), F.col("low").alias("to"))
        links = stored(below.union(lowest.select("node", F.col("low").alias("to"))).filter("node > to").distinct())
    return links.select("node", F.col("to").alias("component")).union(links.select(F.col("to"), F.col("to")).distinct())
