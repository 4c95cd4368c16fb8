"""Connected components of a link table, computed in rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekcast.llm.rows import stored


def components(links: DataFrame) -> DataFrame:
    """Label every node of ``links`` (a, b) with the smallest node it is connected to: node, component.

    In each round every node tells its neighbours the smallest node it knows, and
    those become the new links, until all nodes point at their component's
    smallest node.  Each round's links are written to the shared folder.
    """
    edges, before = links.select("a", "b").where("a <> b"), None
    while True:
        both = edges.union(edges.select("b", "a")).toDF("node", "other")
        least = both.groupBy("node").agg(F.min("other").alias("least")).select(
            F.col("node").alias("of_node"), F.least("node", "least").alias("least"))
        told = both.join(least, F.col("node") == F.col("of_node"))
        edges = stored(
            told.select(F.explode(F.array("node", "other")).alias("a"), F.col("least").alias("b"))
            .where("a <> b").distinct(), "links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).head()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
