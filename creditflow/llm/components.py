"""Connected components of a graph of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditflow.llm.staging import staged


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for all nodes but the roots.

    ``links`` has columns ``a`` and ``b``. Each round ties larger neighbours, then
    smaller ones, to the smallest neighbour. Only minima are computed for a node, so
    one with any number of links never has to fit into a task; the number of rounds
    grows with the logarithm of the longest chain.
    """
    edges = staged(links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
                   .where("node > root").distinct(), "links")
    before = None
    while True:
        both = edges.union(edges.select("root", "node"))
        # Minima are stored before they are joined: Spark splits a node with very many links
        # over several tasks only if both sides of the join are read anew.
        least = staged(both.groupBy("node").agg(F.least(F.min("root"), F.first("node")).alias("least")), "minima")
        larger = (both.where("root > node").join(least, "node")
                  .select(F.col("root").alias("node"), F.col("least").alias("root")).distinct())
        larger = staged(larger, "larger-links")
        least = staged(larger.groupBy("node").agg(F.min("root").alias("least")), "minima")
        smaller = larger.join(least, "node")
        edges = staged(smaller.select("node", F.col("least").alias("root"))
                       .union(smaller.select("root", "least").where("root > least")).distinct(), "links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if state == before:
            return edges
        before = state
