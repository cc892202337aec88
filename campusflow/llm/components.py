"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campusflow.llm.storage import checkpointed


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) of every linked node; root is the smallest node reachable.

    ``links`` has long columns ``a`` and ``b``; direction, repeats and loops
    don't matter.  Every pass hangs each node's larger neighbours, then the node
    and its smaller ones, on the smallest of them, until only stars are left.
    Minimums are aggregated before the shuffle, so a node with very many links is no
    burden to one task.
    """
    stars = checkpointed(links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
                         .where("node > root").distinct())
    before = None
    while True:
        both = stars.union(stars.select("root", "node"))
        lowest = both.groupBy("node").agg(F.min("root").alias("low")).select("node", F.least("node", "low").alias("low"))
        larger = (both.join(lowest, "node").where("root > node")
                  .select(F.col("root").alias("node"), F.col("low").alias("root")).distinct())
        lowest = larger.groupBy("node").agg(F.min("root").alias("low"))
        smaller = larger.join(lowest, "node").where("root > low").select(F.col("root").alias("node"), "low")
        stars = checkpointed(smaller.union(lowest).distinct().toDF("node", "root"))
        now = tuple(stars.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(20,0)"))).first())
        if now == before:
            return stars
        before = now
