"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitepulse.llm.tables import staged

MAX_ROUNDS = 100


def connected_components(links: DataFrame) -> DataFrame:
    """Node and component (the smallest node) for every node of the links (src, dst).

    Large star and small star in turn: every node links its larger neighbours, then its
    smaller ones, to the smallest node it knows, until all links point straight at the
    smallest node of their component.  The number of links never grows, and the number of
    rounds grows with the logarithm of the longest path.
    """
    links = links.where("src <> dst").select(F.greatest("src", "dst").alias("node"), F.least("src", "dst").alias("low"))
    links = staged(links.distinct(), "links")
    state = None
    for _ in range(MAX_ROUNDS):
        both = links.union(links.select("low", "node"))
        lowest = both.groupBy("node").agg(F.least(F.min("low"), F.col("node")).alias("least"))
        large = both.where("low > node").join(lowest, "node").select(F.col("low").alias("node"), F.col("least").alias("low"))
        large = large.distinct()
        lowest = large.groupBy("node").agg(F.min("low").alias("least"))
        # The node itself joins its smallest neighbour, and so do its other smaller neighbours.
        small = large.join(lowest, "node").select(F.explode(F.array("node", "low")).alias("node"), F.col("least").alias("low"))
        links = staged(small.where("node <> low").distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select("node", F.col("low").alias("component")).union(
                links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
            )
        state = now
    raise RuntimeError(f"components did not settle in {MAX_ROUNDS} rounds")
