"""Walking graphs that are stored as tables: connected components, and distances from a node.

Both work in turns over all nodes at once.  Each turn is a join and an aggregate, and its result is
checkpointed, so plans stay short and a lost executor costs one turn.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every linked node but the smallest ones.

    ``links`` has columns ``a`` and ``b`` of one orderable type.  In each turn a node's larger neighbours,
    then its smaller ones, are hung from the smallest neighbour; it ends when every component is a star.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = small.union(lowest).distinct().checkpoint()
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 1_000_003)).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = now


def hops_from(links: DataFrame, source: str) -> DataFrame:
    """``node`` and ``hops``: the fewest links on a path from ``source``, for every node that it reaches.

    ``links`` has text columns ``a`` and ``b`` and is followed both ways.  Each turn follows the links of
    the nodes that the turn before it reached first.
    """
    links = links.union(links.select("b", "a")).distinct().repartition("a").checkpoint()
    spark = links.sparkSession
    reached = spark.createDataFrame([(source, 0)], "node string, hops int")
    n_reached, hops = 1, 0
    while True:
        frontier = reached.where(F.col("hops") == hops)
        hops += 1
        found = links.join(frontier, links["a"] == frontier["node"]).select(F.col("b").alias("node"), F.lit(hops).alias("hops"))
        reached = reached.union(found).groupBy("node").agg(F.min("hops").alias("hops")).checkpoint()
        now = reached.count()
        if now == n_reached:
            return reached
        n_reached = now
