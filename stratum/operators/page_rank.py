"""Page rank over weighted links: the share of time that a reader spends on each page.

A reader follows a page's links in proportion to their clicks, starts anew at any page with a chance of
15 % a step, and does so always on a page without links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratum.session import checkpoint_root

#: Multiplications between two checkpoints.
STEPS = 3


def link_shares(clicks: DataFrame) -> DataFrame:
    """``page``, ``to`` and ``share``: which part of a page's link clicks leads to each other page."""
    links = clicks.where((F.col("internal") == "link") & (F.col("count") > 0))
    weights = links.groupBy(F.col("referrer").alias("page"), F.col("resource").alias("to")).agg(F.sum("count").alias("n"))
    totals = weights.groupBy("page").agg(F.sum("n").alias("total"))
    return weights.join(totals, "page").select("page", "to", (F.col("n") / F.col("total")).alias("share"))


def page_rank(clicks: DataFrame, damping: float = 0.85, tolerance: float = 5e-5) -> DataFrame:
    """``page`` and ``rank`` of every page that a link starts from or leads to; ranks sum to 1.

    Starting anew and leaving a page without links both lead to every page alike.  The ranks are thus in
    proportion to the visits of readers who only follow links, one starting on each page: ``visits = 1 +
    damping * (visits of the pages that link here, by share)``.  This is repeated until no page's visits
    change by more than ``tolerance`` in a step, and scaled at the end.  The sum of all visits is what
    settles last; every few steps it is therefore set to the value at which a step keeps it.

    Pages go by number, as names would make up most of what the steps exchange.
    """
    checkpoint_root(clicks.sparkSession)
    shares = link_shares(clicks).checkpoint()
    pages = shares.select("page").union(shares.select("to")).distinct().select("page", F.monotonically_increasing_id().alias("id")).checkpoint()
    ends = pages.select(F.col("page").alias("to"), F.col("id").alias("to_id"))
    links = shares.join(pages, "page").join(ends, "to").select("id", "to_id", "share").repartition("id").checkpoint()
    starts = pages.select("id", F.lit(1.0).alias("visits"), F.lit(0.0).alias("before"))
    visits = starts
    while True:
        for _ in range(STEPS):
            followed = visits.join(links, "id").select(F.col("to_id").alias("id"), (F.col("visits") * F.col("share") * damping).alias("visits"), F.lit(0.0))
            kept = visits.select("id", F.lit(0.0), F.col("visits").alias("before"))
            visits = starts.union(followed).union(kept).groupBy("id").agg(F.sum("visits").alias("visits"), F.max("before").alias("before"))
        visits = visits.checkpoint()
        n, total, before, change = visits.agg(F.count("*"), F.sum("visits"), F.sum("before"), F.max(F.abs(F.col("visits") / F.col("before") - 1))).first()
        if change is None or change <= tolerance:
            return visits.join(pages, "id").select("page", (F.col("visits") / F.lit(total)).alias("rank"))
        scale = n / (n + before - total)
        visits = visits.select("id", (1 + (F.col("visits") - 1) * scale).alias("visits"), "before")
