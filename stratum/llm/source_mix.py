"""Mixing sources to target weights by weighted fair queueing.

Every document of every source is a packet in a queue.  Its virtual finish time is the number of
tokens that its source has sent up to and including it, divided by the source's target, so at any
moment all sources have sent the same share of their targets.  Documents are taken in the order of
their finish times until the budget is spent.  A source may be sent up to ``max_epochs`` times.

The order within a source is a hash of the document's id and text, so reruns take the same
documents however the rows are stored.  No source is gathered in one task: running totals are
taken inside small slots of the hash range, then over the slots' sums.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratum.session import checkpoint_root

#: The hash range is cut into two to this power slots, in which a source's running total is taken.
SLOT_BITS = 12
#: Slots of virtual time in which the mix's running total is taken.
TIME_SLOTS = 4096


def source_targets(sizes: DataFrame, weights: Sequence[float], budget_share: float, max_epochs: int) -> DataFrame:
    """Tokens wanted from each source: ``source``, ``source_size``, ``target``.

    ``sizes`` has one row per source (``source``, ``source_size``).  Sources in code point order,
    null last, take ``weights`` in turn and share ``budget_share`` of all tokens by weight; none
    gets more than ``max_epochs`` times its size, and the rest shares what that leaves.  With the
    sources ordered by size over weight, that is one level for all sources above the last one held
    at its limit.  The windows run over one row per source.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    weighed = sizes.withColumn("weight", weight).withColumn("limit", F.col("source_size") * F.lit(float(max_epochs)))
    by_need = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").isNull(), "source")
    everything = Window.partitionBy()
    before = by_need.rowsBetween(Window.unboundedPreceding, -1)
    after = by_need.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    budget = F.sum("source_size").over(everything) * F.lit(float(budget_share))
    level = (budget - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    levels = weighed.withColumn("level", level)
    # The first source whose limit is above the level sets it for all that follow.
    fits = F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.struct(F.col("limit") / F.col("weight"), "level"))
    common = F.min(fits).over(everything)["level"]
    return levels.withColumn("common", common).select(
        "source", "source_size", F.coalesce(F.least(F.col("limit"), F.col("common") * F.col("weight")), F.col("limit")).alias("target")
    )


def mix(
    queue: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    budget_share: float = 1.5,
    max_epochs: int = 2,
) -> DataFrame:
    """Every document of ``queue`` (``doc_id``, ``source``, ``size`` in tokens) with its source's
    ``source_size`` and ``target``, ``epochs`` (how often the mix takes it) and ``taken`` (tokens
    taken, repeats counted).

    The mix never exceeds the budget, and a source ends within about a document of its target.
    Documents without a source form one queue; those without tokens are never taken.  A repeated
    ``doc_id`` is several documents.  An empty table gives an empty mix.
    """
    checkpoint_root(queue.sparkSession)
    order = F.xxhash64("doc_id", "size")
    docs = queue.select("doc_id", "source", F.coalesce("size", F.lit(0)).cast("long").alias("size")).select(
        "*", order.alias("order"), F.shiftright(order, 64 - SLOT_BITS).alias("slot")
    )
    docs = docs.checkpoint()  # sizes come from whole texts: read them once

    slots = docs.groupBy("source", "slot").agg(F.sum("size").alias("slot_size"))
    earlier = Window.partitionBy("source").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = slots.select("source", "slot", F.coalesce(F.sum("slot_size").over(earlier), F.lit(0)).alias("slot_start"))
    sizes = slots.groupBy("source").agg(F.sum("slot_size").alias("source_size"))
    targets = source_targets(sizes, weights, budget_share, max_epochs)

    in_slot = Window.partitionBy("source", "slot").orderBy("order", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    queued = docs.withColumn("sent", F.sum("size").over(in_slot)).alias("d")
    queued = queued.join(starts.alias("s"), F.expr("d.source <=> s.source and d.slot = s.slot"))
    queued = queued.join(targets.alias("t"), F.expr("d.source <=> t.source"))
    # A packet for each pass over the source.
    finish = lambda epoch: F.try_divide(F.lit(epoch) * F.col("source_size") + F.col("slot_start") + F.col("sent"), F.col("target"))
    packets = F.array(*[F.struct(finish(epoch).alias("finish"), F.col("d.source")) for epoch in range(max_epochs)])
    queued = queued.select("d.doc_id", "d.source", "d.size", "source_size", "target", packets.alias("packets"))
    last = _last_packet(queued, targets).scalar()
    paid = sum(F.when(F.col("packets")[epoch] <= last, 1).otherwise(0) for epoch in range(max_epochs))
    epochs = F.when(F.col("size") > 0, paid).otherwise(0)
    return queued.select("doc_id", "source", "size", "source_size", "target", epochs.alias("epochs")).withColumn(
        "taken", F.col("epochs") * F.col("size")
    )


def _last_packet(queued: DataFrame, targets: DataFrame) -> DataFrame:
    """The last packet, in order of finish times, that the budget pays for (one row)."""
    # All targets are met at time 1; by time 2 the budget is spent.
    sent = queued.where("size > 0").select("size", F.explode("packets").alias("packet")).where("packet.finish <= 2")
    sent = sent.withColumn("moment", F.floor(F.col("packet.finish") * (TIME_SLOTS // 2)))
    before = Window.orderBy("moment").rowsBetween(Window.unboundedPreceding, -1)
    moments = sent.groupBy("moment").agg(F.sum("size").alias("moment_size"))
    moments = moments.select("moment", F.coalesce(F.sum("moment_size").over(before), F.lit(0)).alias("moment_start"))
    within = Window.partitionBy("moment").orderBy("packet").rowsBetween(Window.unboundedPreceding, 0)
    budget = targets.agg(F.sum("target")).scalar()
    total = F.col("moment_start") + F.sum("size").over(within)
    return sent.join(moments, "moment").withColumn("total", total).where(F.col("total") <= budget).agg(F.max("packet"))
