"""Per-day counts of a web event stream, each day emitted once it is final.

The watermark sits on the start of the event's day (read from the date in the
text), ``lateness`` and one day behind the latest day seen: an event may come
at the end of its day, so this keeps every row within the lateness of the
latest event time.  A day's row is emitted in append mode once no kept event
can still fall into it.  Spark judges
late rows against the previous batch's watermark and evicts with the current
one, so a late row can still join its day in the batch that emits the day,
and no day is ever emitted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratum.functions.times import text_instant_utc


def _with_day(events: DataFrame, lateness: str, time: str = "event_time") -> DataFrame:
    day_text = F.substring(F.col(time), 1, 10)
    return (
        events.filter(F.col(time).isNotNull())
        .withColumn("_day_text", day_text)
        .withColumn("_day_start", text_instant_utc(F.concat(day_text, F.lit(" 00:00:00"))))
        .filter(F.col("_day_start").isNotNull())
        .withWatermark("_day_start", f"{lateness} 24 hours")
    )


def daily_event_counts(events: DataFrame, lateness: str = "4 days", user: str = "user_id") -> DataFrame:
    """Streaming count of logged-in events per day (repeats count each time)."""
    return (
        _with_day(events, lateness)
        .filter(F.col(user).isNotNull())
        .groupBy("_day_start", "_day_text")
        .agg(F.count(F.lit(1)).alias("total"))
        .select(F.col("_day_text").cast("date").alias("date"), "total")
    )


def daily_active_users(events: DataFrame, lateness: str = "4 days", user: str = "user_id") -> DataFrame:
    """Streaming count of distinct logged-in users per day.

    A streaming de-duplication on (user, day), whose state expires with the
    watermark, feeds a per-day count.
    """
    return (
        _with_day(events, lateness)
        .filter(F.col(user).isNotNull())
        .dropDuplicates([user, "_day_start"])
        .groupBy("_day_start", "_day_text")
        .agg(F.count(F.lit(1)).alias("users"))
        .select(F.col("_day_text").cast("date").alias("date"), "users")
    )
