"""Reduced fact tables: one row per (user, month, metric), one array slot per day.

``metric_array_backfill`` builds whole months in one aggregation: the daily
hit count of each slot is a conditional count, so the state per group is a
fixed 31 counters, combined map-side before a single shuffle on
(user, month).  ``metric_array_step`` is the daily upsert: it sets slot
day-of-month of each array of that month, zero-padding and never shortening.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratum.functions.times import text_day

ARRAY_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("month_start", T.DateType()),
        T.StructField("metric_name", T.StringType()),
        T.StructField("metric_array", T.ArrayType(T.LongType())),
    ]
)


def hits(events: DataFrame, through: dt.date | None = None, user: str = "user_id", time: str = "event_time") -> DataFrame:
    """Logged-in hits as (user_id, day) rows, repeats kept, days after ``through`` dropped."""
    out = events.filter(F.col(user).isNotNull() & F.col(time).isNotNull()).select(
        F.col(user).alias("user_id"), text_day(time).alias("day")
    )
    if through is not None:
        out = out.filter(F.col("day") <= F.lit(through))
    return out


def metric_array_backfill(hit_days: DataFrame, through: dt.date, metric: str = "site_hits") -> DataFrame:
    """Monthly arrays for every month with a hit, through day ``through``.

    Slot i counts the hits on day i of the month; the array runs to the month's
    last day, or to ``through`` in the month of ``through``.
    """
    dom = F.dayofmonth("day")
    slots = [F.count_if(dom == i).alias(f"_s{i}") for i in range(1, 32)]
    monthly = (
        hit_days.filter(F.col("day") <= F.lit(through))
        .groupBy("user_id", F.trunc("day", "month").alias("month_start"))
        .agg(*slots)
    )
    through_month = F.lit(through.replace(day=1))
    length = F.when(F.col("month_start") == through_month, F.lit(through.day)).otherwise(
        F.dayofmonth(F.last_day("month_start"))
    )
    full = F.array(*[F.col(f"_s{i}") for i in range(1, 32)])
    return monthly.select(
        "user_id",
        "month_start",
        F.lit(metric).alias("metric_name"),
        F.slice(full, 1, length).alias("metric_array"),
    )


def metric_array_step(previous: DataFrame, day_hits: DataFrame, day: dt.date, metric: str = "site_hits") -> DataFrame:
    """The month of ``day`` after setting slot day-of-month to the day's hits.

    ``previous`` holds the stored arrays of that month; ``day_hits`` has one row
    per (user_id, hits).  Users without hits get 0 in the slot; users new to
    the month get zeros in earlier slots.  Rerunning a day gives the same rows.
    """
    month = day.replace(day=1)
    slot = day.day
    prev = previous.filter(
        (F.col("month_start") == F.lit(month)) & (F.col("metric_name") == F.lit(metric))
    ).select("user_id", F.col("metric_array").alias("_old"))
    merged = prev.join(day_hits.select("user_id", F.col("hits").alias("_hits")), "user_id", "full")
    old = F.coalesce(F.col("_old"), F.array().cast("array<bigint>"))
    today = F.coalesce(F.col("_hits"), F.lit(0)).cast("bigint")

    def fill(i: Column) -> Column:
        return F.when(i == slot, today).otherwise(F.coalesce(F.try_element_at(old, i), F.lit(0).cast("bigint")))

    new_array = F.transform(F.sequence(F.lit(1), F.greatest(F.size(old), F.lit(slot))), fill)
    return merged.select(
        "user_id",
        F.lit(month).alias("month_start"),
        F.lit(metric).alias("metric_name"),
        new_array.alias("metric_array"),
    )


def daily_hits(hit_days: DataFrame, day: dt.date) -> DataFrame:
    """Per user, the number of hits on ``day``."""
    return (
        hit_days.filter(F.col("day") == F.lit(day))
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("hits"))
    )


def metric_array_daily_totals(arrays: DataFrame, days: int = 5) -> DataFrame:
    """Slot-by-slot sums of the first ``days`` slots, expanded back to dated rows.

    Sums are taken before expanding, so the expansion is ``days`` rows per
    (metric, month) whatever the number of users.  A slot no array reaches is NULL.
    """
    sums = arrays.groupBy("metric_name", "month_start").agg(
        *[F.sum(F.try_element_at("metric_array", F.lit(i))).alias(f"_v{i}") for i in range(1, days + 1)]
    )
    exploded = sums.select(
        "metric_name",
        "month_start",
        F.posexplode(F.array(*[F.col(f"_v{i}") for i in range(1, days + 1)])).alias("_pos", "value"),
    )
    return exploded.select(
        "metric_name",
        F.date_add("month_start", F.col("_pos")).alias("date"),
        F.col("value").cast("bigint").alias("value"),
        (F.col("_pos") + 1).cast("int").alias("idx"),
    )


# Check SQL over ``web_events``: arrays through a cut-off day of January
# 2023, slot by slot.
def backfill_sql(through_day: int, metric: str = "site_hits", url_part: str = "") -> str:
    """Check SQL for the arrays through day ``through_day`` of January 2023."""
    return f"""
WITH h AS (
  SELECT user_id, TRY_CAST(substr(event_time, 1, 10) AS DATE) AS day, count(*) AS n
  FROM web_events WHERE user_id IS NOT NULL AND event_time IS NOT NULL
    AND TRY_CAST(substr(event_time, 1, 10) AS DATE) <= DATE '2023-01-{through_day:02d}' AND contains(url, '{url_part}')
  GROUP BY 1, 2
), m AS (
  SELECT user_id, CAST(date_trunc('month', day) AS DATE) AS month_start,
         map_from_entries(list((CAST(day(day) AS INTEGER), n))) AS by_day
  FROM h GROUP BY 1, 2
)
SELECT user_id, month_start, '{metric}' AS metric_name,
       list_transform(
         range(1, 1 + CASE WHEN month_start = DATE '2023-01-01' THEN {through_day}
                           ELSE day(last_day(month_start)) END),
         lambda i: CAST(coalesce(by_day[CAST(i AS INTEGER)], 0) AS BIGINT)) AS metric_array
FROM m
"""


METRIC_ARRAY_BACKFILL_SQL = backfill_sql(31)

METRIC_ARRAYS_BOTH_SQL = METRIC_ARRAY_BACKFILL_SQL + " UNION ALL " + backfill_sql(31, "api_hits", "api").replace("WITH h", "SELECT * FROM (WITH h") + ")"

METRIC_ARRAY_DAY_7_SQL = "SELECT * FROM (" + backfill_sql(7) + ") WHERE month_start = DATE '2023-01-01'"

METRIC_ARRAY_JANUARY_SQL = (
    "SELECT * FROM (" + METRIC_ARRAY_BACKFILL_SQL + ") WHERE month_start = DATE '2023-01-01'"
)

METRIC_ARRAY_DAILY_TOTALS_SQL = """
WITH arrays AS (""" + METRIC_ARRAY_BACKFILL_SQL + """),
slots AS (SELECT * FROM range(1, 6) t(idx))
SELECT a.metric_name, CAST(a.month_start + CAST(s.idx - 1 AS INTEGER) AS DATE) AS date,
       CAST(sum(a.metric_array[s.idx]) AS BIGINT) AS value, CAST(s.idx AS INTEGER) AS idx
FROM arrays a CROSS JOIN slots s
GROUP BY a.metric_name, a.month_start, s.idx
"""
