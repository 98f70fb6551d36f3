"""Reduced-fact jobs: the ``array_metrics`` table partitioned by ``month_start``.

The backfill and the daily upsert share one kind of catalog table, partitioned by
``month_start`` and bucketed by ``user_id``, under a name that the caller chooses.
It may hold several metrics of the same events.  The daily upsert reads the stored partition of
the day's month (a bucketed scan, not shuffled for the join on ``user_id``),
sets one slot and replaces that partition only.  Because it reads the
partition it replaces, the new rows are checkpointed first.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.operators import metric_arrays as ops
from stratum.session import run_folder
from stratum.sinks.catalog import (
    bucket_count,
    create_partitioned_table,
    fill_partitions,
    new_table_name,
    stored_partitions,
    write_partition,
)
from stratum.sources.tables import read_table, table_bytes

THROUGH = dt.date(2023, 1, 31)
DATABASE = "stratum_tables"
#: What each metric counts: all hits, or those with a text in their URL.
METRIC_URLS = {"site_hits": "", "api_hits": "api"}


def create_array_table(spark: SparkSession, table: str, buckets: int) -> None:
    """Create ``table`` (array_metrics) partitioned by month_start, bucketed by user_id, if absent."""
    create_partitioned_table(spark, table, ops.ARRAY_SCHEMA, "month_start", "user_id", buckets)


def new_array_table(spark: SparkSession, input_bytes: int = 0) -> str:
    """Create an empty array_metrics catalog table with a fresh name.

    Buckets follow the size of the event log feeding it (``input_bytes``), up
    to the shuffle partitions.
    """
    table = new_table_name(spark, DATABASE, f"{run_folder(spark)}/{DATABASE}.db", "array_metrics")
    create_array_table(spark, table, bucket_count(spark, input_bytes))
    return table


def read_array_table(spark: SparkSession, table: str) -> DataFrame:
    """The stored arrays of ``table`` in their declared column order."""
    return spark.table(table).select(*ops.ARRAY_SCHEMA.names)


def counted_events(events: DataFrame, metric: str) -> DataFrame:
    """The events that ``metric`` counts."""
    part = METRIC_URLS[metric]
    return events.where(F.col("url").contains(part)) if part else events


def upsert_array_day(spark: SparkSession, events: DataFrame, table: str, day: dt.date, metric: str = "site_hits") -> None:
    """Upsert the day's number of ``events`` into slot day-of-month of the month's ``metric`` arrays; other
    metrics stay."""
    month = day.replace(day=1)
    day_events = events.filter(F.col("event_time").startswith(day.isoformat()))
    day_hits = ops.daily_hits(ops.hits(day_events), day)
    stored = month.isoformat() in stored_partitions(spark, table)
    if stored:
        previous = spark.table(table).filter(F.col("month_start") == F.lit(month))
    else:
        previous = spark.createDataFrame([], ops.ARRAY_SCHEMA)
    others = previous.filter(~F.col("metric_name").eqNullSafe(metric))
    rows = ops.metric_array_step(previous, day_hits, day, metric).unionByName(others).drop("month_start")
    write_partition(spark, rows, table, "month_start", f"DATE'{month.isoformat()}'", stored)


def backfill_array_table(spark: SparkSession, events: DataFrame, table: str, through: dt.date, metrics: Sequence[str] = ("site_hits",)) -> None:
    """Fill the ``array_metrics`` catalog table ``table`` with all ``metrics`` of every month through ``through``.

    Refuses when one of these months is stored already.
    """
    arrays = [ops.metric_array_backfill(ops.hits(counted_events(events, m), through), through, m) for m in metrics]
    months = [row[0] for row in ops.hits(events, through).select(F.trunc("day", "month")).where("day is not null").distinct().collect()]
    fill_partitions(spark, reduce(DataFrame.unionByName, arrays), table, "month_start", months)


def metric_array_daily_upsert(spark: SparkSession, root: str, day: dt.date = dt.date(2023, 1, 7)) -> DataFrame:
    """Load days 1 through ``day`` of its month into a new table; return that month."""
    events = read_table(spark, root, "web_events")
    table = new_array_table(spark, table_bytes(spark, root, "web_events"))
    for d in range(1, day.day + 1):
        upsert_array_day(spark, events, table, day.replace(day=d))
    return read_array_table(spark, table).filter(F.col("month_start") == F.lit(day.replace(day=1)))


def metric_array_daily_replay(
    spark: SparkSession,
    root: str,
    start: dt.date = dt.date(2023, 1, 1),
    end: dt.date = THROUGH,
    rerun: dt.date = dt.date(2023, 1, 10),
) -> DataFrame:
    """Daily upserts for every day of ``[start, end]``, ``rerun`` twice; return the month of ``end``."""
    events = read_table(spark, root, "web_events")
    table = new_array_table(spark, table_bytes(spark, root, "web_events"))
    day = start
    while day <= end:
        upsert_array_day(spark, events, table, day)
        if day == rerun:
            upsert_array_day(spark, events, table, day)
        day += dt.timedelta(days=1)
    return read_array_table(spark, table).filter(F.col("month_start") == F.lit(end.replace(day=1)))


def backfill_arrays(spark: SparkSession, root: str, through: dt.date = THROUGH) -> DataFrame:
    """Monthly site_hits arrays through ``through``, built in one job (not stored)."""
    return ops.metric_array_backfill(ops.hits(read_table(spark, root, "web_events"), through), through)


def metric_array_backfill(spark: SparkSession, root: str, through: dt.date = THROUGH) -> DataFrame:
    """Build every month through ``through`` in one job, store by month, return the table."""
    table = new_array_table(spark, table_bytes(spark, root, "web_events"))
    backfill_array_table(spark, read_table(spark, root, "web_events"), table, through)
    return read_array_table(spark, table)


def metric_arrays_continued_load(
    spark: SparkSession,
    root: str,
    backfilled: dt.date = dt.date(2023, 1, 15),
    end: dt.date = THROUGH,
    rerun: dt.date = dt.date(2023, 1, 20),
) -> DataFrame:
    """Backfill all metrics through ``backfilled`` into a new table, upsert each later day through ``end``
    into it (``rerun`` twice), return it."""
    events = read_table(spark, root, "web_events")
    table = new_array_table(spark, table_bytes(spark, root, "web_events"))
    backfill_array_table(spark, events, table, backfilled, list(METRIC_URLS))
    for i in range((end - backfilled).days):
        day = backfilled + dt.timedelta(days=i + 1)
        for metric in METRIC_URLS:
            for _ in range(2 if day == rerun else 1):
                upsert_array_day(spark, counted_events(events, metric), table, day, metric)
    return read_array_table(spark, table)


def metric_array_daily_totals(spark: SparkSession, root: str, days: int = 5) -> DataFrame:
    """Slot totals of the first ``days`` slots of every month, as dated rows."""
    return ops.metric_array_daily_totals(backfill_arrays(spark, root), days=days)
