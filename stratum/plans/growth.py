"""Growth-accounting jobs over the stored ``web_events`` table.

The backfill and the daily load share one kind of catalog table, partitioned by
``date`` and bucketed by ``user_id``, under a name that the caller chooses; the
daily load goes on where a backfill ended.  Loading day D reads partition D-1 (a bucketed
scan, so the stored side of the join on ``user_id`` is not shuffled; only the
day's users are) and day D's events (a prefix filter on the event-time text
that reaches the Parquet scan), and replaces partition D only.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.operators import growth as ops
from stratum.operators.streaks import longest_streaks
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

JANUARY = (dt.date(2023, 1, 1), dt.date(2023, 1, 31))
DATABASE = "stratum_tables"


def _events(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "web_events")


def day_users(events: DataFrame, day: dt.date) -> DataFrame:
    """Users (as text) with a logged hit on ``day``, repeats kept (``growth_step`` de-duplicates)."""
    return events.filter(F.col("user_id").isNotNull() & F.col("event_time").startswith(day.isoformat())).select(
        F.col("user_id").cast("string").alias("user_id")
    )


def create_growth_table(spark: SparkSession, table: str, buckets: int) -> None:
    """Create ``table`` (user_growth) partitioned by date, bucketed by user_id, if absent."""
    create_partitioned_table(spark, table, ops.SNAPSHOT_SCHEMA, "date", "user_id", buckets)


def new_growth_table(spark: SparkSession, input_bytes: int = 0) -> str:
    """Create an empty user_growth catalog table with a fresh name.

    Buckets follow the size of the event log feeding it (``input_bytes``), up
    to the shuffle partitions, so small logs do not write many tiny files.
    """
    table = new_table_name(spark, DATABASE, f"{run_folder(spark)}/{DATABASE}.db", "user_growth")
    create_growth_table(spark, table, bucket_count(spark, input_bytes))
    return table


def load_growth_day(spark: SparkSession, events: DataFrame, table: str, start: dt.date, day: dt.date) -> None:
    """Load day ``day`` into the ``user_growth`` catalog table ``table``.

    Refuses when ``day > start`` and the previous day is not stored; a rerun
    replaces the day's partition and leaves other dates untouched.
    """
    if day < start:
        raise ValueError(f"{day} is before the first day {start}")
    stored = stored_partitions(spark, table)
    previous = None
    if day > start:
        prev_day = day - dt.timedelta(days=1)
        if prev_day.isoformat() not in stored:
            raise ValueError(f"cannot load {day}: no snapshot stored for {prev_day}")
        previous = spark.table(table).filter(F.col("date") == F.lit(prev_day))
    snapshot = ops.growth_step(previous, day_users(events, day), day).drop("date")
    write_partition(spark, snapshot, table, "date", f"DATE'{day.isoformat()}'", day.isoformat() in stored)


def backfill_growth_table(spark: SparkSession, events: DataFrame, table: str, start: dt.date, end: dt.date) -> None:
    """Fill the ``user_growth`` catalog table ``table`` with every day of ``[start, end]`` in one job.

    Refuses when one of these days is stored already.
    """
    days = [start + dt.timedelta(days=i) for i in range((end - start).days + 1)]
    fill_partitions(spark, ops.growth_backfill(ops.active_days(events, start, end), end), table, "date", days)


def read_growth_table(spark: SparkSession, table: str) -> DataFrame:
    """The stored snapshots of ``table`` in their declared column order."""
    return spark.table(table).select(*ops.SNAPSHOT_SCHEMA.names)


def growth_daily_load(spark: SparkSession, root: str, start: dt.date = JANUARY[0], day: dt.date = dt.date(2023, 1, 7)) -> DataFrame:
    """Load every day from ``start`` through ``day`` into a new table; return day ``day``."""
    events = _events(spark, root)
    table = new_growth_table(spark, table_bytes(spark, root, "web_events"))
    current = start
    while current <= day:
        load_growth_day(spark, events, table, start, current)
        current += dt.timedelta(days=1)
    return read_growth_table(spark, table).filter(F.col("date") == F.lit(day))


def growth_daily_replay(
    spark: SparkSession,
    root: str,
    start: dt.date = JANUARY[0],
    end: dt.date = JANUARY[1],
    rerun: dt.date = dt.date(2023, 1, 15),
) -> DataFrame:
    """Daily loads from an empty table through ``end``, with ``rerun`` loaded twice."""
    events = _events(spark, root)
    table = new_growth_table(spark, table_bytes(spark, root, "web_events"))
    current = start
    while current <= end:
        load_growth_day(spark, events, table, start, current)
        if current == rerun:
            load_growth_day(spark, events, table, start, current)
        current += dt.timedelta(days=1)
    return read_growth_table(spark, table)


def january_snapshots(spark: SparkSession, root: str, with_history: bool = True) -> DataFrame:
    """The January 2023 snapshot table, built in one job (not stored)."""
    start, end = JANUARY
    return ops.growth_backfill(ops.active_days(_events(spark, root), start, end), end, with_history=with_history)


def growth_backfill(spark: SparkSession, root: str, start: dt.date = JANUARY[0], end: dt.date = JANUARY[1]) -> DataFrame:
    """Build the whole snapshot table for ``[start, end]``, store it by date, return it."""
    table = new_growth_table(spark, table_bytes(spark, root, "web_events"))
    backfill_growth_table(spark, _events(spark, root), table, start, end)
    return read_growth_table(spark, table)


def growth_continued_load(
    spark: SparkSession,
    root: str,
    start: dt.date = JANUARY[0],
    backfilled: dt.date = dt.date(2023, 1, 15),
    end: dt.date = JANUARY[1],
) -> DataFrame:
    """Backfill a new table through ``backfilled``, load each later day through ``end`` into it, return it."""
    events = _events(spark, root)
    table = new_growth_table(spark, table_bytes(spark, root, "web_events"))
    backfill_growth_table(spark, events, table, start, backfilled)
    for i in range((end - backfilled).days):
        load_growth_day(spark, events, table, start, backfilled + dt.timedelta(days=i + 1))
    return read_growth_table(spark, table)


def growth_state_counts(spark: SparkSession, root: str) -> DataFrame:
    """Users per day and state over the January snapshots."""
    return ops.state_counts(january_snapshots(spark, root, with_history=False))


def growth_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rows and distinct users of the January snapshots."""
    return ops.snapshot_summary(january_snapshots(spark, root, with_history=False))


def cohort_retention(spark: SparkSession, root: str, cohort_date: dt.date = JANUARY[0]) -> DataFrame:
    """Daily survival of the users first active on ``cohort_date``."""
    return ops.cohort_retention(january_snapshots(spark, root, with_history=False), cohort_date)


def retention_by_age(spark: SparkSession, root: str) -> DataFrame:
    """Retention curve by days since first activity."""
    return ops.retention_by_age(january_snapshots(spark, root, with_history=False))


def retention_by_weekday(spark: SparkSession, root: str) -> DataFrame:
    """Retention curve split by the weekday of first activity."""
    return ops.retention_by_weekday(january_snapshots(spark, root, with_history=False))


def retention_by_snapshot_weekday(spark: SparkSession, root: str) -> DataFrame:
    """Retention curve split by the weekday of the snapshot date itself."""
    return ops.retention_by_weekday(january_snapshots(spark, root, with_history=False), of="date")


def daily_event_counts(spark: SparkSession, root: str) -> DataFrame:
    """Logged-in web events per day."""
    return ops.daily_event_counts(_events(spark, root))


def approx_daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Sketch-based distinct logged-in users per day."""
    return ops.approx_daily_active_users(_events(spark, root))


def user_activity_streaks(spark: SparkSession, root: str, start: dt.date = JANUARY[0], end: dt.date = JANUARY[1]) -> DataFrame:
    """Longest run of consecutive active days per user within ``[start, end]``."""
    days = ops.active_days(_events(spark, root), start, end, user_as_text=False)
    return longest_streaks(days, "user_id", "day")
