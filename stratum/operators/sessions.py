"""Visits to a web site: a user's events without a long pause between them.

A very active account would put all its events in one window.  Events are therefore first joined into
stretches within an hour; only the stretches, a few an hour, are then ordered over the user's whole time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratum.functions.times import text_wall_clock


def _starts(time: Column, previous_end: Column, timeout_minutes: int) -> Column:
    """The time of a row that begins a new visit, else NULL."""
    pause = F.expr(f"INTERVAL '{int(timeout_minutes)}' MINUTE")
    return F.when(previous_end.isNull() | (time > previous_end + pause), time)


def web_sessions(events: DataFrame, timeout_minutes: int = 30) -> DataFrame:
    """One row per visit: its user, first and last time, events, distinct pages, entry and exit page.

    An event belongs to the visit of the one before unless it comes more than ``timeout_minutes`` later.
    Repeated log rows count once; rows without a user or a time are left out.  Of several pages at the
    first or last moment the smallest counts.
    """
    known = events.select("user_id", "url", "event_time", F.substring("event_time", 1, 13).alias("hour")).where("user_id is not null")
    # Dealt out before repeats are dropped, so that no task holds all distinct events of a large file.
    n_tasks = int(events.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hits = known.repartition(n_tasks, "user_id", "hour").distinct()
    hits = hits.select("user_id", "url", text_wall_clock("event_time").alias("time"), "hour")
    in_hour = Window.partitionBy("user_id", "hour").orderBy("time")
    timed = hits.where("time is not null").withColumn("begins", _starts(F.col("time"), F.lag("time").over(in_hour), timeout_minutes))
    placed = timed.withColumn("stretch", F.max("begins").over(in_hour))
    pages = placed.groupBy("user_id", "hour", "stretch", "url").agg(F.count("*").alias("hits"), F.min("time").alias("first"), F.max("time").alias("last"))

    by_time = Window.partitionBy("user_id").orderBy("stretch")
    stretches = pages.groupBy("user_id", "hour", "stretch").agg(F.max("last").alias("end"))
    begins = _starts(F.col("stretch"), F.lag("end").over(by_time), timeout_minutes)
    sessions = stretches.withColumn("begins", begins).select("user_id", "stretch", F.max("begins").over(by_time).alias("session_start"))

    visited = pages.join(sessions, ["user_id", "stretch"]).groupBy("user_id", "session_start", "url").agg(
        F.sum("hits").alias("hits"), F.min("first").alias("first"), F.max("last").alias("last")
    )
    # How long before a fixed moment far ahead, so that the latest time comes first.
    until = F.expr("TIMESTAMP_NTZ'9999-12-31 00:00:00' - last")
    return visited.groupBy("user_id", "session_start").agg(
        F.max("last").alias("session_end"),
        F.sum("hits").alias("hits"),
        F.count("*").alias("pages"),
        F.min(F.struct("first", "url"))["url"].alias("entry_url"),
        F.min(F.struct(until.alias("until"), "url"))["url"].alias("exit_url"),
    )


# Check SQL over ``web_events``: one window over each user's events.
WEB_SESSIONS_SQL = """
WITH e AS (
  SELECT DISTINCT user_id, url, event_time, CAST(event_time AS TIMESTAMP) AS t
  FROM web_events WHERE user_id IS NOT NULL AND event_time IS NOT NULL
), marked AS (
  SELECT *, coalesce(t > lag(t) OVER (PARTITION BY user_id ORDER BY t) + INTERVAL 30 MINUTE, true) AS new FROM e
), numbered AS (
  SELECT *, sum(CAST(new AS INTEGER)) OVER (PARTITION BY user_id ORDER BY t) AS session FROM marked
)
SELECT user_id, min(t) AS session_start, max(t) AS session_end, CAST(count(*) AS BIGINT) AS hits,
       CAST(count(DISTINCT url) AS BIGINT) AS pages,
       arg_min(url, {'t': t, 'url': url}) AS entry_url, arg_min(url, {'t': -epoch_us(t), 'url': url}) AS exit_url
FROM numbered GROUP BY user_id, session
"""
