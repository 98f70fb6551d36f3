"""Page funnels over a web event log.

Events are logged hits of known users; the time is the wall-clock time
written in the text and the day its date.  Conversion never needs the pair
table: per (user, day) the earliest entry time and the latest destination
time are enough, because a user converts on a day exactly when the latest
destination hit comes after the earliest entry hit.  Those are partial
aggregates, combined map-side before the shuffle, so very active accounts do
not pile their raw rows into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratum.functions.times import text_wall_clock


def known_events(events: DataFrame, user: str = "user_id", time: str = "event_time") -> DataFrame:
    """(user_id, url, event_time, event_date) of logged-in hits with a time."""
    ts = text_wall_clock(time)
    return (
        events.filter(F.col(user).isNotNull() & F.col(time).isNotNull())
        .select(F.col(user).alias("user_id"), "url", ts.alias("event_time"))
        .filter(F.col("event_time").isNotNull())
        .withColumn("event_date", F.to_date("event_time"))
    )


def url_hits(events: DataFrame, pattern: str = "%api%") -> DataFrame:
    """Hits per URL matching a case-sensitive LIKE ``pattern``, largest first."""
    return (
        events.filter(F.col("url").like(pattern))
        .groupBy("url")
        .agg(F.count(F.lit(1)).alias("hits"))
        .orderBy(F.col("hits").desc(), F.col("url").asc())
    )


def dedupe_events(events: DataFrame, urls: Sequence[str]) -> DataFrame:
    """Distinct (user_id, url, event_time) of known users on the chosen pages."""
    return known_events(events.filter(F.col("url").isin(list(urls)))).dropDuplicates(
        ["user_id", "url", "event_time"]
    )


def funnel_pairs(deduped: DataFrame) -> DataFrame:
    """Every ordered pair of different pages visited in strict time order by one user on one day.

    The output is the pair table itself, so its size is the sum over user-days
    of the pairs they hold; the equi-join keys keep it one hash join per
    (user, day), and adaptive execution splits a skewed user-day.
    """
    a = deduped.alias("a")
    b = deduped.alias("b")
    cond = [
        F.col("a.user_id") == F.col("b.user_id"),
        F.col("a.event_date") == F.col("b.event_date"),
        F.col("b.event_time") > F.col("a.event_time"),
        F.col("a.url") != F.col("b.url"),
    ]
    return a.join(b, cond, "inner").select(
        F.col("a.user_id").alias("user_id"),
        F.col("a.url").alias("first_url"),
        F.col("b.url").alias("second_url"),
        F.col("a.event_date").alias("event_date"),
        F.col("a.event_time").alias("t1"),
        F.col("b.event_time").alias("t2"),
    )


def _entry_and_exit(events: DataFrame, source: str, dest: str) -> DataFrame:
    return (
        events.filter(F.col("url").isin([source, dest]))
        .groupBy("user_id", "event_date")
        .agg(
            F.min(F.when(F.col("url") == source, F.col("event_time"))).alias("_entry"),
            F.max(F.when(F.col("url") == dest, F.col("event_time"))).alias("_exit"),
        )
        .filter(F.col("_entry").isNotNull())
    )


def funnel_user_conversion(events: DataFrame, source: str = "/signup", dest: str = "/api/login") -> DataFrame:
    """Per user with a ``source`` hit: 1 if ``dest`` followed on one of those days, else 0."""
    per_day = _entry_and_exit(known_events(events), source, dest)
    return per_day.groupBy("user_id").agg(
        F.max(F.when(F.col("_exit") > F.col("_entry"), 1).otherwise(0)).cast("int").alias("converted")
    )


def funnel_conversion_rate(conversions: DataFrame) -> DataFrame:
    """Entered, converted and their ratio (NULL when nobody entered)."""
    return conversions.agg(
        F.count(F.lit(1)).alias("entered"),
        F.coalesce(F.sum("converted"), F.lit(0)).cast("bigint").alias("converted"),
    ).withColumn("rate", F.when(F.col("entered") > 0, F.col("converted") / F.col("entered")))


def conversion_by_page(events: DataFrame, dest: str = "/api/login") -> DataFrame:
    """Conversion to ``dest`` with each other page in turn as the entry page."""
    known = known_events(events)
    entries = known.groupBy("user_id", "event_date", "url").agg(F.min("event_time").alias("_entry"))
    exits = (
        known.filter(F.col("url") == dest)
        .groupBy("user_id", "event_date")
        .agg(F.max("event_time").alias("_exit"))
    )
    flagged = (
        entries.filter(F.col("url") != dest)
        .join(exits, ["user_id", "event_date"], "left")
        .groupBy("url", "user_id")
        .agg(F.max(F.coalesce(F.col("_exit") > F.col("_entry"), F.lit(False)).cast("int")).alias("_conv"))
    )
    return flagged.groupBy("url").agg(
        F.count(F.lit(1)).alias("entered"),
        F.sum("_conv").cast("bigint").alias("converted"),
    ).withColumn("rate", F.col("converted") / F.col("entered"))


FUNNEL_URLS = ("/signup", "/api/login", "/api/search")

URL_HITS_SQL = """
SELECT url, CAST(count(*) AS BIGINT) AS hits FROM web_events
WHERE url LIKE '%api%' GROUP BY url ORDER BY hits DESC, url
"""

DEDUPE_EVENTS_SQL = """
SELECT DISTINCT user_id, url, CAST(event_time AS TIMESTAMP) AS event_time,
       CAST(CAST(event_time AS TIMESTAMP) AS DATE) AS event_date
FROM web_events
WHERE user_id IS NOT NULL AND event_time IS NOT NULL
  AND url IN ('/signup', '/api/login', '/api/search')
"""

FUNNEL_PAIRS_SQL = "WITH d AS (" + DEDUPE_EVENTS_SQL + """)
SELECT a.user_id, a.url AS first_url, b.url AS second_url, a.event_date, a.event_time AS t1, b.event_time AS t2
FROM d a JOIN d b ON a.user_id = b.user_id AND a.event_date = b.event_date
 AND b.event_time > a.event_time AND a.url <> b.url
"""

_KNOWN_SQL = """
SELECT user_id, url, CAST(event_time AS TIMESTAMP) AS ts, CAST(CAST(event_time AS TIMESTAMP) AS DATE) AS day
FROM web_events WHERE user_id IS NOT NULL AND event_time IS NOT NULL
"""

FUNNEL_USER_CONVERSION_SQL = "WITH e AS (" + _KNOWN_SQL + """)
SELECT s.user_id, CAST(max(CASE WHEN EXISTS (
         SELECT 1 FROM e d WHERE d.user_id = s.user_id AND d.day = s.day AND d.url = '/api/login' AND d.ts > s.ts
       ) THEN 1 ELSE 0 END) AS INTEGER) AS converted
FROM e s WHERE s.url = '/signup' GROUP BY s.user_id
"""

FUNNEL_CONVERSION_RATE_SQL = "WITH c AS (" + FUNNEL_USER_CONVERSION_SQL + """)
SELECT CAST(count(*) AS BIGINT) AS entered, CAST(coalesce(sum(converted), 0) AS BIGINT) AS converted,
       CASE WHEN count(*) > 0 THEN coalesce(sum(converted), 0) / count(*) END AS rate
FROM c
"""

CONVERSION_BY_PAGE_SQL = "WITH e AS (" + _KNOWN_SQL + """),
conv AS (
  SELECT s.url, s.user_id, max(CASE WHEN d.user_id IS NOT NULL THEN 1 ELSE 0 END) AS c
  FROM e s LEFT JOIN e d ON d.user_id = s.user_id AND d.day = s.day AND d.url = '/api/login' AND d.ts > s.ts
  WHERE s.url <> '/api/login'
  GROUP BY s.url, s.user_id
)
SELECT url, CAST(count(*) AS BIGINT) AS entered, CAST(sum(c) AS BIGINT) AS converted,
       sum(c) / count(*) AS rate
FROM conv GROUP BY url
"""
