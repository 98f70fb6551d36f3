"""Which outside site first sent the users who sign up.

A user's source is their earliest hit that an outside site referred, unless that came after the signup.
One minimum for each user therefore settles it; no event is joined to another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratum.functions.times import text_wall_clock
from stratum.operators.funnels import funnel_user_conversion


def conversion_sources(events: DataFrame, source: str = "/signup", dest: str = "/api/login") -> DataFrame:
    """Per referring site: entered users, converted users and their ratio; NULL for users no site sent.

    A site is the host of the referrer in lower case.  The log's own hosts are no outside sites.  Of
    several sites at a user's first referred moment the smallest counts.
    """
    site = F.lower(F.regexp_extract("referrer", "://([^/?#]*)", 1))
    hits = events.where("user_id is not null").select("user_id", "url", text_wall_clock("event_time").alias("time"), site.alias("site"))
    hits = hits.where("time is not null")
    own = events.select(F.lower("host").alias("site")).distinct()
    referred = hits.where("site <> ''").groupBy("user_id", "site").agg(F.min("time").alias("time")).join(own, "site", "left_anti")
    first = referred.groupBy("user_id").agg(F.min(F.struct("time", "site")).alias("first"))
    entries = hits.where(F.col("url") == source).groupBy("user_id").agg(F.min("time").alias("entry"))
    users = funnel_user_conversion(events, source, dest).join(entries, "user_id").join(first, "user_id", "left")
    sent_by = F.when(F.col("first.time") <= F.col("entry"), F.col("first.site"))
    return (
        users.groupBy(sent_by.alias("source"))
        .agg(F.count("*").alias("entered"), F.sum("converted").alias("converted"))
        .withColumn("rate", F.col("converted") / F.col("entered"))
    )


# Check SQL over ``web_events``: every referred hit up to the signup is ranked.
CONVERSION_SOURCES_SQL = """
WITH e AS (
  SELECT user_id, url, CAST(event_time AS TIMESTAMP) AS t, lower(regexp_extract(referrer, '://([^/?#]*)', 1)) AS site
  FROM web_events WHERE user_id IS NOT NULL AND event_time IS NOT NULL
), entered AS (
  SELECT user_id, min(t) AS entry FROM e WHERE url = '/signup' GROUP BY user_id
), converted AS (
  SELECT DISTINCT a.user_id FROM e a JOIN e b ON a.user_id = b.user_id AND CAST(a.t AS DATE) = CAST(b.t AS DATE) AND b.t > a.t
  WHERE a.url = '/signup' AND b.url = '/api/login'
), sent AS (
  SELECT user_id, site FROM e JOIN entered USING (user_id)
  WHERE t <= entry AND site <> '' AND site NOT IN (SELECT lower(host) FROM web_events)
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY t, site) = 1
)
SELECT s.site AS source, count(*) AS entered, count(c.user_id) AS converted, count(c.user_id) / count(*) AS rate
FROM entered n LEFT JOIN sent s USING (user_id) LEFT JOIN converted c USING (user_id) GROUP BY s.site
"""
