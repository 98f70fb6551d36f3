"""How a site's audience holds up: active users over sliding windows, survival, and who will return.

All work starts from the distinct active days of each user, so repeated log rows cost nothing after the
first shuffle, and a user's window holds at most one row a day.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WINDOWS = {"dau": 1, "wau": 7, "mau": 30}


def rolling_active_users(days: DataFrame, start: dt.date, end: dt.date, windows: Mapping[str, int] = WINDOWS) -> DataFrame:
    """For each date of ``[start, end]``, the distinct users active within the last days of each window.

    ``days`` holds distinct (user_id, day), also of the days before ``start`` that a window reaches.  An
    active day counts for a user until the window has passed or the next active day takes over, so each
    adds one entry and one exit, and no day is copied for every window that covers it.
    """
    following = F.lead("day").over(Window.partitionBy("user_id").orderBy("day"))
    spans = days.select("day", following.alias("following"))
    changes = []
    for name, length in windows.items():
        leaves = F.least(F.date_add("day", length), F.col("following"))
        changes += [F.struct(F.lit(name).alias("name"), F.col("day").alias("date"), F.lit(1).alias("change"))]
        changes += [F.struct(F.lit(name).alias("name"), leaves.alias("date"), F.lit(-1).alias("change"))]
    dated = spans.select(F.explode(F.array(*changes)).alias("c")).select("c.name", F.greatest("c.date", F.lit(start)).alias("date"), "c.change")
    totals = dated.where(F.col("date") <= F.lit(end)).groupBy("date").agg(
        *[F.sum(F.when(F.col("name") == name, F.col("change"))).alias(name) for name in windows]
    )
    calendar = days.sparkSession.range((end - start).days + 1).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("date"))
    so_far = Window.orderBy("date")  # one row a date
    counts = [F.coalesce(F.sum(name).over(so_far), F.lit(0)).cast("bigint").alias(name) for name in windows]
    return calendar.join(totals, "date", "left").select("date", *counts)


def user_survival(days: DataFrame, end: dt.date, gap: int = 7) -> DataFrame:
    """The share of users still active after each number of days since their first active day.

    A user without an active day among the last ``gap`` days up to ``end`` is lost on their last one; the
    others are only known to have lasted so long, and leave the users at risk without counting as lost.
    """
    users = days.groupBy("user_id").agg(F.datediff(F.max("day"), F.min("day")).alias("days"), F.max("day").alias("last"))
    ended = F.count_if(F.col("last") <= F.lit(end - dt.timedelta(days=gap)))
    lifetimes = users.groupBy("days").agg(F.count("*").alias("users"), ended.alias("lost"))
    every = lifetimes.agg(F.max("days").alias("most")).select(F.explode(F.sequence(F.lit(0), "most")).alias("days"))
    # One row for each number of days.
    longer = Window.orderBy(F.desc("days"))
    at_risk = F.sum(F.coalesce("users", F.lit(0))).over(longer)
    table = every.join(lifetimes, "days", "left").select("days", at_risk.alias("at_risk"), F.coalesce("lost", F.lit(0)).alias("lost"))
    staying = F.product(1 - F.col("lost") / F.col("at_risk")).over(Window.orderBy("days"))
    return table.select("days", "at_risk", "lost", staying.alias("survival"))


def _habits(days: DataFrame, recent: int) -> DataFrame:
    """Users as of ``as_of``: days since the last active one, and active days among the last ``recent``."""
    past = days.where(F.col("day") <= F.col("as_of"))
    idle = F.least(F.min(F.datediff("as_of", "day")), F.lit(recent))
    return past.groupBy("user_id", "as_of").agg(
        idle.alias("idle"), F.count_if(F.datediff("as_of", "day") < recent).alias("active")
    )


def return_forecast(days: DataFrame, cutoff: dt.date, horizon: int = 7, recent: int = 14, snapshots: int = 3) -> DataFrame:
    """The chance that each known user is active within the ``horizon`` days after ``cutoff``.

    The habits of users some days earlier are set against who came back within as many days.  Users with
    the same habits now get the share that returned then.  Rare habits lean towards the share of all
    users with the same number of active days, and those towards the share of everyone; without any
    earlier days the chance is a half.  Days after ``cutoff`` are never read.
    """
    known = days.where(F.col("day") <= F.lit(cutoff))
    earlier = F.array(*[F.lit(cutoff - dt.timedelta(days=horizon + i)) for i in range(snapshots)])
    seen = known.select("user_id", "day", F.explode(earlier).alias("as_of"))
    ahead = F.datediff("day", "as_of")
    returned = seen.where((ahead > 0) & (ahead <= horizon)).select("user_id", "as_of").distinct().withColumn("back", F.lit(1))
    lessons = _habits(seen, recent).join(returned, ["user_id", "as_of"], "left")
    cells = lessons.groupBy("active", "idle").agg(F.count("*").alias("n"), F.count("back").alias("back"))

    # At most recent squared rows from here on.
    def leaning(back, n, towards, weight=20):
        return (back + weight * towards) / (n + weight)

    everyone = leaning(F.sum("back"), F.sum("n"), F.lit(0.5), 1)
    overall = cells.agg(F.coalesce(everyone, F.lit(0.5))).scalar()
    by_active = cells.groupBy("active").agg(F.sum("n").alias("active_n"), F.sum("back").alias("active_back"))
    now = _habits(known.withColumn("as_of", F.lit(cutoff)), recent)
    joined = now.join(cells, ["active", "idle"], "left").join(by_active, "active", "left")
    zero = F.lit(0)
    similar = leaning(F.coalesce("active_back", zero), F.coalesce("active_n", zero), overall)
    chance = leaning(F.coalesce("back", zero), F.coalesce("n", zero), similar)
    return joined.select("user_id", chance.alias("probability"))


# Check SQL over ``web_events``, straight from the definitions.
_DAYS_CTE = """
WITH days AS (
  SELECT DISTINCT user_id, TRY_CAST(left(event_time, 10) AS DATE) AS day FROM web_events
  WHERE user_id IS NOT NULL AND event_time IS NOT NULL
)
"""

ROLLING_ACTIVE_USERS_SQL = _DAYS_CTE + """
, dates AS (SELECT CAST(unnest(generate_series(DATE '2023-01-01', DATE '2023-01-31', INTERVAL 1 DAY)) AS DATE) AS date)
SELECT date, count(DISTINCT CASE WHEN day = date THEN user_id END) AS dau,
       count(DISTINCT CASE WHEN day > date - 7 THEN user_id END) AS wau, count(DISTINCT user_id) AS mau
FROM dates LEFT JOIN days ON day <= date AND day > date - 30 GROUP BY date
"""

USER_SURVIVAL_SQL = _DAYS_CTE + """
, users AS (
  SELECT user_id, max(day) - min(day) AS lifetime, max(day) < DATE '2023-01-25' AS gone
  FROM days WHERE day BETWEEN DATE '2023-01-01' AND DATE '2023-01-31' GROUP BY user_id
), steps AS (
  SELECT CAST(d AS INTEGER) AS days, (SELECT count(*) FROM users WHERE lifetime >= d) AS at_risk,
         (SELECT count(*) FROM users WHERE lifetime = d AND gone) AS lost
  FROM (SELECT unnest(range((SELECT max(lifetime) + 1 FROM users))) AS d)
)
SELECT days, at_risk, lost, product(1 - lost / at_risk) OVER (ORDER BY days) AS survival FROM steps
"""
