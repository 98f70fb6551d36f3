"""Growth accounting: one snapshot row per user and day, with an activity state.

On day D a user known since an active day in ``[S, D]`` is

* ``new``          first active on D,
* ``retained``     active on D and on D-1,
* ``resurrected``  active on D, last active before D-1,
* ``churned``      not active on D, last active on D-1,
* ``stale``        not active on D, last active before D-1.

``growth_step`` builds day D from the D-1 snapshot (the daily load);
``growth_backfill`` builds every day of a range in one job, with one shuffle:
each user's distinct active days are collected as a set (merged map-side, at
most one entry per day of the range), and each active day is expanded to the
span of dates it is the last active day for.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratum.functions.times import text_day

SNAPSHOT_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("first_active_date", T.DateType()),
        T.StructField("last_active_date", T.DateType()),
        T.StructField("daily_active_state", T.StringType()),
        T.StructField("dates_active", T.ArrayType(T.DateType())),
        T.StructField("date", T.DateType()),
    ]
)

ACTIVE_STATES = ("new", "retained", "resurrected")


def active_days(
    events: DataFrame,
    start: dt.date,
    end: dt.date,
    user: str = "user_id",
    time: str = "event_time",
    user_as_text: bool = True,
) -> DataFrame:
    """Distinct (user_id, day) pairs with a logged hit in ``[start, end]``.

    The user id is written as decimal text unless ``user_as_text`` is false.
    """
    day = text_day(time)
    user_col = F.col(user).cast("string") if user_as_text else F.col(user)
    return (
        events.filter(F.col(user).isNotNull() & F.col(time).isNotNull())
        .select(user_col.alias("user_id"), day.alias("day"))
        .filter(F.col("day").between(F.lit(start), F.lit(end)))
        .distinct()
    )


def _state(first: Column, last: Column, previous: Column, day: Column) -> Column:
    """State on ``day`` given first/last active day through ``day`` and the active day before it."""
    return (
        F.when(first == day, "new")
        .when((last == day) & (previous == F.date_sub(day, 1)), "retained")
        .when(last == day, "resurrected")
        .when(last == F.date_sub(day, 1), "churned")
        .otherwise("stale")
    )


def growth_step(previous: DataFrame | None, day_users: DataFrame, day: dt.date) -> DataFrame:
    """Snapshot of ``day`` from the previous day's snapshot and the users active on ``day``.

    ``day_users`` has one column ``user_id`` (text), one row per active user.
    Users of the previous snapshot stay; new users join.  A full outer join on
    ``user_id`` is the only shuffle.
    """
    d = F.lit(day)
    today = day_users.select("user_id").distinct().withColumn("_active", F.lit(True))
    if previous is None:
        previous = today.sparkSession.createDataFrame([], SNAPSHOT_SCHEMA)
    prev = previous.select(
        "user_id",
        F.col("first_active_date").alias("_first"),
        F.col("last_active_date").alias("_last"),
        F.col("dates_active").alias("_dates"),
    )
    merged = prev.join(today, "user_id", "full")
    active = F.coalesce(F.col("_active"), F.lit(False))
    first = F.coalesce(F.col("_first"), d)
    last = F.when(active, d).otherwise(F.col("_last"))
    dates = F.when(
        active,
        F.concat(F.coalesce(F.col("_dates"), F.array().cast("array<date>")), F.array(d)),
    ).otherwise(F.col("_dates"))
    state = (
        F.when(F.col("_first").isNull(), "new")
        .when(active & (F.col("_last") == F.date_sub(d, 1)), "retained")
        .when(active, "resurrected")
        .when(F.col("_last") == F.date_sub(d, 1), "churned")
        .otherwise("stale")
    )
    return merged.select(
        "user_id",
        first.alias("first_active_date"),
        last.alias("last_active_date"),
        state.alias("daily_active_state"),
        dates.alias("dates_active"),
        d.alias("date"),
    )


def growth_backfill(days: DataFrame, end: dt.date, with_history: bool = True) -> DataFrame:
    """Every user's snapshot for each day from their first active day through ``end``.

    ``days`` holds distinct (user_id, day) pairs, as ``active_days`` gives.
    Equal, row for row, to running ``growth_step`` for every day in order.

    Each active day a_i opens a span of dates up to the next active day: on a_i
    the user is new, retained or resurrected, on the days after it churned then
    stale, and a_i is the last active day throughout.  Expanding the spans
    produces every output row once, with no per-row search of the history.
    With ``with_history=False`` the ``dates_active`` column is left NULL, which
    avoids the users x days^2 cost of copying each history into every row.
    """
    in_range = days.filter(F.col("day") <= F.lit(end))
    per_user = in_range.groupBy("user_id").agg(F.array_sort(F.collect_set("day")).alias("_days"))
    spans = per_user.select("user_id", "_days", F.posexplode("_days").alias("_i", "_last"))
    next_day = F.coalesce(F.get(F.col("_days"), F.col("_i") + 1), F.lit(end + dt.timedelta(days=1)))
    rows = spans.select(
        "user_id",
        "_days",
        "_i",
        "_last",
        F.get(F.col("_days"), F.col("_i") - 1).alias("_previous"),
        F.explode(F.sequence(F.col("_last"), F.date_sub(next_day, 1))).alias("date"),
    )
    d = F.col("date")
    first = F.get(F.col("_days"), 0)
    history = F.slice(F.col("_days"), 1, F.col("_i") + 1) if with_history else F.lit(None).cast("array<date>")
    return rows.select(
        "user_id",
        first.alias("first_active_date"),
        F.col("_last").alias("last_active_date"),
        _state(first, F.col("_last"), F.col("_previous"), d).alias("daily_active_state"),
        history.alias("dates_active"),
        d.alias("date"),
    )


def state_counts(snapshots: DataFrame) -> DataFrame:
    """Snapshot rows per (date, state), ordered by state then date."""
    return (
        snapshots.groupBy("date", "daily_active_state")
        .agg(F.count(F.lit(1)).alias("cnt"))
        .orderBy("daily_active_state", "date")
    )


def snapshot_summary(snapshots: DataFrame) -> DataFrame:
    """Rows and distinct users of a snapshot table."""
    return snapshots.agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("user_id").alias("n_users"))


def _is_active() -> Column:
    return F.col("daily_active_state").isin(list(ACTIVE_STATES))


def cohort_retention(snapshots: DataFrame, cohort_date: dt.date) -> DataFrame:
    """Per date, active and total users of the cohort first active on ``cohort_date``."""
    return (
        snapshots.filter(F.col("first_active_date") == F.lit(cohort_date))
        .groupBy("date")
        .agg(F.count_if(_is_active()).alias("active"), F.count(F.lit(1)).alias("total"))
        .orderBy("date")
    )


def rounded_share(active: Column, total: Column, digits: int = 2) -> Column:
    """``active / total`` rounded half away from zero, exactly, as a double (non-negative inputs)."""
    scale = 10**digits
    numerator = active.cast("bigint") * (2 * scale) + total
    denominator = total.cast("bigint") * 2
    whole = (numerator - numerator % denominator) / denominator
    return whole / F.lit(float(scale))


def retention_curve(snapshots: DataFrame, by: list[Column] | None = None) -> DataFrame:
    """Active, total and share active by days since first activity (plus ``by`` keys)."""
    keys = list(by or []) + [F.datediff("date", "first_active_date").cast("int").alias("days_since_active")]
    grouped = snapshots.groupBy(*keys).agg(
        F.count_if(_is_active()).alias("active"), F.count(F.lit(1)).alias("total")
    )
    return grouped.withColumn("prct_active", rounded_share(F.col("active"), F.col("total")))


def retention_by_age(snapshots: DataFrame) -> DataFrame:
    """Retention curve over all cohorts by days since first activity."""
    return retention_curve(snapshots).orderBy("days_since_active")


def retention_by_weekday(snapshots: DataFrame, of: str = "first_active_date") -> DataFrame:
    """Retention curve split by weekday of ``of`` (Sunday = 0 through Saturday = 6)."""
    dow = (F.dayofweek(of) - 1).cast("int").alias("dow")
    return retention_curve(snapshots, by=[dow]).orderBy("dow", "days_since_active")


def daily_event_counts(events: DataFrame, user: str = "user_id", time: str = "event_time") -> DataFrame:
    """Logged-in events per day (NULL users and times excluded; repeats count)."""
    return (
        events.filter(F.col(user).isNotNull() & F.col(time).isNotNull())
        .groupBy(text_day(time).alias("date"))
        .agg(F.count(F.lit(1)).alias("total"))
        .orderBy("date")
    )


def approx_daily_active_users(events: DataFrame, rsd: float = 0.01, user: str = "user_id", time: str = "event_time") -> DataFrame:
    """Sketch-based distinct logged-in users per day."""
    return (
        events.filter(F.col(user).isNotNull() & F.col(time).isNotNull())
        .groupBy(text_day(time).alias("date"))
        .agg(F.approx_count_distinct(user, rsd).cast("double").alias("approx_users"))
    )


# Check SQL over ``web_events``: the snapshot table from 2023-01-01
# through a last day, stated directly from its definition (every user and day,
# histories re-derived per row).
def snapshots_sql(end: str) -> str:
    """Check SQL for the snapshot table from 2023-01-01 through ``end`` (a CTE body)."""
    return f"""
days AS (
  SELECT DISTINCT CAST(user_id AS VARCHAR) AS user_id, TRY_CAST(substr(event_time, 1, 10) AS DATE) AS day
  FROM web_events
  WHERE user_id IS NOT NULL AND event_time IS NOT NULL
    AND TRY_CAST(substr(event_time, 1, 10) AS DATE) BETWEEN DATE '2023-01-01' AND DATE '{end}'
), grid AS (
  SELECT user_id, CAST(g.d AS DATE) AS date
  FROM (SELECT user_id, min(day) AS f FROM days GROUP BY user_id) u,
       generate_series(u.f, DATE '{end}', INTERVAL 1 DAY) AS g(d)
), hist AS (
  SELECT g.user_id, g.date, min(d.day) AS first_active_date, max(d.day) AS last_active_date,
         list(d.day ORDER BY d.day) AS dates_active,
         max(d.day) FILTER (WHERE d.day < g.date) AS prev_day
  FROM grid g JOIN days d ON d.user_id = g.user_id AND d.day <= g.date
  GROUP BY g.user_id, g.date
), snapshots AS (
  SELECT user_id, first_active_date, last_active_date,
         CASE WHEN first_active_date = date THEN 'new'
              WHEN last_active_date = date AND prev_day = date - 1 THEN 'retained'
              WHEN last_active_date = date THEN 'resurrected'
              WHEN last_active_date = date - 1 THEN 'churned'
              ELSE 'stale' END AS daily_active_state,
         dates_active, date
  FROM hist
)
"""


JANUARY_SNAPSHOTS_CTE = snapshots_sql("2023-01-31")

GROWTH_DAY_7_SQL = "WITH " + snapshots_sql("2023-01-07") + " SELECT * FROM snapshots WHERE date = DATE '2023-01-07'"

GROWTH_BACKFILL_SQL = "WITH " + JANUARY_SNAPSHOTS_CTE + " SELECT * FROM snapshots"

GROWTH_STATE_COUNTS_SQL = "WITH " + JANUARY_SNAPSHOTS_CTE + """
SELECT date, daily_active_state, CAST(count(*) AS BIGINT) AS cnt
FROM snapshots GROUP BY date, daily_active_state ORDER BY daily_active_state, date
"""

GROWTH_SUMMARY_SQL = "WITH " + JANUARY_SNAPSHOTS_CTE + """
SELECT CAST(count(*) AS BIGINT) AS n_rows, CAST(count(DISTINCT user_id) AS BIGINT) AS n_users FROM snapshots
"""

COHORT_RETENTION_SQL = "WITH " + JANUARY_SNAPSHOTS_CTE + """
SELECT date,
       CAST(count(*) FILTER (WHERE daily_active_state IN ('new', 'retained', 'resurrected')) AS BIGINT) AS active,
       CAST(count(*) AS BIGINT) AS total
FROM snapshots WHERE first_active_date = DATE '2023-01-01' GROUP BY date ORDER BY date
"""

RETENTION_BY_AGE_SQL = "WITH " + JANUARY_SNAPSHOTS_CTE + """
SELECT days_since_active, active, total, ((200 * active + total) // (2 * total)) / 100.0 AS prct_active
FROM (
  SELECT CAST(date - first_active_date AS INTEGER) AS days_since_active,
         CAST(count(*) FILTER (WHERE daily_active_state IN ('new', 'retained', 'resurrected')) AS BIGINT) AS active,
         CAST(count(*) AS BIGINT) AS total
  FROM snapshots GROUP BY 1
) ORDER BY days_since_active
"""

RETENTION_BY_WEEKDAY_SQL = "WITH " + JANUARY_SNAPSHOTS_CTE + """
SELECT dow, days_since_active, active, total, ((200 * active + total) // (2 * total)) / 100.0 AS prct_active
FROM (
  SELECT CAST(dayofweek(first_active_date) AS INTEGER) AS dow,
         CAST(date - first_active_date AS INTEGER) AS days_since_active,
         CAST(count(*) FILTER (WHERE daily_active_state IN ('new', 'retained', 'resurrected')) AS BIGINT) AS active,
         CAST(count(*) AS BIGINT) AS total
  FROM snapshots GROUP BY 1, 2
) ORDER BY dow, days_since_active
"""

RETENTION_BY_SNAPSHOT_WEEKDAY_SQL = "WITH " + JANUARY_SNAPSHOTS_CTE + """
SELECT dow, days_since_active, active, total, ((200 * active + total) // (2 * total)) / 100.0 AS prct_active
FROM (
  SELECT CAST(dayofweek(date) AS INTEGER) AS dow,
         CAST(date - first_active_date AS INTEGER) AS days_since_active,
         CAST(count(*) FILTER (WHERE daily_active_state IN ('new', 'retained', 'resurrected')) AS BIGINT) AS active,
         CAST(count(*) AS BIGINT) AS total
  FROM snapshots GROUP BY 1, 2
) ORDER BY dow, days_since_active
"""

DAILY_EVENT_COUNTS_SQL = """
SELECT TRY_CAST(substr(event_time, 1, 10) AS DATE) AS date, CAST(count(*) AS BIGINT) AS total
FROM web_events WHERE user_id IS NOT NULL AND event_time IS NOT NULL
GROUP BY 1 ORDER BY 1
"""

DAILY_ACTIVE_USERS_SQL = """
SELECT TRY_CAST(substr(event_time, 1, 10) AS DATE) AS date, CAST(count(DISTINCT user_id) AS BIGINT) AS users
FROM web_events WHERE user_id IS NOT NULL AND event_time IS NOT NULL
GROUP BY 1 ORDER BY 1
"""

USER_ACTIVITY_STREAKS_SQL = """
WITH days AS (
  SELECT DISTINCT user_id, TRY_CAST(substr(event_time, 1, 10) AS DATE) AS day FROM web_events
  WHERE user_id IS NOT NULL AND event_time IS NOT NULL
    AND TRY_CAST(substr(event_time, 1, 10) AS DATE) BETWEEN DATE '2023-01-01' AND DATE '2023-01-31'
), runs AS (
  SELECT user_id, min(day) AS start, count(*) AS len FROM (
    SELECT user_id, day, day - CAST(row_number() OVER (PARTITION BY user_id ORDER BY day) AS INTEGER) AS island
    FROM days
  ) GROUP BY user_id, island
)
SELECT user_id, CAST(sum(len) AS INTEGER) AS active_days, CAST(max(len) AS INTEGER) AS longest_streak,
       arg_min(start, (-len, start)) AS streak_start
FROM runs GROUP BY user_id
"""
