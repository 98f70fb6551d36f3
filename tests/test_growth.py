import datetime as dt

import pytest

from stratum.operators import growth as ops
from stratum.plans import growth as jobs

from .oracle import assert_same, duck, spark_rows


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_backfill_and_reports_match_sql(spark, data_dir, folder_name):
    folder = f"{data_dir}/{folder_name}"
    con = duck(folder)
    rows = assert_same(jobs.growth_backfill(spark, folder), con, ops.GROWTH_BACKFILL_SQL)
    assert rows
    assert_same(jobs.growth_state_counts(spark, folder), con, ops.GROWTH_STATE_COUNTS_SQL, ordered=True)
    assert_same(jobs.growth_summary(spark, folder), con, ops.GROWTH_SUMMARY_SQL)
    assert_same(jobs.cohort_retention(spark, folder), con, ops.COHORT_RETENTION_SQL, ordered=True)
    assert_same(jobs.retention_by_age(spark, folder), con, ops.RETENTION_BY_AGE_SQL, ordered=True)
    assert_same(jobs.retention_by_weekday(spark, folder), con, ops.RETENTION_BY_WEEKDAY_SQL, ordered=True)
    assert_same(jobs.daily_event_counts(spark, folder), con, ops.DAILY_EVENT_COUNTS_SQL, ordered=True)
    assert_same(jobs.user_activity_streaks(spark, folder), con, ops.USER_ACTIVITY_STREAKS_SQL)


def test_daily_replay_equals_backfill(spark, sf01):
    replay = spark_rows(jobs.growth_daily_replay(spark, sf01))
    backfill = spark_rows(jobs.growth_backfill(spark, sf01))
    assert sorted(replay, key=str) == sorted(backfill, key=str)


def test_daily_load_refuses_gap(spark, sf01):
    from stratum.sources.tables import read_table

    events = read_table(spark, sf01, "web_events")
    table = jobs.new_growth_table(spark)
    jobs.load_growth_day(spark, events, table, dt.date(2023, 1, 1), dt.date(2023, 1, 1))
    with pytest.raises(ValueError):
        jobs.load_growth_day(spark, events, table, dt.date(2023, 1, 1), dt.date(2023, 1, 3))


def test_every_state(spark):
    days = [("u", dt.date(2023, 1, d)) for d in (1, 2, 5)]
    df = spark.createDataFrame(days, "user_id string, day date")
    got = [r.daily_active_state for r in ops.growth_backfill(df, dt.date(2023, 1, 6)).orderBy("date").collect()]
    assert got == ["new", "retained", "churned", "stale", "resurrected", "churned"]


def test_rounding_is_exact(spark):
    from pyspark.sql import functions as F

    df = spark.createDataFrame([(29, 200), (1, 3), (1, 8)], "a bigint, t bigint")
    got = [r[0] for r in df.select(ops.rounded_share(F.col("a"), F.col("t"))).collect()]
    assert got == [0.15, 0.33, 0.13]


def test_approx_daily_active_users_within_bounds(spark, sf01):
    con = duck(sf01)
    exact = dict(con.execute(ops.DAILY_ACTIVE_USERS_SQL).fetchall())
    approx = {r.date: r.approx_users for r in jobs.approx_daily_active_users(spark, sf01).collect()}
    assert set(approx) == set(exact)
    for day, n in exact.items():
        assert abs(approx[day] - n) <= 0.1 * n


def test_daily_load_day_seven(spark, sf01):
    assert assert_same(jobs.growth_daily_load(spark, sf01), duck(sf01), ops.GROWTH_DAY_7_SQL)


def test_retention_by_snapshot_weekday(spark, sf01):
    assert_same(jobs.retention_by_snapshot_weekday(spark, sf01), duck(sf01), ops.RETENTION_BY_SNAPSHOT_WEEKDAY_SQL, ordered=True)


def test_daily_load_through_empty_days(spark):
    # Made-up events: nobody is active on the first two days.
    events = spark.createDataFrame(
        [(7, "2023-01-03 10:00:00"), (7, "2023-01-03 11:00:00"), (8, "2023-01-04 09:30:00.5")],
        "user_id bigint, event_time string",
    )
    table = jobs.new_growth_table(spark)
    start = dt.date(2023, 1, 1)
    for day in range(1, 6):
        jobs.load_growth_day(spark, events, table, start, dt.date(2023, 1, day))
    jobs.load_growth_day(spark, events, table, start, dt.date(2023, 1, 4))
    stored = jobs.read_growth_table(spark, table)
    got = sorted((r.user_id, r.date.day, r.daily_active_state) for r in stored.collect())
    assert got == [("7", 3, "new"), ("7", 4, "churned"), ("7", 5, "stale"), ("8", 4, "new"), ("8", 5, "churned")]


def test_backfill_ignores_days_after_end(spark):
    days = [("u", dt.date(2023, 1, 2)), ("u", dt.date(2023, 1, 9)), ("v", dt.date(2023, 1, 8))]
    df = spark.createDataFrame(days, "user_id string, day date")
    rows = ops.growth_backfill(df, dt.date(2023, 1, 4)).collect()
    assert sorted((r.user_id, r.date.day, r.daily_active_state) for r in rows) == [
        ("u", 2, "new"),
        ("u", 3, "churned"),
        ("u", 4, "stale"),
    ]
