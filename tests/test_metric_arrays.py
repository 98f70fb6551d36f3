import datetime as dt

import pytest

from stratum.operators import metric_arrays as ops
from stratum.plans import metric_arrays as jobs

from .oracle import assert_same, duck


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_backfill_and_totals_match_sql(spark, data_dir, folder_name):
    folder = f"{data_dir}/{folder_name}"
    con = duck(folder)
    assert assert_same(jobs.metric_array_backfill(spark, folder), con, ops.METRIC_ARRAY_BACKFILL_SQL)
    assert_same(jobs.metric_array_daily_totals(spark, folder), con, ops.METRIC_ARRAY_DAILY_TOTALS_SQL)


def test_replay_equals_backfill(spark, sf01):
    con = duck(sf01)
    assert_same(jobs.metric_array_daily_replay(spark, sf01), con, ops.METRIC_ARRAY_JANUARY_SQL)


def test_padding_and_rerun(spark):
    hits = [(1, dt.date(2023, 1, 1)), (1, dt.date(2023, 1, 1)), (1, dt.date(2023, 1, 3))] + [(2, dt.date(2023, 1, 3))] * 4
    hit_days = spark.createDataFrame(hits, "user_id bigint, day date")
    month = spark.createDataFrame([], ops.ARRAY_SCHEMA)
    for day in (1, 2, 3, 3):
        d = dt.date(2023, 1, day)
        month = spark.createDataFrame(ops.metric_array_step(month, ops.daily_hits(hit_days, d), d).collect(), ops.ARRAY_SCHEMA)
    got = {r.user_id: r.metric_array for r in month.collect()}
    assert got == {1: [2, 0, 1], 2: [0, 0, 4]}
    totals = ops.metric_array_daily_totals(month, days=5).orderBy("idx").collect()
    assert [r.value for r in totals] == [2, 0, 5, None, None]
    assert [r.date for r in totals][:2] == [dt.date(2023, 1, 1), dt.date(2023, 1, 2)]


def test_daily_upsert_day_seven(spark, sf01):
    assert assert_same(jobs.metric_array_daily_upsert(spark, sf01), duck(sf01), ops.METRIC_ARRAY_DAY_7_SQL)


def test_upsert_rerun_and_new_month(spark):
    # Made-up events across a month boundary, with repeats.
    events = spark.createDataFrame(
        [(1, "2023-01-30 10:00:00"), (1, "2023-01-30 10:00:00"), (2, "2023-01-31 08:00:00"), (1, "2023-02-02 07:00:00")],
        "user_id bigint, event_time string",
    )
    table = jobs.new_array_table(spark)
    for day in (dt.date(2023, 1, 30), dt.date(2023, 1, 31), dt.date(2023, 1, 31), dt.date(2023, 2, 1), dt.date(2023, 2, 2)):
        jobs.upsert_array_day(spark, events, table, day)
    got = {(r.user_id, r.month_start.month): r.metric_array for r in jobs.read_array_table(spark, table).collect()}
    assert got == {(1, 1): [0] * 29 + [2, 0], (2, 1): [0] * 30 + [1], (1, 2): [0, 1]}


def test_metrics_of_one_month_do_not_replace_each_other(spark):
    # Made-up events of one user on two days.
    events = spark.createDataFrame([(1, "2023-01-01 10:00:00"), (1, "2023-01-02 10:00:00")], "user_id bigint, event_time string")
    table = jobs.new_array_table(spark)
    for day, metric in ((1, "site_hits"), (1, "api_hits"), (2, "site_hits"), (2, "site_hits"), (2, "api_hits")):
        jobs.upsert_array_day(spark, events, table, dt.date(2023, 1, day), metric)
    got = sorted((r.metric_name, r.metric_array) for r in jobs.read_array_table(spark, table).collect())
    assert got == [("api_hits", [1, 1]), ("site_hits", [1, 1])]
