"""Visits, overloaded periods, rising pages and tables that a backfill and daily loads share."""

import datetime as dt

import pytest

from stratum.operators import clickstream as click_ops
from stratum.operators import growth as growth_ops
from stratum.operators import intervals as interval_ops
from stratum.operators import metric_arrays as array_ops
from stratum.operators.sessions import WEB_SESSIONS_SQL, web_sessions
from stratum.plans import clickstream, growth, intervals, metric_arrays, web
from stratum.sources.tables import read_table

from .oracle import assert_same, duck, spark_rows, sql_rows


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
def test_jobs_match_sql(spark, data_dir, folder_name):
    folder = f"{data_dir}/{folder_name}"
    con = duck(folder)
    assert_same(web.web_sessions(spark, folder), con, WEB_SESSIONS_SQL)
    assert_same(intervals.overload_periods(spark, folder), con, interval_ops.OVERLOAD_PERIODS_SQL)
    assert assert_same(clickstream.rising_pages(spark, folder), con, click_ops.RISING_PAGES_SQL)


def test_visits_end_after_a_long_pause(spark):
    # Made-up events: a visit across midnight, a pause of exactly 30 minutes and one a moment longer.
    times = ["2023-01-01 23:50:00", "2023-01-02 00:10:00.5", "2023-01-02 00:40:00.5", "2023-01-02 01:10:00.500001"]
    rows = [(1, url, time) for url, time in zip(["/b", "/a", "/c", "/a"], times, strict=True)]
    rows += [rows[0], (1, "/a", times[0]), (None, "/a", times[0]), (2, "/a", None), (3, "/z", times[1])]
    events = spark.createDataFrame(rows, "user_id long, url string, event_time string")
    at = dt.datetime.fromisoformat
    found = {tuple(r) for r in web_sessions(events).collect()}
    assert found == {
        (1, at(times[0]), at("2023-01-02 00:40:00.500"), 4, 3, "/a", "/c"),
        (1, at(times[3]), at(times[3]), 1, 1, "/a", "/a"),
        (3, at("2023-01-02 00:10:00.500"), at("2023-01-02 00:10:00.500"), 1, 1, "/z", "/z"),
    }


def test_overload_lasts_while_the_load_changes(spark):
    # Made-up rides of one vehicle: 8, 10 and 8 passengers in turn, then a gap of a minute at 7.
    rows = [(1, 5, 8, 0, 30), (2, 5, 2, 10, 20), (2, 5, 2, 10, 20), (3, 5, 7, 30, 31), (4, 5, 9, 31, 33), (5, 5, 9, 40, 40), (6, 6, None, 0, 9)]
    rides = spark.createDataFrame(rows, "ride_id long, vehicle_id long, num_passengers int, start_time int, end_time int")
    assert {tuple(r) for r in interval_ops.overload_periods(rides).collect()} == {(5, 0, 30, 10, 50), (5, 31, 33, 9, 4)}


def test_rising_pages_compare_neighbouring_months(spark):
    # Made-up clicks: "a" pauses in the second month, "b" falls, "c" and "d" rise alike.
    rows = [("a", 1, 10), ("a", 3, 15), ("b", 1, 50), ("b", 2, 20), ("c", 2, 30), ("d", 2, 10), ("d", 2, 20), ("c", 3, 30)]
    clicks = spark.createDataFrame(rows, "resource string, source_file int, count int")
    found = {tuple(r) for r in click_ops.rising_pages(clicks, k=2).collect()}
    assert found == {(2, 1, "c", 30, 0, 30), (2, 2, "d", 30, 0, 30), (3, 1, "a", 15, 0, 15)}


def test_daily_loads_go_on_after_a_backfill(spark, data_dir):
    folder = f"{data_dir}/odd"
    found = growth.growth_continued_load(spark, folder, backfilled=dt.date(2023, 1, 29))
    assert_same(found, duck(folder), growth_ops.GROWTH_BACKFILL_SQL)


def test_a_backfill_refuses_stored_days(spark, data_dir):
    events = read_table(spark, f"{data_dir}/sf0.001", "web_events")
    table = growth.new_growth_table(spark)
    growth.backfill_growth_table(spark, events, table, dt.date(2023, 1, 1), dt.date(2023, 1, 3))
    before = growth.read_growth_table(spark, table).count()
    with pytest.raises(ValueError, match="2023-01-03"):
        growth.backfill_growth_table(spark, events, table, dt.date(2023, 1, 3), dt.date(2023, 1, 4))
    assert growth.read_growth_table(spark, table).count() == before > 0


def test_metrics_share_a_table(spark, data_dir):
    folder = f"{data_dir}/odd"
    found = metric_arrays.metric_arrays_continued_load(spark, folder, backfilled=dt.date(2023, 1, 29), rerun=dt.date(2023, 1, 30))
    assert sorted(map(str, spark_rows(found))) == sorted(map(str, sql_rows(duck(folder), array_ops.METRIC_ARRAYS_BOTH_SQL)))


def test_dump_files_end_lines_at_line_feeds_only(spark, tmp_path):
    # Made-up dump lines: a carriage return inside a field loads, one after the count doesn't.
    good = 'a\rb\tp\tlink\t 12 \n"q\tp\\N\t\\N\t\\N\n'
    (tmp_path / "clickstream-2023-07-000.tsv").write_bytes(good.encode() + b"a\tp\tlink\t12\r\n\na\\\tp\tlink\t1\n")
    (tmp_path / "clickstream-2023-08-000.tsv").write_bytes("é\tp\tother\t-3\né\tp\tother\t-3".encode())
    table = growth.new_table_name(spark, growth.DATABASE, f"{growth.run_folder(spark)}/{growth.DATABASE}.db", "clickstream")
    found = clickstream.load_clickstream_files(spark, str(tmp_path), table).collect()
    july, august = "clickstream-2023-07-000.tsv", "clickstream-2023-08-000.tsv"
    wanted = [(july, '"q', "p\\N", None, None), (july, "a\rb", "p", "link", 12), (august, "é", "p", "other", -3), (august, "é", "p", "other", -3)]
    assert sorted(map(tuple, found), key=lambda r: r[:2]) == wanted


def test_events_are_dealt_out_before_repeats_are_dropped(spark):
    events = spark.createDataFrame([(1, "/a", "2023-01-01 10:00:00")] * 2, "user_id long, url string, event_time string")
    plan = web_sessions(events)._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" not in plan[plan.rindex("REPARTITION_BY_NUM") :]
    assert web_sessions(events).first().hits == 1
