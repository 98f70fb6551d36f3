import pytest

from stratum.operators import dashboards as dash
from stratum.operators import funnels as fun
from stratum.operators import profiling as prof
from stratum.plans import web as jobs

from .oracle import assert_same, duck


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_funnels_match_sql(spark, data_dir, folder_name):
    folder = f"{data_dir}/{folder_name}"
    con = duck(folder)
    assert_same(jobs.event_profile(spark, folder), con, prof.EVENT_PROFILE_SQL)
    assert_same(jobs.url_hits(spark, folder), con, fun.URL_HITS_SQL, ordered=True)
    assert assert_same(jobs.dedupe_events(spark, folder), con, fun.DEDUPE_EVENTS_SQL)
    assert assert_same(jobs.funnel_pairs(spark, folder), con, fun.FUNNEL_PAIRS_SQL)
    assert assert_same(jobs.funnel_user_conversion(spark, folder), con, fun.FUNNEL_USER_CONVERSION_SQL)
    assert_same(jobs.funnel_conversion_rate(spark, folder), con, fun.FUNNEL_CONVERSION_RATE_SQL)
    assert assert_same(jobs.conversion_by_page(spark, folder), con, fun.CONVERSION_BY_PAGE_SQL)


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_dashboards_match_sql(spark, data_dir, folder_name):
    folder = f"{data_dir}/{folder_name}"
    con = duck(folder)
    assert assert_same(jobs.enrich_events(spark, folder), con, dash.ENRICH_EVENTS_SQL)
    assert_same(jobs.dashboard_rollup(spark, folder), con, dash.DASHBOARD_ROLLUP_SQL)
    assert_same(jobs.dashboard_cube(spark, folder), con, dash.DASHBOARD_CUBE_SQL)
    assert_same(jobs.dashboard_build(spark, folder), con, dash.DASHBOARD_GROUPING_SETS_SQL)


def test_funnel_pairs_hand_case(spark):
    import datetime as dt

    rows = [
        (1, "a", "2023-01-01 09:00:00"),
        (1, "a", "2023-01-01 09:00:00"),
        (1, "b", "2023-01-01 09:00:00"),
        (1, "b", "2023-01-01 10:00:00"),
        (1, "a", "2023-01-01 11:00:00"),
        (1, "b", "2023-01-02 08:00:00"),
    ]
    events = spark.createDataFrame(rows, "user_id bigint, url string, event_time string")
    pairs = fun.funnel_pairs(fun.dedupe_events(events, ["a", "b"]))
    got = sorted((r.first_url, r.t1.hour, r.second_url, r.t2.hour) for r in pairs.collect())
    assert got == [("a", 9, "b", 10), ("b", 9, "a", 11), ("b", 10, "a", 11)]
    assert pairs.first().event_date == dt.date(2023, 1, 1)


def test_rollup_labels_null_os(spark):
    events = spark.createDataFrame([(1, "/", 7)], "device_id bigint, url string, user_id bigint")
    devices = spark.createDataFrame([(1, None, "phone", "x")], "device_id bigint, os_type string, device_type string, browser_type string")
    rows = dash.dashboard_rollup(dash.enrich_events(events, devices)).collect()
    got = sorted(((r.aggregation_level or ""), r.os_type) for r in rows)
    assert got == [("", "(overall)"), ("_all_", "unknown"), ("_os_", "unknown"), ("_os_", "unknown")]
