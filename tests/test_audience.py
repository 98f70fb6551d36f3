"""Active users over windows, survival, return forecasts and the sites that send users."""

import datetime as dt

import pytest

from stratum.operators import audience as ops
from stratum.operators.attribution import CONVERSION_SOURCES_SQL, conversion_sources
from stratum.plans import audience

from .oracle import assert_same, duck


def _day(number):
    return dt.date(2023, 1, number)


@pytest.fixture(scope="module")
def days(spark):
    # Made-up active days: user 1 pauses, user 2 stops early, user 3 comes once at the end.
    rows = [(1, _day(1)), (1, _day(2)), (1, _day(12)), (2, _day(3)), (2, _day(4)), (3, _day(14))]
    return spark.createDataFrame(rows, "user_id long, day date")


@pytest.mark.parametrize("folder_name", ["sf0.001", "sf0.01", "odd"])
def test_jobs_match_sql(spark, data_dir, folder_name):
    folder = f"{data_dir}/{folder_name}"
    con = duck(folder)
    assert_same(audience.rolling_active_users(spark, folder), con, ops.ROLLING_ACTIVE_USERS_SQL)
    assert_same(audience.user_survival(spark, folder), con, ops.USER_SURVIVAL_SQL)
    assert assert_same(audience.conversion_sources(spark, folder), con, CONVERSION_SOURCES_SQL)


def test_users_count_once_in_each_window(days):
    found = {r.date.day: (r.dau, r.wau, r.mau) for r in ops.rolling_active_users(days, _day(2), _day(14)).collect()}
    assert len(found) == 13
    assert found[2] == (1, 1, 1)
    assert found[4] == (1, 2, 2)
    assert found[9] == (0, 1, 2)
    assert found[11] == (0, 0, 2)
    assert found[14] == (1, 2, 3)


def test_survival_counts_only_known_ends(days):
    found = [tuple(r) for r in ops.user_survival(days, _day(14)).orderBy("days").collect()]
    assert len(found) == 12
    assert found[:3] == [(0, 3, 0, 1.0), (1, 2, 1, 0.5), (2, 1, 0, 0.5)]
    assert found[11] == (11, 1, 0, 0.5)


def test_no_days_give_no_survival_and_no_users(days):
    none = days.where("false")
    assert ops.user_survival(none, _day(14)).collect() == []
    assert ops.return_forecast(none, _day(14)).collect() == []
    assert [tuple(r)[1:] for r in ops.rolling_active_users(none, _day(1), _day(2)).collect()] == [(0, 0, 0)] * 2


def test_forecast_reads_no_later_days(spark, days):
    later = days.union(spark.createDataFrame([(2, _day(13)), (9, _day(13))], days.schema))
    before, after = ({tuple(r) for r in ops.return_forecast(d, _day(12)).collect()} for d in (days, later))
    assert before == after and {user for user, _ in before} == {1, 2}
    assert all(0 <= chance <= 1 for _, chance in before)


def test_forecast_ranks_returning_users_first(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    forecast = {r.user_id: r.probability for r in audience.return_forecast(spark, folder).collect()}
    sql = "SELECT DISTINCT user_id FROM web_events WHERE user_id IS NOT NULL AND left(event_time, 10) BETWEEN '2023-01-25' AND '2023-01-31'"
    back = {user for (user,) in duck(folder).execute(sql).fetchall()}
    came = [p for user, p in forecast.items() if user in back]
    stayed = [p for user, p in forecast.items() if user not in back]
    wins = sum((a > b) + (a == b) / 2 for a in came for b in stayed)
    area = wins / (len(came) * len(stayed))
    share = len(came) / len(forecast)
    error = (sum((1 - p) ** 2 for p in came) + sum(p**2 for p in stayed)) / len(forecast)
    assert area >= 0.8, area
    assert error < share * (1 - share), (error, share)


def test_source_is_the_first_outside_site_before_the_signup(spark):
    # Made-up hits: user 1 comes from two sites at once, user 2 from outside only after signing up.
    rows = [
        (1, "/", "https://B.example/x", "2023-01-01 10:00:00"),
        (1, "/", "http://a.example?q=://c.example", "2023-01-01 10:00:00"),
        (1, "/signup", "https://www.own.example/", "2023-01-01 10:05:00"),
        (1, "/api/login", None, "2023-01-01 10:06:00"),
        (2, "/signup", "https://WWW.own.example/", "2023-01-02 09:00:00"),
        (2, "/", "https://a.example/", "2023-01-02 09:00:01"),
        (3, "/", "https://a.example/", "2023-01-02 09:00:01"),
    ]
    events = spark.createDataFrame([(*r, "www.Own.example") for r in rows], "user_id long, url string, referrer string, event_time string, host string")
    assert {tuple(r) for r in conversion_sources(events).collect()} == {("a.example", 1, 1, 1.0), (None, 1, 0, 0.0)}
