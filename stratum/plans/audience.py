"""Audience figures over the stored ``web_events`` table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from stratum.operators import audience as ops
from stratum.operators.attribution import conversion_sources as sources_of
from stratum.operators.growth import active_days
from stratum.sources.tables import read_table

START, END = dt.date(2023, 1, 1), dt.date(2023, 1, 31)


def _days(spark: SparkSession, root: str, start: dt.date, end: dt.date) -> DataFrame:
    return active_days(read_table(spark, root, "web_events"), start, end, user_as_text=False)


def rolling_active_users(spark: SparkSession, root: str, start: dt.date = START, end: dt.date = END) -> DataFrame:
    """Daily, weekly and monthly active users of every date."""
    reach = dt.timedelta(days=max(ops.WINDOWS.values()) - 1)
    return ops.rolling_active_users(_days(spark, root, start - reach, end), start, end)


def user_survival(spark: SparkSession, root: str, start: dt.date = START, end: dt.date = END, gap: int = 7) -> DataFrame:
    """Share of users still active after each number of days."""
    return ops.user_survival(_days(spark, root, start, end), end, gap)


def return_forecast(spark: SparkSession, root: str, start: dt.date = START, cutoff: dt.date = dt.date(2023, 1, 24), horizon: int = 7) -> DataFrame:
    """Each known user's chance to come back within ``horizon`` days after ``cutoff``."""
    return ops.return_forecast(_days(spark, root, start, cutoff), cutoff, horizon)


def conversion_sources(spark: SparkSession, root: str, source: str = "/signup", dest: str = "/api/login") -> DataFrame:
    """Users who entered the funnel and converted, by the outside site that first sent them."""
    return sources_of(read_table(spark, root, "web_events"), source, dest)
