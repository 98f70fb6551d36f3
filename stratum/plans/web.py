"""Funnel and dashboard jobs over the stored ``web_events`` and ``devices`` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratum.operators import dashboards, funnels, sessions
from stratum.operators.profiling import event_log_profile
from stratum.session import new_location
from stratum.sinks.tables import read_stored, write_table
from stratum.sources.tables import read_table


def _events(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "web_events")


def _enriched(spark: SparkSession, root: str) -> DataFrame:
    return dashboards.enrich_events(_events(spark, root), read_table(spark, root, "devices"))


def event_profile(spark: SparkSession, root: str) -> DataFrame:
    """Date range and cardinalities of the web event log."""
    return event_log_profile(_events(spark, root))


def url_hits(spark: SparkSession, root: str, pattern: str = "%api%") -> DataFrame:
    """Hits per URL matching ``pattern``."""
    return funnels.url_hits(_events(spark, root), pattern)


def dedupe_events(spark: SparkSession, root: str) -> DataFrame:
    """Distinct funnel-page events of known users."""
    return funnels.dedupe_events(_events(spark, root), funnels.FUNNEL_URLS)


def funnel_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Ordered pairs of different funnel pages visited the same day."""
    return funnels.funnel_pairs(funnels.dedupe_events(_events(spark, root), funnels.FUNNEL_URLS))


def funnel_user_conversion(spark: SparkSession, root: str, source: str = "/signup", dest: str = "/api/login") -> DataFrame:
    """Per entering user, whether ``dest`` followed ``source`` the same day."""
    return funnels.funnel_user_conversion(_events(spark, root), source, dest)


def funnel_conversion_rate(spark: SparkSession, root: str, source: str = "/signup", dest: str = "/api/login") -> DataFrame:
    """Entered and converted users of the funnel and their ratio."""
    return funnels.funnel_conversion_rate(funnels.funnel_user_conversion(_events(spark, root), source, dest))


def conversion_by_page(spark: SparkSession, root: str, dest: str = "/api/login") -> DataFrame:
    """Conversion to ``dest`` with each other page as the entry page."""
    return funnels.conversion_by_page(_events(spark, root), dest)


def enrich_events(spark: SparkSession, root: str) -> DataFrame:
    """Web events on known devices with their device attributes."""
    return _enriched(spark, root)


def dashboard_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Device dashboard at the rollup levels."""
    return dashboards.dashboard_rollup(_enriched(spark, root))


def dashboard_cube(spark: SparkSession, root: str) -> DataFrame:
    """Device dashboard over every combination of attributes."""
    return dashboards.dashboard_cube(_enriched(spark, root))


def dashboard_build(spark: SparkSession, root: str) -> DataFrame:
    """Store the dashboard (finest level and each single dimension) as ``events_dashboard``."""
    table = new_location(spark, "events_dashboard")
    write_table(dashboards.dashboard_grouping_sets(_enriched(spark, root)), table)
    return read_stored(spark, table)


def dashboard_grouping_sets(spark: SparkSession, root: str) -> DataFrame:
    """The dashboard's finest level and each single dimension, without storing it."""
    return dashboards.dashboard_grouping_sets(_enriched(spark, root))


def web_sessions(spark: SparkSession, root: str, timeout_minutes: int = 30) -> DataFrame:
    """Visits of known users, which end with a pause of more than ``timeout_minutes``."""
    return sessions.web_sessions(_events(spark, root), timeout_minutes)
