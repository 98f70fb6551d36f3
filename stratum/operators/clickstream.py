"""Summaries of pre-aggregated referrer-to-page click counts.

Input rows are ``(referrer, resource, internal, count, source_file)``: one row
per referrer and page in a monthly file.  Months are stacked, not merged, so a
pair that recurs across months counts once per month.

Plans aggregate first.  Per-page totals are a partial (map-side) aggregate
followed by one shuffle on ``resource``, which absorbs hot pages such as a
front page.  The top referrer of each heavy page is found by joining the rows
back on ``(resource, count = max_count)`` instead of ranking every row in a
window, so no page's rows are ever sorted in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _typed_sum(internal_value: str) -> Column:
    return F.sum(F.when(F.col("internal") == internal_value, F.col("count"))).cast("bigint")


def page_totals(clicks: DataFrame, keys: Sequence[str] = ("resource",)) -> DataFrame:
    """Per ``keys`` (a page): total clicks, row count, external and link clicks, largest row count."""
    return clicks.groupBy(*keys).agg(
        F.sum("count").cast("bigint").alias("total_count"),
        F.count(F.lit(1)).alias("referrer_pages_total"),
        _typed_sum("external").alias("external_count"),
        _typed_sum("link").alias("link_count"),
        F.max("count").alias("max_count"),
    )


def heavy_page_totals(clicks: DataFrame, above: int, keys: Sequence[str] = ("resource",)) -> DataFrame:
    """Page totals (with the largest row count) of pages whose clicks exceed ``above``."""
    return page_totals(clicks, keys).filter(F.col("total_count") > F.lit(above))


def top_referrer_report(
    clicks: DataFrame,
    heavy: DataFrame,
    k: int | None = 100,
    keys: Sequence[str] = ("resource",),
) -> DataFrame:
    """Join each heavy page's totals to its source rows holding the largest count.

    Stored totals let Spark see their size and choose the join by it.
    """
    keys = list(keys)
    top_rows = clicks.select(*keys, "referrer", F.col("count").alias("max_count"))
    joined = top_rows.join(heavy, [*keys, "max_count"], "inner")
    report = joined.select(
        *keys,
        "total_count",
        "referrer_pages_total",
        "external_count",
        "link_count",
        F.col("referrer").alias("top_referrer"),
    )
    order = [F.col(c).asc() for c in keys if c != "resource"]
    report = report.orderBy(
        *order,
        F.col("total_count").desc(),
        F.col("resource").asc(),
        F.col("top_referrer").asc_nulls_last(),
    )
    return report if k is None else report.limit(k)


def resource_summary(clicks: DataFrame, above: int = 1_500_000, k: int = 100) -> DataFrame:
    """Totals and top referrer of each page whose clicks exceed ``above``.

    One row per source row holding the page's largest count, so ties give
    several rows.  Ordered by total descending, then resource and referrer
    (NULL last); the first ``k`` rows after ties are expanded.  This lazy form
    leaves the join strategy to Spark; the stored-table job measures the heavy
    set first and broadcasts it only when it is small.
    """
    return top_referrer_report(clicks, heavy_page_totals(clicks, above), k)


def top_resources_by_rows(clicks: DataFrame, k: int = 100) -> DataFrame:
    """Pages with the most referrer rows (not the most clicks), top ``k``."""
    return (
        clicks.groupBy("resource")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), F.col("resource").asc())
        .limit(k)
    )


def heavy_resources(clicks: DataFrame, above: int = 1_000_000) -> DataFrame:
    """Pages whose summed clicks exceed ``above``, largest first."""
    return (
        clicks.groupBy("resource")
        .agg(F.sum("count").cast("bigint").alias("total_count"))
        .filter(F.col("total_count") > F.lit(above))
        .orderBy(F.col("total_count").desc(), F.col("resource").asc())
    )


def period_summaries(clicks: DataFrame, period: str = "source_file") -> DataFrame:
    """Per (period, resource): clicks, rows, external clicks and link clicks.

    The sums of external and link clicks are NULL when the period has no such
    row, and the row counts of those types are kept so that merging can tell
    an absent type from a zero sum.
    """
    return clicks.groupBy(period, "resource").agg(
        F.sum("count").cast("bigint").alias("total_count"),
        F.count(F.lit(1)).alias("referrer_pages_total"),
        _typed_sum("external").alias("external_count"),
        _typed_sum("link").alias("link_count"),
    )


def merge_period_summaries(summaries: DataFrame, above: int = 1_500_000) -> DataFrame:
    """Merge stored per-period summaries into whole-period page totals above ``above``."""
    return (
        summaries.groupBy("resource")
        .agg(
            F.sum("total_count").cast("bigint").alias("total_count"),
            F.sum("referrer_pages_total").cast("bigint").alias("referrer_pages_total"),
            F.sum("external_count").cast("bigint").alias("external_count"),
            F.sum("link_count").cast("bigint").alias("link_count"),
        )
        .filter(F.col("total_count") > F.lit(above))
        .orderBy(F.col("total_count").desc(), F.col("resource").asc())
    )


def whole_period_totals(summaries: DataFrame) -> DataFrame:
    """Totals of every page over stored summaries of files, with the ``months`` in which it has a row.

    The files of one month count as one.  A NULL page has a row of its own.
    """
    sums = [F.sum(c).cast("bigint").alias(c) for c in ("total_count", "referrer_pages_total", "external_count", "link_count")]
    month = F.regexp_extract("source_file", "[0-9]{4}-[0-9]{2}", 0)
    monthly = summaries.groupBy("resource", month.alias("month")).agg(*sums)
    return monthly.groupBy("resource").agg(F.count("*").alias("months"), *sums)


def rising_pages(clicks: DataFrame, k: int = 50, period: str = "source_file") -> DataFrame:
    """The ``k`` pages of each period that gained most clicks on the period just before it.

    A page without clicks in a period has 0 there.  Equal gains are in the order of the pages' names.
    """
    totals = clicks.groupBy("resource", period).agg(F.sum("count").cast("bigint").alias("clicks"))
    # One row a period: few, whatever the number of clicks.
    numbers = clicks.select(period).distinct().select(period, F.row_number().over(Window.orderBy(period)).alias("number"))
    numbered = totals.join(F.broadcast(numbers), period)
    by_period = Window.partitionBy("resource").orderBy("number")
    just_before = F.lag("number").over(by_period) == F.col("number") - 1
    previous = F.when(just_before, F.lag("clicks").over(by_period)).otherwise(0)
    compared = numbered.withColumn("previous_clicks", previous).withColumn("increase", F.col("clicks") - F.col("previous_clicks"))
    position = F.row_number().over(Window.partitionBy(period).orderBy(F.desc("increase"), "resource"))
    risen = compared.where((F.col("number") > 1) & (F.col("increase") > 0)).withColumn("position", position)
    return risen.where(F.col("position") <= k).select(period, "position", "resource", "clicks", "previous_clicks", "increase")


# Check SQL over the ``clickstream`` table.
TOP_RESOURCES_BY_ROWS_SQL = """
SELECT resource, CAST(count(*) AS BIGINT) AS n
FROM clickstream GROUP BY resource
ORDER BY n DESC, resource LIMIT 100
"""

HEAVY_RESOURCES_SQL = """
SELECT resource, CAST(sum(count) AS BIGINT) AS total_count
FROM clickstream GROUP BY resource HAVING sum(count) > 1000000
ORDER BY total_count DESC, resource
"""

MERGED_PERIOD_TOTALS_SQL = """
SELECT resource, CAST(sum(count) AS BIGINT) AS total_count,
       CAST(count(*) AS BIGINT) AS referrer_pages_total,
       CAST(sum(CASE WHEN internal = 'external' THEN count END) AS BIGINT) AS external_count,
       CAST(sum(CASE WHEN internal = 'link' THEN count END) AS BIGINT) AS link_count
FROM clickstream GROUP BY resource HAVING sum(count) > 1500000
ORDER BY total_count DESC, resource
"""

RISING_PAGES_SQL = """
WITH months AS (
  SELECT source_file, lag(source_file) OVER (ORDER BY source_file) AS before FROM (SELECT DISTINCT source_file FROM clickstream)
), totals AS (
  SELECT source_file, resource, CAST(sum(count) AS BIGINT) AS clicks FROM clickstream GROUP BY ALL
), compared AS (
  SELECT t.source_file, t.resource, t.clicks, coalesce(p.clicks, 0) AS previous_clicks, t.clicks - coalesce(p.clicks, 0) AS increase
  FROM totals t JOIN months m ON m.source_file = t.source_file AND m.before IS NOT NULL
  LEFT JOIN totals p ON p.source_file = m.before AND p.resource = t.resource
)
SELECT source_file, CAST(row_number() OVER (PARTITION BY source_file ORDER BY increase DESC, resource) AS INTEGER) AS position,
       resource, clicks, previous_clicks, increase
FROM compared WHERE increase > 0
QUALIFY position <= 50
"""
