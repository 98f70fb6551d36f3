"""Multi-level device dashboards: hits per os, device and browser at several levels.

Every level comes from one scan.  Events are first counted by their full set of
attributes; only these few counts are then expanded once per level by ``rollup``,
``cube`` and ``groupingSets``.  The device dimension
is joined by key; Spark broadcasts it when its measured size is under the
broadcast threshold and falls back to a shuffle join otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DIMS = ("os_type", "device_type", "browser_type")
OVERALL = "(overall)"
UNKNOWN = "unknown"


def enrich_events(
    events: DataFrame,
    devices: DataFrame,
    on: str = "device_id",
    dims: Sequence[str] = DIMS,
    carry: Sequence[str] = ("url", "user_id"),
) -> DataFrame:
    """Attach device attributes to events; NULL attributes read ``unknown``.

    Events without a matching device (NULL ids included) are dropped.
    """
    joined = events.select(on, *carry).join(devices.select(on, *dims), on, "inner")
    return joined.select(*[F.coalesce(F.col(d), F.lit(UNKNOWN)).alias(d) for d in dims], *carry)


def _flags(dims: Sequence[str]) -> list[Column]:
    return [F.grouping(d).cast("int").alias(f"{d.split('_')[0]}_group") for d in dims]


def _labelled(grouped: DataFrame, dims: Sequence[str], level: Column) -> DataFrame:
    flags = [f"{d.split('_')[0]}_group" for d in dims]
    values = [F.when(F.col(f) == 1, F.lit(OVERALL)).otherwise(F.col(d)).alias(d) for f, d in zip(flags, dims)]
    return grouped.select(*flags, level.alias("aggregation_level"), *values, "hits")


def _level_by_first_grouped(dims: Sequence[str]) -> Column:
    """``_all_`` when every dimension is grouped, else named after the first grouped one."""
    flags = [F.col(f"{d.split('_')[0]}_group") for d in dims]
    level = F.when(sum(flags) == 0, F.lit("_all_"))
    for d, f in zip(dims, flags):
        level = level.when(f == 0, F.lit(f"_{d.split('_')[0]}_"))
    return level


def _counted(enriched: DataFrame, dims: Sequence[str]) -> DataFrame:
    """Events of each combination of ``dims``."""
    return enriched.groupBy(*dims).agg(F.count(F.lit(1)).alias("n"))


def _ordered(df: DataFrame, dims: Sequence[str]) -> DataFrame:
    """Largest first; equal hits ordered by level flags and values so output repeats."""
    flags = [f"{d.split('_')[0]}_group" for d in dims]
    return df.orderBy(F.col("hits").desc(), *flags, *dims)


def dashboard_rollup(enriched: DataFrame, dims: Sequence[str] = DIMS) -> DataFrame:
    """Hits at each prefix level of ``dims`` and overall, largest first."""
    grouped = _counted(enriched, dims).rollup(*dims).agg(*_flags(dims), F.sum("n").alias("hits"))
    return _ordered(_labelled(grouped, dims, _level_by_first_grouped(dims)), dims)


def dashboard_cube(enriched: DataFrame, dims: Sequence[str] = DIMS) -> DataFrame:
    """Hits for every subset of ``dims``, including the grand total, largest first."""
    grouped = _counted(enriched, dims).cube(*dims).agg(*_flags(dims), F.coalesce(F.sum("n"), F.lit(0)).alias("hits"))
    return _ordered(_labelled(grouped, dims, _level_by_first_grouped(dims)), dims)


def dashboard_grouping_sets(
    enriched: DataFrame,
    dims: Sequence[str] = DIMS,
    sets: Sequence[Sequence[str]] | None = None,
) -> DataFrame:
    """Hits for chosen grouping sets; by default the finest level and each single dimension."""
    if sets is None:
        sets = [list(dims)] + [[d] for d in dims]
    grouped = _counted(enriched, dims).groupingSets([list(s) for s in sets], *dims).agg(*_flags(dims), F.sum("n").alias("hits"))
    return _labelled(grouped, dims, _level_by_first_grouped(dims))


_ENRICHED_SQL = """
SELECT coalesce(d.os_type, 'unknown') AS os_type, coalesce(d.device_type, 'unknown') AS device_type,
       coalesce(d.browser_type, 'unknown') AS browser_type, e.url, e.user_id
FROM web_events e JOIN devices d ON e.device_id = d.device_id
"""

ENRICH_EVENTS_SQL = _ENRICHED_SQL


def _dashboard_sql(grouping: str) -> str:
    return "WITH e AS (" + _ENRICHED_SQL + """)
SELECT CAST(grouping(os_type) AS INTEGER) AS os_group, CAST(grouping(device_type) AS INTEGER) AS device_group,
       CAST(grouping(browser_type) AS INTEGER) AS browser_group,
       CASE WHEN grouping(os_type) + grouping(device_type) + grouping(browser_type) = 0 THEN '_all_'
            WHEN grouping(os_type) = 0 THEN '_os_'
            WHEN grouping(device_type) = 0 THEN '_device_'
            WHEN grouping(browser_type) = 0 THEN '_browser_' END AS aggregation_level,
       CASE WHEN grouping(os_type) = 1 THEN '(overall)' ELSE os_type END AS os_type,
       CASE WHEN grouping(device_type) = 1 THEN '(overall)' ELSE device_type END AS device_type,
       CASE WHEN grouping(browser_type) = 1 THEN '(overall)' ELSE browser_type END AS browser_type,
       CAST(count(*) AS BIGINT) AS hits
FROM e GROUP BY """ + grouping


DASHBOARD_ROLLUP_SQL = _dashboard_sql("ROLLUP (os_type, device_type, browser_type)")
DASHBOARD_CUBE_SQL = _dashboard_sql("CUBE (os_type, device_type, browser_type)")
DASHBOARD_GROUPING_SETS_SQL = _dashboard_sql(
    "GROUPING SETS ((os_type, device_type, browser_type), (os_type), (device_type), (browser_type))"
)
