"""Constraint checks that Parquet tables cannot declare: keys and closed sets.

Each check returns the offending rows, so an empty result means the data
passes.  Both are one scan; the key check is one aggregation with map-side
combining, so a hot key costs one partial count per task.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def key_violations(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values that occur more than once or have a NULL part, with their row counts."""
    any_null: Column = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("n"))
        .filter((F.col("n") > 1) | any_null)
    )


def domain_violations(df: DataFrame, column: str, allowed: Sequence[str], allow_null: bool = True) -> DataFrame:
    """Rows whose ``column`` is outside ``allowed`` (exact text), all columns unchanged."""
    outside = ~F.col(column).isin(list(allowed))
    if allow_null:
        return df.filter(F.col(column).isNotNull() & outside)
    return df.filter(F.col(column).isNull() | outside)


def assert_key(df: DataFrame, keys: Sequence[str], what: str) -> None:
    """Raise when ``keys`` repeat or hold NULL in ``df``."""
    bad = key_violations(df, keys).limit(5).collect()
    if bad:
        raise ValueError(f"{what}: key {list(keys)} is not unique and non-NULL, e.g. {bad}")


# Allowed link types of clickstream rows.
CLICK_TYPES = ("link", "external", "other")

KEY_VIOLATIONS_SQL = """
SELECT player_id, game_id, CAST(count(*) AS BIGINT) AS n
FROM game_details GROUP BY player_id, game_id
HAVING count(*) > 1 OR player_id IS NULL OR game_id IS NULL
"""

DOMAIN_VIOLATIONS_SQL = """
SELECT referrer, resource, internal, count, source_file
FROM clickstream
WHERE internal IS NOT NULL AND internal NOT IN ('link', 'external', 'other')
"""
