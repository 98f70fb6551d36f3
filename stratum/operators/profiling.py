"""Profiles of an unfamiliar table: key checks, column summaries, frequent values.

Each profile is one aggregation over one scan.  Exact distinct counts shuffle
the distinct values (Spark expands the rows once per distinct column); the
approximate variants use HyperLogLog++ sketches that merge map-side, so they
shuffle a fixed-size sketch per task instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratum.functions.times import text_day


def key_profile(df: DataFrame, key: str) -> DataFrame:
    """Row count, distinct count, smallest and largest value of ``key``."""
    return df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(key).alias("n_distinct"),
        F.min(key).alias("min_key"),
        F.max(key).alias("max_key"),
    )


def column_profile(
    df: DataFrame,
    text_cols: Sequence[str],
    range_cols: Sequence[str],
    max_cols: Sequence[str],
    mean_cols: Sequence[str],
) -> DataFrame:
    """One wide row: distinct counts, extremes, maxima and means, in one scan."""
    aggs = [F.count_distinct(c).alias(f"n_distinct_{c}") for c in text_cols]
    for c in range_cols:
        aggs += [F.min(c).alias(f"min_{c}"), F.max(c).alias(f"max_{c}")]
    aggs += [F.max(c).alias(f"max_{c}") for c in max_cols]
    aggs += [_mean(df, c).alias(f"avg_{c}") for c in mean_cols]
    return df.agg(*aggs)


def _mean(df: DataFrame, column: str):
    """Mean as a double.  Decimal and integer columns are summed exactly first
    (Spark's decimal average would round to six places); doubles sum as doubles."""
    dtype = df.schema[column].dataType
    if isinstance(dtype, (T.DecimalType, T.IntegralType)):
        return F.sum(column).cast("double") / F.count(column)
    return F.avg(column).cast("double")


def approx_column_profile(df: DataFrame, text_cols: Sequence[str], rsd: float = 0.01) -> DataFrame:
    """Exact row count and sketch-based distinct counts of ``text_cols``."""
    return df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.approx_count_distinct(c, rsd).cast("double").alias(f"approx_distinct_{c}") for c in text_cols],
    )


def top_values(df: DataFrame, column: str, k: int = 100, dropna: bool = False) -> DataFrame:
    """The ``k`` most frequent values with counts; NULL is a group unless ``dropna``."""
    src = df.filter(F.col(column).isNotNull()) if dropna else df
    return (
        src.groupBy(F.col(column).alias("value"))
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), F.col("value").asc_nulls_last())
        .limit(k)
    )


def frequent_words_sentence(df: DataFrame, column: str, k: int = 8) -> DataFrame:
    """The ``k`` most frequent non-NULL values joined by spaces, most frequent first."""
    top = top_values(df, column, k=k, dropna=True)
    ordered = F.array_sort(F.collect_list(F.struct((-F.col("n")).alias("neg_n"), F.col("value"))))
    return top.agg(F.array_join(F.transform(ordered, lambda s: s["value"]), " ").alias("sentence"))


KEY_PROFILE_SQL = """
SELECT CAST(count(*) AS BIGINT) AS n_rows, CAST(count(DISTINCT id) AS BIGINT) AS n_distinct,
       min(id) AS min_key, max(id) AS max_key
FROM puzzle_rows
"""

COLUMN_PROFILE_SQL = """
SELECT CAST(count(DISTINCT t1) AS BIGINT) AS n_distinct_t1, CAST(count(DISTINCT t2) AS BIGINT) AS n_distinct_t2,
       min(d1) AS min_d1, max(d1) AS max_d1, min(d2) AS min_d2, max(d2) AS max_d2,
       max(id) AS max_id, max(id2) AS max_id2,
       CAST(avg(d1) AS DOUBLE) AS avg_d1, avg(d2) AS avg_d2, avg(id2) AS avg_id2
FROM puzzle_rows
"""

TOP_VALUES_SQL = """
SELECT t1 AS value, CAST(count(*) AS BIGINT) AS n FROM puzzle_rows
GROUP BY t1 ORDER BY n DESC, value NULLS LAST LIMIT 100
"""

HIDDEN_SENTENCE_SQL = """
SELECT string_agg(value, ' ' ORDER BY n DESC, value) AS sentence FROM (
  SELECT t1 AS value, count(*) AS n FROM puzzle_rows WHERE t1 IS NOT NULL
  GROUP BY t1 ORDER BY n DESC, value LIMIT 8
)
"""


def event_log_profile(events: DataFrame, time: str = "event_time") -> DataFrame:
    """Date range, row count and distinct users and URLs of a web event log."""
    day = text_day(time)
    return events.agg(
        F.min(day).alias("date_start"),
        F.max(day).alias("date_end"),
        F.count(F.lit(1)).alias("n_events"),
        F.count_distinct("user_id").alias("n_users"),
        F.count_distinct("url").alias("n_urls"),
    )


EVENT_PROFILE_SQL = """
SELECT min(TRY_CAST(substr(event_time, 1, 10) AS DATE)) AS date_start,
       max(TRY_CAST(substr(event_time, 1, 10) AS DATE)) AS date_end,
       CAST(count(*) AS BIGINT) AS n_events, CAST(count(DISTINCT user_id) AS BIGINT) AS n_users,
       CAST(count(DISTINCT url) AS BIGINT) AS n_urls
FROM web_events
"""
