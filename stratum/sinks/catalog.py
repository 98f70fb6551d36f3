"""Catalog tables: dimension rebuilds, and partitioned, bucketed tables for daily loads."""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def ensure_database(spark: SparkSession, database: str, location: str) -> None:
    """Create ``database`` at ``location`` unless it exists (then its location stays)."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")


def rebuild_table(spark: SparkSession, rows: DataFrame, table: str, schema: T.StructType) -> DataFrame:
    """Create ``table`` with ``schema`` if absent, empty it, insert the distinct ``rows``.

    A rerun leaves the same contents.  Returns the stored table.
    """
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({columns}) USING parquet")
    spark.sql(f"TRUNCATE TABLE {table}")
    rows.select(*[rows[f.name].cast(f.dataType).alias(f.name) for f in schema.fields]).distinct().write.insertInto(table)
    return spark.table(table)


def create_partitioned_table(
    spark: SparkSession,
    table: str,
    schema: T.StructType,
    partition_col: str,
    bucket_col: str | None = None,
    buckets: int | None = None,
) -> None:
    """Create a Parquet catalog table partitioned by ``partition_col`` unless it exists.

    With ``bucket_col`` the files of every partition are hash-bucketed on it, so
    a later join on that column reads the stored side without a shuffle.
    """
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    layout = f"PARTITIONED BY (`{partition_col}`)"
    if bucket_col is not None:
        layout += f" CLUSTERED BY (`{bucket_col}`) INTO {int(buckets)} BUCKETS"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({columns}) USING parquet {layout}")


BUCKET_INPUT_BYTES = 128 * 1024 * 1024


def bucket_count(spark: SparkSession, input_bytes: int, bytes_per_bucket: int = BUCKET_INPUT_BYTES) -> int:
    """Buckets for a table fed by ``input_bytes`` of input: one per ``bytes_per_bucket``,
    at least one and at most the session's shuffle partitions (so joins keep the bucketing)."""
    limit = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(1, min(limit, -(-int(input_bytes) // bytes_per_bucket)))


def stored_partitions(spark: SparkSession, table: str) -> set[str]:
    """Values of the (single) partition column that are registered for ``table``."""
    return {row[0].split("=", 1)[1] for row in spark.sql(f"SHOW PARTITIONS {table}").collect()}


def fill_partitions(spark: SparkSession, rows: DataFrame, table: str, column: str, days: Sequence[dt.date]) -> None:
    """Write ``rows`` as the partitions ``days`` of the bucketed ``table``, none of which may be stored yet.

    Rows are gathered by bucket first, so each partition gets one file a bucket.  Every day is registered,
    also one without rows.
    """
    taken = sorted({day.isoformat() for day in days} & stored_partitions(spark, table))
    if taken:
        raise ValueError(f"{table} already holds {column} {taken[0]}")
    described = {row.col_name: row.data_type for row in spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()}
    gathered = rows.repartition(int(described["Num Buckets"]), described["Bucket Columns"].strip("[]`"))
    gathered.select(*spark.table(table).columns).write.insertInto(table)
    specs = " ".join(f"PARTITION (`{column}` = DATE'{day.isoformat()}')" for day in days)
    spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {specs}")


def write_partition(spark: SparkSession, rows: DataFrame, table: str, column: str, literal: str, stored: bool) -> None:
    """Make ``rows`` (which lack ``column``) the partition ``column = literal`` of ``table``.

    A new partition is written straight from ``rows``.  One that is ``stored``
    already may be among what ``rows`` reads: they are checkpointed first, which
    cuts that lineage and keeps their partitioning for the bucketed write.  The
    partition is registered even when ``rows`` is empty, so the load is recorded.
    """
    staged = rows.checkpoint(eager=True) if stored else rows
    view = f"stratum_rows_{uuid.uuid4().hex[:12]}"
    staged.createOrReplaceTempView(view)
    try:
        names = ", ".join(f"`{c}`" for c in staged.columns)
        spark.sql(f"INSERT {'OVERWRITE' if stored else 'INTO'} TABLE {table} PARTITION (`{column}` = {literal}) SELECT {names} FROM {view}")
        spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS PARTITION (`{column}` = {literal})")
    finally:
        spark.catalog.dropTempView(view)


def new_table_name(spark: SparkSession, database: str, location: str, name: str) -> str:
    """A fresh table name ``database.name_<suffix>``, creating the database if needed."""
    ensure_database(spark, database, location)
    return f"`{database}`.`{name}_{uuid.uuid4().hex[:8]}`"
