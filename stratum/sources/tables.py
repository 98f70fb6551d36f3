"""Stored input tables: one Parquet dataset per table under a root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    """The Parquet path of table ``name`` under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan table ``name`` stored as Parquet under ``root``.

    Filters and column selections applied later reach the Parquet scan, so a
    job that needs two columns reads two columns.
    """
    return spark.read.parquet(table_path(root, name))


def table_bytes(spark: SparkSession, root: str, name: str) -> int:
    """Stored size of table ``name`` under ``root``, in bytes."""
    path = table_path(root, name)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return int(fs.getContentSummary(hpath).getLength())
