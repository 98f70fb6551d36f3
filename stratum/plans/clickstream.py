"""Clickstream jobs over the stored ``clickstream`` and ``clickstream_dumps`` tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from stratum.operators import clickstream as ops
from stratum.operators import page_rank as rank_ops
from stratum.operators import quality
from stratum.session import new_location, run_folder
from stratum.sinks.catalog import new_table_name
from stratum.sinks.tables import read_stored, write_table
from stratum.sources.clickstream import CLICKSTREAM_SCHEMA, FILE_ROWS, parse_dump_lines, read_dump_files, read_dump_table
from stratum.sources.tables import read_table, table_path

DATABASE = "stratum_tables"


def _stored(spark: SparkSession, totals: DataFrame) -> DataFrame:
    path = new_location(spark, "heavy_pages")
    write_table(totals, path)
    return read_stored(spark, path)


def resource_summary_report(
    spark: SparkSession,
    root: str,
    above: int = 1_500_000,
    k: int = 100,
) -> DataFrame:
    """Summary of heavy pages.  The heavy-page totals are computed once and
    stored, so Spark knows their size in bytes when it plans the join with the
    click rows."""
    clicks = read_table(spark, root, "clickstream")
    heavy = _stored(spark, ops.heavy_page_totals(clicks, above))
    return ops.top_referrer_report(clicks, heavy, k=k)


def monthly_resource_summary(
    spark: SparkSession,
    root: str,
    above: int = 250_000,
) -> DataFrame:
    """Per monthly file, each page above ``above`` clicks with its totals and top referrer."""
    keys = ["source_file", "resource"]
    clicks = read_table(spark, root, "clickstream")
    heavy = _stored(spark, ops.heavy_page_totals(clicks, above, keys))
    return ops.top_referrer_report(clicks, heavy, k=None, keys=keys)


def top_resources_by_rows_report(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """Pages with the most referrer rows."""
    return ops.top_resources_by_rows(read_table(spark, root, "clickstream"), k=k)


def heavy_resources_report(spark: SparkSession, root: str, above: int = 1_000_000) -> DataFrame:
    """Pages whose summed clicks exceed ``above``."""
    return ops.heavy_resources(read_table(spark, root, "clickstream"), above=above)


def merged_period_totals(spark: SparkSession, root: str, above: int = 1_500_000) -> DataFrame:
    """Store per-month page summaries partitioned by file, then merge them."""
    summaries_path = new_location(spark, "clickstream_monthly")
    summaries = ops.period_summaries(read_table(spark, root, "clickstream"), "source_file")
    write_table(summaries, summaries_path, partition_by=["source_file"])
    return ops.merge_period_summaries(spark.read.parquet(summaries_path), above=above)


def add_file_summaries(spark: SparkSession, clicks: DataFrame, table: str) -> None:
    """Add the page summaries of the files in ``clicks`` to the catalog table ``table``, made if it is absent.

    Files that the table holds already are left out before anything is summed, so loading them again
    changes nothing, and the clicks of earlier files are never read again.
    """
    if spark.catalog.tableExists(table):
        clicks = clicks.join(spark.table(table).select("source_file").distinct(), "source_file", "left_anti")
    summaries = ops.period_summaries(clicks, "source_file")
    summaries.write.mode("append").partitionBy("source_file").saveAsTable(table)


def continued_summary(spark: SparkSession, root: str) -> DataFrame:
    """Whole-period page totals from stored summaries, which newly arrived dump files extend."""
    table = new_table_name(spark, DATABASE, f"{run_folder(spark)}/{DATABASE}.db", "page_summaries")
    add_file_summaries(spark, read_table(spark, root, "clickstream"), table)
    add_file_summaries(spark, parse_dump_lines(read_dump_table(spark, table_path(root, "clickstream_dumps"))), table)
    return ops.whole_period_totals(spark.table(table))


def click_type_violations(spark: SparkSession, root: str) -> DataFrame:
    """Click rows whose link type is outside the allowed set."""
    return quality.domain_violations(read_table(spark, root, "clickstream"), "internal", quality.CLICK_TYPES)


def load_clickstream_dumps(spark: SparkSession, root: str) -> DataFrame:
    """Parse every dump file in one job, store the loaded rows, return the stored table."""
    out = new_location(spark, "clickstream")
    loaded = parse_dump_lines(read_dump_table(spark, table_path(root, "clickstream_dumps")))
    write_table(loaded, out)
    return read_stored(spark, out, CLICKSTREAM_SCHEMA)


def load_clickstream_files(spark: SparkSession, paths: str | Sequence[str], table: str) -> DataFrame:
    """Append the lines that load of all dump files under ``paths`` to the clickstream table ``table``, in
    one job; return the stored table."""
    loaded = parse_dump_lines(read_dump_files(spark, paths)).select(*FILE_ROWS)
    loaded.write.mode("append").saveAsTable(table)
    return spark.table(table).select(*FILE_ROWS)


def rising_pages(spark: SparkSession, root: str, k: int = 50) -> DataFrame:
    """The pages of each monthly file that gained most clicks on the month before."""
    return ops.rising_pages(read_table(spark, root, "clickstream"), k)


def page_rank(spark: SparkSession, root: str) -> DataFrame:
    """Pages ranked by how readers reach them through links."""
    return rank_ops.page_rank(read_table(spark, root, "clickstream"))
