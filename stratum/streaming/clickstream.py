"""Continuous dump loading: each newly landed dump file is parsed once and
appended to the clickstream table.  The file source remembers which files it
has read and the file sink commits each batch once, so restarts neither
reload nor lose a file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratum.sources.clickstream import DUMP_SCHEMA, parse_dump_lines, tagged_lines


def dump_stream(spark: SparkSession, landing: str, files_per_batch: int = 1) -> DataFrame:
    """Dump lines (``source_file, line_number, line``) as they land under ``landing``."""
    return (
        spark.readStream.schema(DUMP_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing)
    )


def dump_file_stream(spark: SparkSession, landing: str, files_per_batch: int = 1) -> DataFrame:
    """Lines of the text files that land in the folder ``landing``, each tagged with its file's name."""
    return tagged_lines(spark.readStream.option("lineSep", "\n").option("maxFilesPerTrigger", files_per_batch).text(landing))


def loaded_rows(dumps: DataFrame) -> DataFrame:
    """The lines that load, typed, exactly as the batch loader parses them."""
    return parse_dump_lines(dumps)
