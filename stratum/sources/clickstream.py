"""Tolerant loading of raw tab-separated clickstream dumps.

A dump line is ``referrer<TAB>resource<TAB>type<TAB>count``.  Lines load only
when they have exactly four fields, neither of the first two ends in a
backslash, and the count is ``\\N`` or an integer that fits 32 bits.  Every
other line is skipped instead of failing the load, and the field ``\\N``
reads as NULL.  Parsing is plain column expressions, so it runs inside the
scan stage on every executor.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CLICKSTREAM_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_number", T.LongType()),
        T.StructField("referrer", T.StringType()),
        T.StructField("resource", T.StringType()),
        T.StructField("internal", T.StringType()),
        T.StructField("count", T.IntegerType()),
    ]
)

DUMP_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_number", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

#: What a row loaded from a text file has: such files carry no line numbers.
FILE_ROWS = ["source_file", "referrer", "resource", "internal", "count"]

_MISSING = "\\N"
_INTEGER_TEXT = r"^ *[+-]?[0-9]+ *\z"


def _field(fields: Column, i: int) -> Column:
    raw = F.get(fields, i)
    return F.when(raw != F.lit(_MISSING), raw)


def loads_from(fields: Column, count_text: Column) -> Column:
    """True for a split line that loads."""
    count_value = F.trim(count_text).try_cast("int")
    return (
        (F.size(fields) == 4)
        & ~F.get(fields, 0).endswith("\\")
        & ~F.get(fields, 1).endswith("\\")
        & (
            (count_text == F.lit(_MISSING))
            | (count_text.rlike(_INTEGER_TEXT) & count_value.isNotNull())
        )
    )


def parse_dump_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Parse ``(source_file, line_number, line)`` rows into typed clickstream rows."""
    split = lines.filter(F.col(line_col).isNotNull()).select(
        "source_file",
        "line_number",
        F.split(F.col(line_col), "\t", -1).alias("_fields"),
    )
    split = split.withColumn("_count", F.get(F.col("_fields"), 3))
    return split.filter(loads_from(F.col("_fields"), F.col("_count"))).select(
        "source_file",
        "line_number",
        _field(F.col("_fields"), 0).alias("referrer"),
        _field(F.col("_fields"), 1).alias("resource"),
        _field(F.col("_fields"), 2).alias("internal"),
        F.when(F.col("_count") != F.lit(_MISSING), F.trim(F.col("_count")).try_cast("int"))
        .cast("int")
        .alias("count"),
    )


def read_dump_table(spark: SparkSession, path: str) -> DataFrame:
    """Raw dump lines stored as a table of ``(source_file, line_number, line)``."""
    return spark.read.schema(DUMP_SCHEMA).parquet(path)


def read_dump_files(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Raw TSV dump files read as text in one job, each line tagged with its file name.

    Only a line feed ends a line; a carriage return is part of its field.
    Text files carry no line numbers, so ``line_number`` is NULL here; the
    source file comes from the scan's file metadata.
    """
    return tagged_lines(spark.read.option("lineSep", "\n").text(paths))


def tagged_lines(text: DataFrame) -> DataFrame:
    """Lines of a text scan, batch or stream, as ``(source_file, line_number, line)``."""
    return text.select(
        F.col("_metadata.file_name").alias("source_file"),
        F.lit(None).cast("bigint").alias("line_number"),
        F.col("value").alias("line"),
    )


# Check SQL over the ``clickstream_dumps`` table: the lines that load.
CLICKSTREAM_LOAD_SQL = r"""
WITH split AS (
  SELECT source_file, line_number, string_split(line, chr(9)) AS f
  FROM clickstream_dumps WHERE line IS NOT NULL
), good AS (
  SELECT * FROM split
  WHERE len(f) = 4
    AND NOT suffix(f[1], '\') AND NOT suffix(f[2], '\')
    AND (f[4] = '\N' OR (regexp_full_match(f[4], ' *[+-]?[0-9]+ *')
                         AND TRY_CAST(trim(f[4]) AS INTEGER) IS NOT NULL))
)
SELECT source_file, line_number,
       CASE WHEN f[1] <> '\N' THEN f[1] END AS referrer,
       CASE WHEN f[2] <> '\N' THEN f[2] END AS resource,
       CASE WHEN f[3] <> '\N' THEN f[3] END AS internal,
       CASE WHEN f[4] <> '\N' THEN TRY_CAST(trim(f[4]) AS INTEGER) END AS count
FROM good
"""

CLICKSTREAM_FILES_LOAD_SQL = f"SELECT source_file, referrer, resource, internal, count FROM ({CLICKSTREAM_LOAD_SQL})"

# Check SQL over ``clickstream`` and ``clickstream_dumps``: all rows summed at once.
CONTINUED_SUMMARY_SQL = f"""
WITH rows AS (
  SELECT source_file, resource, internal, count FROM clickstream
  UNION ALL SELECT source_file, resource, internal, count FROM ({CLICKSTREAM_LOAD_SQL})
)
SELECT resource, count(DISTINCT regexp_extract(source_file, '[0-9]{{4}}-[0-9]{{2}}')) AS months,
       CAST(sum(count) AS BIGINT) AS total_count, count(*) AS referrer_pages_total,
       CAST(sum(count) FILTER (internal = 'external') AS BIGINT) AS external_count,
       CAST(sum(count) FILTER (internal = 'link') AS BIGINT) AS link_count
FROM rows GROUP BY resource
"""
