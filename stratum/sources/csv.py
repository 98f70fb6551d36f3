"""Headerless CSV files loaded by position with a declared schema.

Loads are strict: a line with the wrong number of fields, a blank line or a value
that does not convert fails the whole job (``FAILFAST``), so nothing is silently
skipped.  Files stay splittable; quoted fields follow RFC 4180 (a doubled
quote inside quotes).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PUZZLE_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("d1", T.DecimalType(6, 2)),
        T.StructField("t1", T.StringType()),
        T.StructField("d2", T.DoubleType()),
        T.StructField("id2", T.IntegerType()),
        T.StructField("t2", T.StringType()),
    ]
)

CSV_OPTIONS = {
    "header": "false",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_headerless_csv(
    spark: SparkSession,
    paths: str | Sequence[str],
    schema: T.StructType,
    multiline: bool = False,
) -> DataFrame:
    """Read CSV files by position with ``schema``; any malformed line fails the load.

    ``multiline`` allows quoted fields that span lines; it is off by default
    because it makes each file one task instead of splitting it.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    if multiline:
        return spark.read.schema(schema).options(**CSV_OPTIONS).option("mode", "FAILFAST").option("multiLine", "true").csv(paths)
    # Spark's CSV scan skips blank lines, so lines are read as text and parsed one by one.
    parsed = F.from_csv("value", schema.toDDL(), CSV_OPTIONS | {"mode": "FAILFAST"})
    blank = F.raise_error(F.concat(F.lit("blank line in "), F.col("_metadata.file_path")))
    lines = spark.read.text(paths).select(F.when(F.trim("value") == "", blank.cast(schema)).otherwise(parsed).alias("row"))
    return lines.select("row.*")


def write_headerless_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as headerless CSV, NULL as an empty field, quoting only when needed."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).option("emptyValue", '""').csv(path)
