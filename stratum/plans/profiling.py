"""Profiling jobs over the stored ``puzzle_rows`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratum.operators import profiling as ops
from stratum.session import new_location
from stratum.sinks.tables import read_stored, write_table
from stratum.sources.csv import PUZZLE_SCHEMA, read_headerless_csv
from stratum.sources.tables import read_table


def puzzle_key_profile(spark: SparkSession, root: str) -> DataFrame:
    """Whether the puzzle file's id is a dense unique key."""
    return ops.key_profile(read_table(spark, root, "puzzle_rows"), "id")


def puzzle_column_profile(spark: SparkSession, root: str) -> DataFrame:
    """One-scan profile of the puzzle file's columns."""
    return ops.column_profile(
        read_table(spark, root, "puzzle_rows"),
        text_cols=["t1", "t2"],
        range_cols=["d1", "d2"],
        max_cols=["id", "id2"],
        mean_cols=["d1", "d2", "id2"],
    )


def puzzle_approx_profile(spark: SparkSession, root: str) -> DataFrame:
    """Sketch-based distinct counts of the puzzle file's text columns."""
    return ops.approx_column_profile(read_table(spark, root, "puzzle_rows"), ["t1", "t2"])


def puzzle_top_values(spark: SparkSession, root: str, column: str = "t1", k: int = 100) -> DataFrame:
    """Most frequent values of a puzzle column."""
    return ops.top_values(read_table(spark, root, "puzzle_rows"), column, k=k)


def puzzle_hidden_sentence(spark: SparkSession, root: str, k: int = 8) -> DataFrame:
    """The most frequent words of the puzzle file, joined in order."""
    return ops.frequent_words_sentence(read_table(spark, root, "puzzle_rows"), "t1", k=k)


def load_puzzle_file(spark: SparkSession, csv_path: str) -> DataFrame:
    """Load the headerless puzzle CSV strictly, store it as the puzzle table, return it."""
    table = new_location(spark, "puzzle")
    write_table(read_headerless_csv(spark, csv_path, PUZZLE_SCHEMA), table)
    return read_stored(spark, table, PUZZLE_SCHEMA)
