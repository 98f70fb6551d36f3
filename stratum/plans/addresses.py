"""Address jobs over the stored ``schools`` and ``programs`` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.functions.addresses import normalize_address
from stratum.operators import addresses as ops
from stratum.session import checkpoint_root, new_location
from stratum.sinks.tables import read_stored, write_table
from stratum.sources.tables import read_table


def _both(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, root, "schools"), read_table(spark, root, "programs")


def zip_length_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Rows per ZIP text length in both address lists."""
    return ops.zip_length_histogram(*_both(spark, root))


def normalized_school_addresses(spark: SparkSession, root: str) -> DataFrame:
    """Each school's street address with its simple normal form."""
    schools = read_table(spark, root, "schools")
    return schools.select("nces_school_id", "street_address", normalize_address(F.col("street_address")).alias("norm_address"))


def address_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Distinct normalised address-plus-ZIP tags found in both lists."""
    return ops.address_overlap(*_both(spark, root))


def address_overlap_raw(spark: SparkSession, root: str) -> DataFrame:
    """The tag overlap with addresses only trimmed."""
    return ops.address_overlap_raw(*_both(spark, root))


def distinct_address_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct normalised addresses per list, without the ZIP."""
    return ops.distinct_address_counts(*_both(spark, root))


def address_match_report(spark: SparkSession, root: str) -> DataFrame:
    """Flag every care-site row, store the report, return the stored table."""
    schools, programs = _both(spark, root)
    table = new_location(spark, "address_match_report")
    write_table(ops.address_match_flag(programs, schools), table)
    return read_stored(spark, table)


def normalize_address_extended(spark: SparkSession, root: str) -> DataFrame:
    """Strict street, unit and five-digit ZIP of every row of both lists."""
    return ops.normalize_address_extended(*_both(spark, root))


def address_fuzzy_match(spark: SparkSession, root: str, max_distance: int = 3) -> DataFrame:
    """Each care site's closest school address in its ZIP and house-number block."""
    schools, programs = _both(spark, root)
    return ops.address_fuzzy_match(programs, schools, max_distance)


def address_match_with_fuzzy_fallback(spark: SparkSession, root: str, max_distance: int = 3) -> DataFrame:
    """Each care site matched exactly, else fuzzily within its block, else not."""
    schools, programs = _both(spark, root)
    return ops.address_match_with_fuzzy_fallback(programs, schools, max_distance)


def shared_buildings(spark: SparkSession, root: str) -> DataFrame:
    """Buildings of schools and care sites, with differently written addresses merged."""
    checkpoint_root(spark)
    return ops.shared_buildings(read_table(spark, root, "schools"), read_table(spark, root, "programs"))
