"""Ride occupancy jobs over the stored ``rides`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratum.operators import intervals as ops
from stratum.operators.admission import admit_rides
from stratum.sources.tables import read_table


def occupancy_at_start(spark: SparkSession, root: str) -> DataFrame:
    """Passengers on board each vehicle at every pickup."""
    return ops.occupancy_at_start(read_table(spark, root, "rides"))


def capacity_check(spark: SparkSession, root: str, seats: int = 7) -> DataFrame:
    """Each vehicle's peak load and whether it fits ``seats``."""
    return ops.capacity_check(ops.occupancy_at_start(read_table(spark, root, "rides")), seats)


def capacity_by_seats(spark: SparkSession, root: str) -> DataFrame:
    """Each vehicle's peak load and feasibility for 4 and 7 seats."""
    return ops.capacity_by_seats(ops.occupancy_at_start(read_table(spark, root, "rides")), seats=(4, 7))


def overload_periods(spark: SparkSession, root: str, seats: int = 7) -> DataFrame:
    """When, for how long and by how much each vehicle carries more than ``seats`` passengers."""
    return ops.overload_periods(read_table(spark, root, "rides"), seats)


def ride_admission(spark: SparkSession, root: str, seats: int = 4) -> DataFrame:
    """Which rides each vehicle accepts, one by one, so that it never carries more than ``seats`` passengers."""
    return admit_rides(read_table(spark, root, "rides"), seats)
