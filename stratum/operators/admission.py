"""Which shared rides a vehicle can take without ever exceeding its seats.

Each decision depends on those before it, which no aggregate or window can express.  The rides are sorted
by vehicle and time inside their partitions and read as a stream, with only the accepted rides still on
board held in memory: at most one for each seat, however many rides a vehicle has.

A vehicle's rides need not stay in one task either.  Wherever no ride that could be on board is still
under way, the decisions start afresh, so each such stretch is a group of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratum.operators.intervals import ride_weights

_RESULT = "vehicle_id bigint, ride_id bigint, start_time int, accepted boolean, passengers bigint"


def _stretches(rides: DataFrame, seats: int) -> DataFrame:
    """``rides`` with the minute in which their stretch begins, found from one row per vehicle and minute."""
    until = F.when(F.col("_w").between(1, seats), F.col("end_time"))
    minutes = rides.groupBy("vehicle_id", "start_time").agg(F.max(until).alias("until"))
    in_order = Window.partitionBy("vehicle_id").orderBy("start_time")
    under_way = F.max("until").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.when(under_way.isNull() | (under_way <= F.col("start_time")), F.col("start_time"))
    marked = minutes.withColumn("begins", begins).select("vehicle_id", "start_time", F.max("begins").over(in_order).alias("stretch"))
    return rides.join(marked, ["vehicle_id", "start_time"])


def admit_rides(rides: DataFrame, seats: int = 4) -> DataFrame:
    """Per ride, whether its vehicle accepts it, and the passengers on board just after the decision.

    A vehicle decides in order of start time, then ride id.  A refused ride never boards, so its places
    stay free.  Repeated records count once; a ride that ends at or before its start weighs nothing.
    """

    def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, aboard = None, []
        for batch in batches:
            vehicles, stretches, ids, starts, ends, weights = (column.to_pylist() for column in batch.columns)
            accepted, passengers = [], []
            for vehicle, stretch, start, end, weight in zip(vehicles, stretches, starts, ends, weights, strict=True):
                if group != (vehicle, stretch):
                    group, aboard = (vehicle, stretch), []
                aboard = [ride for ride in aboard if ride[0] > start]
                load = sum(ride[1] for ride in aboard)
                fits = load + weight <= seats
                if fits and weight:
                    aboard.append((end, weight))
                    load += weight
                accepted.append(fits)
                passengers.append(load)
            columns = [batch.column(0), batch.column(2), batch.column(3), pa.array(accepted, pa.bool_()), pa.array(passengers, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["vehicle_id", "ride_id", "start_time", "accepted", "passengers"])

    placed = _stretches(ride_weights(rides), seats).repartition("vehicle_id", "stretch")
    ordered = placed.sortWithinPartitions("vehicle_id", "stretch", "start_time", "ride_id")
    return ordered.select("vehicle_id", "stretch", "ride_id", "start_time", "end_time", "_w").mapInArrow(decide, _RESULT)
