"""Load on board for weighted half-open intervals (rides of a vehicle).

A ride ``[start, end)`` with weight w adds +w at ``start`` and -w at ``end``.
The load at a pickup is the running sum of those deltas in (time, drop-offs
first, ride id) order, so a ride ending at a minute is off board for a ride
starting then and tied pickups count in ride-id order.

A busy vehicle would put all its rides in one window partition, so the sweep
runs per (vehicle, time bucket), an hour by default: each bucket's running
sum starts from an opening balance, the sum of the deltas of the vehicle's
earlier buckets.  Bucket totals are one small aggregate, so no task ever
holds a whole vehicle's history.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def ride_weights(rides: DataFrame, weight: str = "num_passengers", keys: Sequence[str] = ("vehicle_id",)) -> DataFrame:
    """Distinct rides with their weight: 0 when NULL or when the ride ends at or before it starts."""
    distinct = rides.select(*keys, "ride_id", "start_time", "end_time", weight).dropDuplicates(["ride_id"])
    w = F.when(F.col("end_time") > F.col("start_time"), F.coalesce(F.col(weight), F.lit(0))).otherwise(F.lit(0))
    return distinct.withColumn("_w", w.cast("bigint"))


def occupancy_at_start(
    rides: DataFrame,
    keys: Sequence[str] = ("vehicle_id",),
    weight: str = "num_passengers",
    bucket_minutes: int = 60,
) -> DataFrame:
    """Passengers on board at each pickup: keys, ride_id, start_time, passengers.

    ``bucket_minutes`` bounds the largest sort: one vehicle's ride ends and
    pickups within one bucket.  The opening-balance table has one row per
    vehicle and bucket with activity.
    """
    keys = list(keys)
    weighted = ride_weights(rides, weight, keys)
    events = F.array(
        F.struct(F.col("start_time").alias("_t"), F.lit(1).alias("_kind"), F.col("_w").alias("_delta")),
        F.struct(F.col("end_time").alias("_t"), F.lit(0).alias("_kind"), (-F.col("_w")).alias("_delta")),
    )
    deltas = (
        weighted.select(*keys, "ride_id", "start_time", "_w", F.explode(events).alias("_e"))
        .filter((F.col("_e._kind") == 1) | (F.col("_w") > 0))
        .select(*keys, "ride_id", "start_time", "_e._t", "_e._kind", "_e._delta")
        .withColumn("_bucket", F.floor(F.col("_t") / F.lit(bucket_minutes)))
    )
    opening = (
        deltas.groupBy(*keys, "_bucket")
        .agg(F.sum("_delta").alias("_bucket_total"))
        .withColumn(
            "_opening",
            F.coalesce(
                F.sum("_bucket_total").over(
                    Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
                ),
                F.lit(0),
            ),
        )
        .drop("_bucket_total")
    )
    w = Window.partitionBy(*keys, "_bucket").orderBy("_t", "_kind", "ride_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    swept = deltas.join(opening, [*keys, "_bucket"]).withColumn(
        "passengers", (F.col("_opening") + F.sum("_delta").over(w)).cast("bigint")
    )
    return swept.filter(F.col("_kind") == 1).select(*keys, "ride_id", "start_time", "passengers")


def capacity_check(loads: DataFrame, seats: int = 7, keys: Sequence[str] = ("vehicle_id",)) -> DataFrame:
    """Per vehicle: the peak load and whether it fits in ``seats``.

    Without keys the whole input is one vehicle; empty input then has peak 0
    and is satisfiable.
    """
    return loads.groupBy(*keys).agg(F.coalesce(F.max("passengers"), F.lit(0).cast("bigint")).alias("peak")).withColumn(
        "satisfiable", F.col("peak") <= F.lit(seats)
    )


def capacity_by_seats(loads: DataFrame, seats: Sequence[int] = (4, 7), keys: Sequence[str] = ("vehicle_id",)) -> DataFrame:
    """Per vehicle and seat count: the peak load and whether it fits."""
    peaks = loads.groupBy(*keys).agg(F.max("passengers").alias("peak"))
    options = F.array(*[F.lit(int(n)) for n in seats])
    return peaks.select(*keys, F.explode(options).alias("seats"), "peak").withColumn(
        "satisfiable", F.col("peak") <= F.col("seats")
    )


def overload_periods(
    rides: DataFrame, seats: int = 7, keys: Sequence[str] = ("vehicle_id",), weight: str = "num_passengers"
) -> DataFrame:
    """When a vehicle's load stays above ``seats``: keys, period_start, period_end (the minute after the
    last), the peak load and the excess passengers summed over the minutes.

    Changes of load are summed by minute before they are ordered, so a busy vehicle's window holds one row
    for each minute with a change, however many rides it has.
    """
    keys = list(keys)
    weighted = ride_weights(rides, weight, keys).where("_w > 0")
    ends = F.array(
        F.struct(F.col("start_time").alias("minute"), F.col("_w").alias("change")),
        F.struct(F.col("end_time").alias("minute"), (-F.col("_w")).alias("change")),
    )
    changes = weighted.select(*keys, F.explode(ends).alias("e")).select(*keys, "e.*")
    changes = changes.groupBy(*keys, "minute").agg(F.sum("change").alias("change"))

    in_order = Window.partitionBy(*keys).orderBy("minute")
    loads = changes.select(*keys, "minute", F.lead("minute").over(in_order).alias("until"), F.sum("change").over(in_order).alias("load"))
    over = F.col("load") > seats
    begins = F.when(over & ~F.coalesce(F.lag(over).over(in_order), F.lit(False)), F.col("minute"))
    periods = loads.withColumn("begins", begins).withColumn("period_start", F.max("begins").over(in_order)).where(over)
    excess = (F.col("load") - seats) * (F.col("until") - F.col("minute"))
    return periods.groupBy(*keys, "period_start").agg(
        F.max("until").alias("period_end"), F.max("load").alias("peak"), F.sum(excess).alias("excess_passenger_minutes")
    )


# Check SQL over ``rides``: the load at each pickup as a brute-force
# interval self-join, straight from the definition.
_RIDES_CTE = """
WITH r AS (
  SELECT DISTINCT ride_id, vehicle_id, num_passengers, start_time, end_time FROM rides
), w AS (
  SELECT *, CASE WHEN end_time > start_time THEN coalesce(num_passengers, 0) ELSE 0 END AS wt FROM r
), loads AS (
  SELECT a.vehicle_id, a.ride_id, a.start_time, CAST(coalesce(sum(b.wt), 0) AS BIGINT) AS passengers
  FROM w a LEFT JOIN w b ON a.vehicle_id = b.vehicle_id
   AND (b.start_time < a.start_time OR (b.start_time = a.start_time AND b.ride_id <= a.ride_id))
   AND b.end_time > a.start_time
  GROUP BY a.vehicle_id, a.ride_id, a.start_time
)
"""

OCCUPANCY_AT_START_SQL = _RIDES_CTE + "SELECT vehicle_id, ride_id, start_time, passengers FROM loads"

CAPACITY_CHECK_SQL = _RIDES_CTE + """
SELECT vehicle_id, max(passengers) AS peak, max(passengers) <= 7 AS satisfiable FROM loads GROUP BY vehicle_id
"""

OCCUPANCY_STREAM_SQL = _RIDES_CTE + """
SELECT vehicle_id, ride_id, start_time, passengers,
       max(passengers) OVER (PARTITION BY vehicle_id ORDER BY start_time, ride_id
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) <= 7 AS ok
FROM loads
"""

CAPACITY_BY_SEATS_SQL = _RIDES_CTE + """
SELECT vehicle_id, seats, max(passengers) AS peak, max(passengers) <= seats AS satisfiable
FROM loads, (SELECT 4 AS seats UNION ALL SELECT 7) s GROUP BY vehicle_id, seats
"""

# The load of every single minute, then runs of minutes above the seats.
OVERLOAD_PERIODS_SQL = """
WITH r AS (SELECT DISTINCT ride_id, vehicle_id, num_passengers, start_time, end_time FROM rides),
minutes AS (
  SELECT vehicle_id, CAST(m AS INTEGER) AS minute, CAST(sum(num_passengers) AS BIGINT) AS load
  FROM (SELECT vehicle_id, num_passengers, unnest(range(start_time, end_time)) AS m FROM r)
  GROUP BY vehicle_id, m HAVING sum(num_passengers) > 7
), runs AS (
  SELECT *, minute - row_number() OVER (PARTITION BY vehicle_id ORDER BY minute) AS run FROM minutes
)
SELECT vehicle_id, min(minute) AS period_start, max(minute) + 1 AS period_end, max(load) AS peak,
       CAST(sum(load - 7) AS BIGINT) AS excess_passenger_minutes
FROM runs GROUP BY vehicle_id, run
"""
