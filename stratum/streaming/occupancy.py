"""Live vehicle occupancy over a stream of ride records in log order.

Rides are read with ``applyInPandasWithState``.  The state holds for each
vehicle the rides not yet reported (pending), the reported rides still on
board (active) and whether its seats were ever exceeded.  The watermark trails
the largest pickup time by the allowed lateness; once it passes a pending
ride's pickup, no ride that could change its load can still arrive, so pending
rides below the watermark are reported in (start_time, ride_id) order, finished
rides are evicted, and the vehicle's ``ok`` flag turns false for good once a
load exceeds the seats.  State is bounded by the rides within the lateness
window and the vehicles with exceeded seats, not by history.

Vehicles are dealt into a fixed number of groups, each worked through at once:
a call for every vehicle would cost far more than its few rides.

A record arriving with a pickup below the watermark that was already
reported through is late and dropped; repeated records of a pending ride
collapse on ``ride_id``.  An event-time timeout wakes groups that get no new
rows when the watermark moves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState

OUTPUT_SCHEMA = T.StructType(
    [
        T.StructField("vehicle_id", T.LongType()),
        T.StructField("ride_id", T.LongType()),
        T.StructField("start_time", T.IntegerType()),
        T.StructField("passengers", T.LongType()),
        T.StructField("ok", T.BooleanType()),
    ]
)

STATE_SCHEMA = T.StructType(
    [
        T.StructField("pending_vehicles", T.ArrayType(T.LongType())),
        T.StructField("pending_ride_ids", T.ArrayType(T.LongType())),
        T.StructField("pending_starts", T.ArrayType(T.IntegerType())),
        T.StructField("pending_ends", T.ArrayType(T.IntegerType())),
        T.StructField("pending_weights", T.ArrayType(T.LongType())),
        T.StructField("active_vehicles", T.ArrayType(T.LongType())),
        T.StructField("active_ends", T.ArrayType(T.IntegerType())),
        T.StructField("active_weights", T.ArrayType(T.LongType())),
        T.StructField("exceeded_vehicles", T.ArrayType(T.LongType())),
        T.StructField("reported_through_ms", T.LongType()),
    ]
)

#: Groups that vehicles are dealt into.  A stream's checkpoint holds its state by group, so the number stays.
VEHICLE_GROUPS = 1024

_MS_PER_MINUTE = 60_000


_RIDE = ["vehicle_id", "ride_id", "start_time", "end_time", "num_passengers"]
_ON_BOARD = ["vehicle_id", "end_time", "num_passengers"]


def loads_at_pickup(ready: pd.DataFrame, on_board: pd.DataFrame) -> np.ndarray:
    """Passengers on board at each pickup, given the rides in order of vehicle and pickup and those on board before.

    All that have boarded so far, less all whose ride has ended; a ride that has ended by a pickup began
    before it, so later rides don't disturb the second sum.  Vehicles follow each other on one time line:
    those before have let everyone off.
    """
    known = pd.concat([on_board, ready])
    vehicles = np.unique(known["vehicle_id"])

    def on_line(rides: pd.DataFrame, time: str) -> np.ndarray:
        return (np.searchsorted(vehicles, rides["vehicle_id"]) << 33) + rides[time].to_numpy()

    ends = on_line(known, "end_time")
    order = np.argsort(ends)
    left = np.append(0, np.cumsum(known["num_passengers"].to_numpy()[order]))
    before = on_board.sort_values("vehicle_id")
    stayed = np.append(0, np.cumsum(before["num_passengers"].to_numpy()))[np.searchsorted(before["vehicle_id"], ready["vehicle_id"], "right")]
    return stayed + np.cumsum(ready["num_passengers"].to_numpy()) - left[np.searchsorted(ends[order], on_line(ready, "start_time"), "right")]


def occupancy_updates(seats: int):
    """The state function for ``applyInPandasWithState``, for a group of vehicles."""

    def update(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        *held, exceeded, reported_through = state.get if state.exists else (*[[]] * 9, None)
        rides = [pd.DataFrame(dict(zip(_RIDE, held[:5], strict=True)), dtype="int64")]
        on_board = pd.DataFrame(dict(zip(_ON_BOARD, held[5:], strict=True)), dtype="int64")
        for pdf in batches:
            new = pdf[_RIDE].fillna({"num_passengers": 0}).astype("int64")
            new.loc[new["end_time"] <= new["start_time"], "num_passengers"] = 0
            if reported_through is not None:
                new = new[new["start_time"] * _MS_PER_MINUTE >= reported_through]
            rides.append(new)
        known = pd.concat(rides).drop_duplicates(["vehicle_id", "ride_id"], keep="last").sort_values(["vehicle_id", "start_time", "ride_id"])

        watermark = state.getCurrentWatermarkMs()
        is_ready = known["start_time"] * _MS_PER_MINUTE < watermark
        ready, waiting = known[is_ready], known[~is_ready]
        load = loads_at_pickup(ready, on_board)
        vehicles = ready["vehicle_id"].to_numpy()
        exceeds = np.append(0, np.cumsum(load > seats))
        ok = (exceeds[1:] == exceeds[np.searchsorted(vehicles, vehicles)]) & ~np.isin(vehicles, exceeded)
        exceeded = np.union1d(np.array(exceeded, np.int64), vehicles[load > seats])

        reported_through = watermark if reported_through is None else max(reported_through, watermark)
        on_board = pd.concat([on_board, ready[_ON_BOARD]])
        on_board = on_board[(on_board["end_time"] * _MS_PER_MINUTE > reported_through) & (on_board["num_passengers"] > 0)]
        state.update((*(waiting[c].tolist() for c in _RIDE), *(on_board[c].tolist() for c in _ON_BOARD), exceeded.tolist(), reported_through))
        if len(waiting):
            state.setTimeoutTimestamp(max(int(waiting["start_time"].min()) * _MS_PER_MINUTE, watermark) + 1)
        if len(ready):
            columns = (vehicles, ready["ride_id"].to_numpy(), ready["start_time"].to_numpy(), load, ok)
            yield pd.DataFrame(dict(zip(OUTPUT_SCHEMA.names, columns, strict=True)))

    return update


def live_occupancy(rides: DataFrame, seats: int = 7, lateness_minutes: int = 4320) -> DataFrame:
    """Streaming occupancy: one row per counted ride with its load and the vehicle's ``ok`` flag."""
    timed = rides.select(
        "vehicle_id",
        "ride_id",
        "start_time",
        "end_time",
        "num_passengers",
        F.pmod(F.xxhash64("vehicle_id"), F.lit(VEHICLE_GROUPS)).alias("vehicle_group"),
        F.timestamp_seconds(F.col("start_time").cast("bigint") * 60).alias("_pickup"),
    ).withWatermark("_pickup", f"{lateness_minutes + 1} minutes")
    return timed.groupBy("vehicle_group").applyInPandasWithState(
        occupancy_updates(seats),
        OUTPUT_SCHEMA,
        STATE_SCHEMA,
        "append",
        "EventTimeTimeout",
    )
