"""Streaming jobs on small made-up arrivals, landed one file at a time."""

import datetime as dt
import os
import tempfile

from pyspark.sql import types as T

from stratum.sources.clickstream import DUMP_SCHEMA
from stratum.streaming import clickstream as click_stream
from stratum.streaming import daily
from stratum.streaming.occupancy import live_occupancy
from stratum.streaming.runner import drain, start_to_files

RIDES = T.StructType(
    [
        T.StructField("ride_id", T.LongType()),
        T.StructField("vehicle_id", T.LongType()),
        T.StructField("num_passengers", T.IntegerType()),
        T.StructField("start_time", T.IntegerType()),
        T.StructField("end_time", T.IntegerType()),
    ]
)
EVENTS = T.StructType([T.StructField("user_id", T.LongType()), T.StructField("event_time", T.StringType())])


def _land(spark, rows, schema, landing, name):
    staged = os.path.join(landing + "-staging", name)
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(staged)
    os.makedirs(landing, exist_ok=True)
    for f in os.listdir(staged):
        if f.endswith(".parquet"):
            os.rename(os.path.join(staged, f), os.path.join(landing, f"{name}-{f}"))


def _run(spark, make, sink, checkpoint):
    drain(start_to_files(make(), sink, checkpoint))


def test_live_occupancy_six_rides_with_restart(spark):
    base = tempfile.mkdtemp(prefix="rides-stream-")
    landing, sink, checkpoint = (os.path.join(base, d) for d in ("in", "out", "ck"))

    def make():
        stream = spark.readStream.schema(RIDES).option("maxFilesPerTrigger", 1).parquet(landing)
        return live_occupancy(stream, seats=4, lateness_minutes=60)

    # The six-ride example (peak 6), in two arrivals, then a run stop and restart.
    _land(spark, [(1, 1, 2, 100, 180), (2, 1, 4, 120, 160), (3, 1, 1, 180, 240)], RIDES, landing, "a")
    _run(spark, make, sink, checkpoint)
    _land(spark, [(4, 1, 2, 200, 280), (5, 1, 1, 240, 380), (6, 1, 1, 250, 300), (2, 1, 4, 120, 160)], RIDES, landing, "b")
    _run(spark, make, sink, checkpoint)
    # Made-up closing ride on its own vehicle, far later, so every real ride becomes final.
    _land(spark, [(99, 9, 1, 10_000, 10_001)], RIDES, landing, "c")
    _run(spark, make, sink, checkpoint)
    # A record far below the watermark arrives late and is dropped.
    _land(spark, [(7, 1, 3, 150, 400)], RIDES, landing, "d")
    _run(spark, make, sink, checkpoint)

    rows = sorted(tuple(r) for r in spark.read.parquet(sink).collect())
    assert rows == [
        (1, 1, 100, 2, True),
        (1, 2, 120, 6, False),
        (1, 3, 180, 1, False),
        (1, 4, 200, 3, False),
        (1, 5, 240, 3, False),
        (1, 6, 250, 4, False),
    ]


def test_live_occupancy_works_through_many_vehicles_at_once(spark):
    base = tempfile.mkdtemp(prefix="vehicles-stream-")
    landing, sink, checkpoint = (os.path.join(base, d) for d in ("in", "out", "ck"))
    # Made-up rides: two of each vehicle, which overlap on every other one; the last closes them all.
    rides = [(2 * v + i, v, 3, 100 + 10 * i, 105 + 10 * i + v % 2 * 10) for v in range(3000) for i in range(2)]
    _land(spark, [*rides, (-1, -1, 1, 10_000, 10_001)], RIDES, landing, "a")
    query = start_to_files(live_occupancy(spark.readStream.schema(RIDES).parquet(landing), seats=4, lateness_minutes=60), sink, checkpoint)
    drain(query)
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] < 1500
    rows = {r.ride_id: (r.vehicle_id, r.passengers, r.ok) for r in spark.read.parquet(sink).collect()}
    assert rows == {2 * v + i: (v, 6, False) if i and v % 2 else (v, 3, True) for v in range(3000) for i in range(2)}


def test_daily_counts_stream_final_days_and_lateness(spark):
    base = tempfile.mkdtemp(prefix="events-stream-")
    landing, sink, checkpoint = (os.path.join(base, d) for d in ("in", "out", "ck"))

    def make():
        stream = spark.readStream.schema(EVENTS).option("maxFilesPerTrigger", 1).parquet(landing)
        return daily.daily_event_counts(stream)

    # Made-up events: two days, a repeat, a NULL user, then a jump of ten days.
    _land(spark, [(1, "2023-01-01 10:00:00"), (1, "2023-01-01 10:00:00"), (None, "2023-01-01 11:00:00")], EVENTS, landing, "a")
    _land(spark, [(2, "2023-01-02 09:00:00.25"), (3, None)], EVENTS, landing, "b")
    _land(spark, [(4, "2023-01-12 08:00:00")], EVENTS, landing, "c")
    # Within four days of the latest day: kept.  More than four days older: may be dropped.
    _land(spark, [(5, "2023-01-09 23:00:00"), (6, "2023-01-02 12:00:00")], EVENTS, landing, "d")
    _land(spark, [(7, "2023-01-30 00:00:00")], EVENTS, landing, "e")
    _run(spark, make, sink, checkpoint)
    rows = spark.read.parquet(sink).collect()
    got = {r.date: r.total for r in rows}
    assert len(rows) == len(got)
    late_day = got.pop(dt.date(2023, 1, 2))
    assert late_day in (1, 2)
    assert got == {dt.date(2023, 1, 1): 2, dt.date(2023, 1, 9): 1, dt.date(2023, 1, 12): 1}


def test_daily_active_users_counts_each_user_once(spark):
    base = tempfile.mkdtemp(prefix="users-stream-")
    landing, sink, checkpoint = (os.path.join(base, d) for d in ("in", "out", "ck"))

    def make():
        stream = spark.readStream.schema(EVENTS).option("maxFilesPerTrigger", 1).parquet(landing)
        return daily.daily_active_users(stream)

    _land(spark, [(1, "2023-01-01 10:00:00"), (1, "2023-01-01 12:00:00"), (2, "2023-01-01 13:00:00")], EVENTS, landing, "a")
    _run(spark, make, sink, checkpoint)
    _land(spark, [(1, "2023-01-01 23:59:59"), (1, "2023-01-02 00:00:00")], EVENTS, landing, "b")
    _land(spark, [(9, "2023-02-01 00:00:00")], EVENTS, landing, "c")
    _run(spark, make, sink, checkpoint)
    rows = spark.read.parquet(sink).collect()
    assert sorted((r.date, r.users) for r in rows) == [(dt.date(2023, 1, 1), 2), (dt.date(2023, 1, 2), 1)]


def test_dump_stream_loads_each_file_once(spark):
    base = tempfile.mkdtemp(prefix="dump-stream-")
    landing, sink, checkpoint = (os.path.join(base, d) for d in ("in", "out", "ck"))

    def make():
        return click_stream.loaded_rows(click_stream.dump_stream(spark, landing))

    _land(spark, [("m1", 1, "a\tb\tlink\t5"), ("m1", 2, "bad line")], DUMP_SCHEMA, landing, "m1")
    _run(spark, make, sink, checkpoint)
    _run(spark, make, sink, checkpoint)
    _land(spark, [("m2", 1, "c\td\texternal\t\\N")], DUMP_SCHEMA, landing, "m2")
    _run(spark, make, sink, checkpoint)
    rows = sorted(tuple(r) for r in spark.read.parquet(sink).collect())
    assert rows == [("m1", 1, "a", "b", "link", 5), ("m2", 1, "c", "d", "external", None)]


def test_daily_counts_keep_an_event_almost_four_days_late(spark):
    base = tempfile.mkdtemp(prefix="late-events-")
    landing, sink, checkpoint = (os.path.join(base, d) for d in ("in", "out", "ck"))

    def make():
        stream = spark.readStream.schema(EVENTS).option("maxFilesPerTrigger", 1).parquet(landing)
        return daily.daily_event_counts(stream)

    # Made-up events: the last but one is 3 days and 23 hours older than the latest before it.
    for name, rows in zip("abcde", [[(1, "2023-01-10 22:00:00")], [(2, "2023-01-10 22:00:00")], [(3, "2023-01-10 22:00:00")], [(4, "2023-01-06 23:00:00")], [(5, "2023-02-20 00:00:00")]], strict=True):
        _land(spark, rows, EVENTS, landing, name)
    _run(spark, make, sink, checkpoint)
    assert {r.date: r.total for r in spark.read.parquet(sink).collect()} == {dt.date(2023, 1, 6): 1, dt.date(2023, 1, 10): 3}
