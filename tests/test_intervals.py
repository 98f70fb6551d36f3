import pytest

from stratum.operators import intervals as ops
from stratum.plans import intervals as jobs

from .oracle import assert_same, duck

# The six-ride example: peak 6, ride 3 starts as ride 1 ends.
SIX_RIDES = [
    (1, 1, 2, 100, 180),
    (1, 2, 4, 120, 160),
    (1, 3, 1, 180, 240),
    (1, 4, 2, 200, 280),
    (1, 5, 1, 240, 380),
    (1, 6, 1, 250, 300),
]
SCHEMA = "vehicle_id bigint, ride_id bigint, num_passengers int, start_time int, end_time int"


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_occupancy_matches_brute_force_sql(spark, data_dir, folder_name):
    folder = f"{data_dir}/{folder_name}"
    con = duck(folder)
    assert assert_same(jobs.occupancy_at_start(spark, folder), con, ops.OCCUPANCY_AT_START_SQL)
    assert_same(jobs.capacity_check(spark, folder), con, ops.CAPACITY_CHECK_SQL)


@pytest.mark.parametrize("bucket", [1, 30, 1440])
def test_six_rides(spark, bucket):
    rides = spark.createDataFrame(SIX_RIDES, SCHEMA)
    loads = ops.occupancy_at_start(rides, bucket_minutes=bucket)
    assert [r.passengers for r in loads.orderBy("ride_id").collect()] == [2, 6, 1, 3, 3, 4]
    assert ops.capacity_check(loads, 4).first().satisfiable is False
    assert ops.capacity_check(loads, 7).first().satisfiable is True


def test_empty_ride_and_ties(spark):
    rides = spark.createDataFrame([(1, 1, 3, 10, 10), (1, 2, 2, 10, 20), (1, 3, 1, 10, 15), (1, 4, None, 12, 30)], SCHEMA)
    got = {r.ride_id: r.passengers for r in ops.occupancy_at_start(rides).collect()}
    assert got == {1: 0, 2: 2, 3: 3, 4: 3}


def test_capacity_by_seats(spark, sf01):
    assert assert_same(jobs.capacity_by_seats(spark, sf01), duck(sf01), ops.CAPACITY_BY_SEATS_SQL)
    rides = spark.createDataFrame(SIX_RIDES, SCHEMA)
    got = {(r.seats, r.satisfiable) for r in ops.capacity_by_seats(ops.occupancy_at_start(rides)).collect()}
    assert got == {(4, False), (7, True)}


def test_single_car_without_keys(spark):
    rides = spark.createDataFrame([r[1:] for r in SIX_RIDES], "ride_id bigint, num_passengers int, start_time int, end_time int")
    loads = ops.occupancy_at_start(rides, keys=())
    assert [r.passengers for r in loads.orderBy("ride_id").collect()] == [2, 6, 1, 3, 3, 4]
    assert tuple(ops.capacity_check(loads, 7, keys=()).first()) == (6, True)
    empty = spark.createDataFrame([], "ride_id bigint, num_passengers int, start_time int, end_time int")
    assert tuple(ops.capacity_check(ops.occupancy_at_start(empty, keys=()), 4, keys=()).first()) == (0, True)
