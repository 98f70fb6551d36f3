"""Ride admission, the history of players' teams and summaries that new files extend."""

import random

import pytest
from pyspark.sql import functions as F

from stratum.operators import graph as graph_ops
from stratum.operators.admission import admit_rides
from stratum.plans import clickstream, graph, intervals
from stratum.session import run_folder
from stratum.sinks.catalog import new_table_name
from stratum.sources.clickstream import CONTINUED_SUMMARY_SQL
from stratum.sources.tables import read_table

from .oracle import assert_same, duck

RIDE = "ride_id long, vehicle_id long, num_passengers int, start_time int, end_time int"


def _admitted(rides, seats):
    """Every earlier ride of the vehicle is looked at again for each decision."""
    taken, found = [], set()
    for ride, vehicle, people, start, end in sorted(set(rides), key=lambda r: (r[3], r[0])):
        weight = (people or 0) if end > start else 0
        load = sum(w for v, e, w in taken if v == vehicle and e > start)
        fits = load + weight <= seats
        if fits:
            taken.append((vehicle, end, weight))
            load += weight
        found.add((vehicle, ride, start, fits, load))
    return found


def test_a_refused_ride_leaves_its_places_free(spark):
    # Made-up rides: the second doesn't fit, the third takes its place, the fourth starts as the first ends.
    rows = [(1, 7, 3, 0, 10), (2, 7, 2, 1, 30), (3, 7, 1, 2, 20), (4, 7, 3, 10, 12), (5, 7, 9, 40, 41), (6, 7, None, 41, 40)]
    found = {tuple(r)[1:] for r in admit_rides(spark.createDataFrame(rows + rows[:2], RIDE)).collect()}
    assert found == {(1, 0, True, 3), (2, 1, False, 3), (3, 2, True, 4), (4, 10, True, 4), (5, 40, False, 0), (6, 41, True, 0)}


def test_admission_matches_a_plain_loop(spark, data_dir):
    # Made-up rides: one vehicle is always busy, the others have breaks.
    rng = random.Random(5)
    rows = []
    for ride in range(3000):
        vehicle, start = rng.choice([1, 1, 1, 2, 3, 4]), rng.randrange(2000)
        rows.append((ride, vehicle, rng.choice([None, 0, 1, 1, 2, 3, 4, 6]), start, start + rng.randrange(-1, 25)))
    for seats in (1, 4):
        assert {tuple(r) for r in admit_rides(spark.createDataFrame(rows, RIDE), seats).collect()} == _admitted(rows, seats)
    folder = f"{data_dir}/odd"
    stored = [tuple(r) for r in read_table(spark, folder, "rides").select(*[c.split()[0] for c in RIDE.split(", ")]).collect()]
    assert {tuple(r) for r in intervals.ride_admission(spark, folder).collect()} == _admitted(stored, 4)


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
def test_jobs_match_sql(spark, data_dir, folder_name):
    folder = f"{data_dir}/{folder_name}"
    con = duck(folder)
    assert assert_same(graph.player_team_history(spark, folder), con, graph_ops.TEAM_STINTS_SQL)
    assert assert_same(clickstream.continued_summary(spark, folder), con, CONTINUED_SUMMARY_SQL)


def test_a_return_to_a_team_is_a_new_stint(spark):
    # Made-up games: the player leaves team 1 for a game and returns; one row repeats, one game is unknown.
    games = spark.createDataFrame([(g, f"2023-01-0{g}") for g in (1, 2, 3, 4, 4)], "game_id long, day string")
    games = games.select("game_id", F.to_date("day").alias("game_date_est"))
    rows = [(5, 1, 1), (5, 1, 1), (5, 2, 2), (5, 3, 1), (5, 4, 1), (5, 9, 3)]
    stints = graph_ops.team_stints(spark.createDataFrame(rows, "player_id long, game_id long, team_id long"), games)
    found = {(r.stint, r.team_id, r.first_game_date.day, r.last_game_date.day, r.games) for r in stints.collect()}
    assert found == {(1, 1, 1, 1, 1), (2, 2, 2, 2, 1), (3, 1, 3, 4, 2)}


def test_a_rerun_adds_no_team_edge_twice(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    location = f"{run_folder(spark)}/{graph.DATABASE}.db"
    vertices, edges, history = (new_table_name(spark, graph.DATABASE, location, name) for name in ("vertices", "edges", "history"))
    graph.store_graph(spark, folder, vertices, edges)
    before = spark.table(edges).count()
    for _ in range(2):
        graph.store_team_history(spark, folder, history, edges)
        added = spark.table(edges).where("edge_type = 'plays_on'")
        pairs = spark.table(history).select("player_id", "team_id").distinct().count()
        assert added.count() == added.select(*graph_ops.EDGE_KEY).distinct().count() == pairs > 0
        assert spark.table(edges).count() == before + pairs


def test_loading_files_again_changes_nothing(spark):
    # Made-up clicks: two files of one month, then a third month; the first file arrives again.
    schema = "source_file string, resource string, internal string, count int"
    first = spark.createDataFrame([("c-2023-01-0.tsv", "a", "link", 5), ("c-2023-01-1.tsv", "a", "other", None)], schema)
    second = spark.createDataFrame([("c-2023-01-0.tsv", "a", "link", 5), ("c-2023-02.tsv", "a", "external", 7), ("c-2023-02.tsv", None, None, None)], schema)
    table = new_table_name(spark, clickstream.DATABASE, f"{run_folder(spark)}/{clickstream.DATABASE}.db", "summaries")
    for rows in (first, second, second, first):
        clickstream.add_file_summaries(spark, rows, table)
    found = {tuple(r) for r in clickstream.ops.whole_period_totals(spark.table(table)).collect()}
    assert found == {("a", 2, 12, 3, 7, 5), (None, 1, None, 1, None, None)}
