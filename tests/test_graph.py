import json

import pytest

from stratum.operators import graph as ops
from stratum.operators import quality
from stratum.plans import graph as jobs

from .oracle import assert_same, duck, spark_rows, sql_rows


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_graph_matches_sql(spark, data_dir, folder_name):
    folder = f"{data_dir}/{folder_name}"
    con = duck(folder)
    assert assert_same(jobs.game_vertices(spark, folder), con, ops.GAME_VERTICES_SQL)
    assert assert_same(jobs.player_vertices(spark, folder), con, ops.PLAYER_VERTICES_SQL)
    assert assert_same(jobs.team_vertices(spark, folder), con, ops.TEAM_VERTICES_SQL)
    assert assert_same(jobs.cooccurrence_edges(spark, folder), con, ops.COOCCURRENCE_EDGES_SQL)
    assert assert_same(jobs.teammate_game_counts(spark, folder), con, ops.TEAMMATE_GAME_COUNTS_SQL)
    assert assert_same(jobs.best_game_points(spark, folder), con, ops.BEST_GAME_POINTS_SQL, ordered=True)
    assert_same(jobs.box_score_key_violations(spark, folder), con, quality.KEY_VIOLATIONS_SQL)


def test_participation_edges_one_per_pair(spark, sf01):
    con = duck(sf01)
    edges = jobs.participation_edges(spark, sf01)
    keys = [r[:5] for r in spark_rows(edges)]
    assert len(keys) == len(set(keys))
    want = sql_rows(con, "SELECT DISTINCT CAST(player_id AS VARCHAR), 'player', CAST(game_id AS VARCHAR), 'game', 'played_in' FROM game_details")
    assert sorted(keys) == sorted(want)
    props = json.loads(edges.first().properties)
    assert set(props) == {"start_position", "pts", "team_id", "team_abbreviation"}


def test_property_graph_build(spark, sf01):
    con = duck(sf01)
    vertices = jobs.property_graph_build(spark, sf01)
    want = sql_rows(con, ops.GAME_VERTICES_SQL) + sql_rows(con, ops.PLAYER_VERTICES_SQL) + sql_rows(con, ops.TEAM_VERTICES_SQL)
    assert sorted(spark_rows(vertices)) == sorted(want)


def test_hand_worked_game(spark):
    rows = [
        (1, 10, "p1", 1, "A", "F", 10),
        (1, 10, "p1", 1, "A", "F", 10),
        (1, 20, "p2", 1, "A", None, 4),
        (1, 30, "p3", 2, "B", "C", 6),
    ]
    details = spark.createDataFrame(
        rows, "game_id bigint, player_id bigint, player_name string, team_id bigint, team_abbreviation string, start_position string, pts int"
    )
    assert ops.participation_edges(details).count() == 3
    co = ops.cooccurrence_edges(details).groupBy("edge_type").count().collect()
    assert {r.edge_type: r["count"] for r in co} == {"shares_team": 2, "plays_against": 4}
    p1 = json.loads(ops.player_vertices(details).filter("identifier = '10'").first().properties)
    assert (p1["num_games"], p1["total_points"], p1["teams"]) == (2, 20, [1])
    counts = ops.neighbor_properties(ops.player_vertices(details), ops.cooccurrence_edges(details)).collect()
    assert len(counts) == 6 and {r.games for r in counts} == {"1"}


def test_participation_edges_match_sql(spark, odd):
    assert assert_same(jobs.participation_edges(spark, odd), duck(odd), ops.PARTICIPATION_EDGES_SQL)


def test_cooccurrence_is_symmetric(spark, odd):
    edges = {
        (r.subject_identifier, r.object_identifier, r.edge_type): json.loads(r.properties)
        for r in jobs.cooccurrence_edges(spark, odd).collect()
    }
    for (s, o, t), p in edges.items():
        q = edges[(o, s, t)]
        assert (q["num_games"], q["subject_points"], q["object_points"]) == (p["num_games"], p["object_points"], p["subject_points"])


def test_pairs_of_players_are_spread_over_all_tasks(spark):
    rows = [(p, g, 1 + p % 2, p) for g in range(3) for p in range(6)]
    edges = ops.cooccurrence_edges(spark.createDataFrame(rows, "player_id long, game_id long, team_id long, pts int"))
    assert edges.count() == 30
    assert "REPARTITION_BY_NUM" in edges._jdf.queryExecution().executedPlan().toString()


def test_games_together_are_counted_in_all_tasks(spark):
    rows = [(p, g, 1 + p % 2, p, f"player {p}") for g in range(3) for p in range(4)]
    details = spark.createDataFrame(rows, "player_id long, game_id long, team_id long, pts int, player_name string")
    counts = ops.neighbor_properties(ops.player_vertices(details), ops.cooccurrence_edges(details))
    assert {(r.player, r.games) for r in counts.collect()} == {(f"player {p}", "3") for p in range(4)}
    assert "REPARTITION_BY_NUM" in counts._jdf.queryExecution().executedPlan().toString()


def test_tasks_for_pairs_of_players_grow_with_the_rows(spark, monkeypatch):
    monkeypatch.setattr(ops, "ROWS_OF_PAIRS", 2)
    rows = [(p, g, 1 + p % 2, p, f"player {p}") for g in range(20) for p in range(6)]
    details = spark.createDataFrame(rows, "player_id long, game_id long, team_id long, pts int, player_name string")
    counts = ops.neighbor_properties(ops.player_vertices(details), ops.cooccurrence_edges(details))
    assert ", 60), REPARTITION_BY_NUM" in counts._jdf.queryExecution().executedPlan().toString()
    assert sorted((r.player, r.games) for r in counts.collect()) == [(f"player {p}", "20") for p in range(6) for _ in range(5)]
