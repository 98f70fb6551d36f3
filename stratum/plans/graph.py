"""Property-graph jobs over the stored ``games``, ``game_details`` and ``teams`` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.functions.json import json_field
from stratum.operators import graph as ops
from stratum.operators import quality
from stratum.operators.traversal import hops_from
from stratum.session import run_folder
from stratum.sinks.catalog import new_table_name, stored_partitions, write_partition
from stratum.sources.tables import read_table

DATABASE = "stratum_tables"


def _details(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "game_details")


def game_vertices(spark: SparkSession, root: str) -> DataFrame:
    """One vertex per game with its score and winner."""
    return ops.game_vertices(read_table(spark, root, "games"))


def player_vertices(spark: SparkSession, root: str) -> DataFrame:
    """One vertex per player from every box-score row."""
    return ops.player_vertices(_details(spark, root))


def team_vertices(spark: SparkSession, root: str) -> DataFrame:
    """One vertex per team from the duplicated team list."""
    return ops.team_vertices(read_table(spark, root, "teams"))


def participation_edges(spark: SparkSession, root: str) -> DataFrame:
    """One played-in edge per player and game."""
    return ops.participation_edges(_details(spark, root))


def cooccurrence_edges(spark: SparkSession, root: str) -> DataFrame:
    """Teammate and opponent edges between players of the same game."""
    return ops.cooccurrence_edges(_details(spark, root))


def best_game_points(spark: SparkSession, root: str) -> DataFrame:
    """Best single-game points per player name, read over the graph."""
    details = _details(spark, root)
    edges = ops.participation_edges(details).unionByName(ops.cooccurrence_edges(details))
    return ops.max_edge_property(ops.player_vertices(details), edges, edge_types=ops.POINT_EDGE_TYPES)


def teammate_game_counts(spark: SparkSession, root: str) -> DataFrame:
    """Each player-to-player edge with its subject's name and games together."""
    details = _details(spark, root)
    return ops.neighbor_properties(ops.player_vertices(details), ops.cooccurrence_edges(details))


def box_score_key_violations(spark: SparkSession, root: str) -> DataFrame:
    """Box-score (player, game) keys that repeat or hold NULL."""
    return quality.key_violations(_details(spark, root), ["player_id", "game_id"])


def property_graph_build(spark: SparkSession, root: str) -> DataFrame:
    """Write the vertex and edge tables, check their keys, return the stored vertices."""
    vertices, _ = _new_graph(spark, root)
    return spark.table(vertices).select(*ops.VERTEX_SCHEMA.names)


def _new_graph(spark: SparkSession, root: str) -> tuple[str, str]:
    """Store the graph under fresh table names; return them."""
    names = [new_table_name(spark, DATABASE, f"{run_folder(spark)}/{DATABASE}.db", name) for name in ("vertices", "edges")]
    store_graph(spark, root, *names)
    return names[0], names[1]


def store_graph(spark: SparkSession, root: str, vertex_table: str, edge_table: str) -> None:
    """Write the graph's vertices and edges as new catalog tables and check their keys."""
    details = _details(spark, root)
    vertices = (
        ops.game_vertices(read_table(spark, root, "games"))
        .unionByName(ops.player_vertices(details))
        .unionByName(ops.team_vertices(read_table(spark, root, "teams")))
    )
    edges = ops.participation_edges(details).unionByName(ops.cooccurrence_edges(details))
    vertices.write.partitionBy("vertex_type").saveAsTable(vertex_table)
    edges.write.partitionBy("edge_type").saveAsTable(edge_table)
    quality.assert_key(spark.table(vertex_table), ops.VERTEX_KEY, "vertices")
    quality.assert_key(spark.table(edge_table), ops.EDGE_KEY, "edges")


def player_separation(spark: SparkSession, root: str, source: str | None = None) -> DataFrame:
    """Store the graph, then read from it how many shared games lie between each player and ``source``
    (by default the player with the smallest number)."""
    vertices, edges = _new_graph(spark, root)
    return separation(spark.table(vertices), spark.table(edges), source)


def separation(vertices: DataFrame, edges: DataFrame, source: str | None = None) -> DataFrame:
    """Every player vertex with its ``hops`` from ``source`` over shared games, NULL where no path leads."""
    players = vertices.where("vertex_type = 'player'").select("identifier", json_field("properties", "player_name").alias("player"))
    if source is None:
        source = str(players.agg(F.min(F.col("identifier").cast("bigint"))).first()[0])
    links = edges.where(F.col("edge_type").isin("shares_team", "plays_against"))
    reached = hops_from(links.select(F.col("subject_identifier").alias("a"), F.col("object_identifier").alias("b")), source)
    return players.join(reached, players["identifier"] == reached["node"], "left").select("identifier", "player", "hops")


def player_team_history(spark: SparkSession, root: str) -> DataFrame:
    """Store the graph and the dated history of each player's teams, link players to teams, return the history."""
    _, edges = _new_graph(spark, root)
    history = new_table_name(spark, DATABASE, f"{run_folder(spark)}/{DATABASE}.db", "player_teams")
    store_team_history(spark, root, history, edges)
    return spark.table(history)


def store_team_history(spark: SparkSession, root: str, history_table: str, edge_table: str) -> None:
    """Write each player's stints as ``history_table`` and make their ``plays_on`` edges those of ``edge_table``.

    A rerun replaces the history and these edges, so none is there twice; other edges are not touched.
    """
    ops.team_stints(_details(spark, root), read_table(spark, root, "games")).write.mode("overwrite").saveAsTable(history_table)
    edges = ops.team_edges(spark.table(history_table)).drop("edge_type")
    write_partition(spark, edges, edge_table, "edge_type", "'plays_on'", "plays_on" in stored_partitions(spark, edge_table))
