"""Property graphs stored as two tables.

A vertex is ``(identifier, vertex_type, properties)`` and an edge is
``(subject_identifier, subject_type, object_identifier, object_type,
edge_type, properties)``; identifiers are text and properties are JSON
object text.  Builders are aggregations (map-side combined) and one
self-join of box scores on ``game_id``, whose groups are one game's roster.
Queries are one hop, a join of vertices to their outgoing edges.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratum.functions.json import json_field, json_object

VERTEX_SCHEMA = T.StructType(
    [
        T.StructField("identifier", T.StringType()),
        T.StructField("vertex_type", T.StringType()),
        T.StructField("properties", T.StringType()),
    ]
)

EDGE_SCHEMA = T.StructType(
    [
        T.StructField("subject_identifier", T.StringType()),
        T.StructField("subject_type", T.StringType()),
        T.StructField("object_identifier", T.StringType()),
        T.StructField("object_type", T.StringType()),
        T.StructField("edge_type", T.StringType()),
        T.StructField("properties", T.StringType()),
    ]
)

VERTEX_KEY = ("identifier", "vertex_type")
EDGE_KEY = ("subject_identifier", "subject_type", "object_identifier", "object_type", "edge_type")

#: Box-score rows whose pairs one task makes and sums up: about half a million pairs.
ROWS_OF_PAIRS = 50_000

# Edge types the builders produce, and those whose properties carry points ("pts").
EDGE_TYPES = ("played_in", "shares_team", "plays_against", "plays_on")
POINT_EDGE_TYPES = ("played_in",)


def to_vertices(df: DataFrame, identifier: Column, vertex_type: str, **properties: Column) -> DataFrame:
    """Vertex rows (identifier as text, a fixed type, JSON properties) from ``df``."""
    return df.select(
        identifier.cast("string").alias("identifier"),
        F.lit(vertex_type).alias("vertex_type"),
        json_object(**properties).alias("properties"),
    )


def to_edges(
    df: DataFrame,
    subject: Column,
    subject_type: str,
    obj: Column,
    object_type: str,
    edge_type: Column,
    **properties: Column,
) -> DataFrame:
    """Edge rows (subject, object, types and JSON properties) from ``df``."""
    return df.select(
        subject.cast("string").alias("subject_identifier"),
        F.lit(subject_type).alias("subject_type"),
        obj.cast("string").alias("object_identifier"),
        F.lit(object_type).alias("object_type"),
        edge_type.alias("edge_type"),
        json_object(**properties).alias("properties"),
    )


def game_vertices(games: DataFrame) -> DataFrame:
    """One ``game`` vertex per game; the visitor wins unless ``home_team_wins = 1``."""
    distinct = games.select(
        "game_id", "pts_home", "pts_away", "home_team_wins", "home_team_id", "visitor_team_id"
    ).dropDuplicates(["game_id"])
    winner = F.when(F.col("home_team_wins") == 1, F.col("home_team_id")).otherwise(F.col("visitor_team_id"))
    return to_vertices(
        distinct,
        F.col("game_id"),
        "game",
        pts_home=F.col("pts_home"),
        pts_away=F.col("pts_away"),
        winning_team=winner,
    )


def player_vertices(details: DataFrame) -> DataFrame:
    """One ``player`` vertex per player, over every box-score row as it is."""
    per_player = details.groupBy("player_id").agg(
        F.max("player_name").alias("player_name"),
        F.count(F.lit(1)).alias("num_games"),
        F.sum("pts").alias("total_points"),
        F.array_sort(F.collect_set("team_id")).alias("teams"),
    )
    return to_vertices(
        per_player,
        F.col("player_id"),
        "player",
        player_name=F.col("player_name"),
        num_games=F.col("num_games"),
        total_points=F.col("total_points"),
        teams=F.col("teams"),
    )


def team_vertices(teams: DataFrame) -> DataFrame:
    """One ``team`` vertex per distinct team row."""
    distinct = teams.select("team_id", "abbreviation", "city", "arena", "yearfounded").dropDuplicates(["team_id"])
    return to_vertices(
        distinct,
        F.col("team_id"),
        "team",
        abbreviation=F.col("abbreviation"),
        city=F.col("city"),
        arena=F.col("arena"),
        year_founded=F.col("yearfounded"),
    )


def one_row_per_pair(details: DataFrame, carried: Sequence[str]) -> DataFrame:
    """One box-score row per (player_id, game_id): the smallest of the carried values.

    Taking ``min`` of a struct keeps all carried values from one single row and
    is a map-side-combined aggregate, not a window sort.
    """
    picked = details.groupBy("player_id", "game_id").agg(F.min(F.struct(*carried)).alias("_row"))
    return picked.select("player_id", "game_id", *[F.col(f"_row.{c}").alias(c) for c in carried])


def participation_edges(details: DataFrame) -> DataFrame:
    """One ``played_in`` edge per (player, game)."""
    carried = ["start_position", "pts", "team_id", "team_abbreviation"]
    rows = one_row_per_pair(details, carried)
    return to_edges(
        rows,
        F.col("player_id"),
        "player",
        F.col("game_id"),
        "game",
        F.lit("played_in"),
        start_position=F.col("start_position"),
        pts=F.col("pts"),
        team_id=F.col("team_id"),
        team_abbreviation=F.col("team_abbreviation"),
    )


def cooccurrence_edges(details: DataFrame) -> DataFrame:
    """Player-to-player edges for each pair in a game, both directions.

    ``shares_team`` when the team ids are equal, otherwise ``plays_against``;
    per (subject, object, type): games together and each side's points.
    """
    # A set number of tasks, which adaptive execution leaves as it is: few rows make many pairs.  It grows
    # with the rows, so that a task's pairs don't.
    n_tasks = max(int(details.sparkSession.conf.get("spark.sql.shuffle.partitions")), details.count() // ROWS_OF_PAIRS)
    by_game = details.select("player_id", "game_id", "team_id", "pts").repartition(n_tasks, "game_id")
    rows = one_row_per_pair(by_game, ["team_id", "pts"])
    s = rows.alias("s")
    o = rows.alias("o")
    # Each pair is summed up once and turned round afterwards: half the groups to hold in memory.
    pairs = s.join(o, (F.col("s.game_id") == F.col("o.game_id")) & (F.col("s.player_id") < F.col("o.player_id")))
    columns = pairs.select(
        F.col("s.player_id").alias("one"),
        F.col("o.player_id").alias("other"),
        F.coalesce(F.col("s.team_id") == F.col("o.team_id"), F.lit(False)).alias("is_team"),
        F.col("s.pts").alias("one_pts"),
        F.col("o.pts").alias("other_pts"),
    )
    # Few pairs of one task are equal, so summing them up before they are exchanged would only take memory.
    aggregated = columns.repartition(n_tasks, "one", "other", "is_team").groupBy("one", "other", "is_team").agg(
        F.count(F.lit(1)).alias("num_games"),
        F.sum("one_pts").alias("one_points"),
        F.sum("other_pts").alias("other_points"),
    )

    def direction(subject: str, obj: str) -> Column:
        return F.struct(
            F.col(subject).alias("subject"),
            F.col(obj).alias("object"),
            F.col(f"{subject}_points").alias("subject_points"),
            F.col(f"{obj}_points").alias("object_points"),
        )

    both = F.explode(F.array(direction("one", "other"), direction("other", "one"))).alias("pair")
    return to_edges(
        aggregated.select("is_team", "num_games", both),
        F.col("pair.subject"),
        "player",
        F.col("pair.object"),
        "player",
        F.when(F.col("is_team"), F.lit("shares_team")).otherwise(F.lit("plays_against")),
        num_games=F.col("num_games"),
        subject_points=F.col("pair.subject_points"),
        object_points=F.col("pair.object_points"),
    )


def team_stints(details: DataFrame, games: DataFrame) -> DataFrame:
    """Each player's unbroken stints with a team, numbered in order, with their first and last game.

    A stint goes on until the player appears for another team, however long the break.  Appearances follow
    the date, then the game, then the team.  A window holds one player's career.
    """
    dates = games.groupBy("game_id").agg(F.min("game_date_est").alias("date"))
    appearances = details.select("player_id", "game_id", "team_id").distinct().join(dates, "game_id")
    in_order = Window.partitionBy("player_id").orderBy("date", "game_id", "team_id")
    moved = F.coalesce(F.lag("team_id").over(in_order) != F.col("team_id"), F.lit(True)).cast("int")
    numbered = appearances.withColumn("moved", moved).withColumn("stint", F.sum("moved").over(in_order).cast("int"))
    return numbered.groupBy("player_id", "stint", "team_id").agg(
        F.min("date").alias("first_game_date"), F.max("date").alias("last_game_date"), F.count("*").alias("games")
    )


def team_edges(stints: DataFrame) -> DataFrame:
    """One ``plays_on`` edge per player and team, whatever the number of stints."""
    teams = stints.groupBy("player_id", "team_id").agg(
        F.count("*").alias("stints"), F.sum("games").alias("games"), F.min("first_game_date").alias("since"), F.max("last_game_date").alias("until")
    )
    return to_edges(
        teams,
        F.col("player_id"),
        "player",
        F.col("team_id"),
        "team",
        F.lit("plays_on"),
        stints=F.col("stints"),
        games=F.col("games"),
        since=F.col("since"),
        until=F.col("until"),
    )


def _subject_vertices(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    v = vertices.alias("v")
    e = edges.alias("e")
    return v.join(
        e,
        (F.col("v.identifier") == F.col("e.subject_identifier")) & (F.col("v.vertex_type") == F.col("e.subject_type")),
    )


def max_edge_property(
    vertices: DataFrame,
    edges: DataFrame,
    label: str = "player_name",
    prop: str = "pts",
    edge_types: Sequence[str] | None = None,
) -> DataFrame:
    """Largest integer ``prop`` of each vertex label's outgoing edges; namesakes merge.

    Edges without the property cannot contribute, so they are dropped before
    the join rather than after it.  ``edge_types``, when given, names the only
    edge types that carry ``prop``; the filter lets Spark skip building or
    scanning the others.
    """
    with_prop = edges.filter(json_field("properties", prop).isNotNull())
    if edge_types is not None:
        with_prop = with_prop.filter(F.col("edge_type").isin(list(edge_types)))
    joined = _subject_vertices(vertices, with_prop)
    return (
        joined.groupBy(json_field("v.properties", label).alias("player"))
        .agg(F.max(json_field("e.properties", prop).cast("int")).alias("max_points"))
        .filter(F.col("max_points").isNotNull())
        .orderBy(F.col("max_points").desc(), F.col("player").asc())
    )


def neighbor_properties(
    vertices: DataFrame,
    edges: DataFrame,
    object_type: str = "player",
    label: str = "player_name",
    prop: str = "num_games",
) -> DataFrame:
    """Each edge to an ``object_type`` vertex with its subject's label and the edge's ``prop`` as text."""
    # Only the wanted fields of the JSON text go through the join.
    labels = vertices.select("identifier", "vertex_type", json_field("properties", label).alias("player"))
    counted = edges.filter(F.col("object_type") == F.lit(object_type)).withColumn("games", json_field("properties", prop)).drop("properties")
    return _subject_vertices(labels, counted).select("subject_identifier", "object_identifier", "edge_type", "player", "games")


# Check SQL: vertices and edges built with DuckDB's JSON functions.  The
# kept row of a repeated (player, game) is the smallest with NULL ordered
# first, written out with explicit is-not-null fields.
GAME_VERTICES_SQL = """
SELECT DISTINCT CAST(game_id AS VARCHAR) AS identifier, 'game' AS vertex_type,
       CAST(json_object('pts_home', pts_home, 'pts_away', pts_away,
         'winning_team', CASE WHEN home_team_wins = 1 THEN home_team_id ELSE visitor_team_id END) AS VARCHAR) AS properties
FROM games
"""

PLAYER_VERTICES_SQL = """
SELECT CAST(player_id AS VARCHAR) AS identifier, 'player' AS vertex_type,
       CAST(json_object('player_name', max(player_name), 'num_games', count(*), 'total_points', sum(pts),
         'teams', list_sort(list(DISTINCT team_id))) AS VARCHAR) AS properties
FROM game_details GROUP BY player_id
"""

TEAM_VERTICES_SQL = """
SELECT DISTINCT CAST(team_id AS VARCHAR) AS identifier, 'team' AS vertex_type,
       CAST(json_object('abbreviation', abbreviation, 'city', city, 'arena', arena,
         'year_founded', yearfounded) AS VARCHAR) AS properties
FROM teams
"""

_PAIRS_CTE = """
WITH one AS (
  SELECT player_id, game_id, min({'t0': team_id IS NOT NULL, 'team_id': team_id, 'p0': pts IS NOT NULL, 'pts': pts}) AS r FROM game_details GROUP BY player_id, game_id
), kept AS (SELECT player_id, game_id, r.team_id AS team_id, r.pts AS pts FROM one)
"""

PARTICIPATION_EDGES_SQL = """
WITH one AS (
  SELECT player_id, game_id,
         min({'s0': start_position IS NOT NULL, 'start_position': start_position, 'p0': pts IS NOT NULL, 'pts': pts,
              't0': team_id IS NOT NULL, 'team_id': team_id,
              'a0': team_abbreviation IS NOT NULL, 'team_abbreviation': team_abbreviation}) AS r
  FROM game_details GROUP BY player_id, game_id
)
SELECT CAST(player_id AS VARCHAR) AS subject_identifier, 'player' AS subject_type,
       CAST(game_id AS VARCHAR) AS object_identifier, 'game' AS object_type, 'played_in' AS edge_type,
       CAST(json_object('start_position', r.start_position, 'pts', r.pts, 'team_id', r.team_id,
         'team_abbreviation', r.team_abbreviation) AS VARCHAR) AS properties
FROM one
"""

COOCCURRENCE_EDGES_SQL = _PAIRS_CTE + """
SELECT CAST(s.player_id AS VARCHAR) AS subject_identifier, 'player' AS subject_type,
       CAST(o.player_id AS VARCHAR) AS object_identifier, 'player' AS object_type,
       CASE WHEN s.team_id = o.team_id THEN 'shares_team' ELSE 'plays_against' END AS edge_type,
       CAST(json_object('num_games', count(*), 'subject_points', sum(s.pts), 'object_points', sum(o.pts)) AS VARCHAR)
         AS properties
FROM kept s JOIN kept o ON s.game_id = o.game_id AND s.player_id <> o.player_id
GROUP BY s.player_id, o.player_id, edge_type
"""

TEAMMATE_GAME_COUNTS_SQL = _PAIRS_CTE + """
, names AS (SELECT player_id, max(player_name) AS player FROM game_details GROUP BY player_id)
SELECT CAST(s.player_id AS VARCHAR) AS subject_identifier, CAST(o.player_id AS VARCHAR) AS object_identifier,
       CASE WHEN s.team_id = o.team_id THEN 'shares_team' ELSE 'plays_against' END AS edge_type,
       n.player, CAST(count(*) AS VARCHAR) AS games
FROM kept s JOIN kept o ON s.game_id = o.game_id AND s.player_id <> o.player_id
JOIN names n ON n.player_id = s.player_id
GROUP BY s.player_id, o.player_id, edge_type, n.player
"""

BEST_GAME_POINTS_SQL = """
WITH names AS (SELECT player_id, max(player_name) AS player FROM game_details GROUP BY player_id),
one AS (SELECT player_id, game_id, min({'s0': start_position IS NOT NULL, 'start_position': start_position,
                                   'p0': pts IS NOT NULL, 'pts': pts}) AS r
        FROM game_details GROUP BY player_id, game_id)
SELECT n.player, max(o.r.pts) AS max_points
FROM one o JOIN names n ON n.player_id = o.player_id
GROUP BY n.player HAVING max(o.r.pts) IS NOT NULL
ORDER BY max_points DESC, n.player
"""

PROPERTY_GRAPH_VERTICES_SQL = (
    GAME_VERTICES_SQL + " UNION ALL " + PLAYER_VERTICES_SQL + " UNION ALL " + TEAM_VERTICES_SQL
)

# Players reached from the one with the smallest number, turn by turn.
PLAYER_SEPARATION_SQL = """
WITH RECURSIVE met AS (
  SELECT DISTINCT a.player_id AS a, b.player_id AS b FROM game_details a JOIN game_details b USING (game_id) WHERE a.player_id <> b.player_id
), reached AS (
  SELECT min(player_id) AS player_id, 0 AS hops FROM game_details
  UNION SELECT b, hops + 1 FROM reached JOIN met ON a = player_id WHERE hops < 12
)
SELECT CAST(player_id AS VARCHAR) AS identifier, max(player_name) AS player, CAST(min(hops) AS INTEGER) AS hops
FROM game_details LEFT JOIN reached USING (player_id) GROUP BY player_id
"""

# A stint's number is one more than the changes of team before it.
TEAM_STINTS_SQL = """
WITH a AS (
  SELECT DISTINCT player_id, game_id, team_id, game_date_est AS date FROM game_details JOIN games USING (game_id)
), placed AS (
  SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY date, game_id, team_id) AS place FROM a
), moves AS (
  SELECT b.player_id, b.place FROM placed b JOIN placed a ON a.player_id = b.player_id AND a.place = b.place - 1 AND a.team_id <> b.team_id
), stints AS (
  SELECT p.*, 1 + (SELECT count(*) FROM moves m WHERE m.player_id = p.player_id AND m.place <= p.place) AS stint FROM placed p
)
SELECT player_id, CAST(stint AS INTEGER) AS stint, any_value(team_id) AS team_id, min(date) AS first_game_date,
       max(date) AS last_game_date, count(DISTINCT game_id) AS games
FROM stints GROUP BY player_id, stint
"""
