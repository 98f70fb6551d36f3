"""Page rank, separation over shared games and merged buildings."""

import numpy as np
import pytest

from stratum.operators import addresses as address_ops
from stratum.operators import graph as graph_ops
from stratum.operators.page_rank import page_rank
from stratum.operators.traversal import components, hops_from
from stratum.plans import addresses, clickstream, graph
from stratum.sources.tables import read_table

from .oracle import assert_same, duck


def _solved(rows, damping=0.85):
    """Ranks as the solution of their linear equations, with the rank of dead ends shared out."""
    pages = sorted({p for r in rows for p in r[:2]})
    place = {p: i for i, p in enumerate(pages)}
    clicks = np.zeros((len(pages), len(pages)))
    for referrer, resource, count in rows:
        clicks[place[resource], place[referrer]] += count
    totals = clicks.sum(0)
    followed = np.where(totals > 0, clicks / np.where(totals > 0, totals, 1), 1 / len(pages))
    ranks = np.linalg.solve(np.eye(len(pages)) - damping * followed, np.full(len(pages), (1 - damping) / len(pages)))
    return dict(zip(pages, ranks, strict=True))


def _close(found, wanted):
    found = {r.page: r["rank"] for r in found.collect()}
    assert found.keys() == wanted.keys()
    assert abs(sum(found.values()) - 1) < 1e-9
    assert max(abs(found[p] / rank - 1) for p, rank in wanted.items()) < 1e-3


def test_page_rank_of_a_small_site(spark):
    # A loop, a page that links to itself, a dead end, and rows that are no links.
    links = [("a", "b", 10), ("b", "a", 10), ("b", "c", 30), ("c", "c", 5), ("c", "end", 5), ("a", "b", 10), ("far", "a", 20)]
    rows = [(a, b, "link", n) for a, b, n in links] + [("other", "a", "external", 900), ("end", "a", "link", 0), ("end", "a", None, 5)]
    clicks = spark.createDataFrame(rows, "referrer string, resource string, internal string, count int")
    _close(page_rank(clicks), _solved(links))
    assert page_rank(clicks.limit(0)).count() == 0


def test_page_rank_of_a_long_chain(spark):
    links = [(f"p{i}", f"p{i + 1}", 1) for i in range(60)]
    clicks = spark.createDataFrame([(a, b, "link", n) for a, b, n in links], "referrer string, resource string, internal string, count int")
    _close(page_rank(clicks), _solved(links))


def test_page_rank_settles_in_few_passes(spark, monkeypatch):
    links = [(f"p{i}", f"p{(i * i + 7 * k) % 40}", k) for i in range(40) for k in range(1, 12)]
    clicks = spark.createDataFrame([(a, b, "link", n) for a, b, n in links], "referrer string, resource string, internal string, count int")
    kind, passes = type(clicks), []
    stored = kind.checkpoint
    monkeypatch.setattr(kind, "checkpoint", lambda self, *args: passes.append(1) or stored(self, *args))
    _close(page_rank(clicks), _solved(links))
    assert len(passes) < 12


def test_page_rank_of_the_stored_clicks(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    rows = read_table(spark, folder, "clickstream").where("internal = 'link' and count > 0").select("referrer", "resource", "count").collect()
    _close(clickstream.page_rank(spark, folder), _solved([tuple(r) for r in rows]))


def test_components_join_chains(spark):
    links = spark.createDataFrame([("b", "a"), ("b", "c"), ("d", "c"), ("y", "x"), ("z", "z"), ("c", "b")], "a string, b string")
    assert {tuple(r) for r in components(links).collect()} == {("b", "a"), ("c", "a"), ("d", "a"), ("y", "x")}
    assert components(links.limit(0)).count() == 0


def test_hops_take_the_shortest_path(spark):
    links = spark.createDataFrame([("1", "2"), ("2", "3"), ("3", "4"), ("4", "1"), ("5", "4"), ("8", "9")], "a string, b string")
    assert {tuple(r) for r in hops_from(links, "1").collect()} == {("1", 0), ("2", 1), ("4", 1), ("3", 2), ("5", 2)}
    assert [tuple(r) for r in hops_from(links, "alone").collect()] == [("alone", 0)]


def test_separation_reads_the_stored_graph(spark, data_dir):
    folder = f"{data_dir}/odd"
    assert_same(graph.player_separation(spark, folder), duck(folder), graph_ops.PLAYER_SEPARATION_SQL)


def test_separation_of_players_who_never_met(spark):
    # Made-up box scores: 9 plays with 10, 10 with 11; 12 plays alone.
    rows = [(1, 9, 1, "A", 3), (1, 10, 2, "B", None), (2, 10, 2, "B", 1), (2, 11, 1, "C", 2), (3, 12, 1, "D", 0), (3, 12, 1, "D", 0)]
    details = spark.createDataFrame(rows, "game_id long, player_id long, team_id long, player_name string, pts int")
    found = graph.separation(graph_ops.player_vertices(details), graph_ops.cooccurrence_edges(details))
    assert {tuple(r) for r in found.collect()} == {("9", "A", 0), ("10", "B", 1), ("11", "C", 2), ("12", "D", None)}


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
def test_buildings_match_sql(spark, data_dir, folder_name):
    folder = f"{data_dir}/{folder_name}"
    assert_same(addresses.shared_buildings(spark, folder), duck(folder), address_ops.SHARED_BUILDINGS_SQL)


def test_buildings_are_joined_by_chains_of_links(spark):
    # Made-up addresses; the first and last of Main St are six letters apart.
    schools = spark.createDataFrame([("5 Main St", 2134), (" 5 main street", 2134), ("5 Mainabc St", 2134), (None, 2134)], "street_address string, zip int")
    programs = spark.createDataFrame(
        [("5 Mainabcdef St", "02134-00"), ("5 Main St", "02135"), ("Main St", "2134"), ("Maim St", "2134"), ("5 Main St", "2134")],
        "addresslineone string, zipfive string",
    )
    found = {tuple(r) for r in address_ops.shared_buildings(schools, programs).collect()}
    assert found == {("02134", "5 MAIN ST", 3, 3, 2), ("02135", "5 MAIN ST", 1, 0, 1), ("02134", "MAIN ST", 1, 0, 1), ("02134", "MAIM ST", 1, 0, 1)}
