"""Test that joining edges to their endpoint values gives the same result with broadcast and shuffle joins."""

import random
from itertools import combinations

import pytest

from tagtide.graph import link_store, modularity
from tagtide.graph.affinity import Network
from tagtide.graph.link_store import EdgeStore
from tests.support import assert_rows_equal, create_df, collect_rows

pytestmark = pytest.mark.usefixtures("few_tasks")


@pytest.mark.parametrize("max_hubs", [0, 7, 30])
def test_each_edge_joins_both_endpoints_exactly_once(spark, max_hubs):
    pairs = random.Random(1).sample(list(combinations(range(30), 2)), 120)
    edges_df = create_df(
        spark,
        [(a, b, float(a + b)) for a, b in pairs],
        "node long, other long, weight double",
    )
    nodes_df = create_df(
        spark,
        [(node, node // 3, -node) for node in range(30)],
        "node long, strength long, value long",
    )
    with EdgeStore(edges_df, nodes_df, max_hubs) as store:
        joined_rows = collect_rows(
            store.with_ends(nodes_df), "node", "other", "value", "other_value", "weight"
        )
    assert all(
        (value, other_value) == (-node, -other)
        for node, other, value, other_value, _ in joined_rows
    )
    assert_rows_equal(
        [(*sorted(row[:2]), row[4]) for row in joined_rows], collect_rows(edges_df)
    )


def test_detects_communities_with_few_hubs_and_no_duplicate_contracted_edges(
    spark, monkeypatch
):
    monkeypatch.setattr(link_store, "MAX_HUBS", 4)
    original_contract = modularity._contract
    contracted_edges = []

    def record_contraction(*args):
        network = original_contract(*args)
        contracted_edges.append(collect_rows(network.links, "node", "other"))
        return network

    monkeypatch.setattr(modularity, "_contract", record_contraction)
    cliques = [range(start, start + 5) for start in range(0, 20, 5)]
    pairs = [pair for clique in cliques for pair in combinations(clique, 2)] + [
        (0, 5),
        (5, 10),
        (10, 15),
        (0, 15),
    ]
    rows = [
        (2020, *endpoints, 1.0) for pair in pairs for endpoints in (pair, pair[::-1])
    ]
    network = Network(
        create_df(spark, rows, "year int, node long, other long, weight double"),
        None,
        20,
    )
    labels = dict(collect_rows(modularity.detect_communities(network)))
    assert (
        all(len({labels[node] for node in clique}) == 1 for clique in cliques)
        and len(set(labels.values())) == 4
    )
    assert contracted_edges and all(
        len(set(map(frozenset, edges))) == len(edges) for edges in contracted_edges
    )
