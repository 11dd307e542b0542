"""Compare graph algorithms to reference versions on a graph with chains, cycles and a hub."""

import heapq
from collections import defaultdict
from itertools import pairwise
from random import Random

import pytest

from tallywatch.operators.graphs import (
    connected_components,
    k_core,
    find_nearest_sources,
    personalized_pagerank,
)
from tests.building import make_df
from tests.comparing import assert_same_rows, collect_sorted_rows


def make_edges():
    rng = Random(2)
    pairs = [
        *pairwise(range(60)),
        *pairwise([59, 60, 61, 62, 59]),
        *((100, leaf) for leaf in range(101, 420)),
        *(rng.sample(range(500, 560), 2) for _ in range(100)),
        (700, 701),
    ]
    return {tuple(sorted(pair)): rng.randint(1, 3) for pair in pairs}


EDGE_WEIGHTS = make_edges()
NEIGHBOURS = defaultdict(dict)
for (one, other), length in EDGE_WEIGHTS.items():
    NEIGHBOURS[one][other] = NEIGHBOURS[other][one] = length


@pytest.fixture
def edges(spark):
    rows = [(*pair, length) for pair, length in EDGE_WEIGHTS.items()]
    return make_df(spark, "node long, neighbour long, length int", rows)


def make_nodes_df(spark, node_ids):
    return make_df(spark, "node long", [(node_id,) for node_id in node_ids])


def dijkstra(sources):
    labels = {}
    queue = [(0, source, source) for source in sorted(sources)]
    while queue:
        distance, source, node = heapq.heappop(queue)
        if node not in labels:
            labels[node] = (distance, source)
            for neighbour, length in NEIGHBOURS.get(node, {}).items():
                heapq.heappush(queue, (distance + length, source, neighbour))
    return labels


@pytest.mark.usefixtures("as_if_large")
def test_connected_components_match_reachable_sets(edges):
    nodes_by_component = defaultdict(set)
    for node, component in collect_sorted_rows(
        connected_components(edges.drop("length"))
    ):
        nodes_by_component[component].add(node)
    expected = {frozenset(dijkstra([source])) for source in NEIGHBOURS}
    assert set(map(frozenset, nodes_by_component.values())) == expected


@pytest.mark.parametrize(
    ("sources", "patience"), [(range(0, 560, 7), 99), ([0, 101, 500, 999], 2)]
)
def test_nearest_sources_match_dijkstra_with_lowest_id_tiebreak(
    spark, edges, sources, patience
):
    actual_df = find_nearest_sources(edges, make_nodes_df(spark, sources), patience)
    expected = [(node, *label) for node, label in dijkstra(sources).items()]
    assert_same_rows(collect_sorted_rows(actual_df), expected)


@pytest.mark.parametrize("k", [2, 3])
def test_k_core_matches_iterative_peeling(edges, k):
    core = set(NEIGHBOURS)
    while low_degree_nodes := {
        node for node in core if len(core & set(NEIGHBOURS[node])) < k
    }:
        core -= low_degree_nodes
    expected = [(node, len(core & set(NEIGHBOURS[node]))) for node in core]
    assert_same_rows(
        collect_sorted_rows(k_core(edges.drop("length"), k, patience=4)), expected
    )


@pytest.mark.usefixtures("as_if_large")
def test_pagerank_matches_power_iteration(spark, edges):
    teleport = {node: 0.5 * (node in (3, 101)) for node in NEIGHBOURS}
    scores = teleport
    for _ in range(6):
        contribs = {
            node: score / len(NEIGHBOURS[node]) for node, score in scores.items()
        }
        scores = {
            n: 0.2 * teleport[n] + 0.8 * sum(map(contribs.get, NEIGHBOURS[n]))
            for n in teleport
        }
    actual_df = personalized_pagerank(
        edges.drop("length"), make_nodes_df(spark, [3, 101]), 6, 0.8
    )
    assert_same_rows(collect_sorted_rows(actual_df), scores.items())
