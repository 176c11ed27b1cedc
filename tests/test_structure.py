"""Test components, diameter bounds and spanners against all-pairs BFS."""

import math
import random
from itertools import combinations

import pytest

from edgewalk.operators import components
from edgewalk.operators.diameter import compute_diameter_bounds
from edgewalk.operators.spanner import build_spanner
from tests import brute_force
from tests.brute_force import (
    LINKS_SCHEMA,
    ROADS_SCHEMA,
    symmetrize_pairs,
    get_endpoints,
    reverse_pairs,
    hops,
)
from tests.comparison import assert_same_rows, rows

EDGE_CASE_ROADS = brute_force.make_edge_case_roads()
EDGES = brute_force.get_edge_pairs(EDGE_CASE_ROADS)


def make_cycle_edges(start, size):
    return [(start + offset, start + (offset + 1) % size) for offset in range(size)]


def find_strongly_connected_components(edges):
    scc_by_vertex = {
        v: hops(edges, [v]).keys() & hops(reverse_pairs(edges), [v]).keys()
        for v in get_endpoints(edges)
    }
    return [(vertex, min(scc), len(scc)) for vertex, scc in scc_by_vertex.items()]


def test_connected_components(frame, sharded_plans):
    result_df = components.connected_components(frame(EDGE_CASE_ROADS, ROADS_SCHEMA))
    assert_same_rows(
        result_df.collect(), find_strongly_connected_components(symmetrize_pairs(EDGES))
    )


def test_long_chains_are_contracted(frame, monkeypatch):
    monkeypatch.setattr(components, "STEPS_BEFORE_CONTRACTING", 4)
    chains = [(vertex, vertex + 1) for vertex in range(400) if vertex != 299] + [
        (900, 900)
    ]
    expected = [(v, 0, 300) if v < 300 else (v, 300, 101) for v in range(401)] + [
        (900, 900, 1)
    ]
    assert (
        rows(components.connected_components(frame(chains, LINKS_SCHEMA))) == expected
    )


def test_spanning_forest(frame):
    result_df = components.spanning_forest(
        frame([(3, 1), (3, 2), (2, 1), (9, -8), (5, 5)], LINKS_SCHEMA)
    )
    roots = [(-8, -8, 0, None), (1, 1, 0, None), (5, 5, 0, None)]
    assert_same_rows(
        result_df.collect(), [*roots, (2, 1, 1, 1), (3, 1, 1, 1), (9, -8, 1, -8)]
    )


def test_strongly_connected_components(frame, sharded_plans):
    result_df = components.strongly_connected_components(
        frame(EDGE_CASE_ROADS, ROADS_SCHEMA)
    )
    assert_same_rows(result_df.collect(), find_strongly_connected_components(EDGES))


def test_chained_strongly_connected_components(frame):
    edges = [
        edge
        for start in range(0, 18, 3)
        for edge in [*make_cycle_edges(start, 3), (start, start + 3)]
    ]
    result_df = components.strongly_connected_components(frame(edges, LINKS_SCHEMA))
    assert_same_rows(result_df.collect(), find_strongly_connected_components(edges))


def test_bow_tie_core_can_exclude_highest_degree_vertex(frame):
    hub_edges = [*make_cycle_edges(10, 3), (10, 20), (10, 21), (22, 10), (10, 1)]
    result_df = components.classify_bow_tie_zones(
        frame([*make_cycle_edges(1, 3), *hub_edges, (3, 4), (30, 30)], LINKS_SCHEMA)
    )
    zones = {
        "core": [1, 2, 3],
        "in": [10, 11, 12, 22],
        "out": [4],
        "attached": [20, 21],
    }
    expected = [(vertex, zone) for zone, members in zones.items() for vertex in members]
    assert_same_rows(result_df.collect(), [*expected, (30, "apart")])


@pytest.mark.parametrize(
    ("edges", "ratio"),
    [
        (make_cycle_edges(0, 11) + [(50, leaf) for leaf in range(51, 58)], 1.5),
        (make_cycle_edges(0, 5) + [(0, 7), (7, 8), (2, 9)], 1),
        ([(4, 4), (2, 2)], 1.5),
    ],
    ids=["ring beside a star", "exact", "self-loops"],
)
def test_diameter_bounds(frame, edges, ratio):
    distances = {
        vertex: hops(symmetrize_pairs(edges), [vertex])
        for vertex in sorted(get_endpoints(edges))
    }
    largest_component = max(distances.values(), key=len)
    diameter = max(max(distances[vertex].values()) for vertex in largest_component)
    [bounds] = compute_diameter_bounds(frame(edges, LINKS_SCHEMA), ratio).collect()
    assert (bounds.component, bounds.n_vertices) == (
        min(largest_component),
        len(largest_component),
    )
    assert bounds.lower_bound <= diameter <= bounds.upper_bound
    assert bounds.upper_bound <= math.ceil(ratio * bounds.lower_bound)
    assert distances[bounds.vertex_a][bounds.vertex_b] == bounds.lower_bound


@pytest.mark.parametrize(("stretch", "kept_share"), [(1, 1.0), (3, 0.6), (5, 0.4)])
def test_spanner_satisfies_stretch_bound_for_every_edge(frame, stretch, kept_share):
    rng = random.Random(3)
    cliques = [(a, b) for a, b in combinations(range(80), 2) if a // 10 == b // 10]
    edges = {
        *cliques,
        *[tuple(rng.sample(range(100), 2)) for _ in range(60)],
        *make_cycle_edges(200, 9),
    }
    spanner_df = build_spanner(
        frame([*edges, (5, 5), (None, 5)], LINKS_SCHEMA), stretch
    )
    spanner_edges = [(row.src, row.dst) for row in spanner_df.collect()]
    assert set(spanner_edges) <= edges and len(
        symmetrize_pairs(spanner_edges)
    ) == 2 * len(spanner_edges)
    assert len(spanner_edges) <= kept_share * len(edges)
    distances = {
        vertex: hops(symmetrize_pairs(spanner_edges), [vertex])
        for vertex in get_endpoints(edges)
    }
    assert all(distances[src][dst] <= stretch for src, dst in edges)
