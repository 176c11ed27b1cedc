"""Test weighted shortest-path operators against hand-computed results and Dijkstra's algorithm."""

from math import inf

import pytest

from edgewalk.operators import distances, results, sites
from tests import brute_force
from tests.brute_force import ABSENT, HUB, HUGE, ROADS_SCHEMA
from tests.comparison import assert_same_rows, rows

EDGE_CASE_ROADS = brute_force.make_edge_case_roads()
WEIGHTS = brute_force.get_traversable_weights(EDGE_CASE_ROADS)
SOURCES = [HUB, 1, 2, HUGE, ABSENT]
EXPECTED_DISTANCES = {
    source: brute_force.reference_distances(WEIGHTS, source) for source in SOURCES
}

MIXED_EDGES = [
    *[(1, 2, 4.0), (1, 3, 1.0), (1, 3, 6.0), (3, 2, 1.0), (2, 4, 1.0)],
    *[(4, 5, 0.0), (5, 4, 0.0), (5, 5, 2.0), (4, 10, -2.0), (8, 1, 3.0), (5, 6, inf)],
]
DETOUR = [(1, 2, 1.0), (2, 3, 1.0), (1, 3, 5.0), (3, 4, 1.0)]
CHAIN = [(vertex, vertex + 1, 1.0) for vertex in range(1, 60)]
SITES = [
    (9, 1),
    (3, 1),
    (4, 1),
    (5, 1),
    (6, 1),
    (2, HUB),
    (1, HUGE),
    (7, ABSENT),
    (8, None),
]


@pytest.fixture
def roads(frame):
    return frame(EDGE_CASE_ROADS, ROADS_SCHEMA)


def test_unreachable_vertices_have_infinite_distance(frame):
    actual = distances.shortest_distances(frame(MIXED_EDGES, ROADS_SCHEMA), 1)
    expected = [(1, 0), (2, 2), (3, 1), (4, 3), (5, 3), (6, inf), (8, inf)]
    assert results.distance_report(actual).collect() == expected
    assert results.distance_report(actual, 2).collect() == expected[:2]
    assert rows(results.traversal_summary(actual)) == [(5, 3.0, 4)]


def test_dense_id_range_includes_endpoints_of_dropped_edges(frame):
    actual = distances.shortest_distances(
        frame(MIXED_EDGES, ROADS_SCHEMA), 1, dense=True
    )
    assert [distance for _vertex, distance in rows(actual)] == [
        inf,
        0,
        2,
        1,
        3,
        3,
        *[inf] * 5,
    ]


def test_isolated_source_and_empty_sources(frame):
    single_edge_df = frame([(1, 2, 1.0)], ROADS_SCHEMA)
    assert rows(distances.shortest_distances(single_edge_df, 99)) == [
        (1, inf),
        (2, inf),
        (99, 0),
    ]
    assert rows(distances.shortest_distances(single_edge_df, [])) == []


def test_undirected_search_uses_min_weight_of_both_directions(frame):
    actual = distances.shortest_distances(
        frame([*DETOUR, (4, 3, 0.5)], ROADS_SCHEMA), 4, directed=False
    )
    assert rows(actual) == [(1, 2.5), (2, 1.5), (3, 0.5), (4, 0)]


@pytest.mark.parametrize(
    ("limit", "expected"), [(1, [0, 1, 5, inf]), (2, [0, 1, 2, inf])]
)
def test_settle_limit_returns_upper_bounds(frame, both_plans, limit, expected):
    actual = distances.shortest_distances(
        frame(DETOUR, ROADS_SCHEMA), 1, settle_limit=limit
    )
    assert [distance for _vertex, distance in rows(actual)] == expected


def test_source_distance_is_zero_when_ties_exceed_settle_limit(frame):
    edges_df = frame([(9, 1, 0.0), (9, 4, 1.0), (1, 5, 2.0)], ROADS_SCHEMA)
    actual = distances.shortest_distances(edges_df, 9, settle_limit=1)
    assert rows(actual) == [(1, 0), (4, inf), (5, 2), (9, 0)]


def test_long_chain_is_fully_traversed_unless_limited(frame):
    exact = [(vertex, vertex - 1) for vertex in range(1, 61)]
    assert rows(distances.shortest_distances(frame(CHAIN, ROADS_SCHEMA), 1)) == exact
    limited = distances.shortest_distances(
        frame(CHAIN, ROADS_SCHEMA), 1, settle_limit=10
    )
    assert rows(limited) == exact[:11] + [(vertex, inf) for vertex in range(12, 61)]


def test_tree_breaks_ties_by_hop_count_then_parent_id(roads, both_plans):
    expected = [
        (s, *row)
        for s in SOURCES
        for row in brute_force.reference_path_tree(WEIGHTS, s)
    ]
    assert_same_rows(distances.shortest_path_trees(roads, SOURCES).collect(), expected)


def test_nearest_source_breaks_zero_distance_ties_by_smallest_id(roads, both_plans):
    expected = []
    for vertex in set().union(*EXPECTED_DISTANCES.values()):
        distance, source = min(
            (dists[vertex], s)
            for s, dists in EXPECTED_DISTANCES.items()
            if vertex in dists
        )
        expected.append((vertex, source, distance))
    assert (2, 1, 0.0) in expected
    assert_same_rows(
        distances.nearest_source_distances(roads, SOURCES).collect(), expected
    )


def test_hop_limit_excludes_cheaper_paths_with_too_many_hops(frame, both_plans):
    actual = distances.hop_limited_distances(
        frame([*DETOUR, (2, 1, 0.0)], ROADS_SCHEMA), 1, 2
    )
    assert rows(actual) == [(1, 0, 0), (2, 1, 1), (3, 2, 2), (4, 6, 2)]


def test_bottleneck_and_tradeoff_distances_use_cheaper_indirect_path(frame):
    edges_df = frame([*DETOUR, (4, 1, 0.0), (1, 4, -1.0)], ROADS_SCHEMA)
    assert rows(distances.bottleneck_distances(edges_df, 1)) == [
        (1, 0),
        (2, 1),
        (3, 1),
        (4, 1),
    ]
    tradeoffs = rows(distances.hop_weight_tradeoffs(edges_df, 1))
    assert tradeoffs == [
        (1, 0, 0, 0, 0),
        (2, 1, 1, 1, 1),
        (3, 2, 2, 5, 1),
        (4, 3, 3, 6, 2),
    ]


def test_round_trip_distances(roads, sharded_plans):
    reverse_distances = brute_force.reference_distances(
        {(dst, src): w for (src, dst), w in WEIGHTS.items()}, 1
    )
    costs = [
        (v, EXPECTED_DISTANCES[1].get(v, inf), reverse_distances.get(v, inf))
        for v in brute_force.get_endpoints(WEIGHTS)
    ]
    expected = [
        (vertex, outbound, inbound, outbound + inbound)
        for vertex, outbound, inbound in costs
    ]
    assert_same_rows(distances.round_trip_distances(roads, 1).collect(), expected)


def test_nearest_sites_ranks_colocated_sites_separately(frame, roads, both_plans):
    expected = []
    for vertex in set().union(*EXPECTED_DISTANCES.values()):
        candidates = [
            (EXPECTED_DISTANCES[site_vertex][vertex], site_id)
            for site_id, site_vertex in SITES
            if vertex in EXPECTED_DISTANCES.get(site_vertex, ())
        ]
        for rank, (distance, site_id) in enumerate(sorted(candidates)[:3], start=1):
            expected.append((vertex, rank, site_id, distance))
    actual = sites.find_nearest_sites(
        roads, frame(SITES, "site_id BIGINT, vertex BIGINT"), 3
    )
    assert_same_rows(actual.collect(), expected)


def test_catchment_radius_is_inclusive(frame, roads, sharded_plans):
    expected = [
        (site_id, vertex, distance)
        for site_id, site_vertex in SITES
        for vertex, distance in EXPECTED_DISTANCES.get(site_vertex, {}).items()
        if distance <= 2
    ]
    actual = sites.compute_site_catchments(
        roads, frame(SITES, "site_id BIGINT, vertex BIGINT"), 2
    )
    assert_same_rows(actual.collect(), expected)
