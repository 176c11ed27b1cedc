"""Breadth-first searches and what is derived from them, against hand-made and plain answers."""

import random
from collections import Counter
from datetime import datetime
from itertools import pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from edgewalk.operators import bfs, centrality, reachability, results, trees
from tests import brute_force
from tests.brute_force import (
    ABSENT,
    HUB,
    LINKS_SCHEMA,
    LOWEST,
    ROADS_SCHEMA,
    symmetrize_pairs,
    reverse_pairs,
    reference_forest,
    hops,
)
from tests.comparison import assert_same_rows, rows

EDGE_CASE_ROADS = brute_force.make_edge_case_roads()
EDGES = brute_force.get_edge_pairs(EDGE_CASE_ROADS)
SOURCES = [HUB, 7, LOWEST, 41, ABSENT]
DIAMOND = [(1, 2), (1, 3), (2, 4), (3, 4), (4, 5), (8, 9)]
TREE_SCHEMA = "vertex BIGINT, dist BIGINT, parent BIGINT"


@pytest.fixture
def links(frame):
    return frame(EDGE_CASE_ROADS, ROADS_SCHEMA)


def test_tied_parents_go_to_the_smallest_id(frame):
    tree = bfs.bfs_tree(frame(DIAMOND, "src INT, dst INT"), 1)
    assert rows(tree) == [(1, 0, None), (2, 1, 1), (3, 1, 1), (4, 2, 2), (5, 3, 4)]
    assert rows(results.traversal_summary(tree)) == [(5, 3, 5)]
    assert results.nearest_by_hops(tree, 2).collect() == [(1, 0, None), (2, 1, 1)]


def test_coordinates_repeat_the_tree_of_a_repeated_source(frame):
    sources = [2, 0, 2]
    per_source = bfs.bfs_per_source(frame([(0, 2), (2, 3)], LINKS_SCHEMA), sources)
    coordinates = results.to_coo(per_source, sources).select(
        "source_index", "vertex", "parent"
    )
    expected = [
        (0, 2, 2),
        (0, 3, 2),
        (1, 0, 0),
        (1, 2, 0),
        (1, 3, 2),
        (2, 2, 2),
        (2, 3, 2),
    ]
    assert rows(coordinates) == expected


def test_no_sources_and_no_edges(frame, both_plans):
    assert rows(bfs.bfs_forest(frame(DIAMOND, LINKS_SCHEMA), [])) == []
    assert rows(bfs.bfs_tree(frame([], LINKS_SCHEMA), 5)) == [(5, 0, None)]


vertex_ids = st.integers(-2, 7)


@settings(max_examples=5, deadline=None, database=None)
@given(
    edges=st.lists(st.tuples(vertex_ids, vertex_ids), min_size=8, max_size=20),
    sources=st.lists(vertex_ids, min_size=1, max_size=3),
    directed=st.booleans(),
    partitions=st.integers(1, 5),
)
def test_forest_of_any_graph(frame, edges, sources, directed, partitions):
    found = bfs.bfs_forest(
        frame(edges, LINKS_SCHEMA).repartition(partitions), sources, directed=directed
    )
    assert_same_rows(
        found.collect(),
        reference_forest(edges if directed else symmetrize_pairs(edges), sources),
    )


def test_roots_follow_the_chain_of_parents(links, both_plans):
    root_of, expected = {}, []
    for vertex, dist, parent in reference_forest(EDGES, SOURCES):
        root_of[vertex] = root_of.get(parent, vertex)
        expected.append((vertex, dist, parent, root_of[vertex]))
    found = bfs.bfs_forest(links, SOURCES * 2, directed=True, with_root=True)
    assert_same_rows(found.collect(), expected)


def test_each_source_gets_its_own_tree(links, both_plans):
    expected = [
        (s, *row)
        for s in SOURCES
        for row in reference_forest(symmetrize_pairs(EDGES), [s])
    ]
    assert_same_rows(
        bfs.bfs_per_source(links, SOURCES, directed=False).collect(), expected
    )


def test_nearest_rows_need_no_full_search(links, sharded_plans):
    expected = sorted(
        reference_forest(symmetrize_pairs(EDGES), [43]),
        key=lambda row: (row[1], row[0]),
    )
    assert bfs.bfs_nearest(links, 43, 4).collect() == expected[:4]


def test_nearest_labelled_vertex(frame, links, sharded_plans):
    reach = {source: hops(symmetrize_pairs(EDGES), [source]) for source in SOURCES}
    expected = []
    for vertex in set().union(*reach.values()):
        dist, nearest = min(
            (found[vertex], s) for s, found in reach.items() if vertex in found
        )
        expected.append((vertex, dist, nearest, f" {nearest}"))
    labelled = frame(
        [(source, f" {source}") for source in SOURCES], "vertex BIGINT, tag STRING"
    )
    assert_same_rows(bfs.nearest_labelled(links, labelled).collect(), expected)


def test_path_counts(links, both_plans):
    paths = brute_force.reference_fewest_hop_paths(EDGES, 7)
    expected = []
    for vertex, dist in hops(EDGES, [7]).items():
        arriving = [path for path in paths if path[-1] == vertex]
        parents = {path[-2] for path in arriving if dist}
        expected.append((vertex, dist, len(parents), float(len(arriving))))
    assert_same_rows(bfs.count_shortest_paths(links, [7, 7]).collect(), expected)


def test_kinds_keep_equal_ids_apart(frame, both_plans):
    facts = frame(
        [(1, 1), (1, 1), (2, 1), (2, 2), (3, 3), (None, 2)], "shop BIGINT, item BIGINT"
    )
    expected = [
        ("item", 1, 1, 1),
        ("item", 2, 3, 2),
        ("shop", 1, 0, None),
        ("shop", 2, 2, 1),
    ]
    assert rows(bfs.bipartite_bfs(facts, 1)) == expected


def test_paths_and_subtrees_leave_out_cycles_and_orphans(frame, sharded_plans):
    star = [(leaf, 4, 3) for leaf in range(10, 16)]
    broken = [(7, 1, 8), (8, 1, 7), (9, 1, 99)]
    tree = frame(
        [(0, 0, None), (1, 1, 0), (2, 2, 1), (3, 3, 2), *star, *broken], TREE_SCHEMA
    )
    targets = frame([(12,), (12,), (1,), (7,), (9,), (50,)], "vertex BIGINT")
    assert rows(trees.tree_paths(tree, targets=targets)) == [
        (1, [0, 1]),
        (12, [0, 1, 2, 3, 12]),
    ]
    inner = [(0, 1, 10, 4), (1, 1, 9, 3), (2, 1, 8, 2), (3, 6, 7, 1)]
    assert rows(trees.compute_subtree_sizes(tree)) == inner + [
        (leaf, 0, 1, 0) for leaf in range(10, 16)
    ]


def test_three_directions(links, sharded_plans):
    ahead = hops(EDGES, [5])
    behind = hops(reverse_pairs(EDGES), [5])
    expected = [
        (v, d, ahead.get(v), behind.get(v))
        for v, d in hops(symmetrize_pairs(EDGES), [5]).items()
    ]
    assert_same_rows(reachability.compare_directions(links, 5).collect(), expected)


@pytest.mark.parametrize(
    "blocked", [{HUB, 5, ABSENT}, {1}], ids=["others", "the source"]
)
def test_blocking(links, both_plans, blocked):
    after = hops({edge for edge in EDGES if blocked.isdisjoint(edge)}, {1} - blocked)
    expected = [
        (vertex, dist, after.get(vertex))
        for vertex, dist in hops(EDGES, [1]).items()
        if vertex not in blocked and after.get(vertex) != dist
    ]
    assert_same_rows(
        reachability.compute_blocking_impact(links, 1, blocked).collect(), expected
    )


def test_shortest_cycles(links, sharded_plans):
    sources, expected = [*SOURCES, 3, 42], []
    for source in sources:
        dist = hops(EDGES, [source])
        returns = [(dist[s] + 1, s) for s, t in EDGES if t == source != s and s in dist]
        expected.append((source, *min(returns, default=(None, None))))
    assert_same_rows(
        reachability.find_shortest_cycles(links, sources).collect(), expected
    )


def test_connecting_subgraph(links, sharded_plans):
    expected = {
        (source, path[-1], *edge, step, len(path) - 1)
        for source in SOURCES
        for path in brute_force.reference_fewest_hop_paths(EDGES, source)
        if path[-1] in SOURCES
        for step, edge in enumerate(pairwise(path), start=1)
    }
    assert_same_rows(
        reachability.find_connecting_subgraph(links, SOURCES).collect(), expected
    )


def test_journeys_respect_time(frame, sharded_plans):
    chance = random.Random(2)
    moves = [
        (*edge, datetime(2025, 3, chance.randint(1, 6))) for edge in sorted(EDGES) * 2
    ]
    arrival = {7: datetime.min}
    for _attempt in moves:
        for src, dst, time in moves:
            if arrival.get(src, datetime.max) <= time < arrival.get(dst, datetime.max):
                arrival[dst] = time
    del arrival[7]
    sightings = frame([*moves, (7, 70, None)], f"{LINKS_SCHEMA}, seen_at TIMESTAMP_NTZ")
    assert_same_rows(
        reachability.compute_earliest_arrivals(sightings, 7).collect(), arrival.items()
    )


def test_level_profile_and_closeness(frame):
    links = frame([*DIAMOND, (4, 4), (1, 2)], LINKS_SCHEMA)
    profile = [
        (1, 0, 1, 1, 2),
        (1, 1, 2, 3, 2),
        (1, 2, 1, 4, 2),
        (1, 3, 1, 5, 0),
        (7, 0, 1, 1, 0),
    ]
    assert rows(centrality.compute_level_profile(links, [1, 7])) == profile
    scores = [(1, 4, 3, 4 / 7, 2 + 1 / 2 + 1 / 3), (7, 0, 0, 0.0, 0.0)]
    assert_same_rows(centrality.compute_closeness(links, [1, 7]).collect(), scores)


def test_betweenness_equals_the_share_of_listed_paths(links, sharded_plans):
    shares = dict.fromkeys(brute_force.get_endpoints(EDGES), 0.0)
    for source in SOURCES:
        paths = brute_force.reference_fewest_hop_paths(EDGES, source)
        per_target = Counter(path[-1] for path in paths)
        for path in paths:
            for inner in path[1:-1]:
                shares[inner] += 1 / per_target[path[-1]]
    assert_same_rows(
        centrality.compute_betweenness(links, SOURCES * 2).collect(), shares.items()
    )
