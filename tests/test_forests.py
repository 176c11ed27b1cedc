"""Compare spanning forest operators with plain Python reference implementations."""

import random

import pytest

from edgewalk.operators.components import assign_dependency_stages
from edgewalk.operators.failures import find_failure_points
from edgewalk.operators.spanning import minimum_spanning_forest
from edgewalk.operators.trees import compute_subtree_sizes, find_tree_roots
from tests import brute_force
from tests.brute_force import LINKS_SCHEMA, ROADS_SCHEMA
from tests.comparison import assert_same_rows, rows
from tests.work import work_done


def generate_sparse_edges(seed):
    """Generate a disconnected graph with cycles, pendant trees, self-loops, duplicates and extreme IDs."""
    rng = random.Random(seed)
    ids = [*range(-5, 45), brute_force.HUGE, brute_force.LOWEST]
    links = [tuple(rng.choices(ids, k=2)) for _ in range(62)]
    bow_tie = [(60, 61), (61, 62), (62, 60), (62, 63), (63, 64), (64, 62)]
    return [*links, *links[:4], *bow_tie, (70, 70), (80, 81), (81, 80), (None, 1)]


def get_component_sizes(edges, vertices):
    edges = brute_force.symmetrize_pairs(edges)
    unvisited = set(vertices)
    sizes = []
    while unvisited:
        component = brute_force.hops(edges, [min(unvisited)])
        unvisited -= component.keys()
        sizes.append(len(component))
    return sizes


def test_chain_subtree_sizes_use_linear_row_count(spark):
    chain = spark.range(1000).selectExpr("id AS vertex", "nullif(id, 0) - 1 AS parent")
    with work_done(spark) as metrics:
        assert rows(compute_subtree_sizes(chain)) == [
            (v, int(v < 999), 1000 - v, 999 - v) for v in range(1000)
        ]
    assert metrics.most_rows <= 2000


def test_vertices_without_a_root_are_excluded(frame):
    tree = frame(
        [
            (1, None, 5),
            (2, 1, 1),
            (3, 2, 1),
            (4, 5, 1),
            (5, 4, 1),
            (6, 4, 1),
            (7, 99, 1),
        ],
        "vertex INT, parent INT, cost INT",
    )
    assert rows(find_tree_roots(tree, ["cost"])) == [(1, 1, 5), (2, 1, 6), (3, 1, 7)]
    assert rows(compute_subtree_sizes(tree)) == [
        (1, 1, 3, 2),
        (2, 1, 2, 1),
        (3, 0, 1, 0),
    ]


@pytest.mark.parametrize("seed", [1, 2])
def test_failure_points_match_brute_force_removal(frame, seed):
    links = generate_sparse_edges(seed)
    edges = {
        tuple(sorted(pair))
        for pair in brute_force.get_edge_pairs(links)
        if pair[0] != pair[1]
    }
    expected = []
    for src, dst in edges | {
        (vertex, vertex) for vertex in brute_force.get_endpoints(edges)
    }:
        component = brute_force.hops(brute_force.symmetrize_pairs(edges), [src]).keys()
        if src == dst:
            sizes = get_component_sizes(
                {edge for edge in edges if src not in edge}, component - {src}
            )
        else:
            sizes = get_component_sizes(edges - {(src, dst)}, component)
        if len(sizes) > 1:
            expected.append(
                (
                    "vertex" if src == dst else "edge",
                    src,
                    dst,
                    len(sizes),
                    sum(sizes) - max(sizes),
                )
            )
    assert_same_rows(
        find_failure_points(frame(links, LINKS_SCHEMA)).collect(), expected
    )


def test_dependency_stages_match_longest_incoming_path(frame):
    links = generate_sparse_edges(3)
    edges = brute_force.get_edge_pairs(links)
    reachable = {
        vertex: brute_force.hops(edges, [vertex])
        for vertex in brute_force.get_endpoints(edges)
    }
    components = {
        vertex: min(other for other in reachable[vertex] if vertex in reachable[other])
        for vertex in reachable
    }

    def get_stage(component):
        return max(
            (
                get_stage(components[src]) + 1
                for src, dst in edges
                if components[src] != components[dst] == component
            ),
            default=0,
        )

    expected = [
        (vertex, component, get_stage(component))
        for vertex, component in components.items()
    ]
    assert_same_rows(
        assign_dependency_stages(frame(links, LINKS_SCHEMA)).collect(), expected
    )


def test_minimum_spanning_forest_matches_kruskal(frame, both_plans):
    roads = brute_force.make_edge_case_roads() + [
        (v, v + 1, float(v & -v)) for v in range(129, 144)
    ]
    forest = {}
    for weight, src, dst in sorted(
        (w, *sorted(pair))
        for pair, w in brute_force.get_traversable_weights(roads).items()
    ):
        if dst not in brute_force.hops(brute_force.symmetrize_pairs(forest), [src]):
            forest[src, dst] = weight
    expected = [
        (
            *edge,
            weight,
            min(brute_force.hops(brute_force.symmetrize_pairs(forest), edge)),
        )
        for edge, weight in forest.items()
    ]
    assert_same_rows(
        minimum_spanning_forest(frame(roads, ROADS_SCHEMA)).collect(), expected
    )
