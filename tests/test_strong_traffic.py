"""Test that the main strongly connected component is removed before all-vertex label propagation."""

import random

from edgewalk.operators.components import strongly_connected_components
from edgewalk.plans.search import Search
from tests.brute_force import LINKS_SCHEMA
from tests.comparison import rows


def test_core_vertices_are_expanded_once_per_direction(frame, monkeypatch):
    frontier_sizes = []
    original_advance = Search.advance
    rng = random.Random(9)
    monkeypatch.setattr(
        Search,
        "advance",
        lambda search: (
            frontier_sizes.append(search.frontier.rows),
            original_advance(search),
        ),
    )
    core_edges = [
        (v, dst)
        for v in range(300)
        for dst in ((v + 1) % 300, *rng.sample(range(300), 4))
    ]
    peripheral_edges = [(0, 300), (300, 301), (301, 300), (302, 0)]
    actual = rows(
        strongly_connected_components(
            frame(core_edges + peripheral_edges, LINKS_SCHEMA)
        )
    )
    assert actual[:300] == [(vertex, 0, 300) for vertex in range(300)]
    assert actual[300:] == [(300, 300, 2), (301, 300, 2), (302, 302, 1)]
    assert sum(frontier_sizes) < 2.1 * 303
