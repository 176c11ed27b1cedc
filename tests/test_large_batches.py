"""A batch that affects much of a graph does not collect keys to the driver on every iteration."""

from datetime import datetime
from itertools import product

import pytest

from edgewalk.plans import lookup, skew
from edgewalk.sources.tables import SCHEMAS
from edgewalk.streaming.distances import ChangingDistancesStream
from edgewalk.streaming.reachability import ReachabilityStream
from tests.brute_force import ROADS_SCHEMA
from tests.comparison import assert_same_rows

MONDAY = datetime(2025, 3, 3)
# Vertex 0 has a single edge to vertex 1, which branches into five chains of eight vertices.
CHAINS = [
    (10 * chain + depth, depth) for chain, depth in product(range(1, 6), range(2, 10))
]
EDGES = [
    (0, 1),
    *((vertex - 1 if depth > 2 else 1, vertex) for vertex, depth in CHAINS),
]


@pytest.fixture
def large_lookups(monkeypatch):
    """Limit broadcasts to three rows and record the key count of each lookup over that limit."""
    sizes, sparse_join = [], lookup.sparse_join

    def sparse_join_spy(table, keys, *args):
        sizes.extend([] if skew.can_broadcast(keys) else [keys.rows])
        return sparse_join(table, keys, *args)

    monkeypatch.setattr(skew, "BROADCAST_ROWS", 3)
    monkeypatch.setattr(lookup, "sparse_join", sparse_join_spy)
    return sizes


def test_bulk_reachability_update_uses_one_large_lookup(
    spark, frame, tmp_path, large_lookups
):
    stream = ReachabilityStream(spark, str(tmp_path), 0)
    for batch_id, edges in enumerate((EDGES[1:], EDGES[:1])):
        stream.process(
            frame([(*edge, MONDAY, batch_id) for edge in edges], SCHEMAS["links"]),
            batch_id,
        )
    expected = [
        (0, 0, None),
        (1, 1, 1),
        *((vertex, depth, 1) for vertex, depth in CHAINS),
    ]
    assert_same_rows(stream.result().collect(), expected)
    assert len(large_lookups) == 1


def test_bulk_distance_repair_uses_two_large_lookups(
    spark, frame, tmp_path, large_lookups
):
    roads = [*((*edge, 1.0) for edge in EDGES), (0, 2, 1.0), (19, 2, 1.0)]
    stream = ChangingDistancesStream(
        spark, str(tmp_path), frame(roads, ROADS_SCHEMA), 0
    )
    changes = [(1, 0, 1, "set", 3.0, MONDAY, 1), (2, 58, 59, "remove", None, MONDAY, 1)]
    stream.process(frame(changes, SCHEMAS["road_changes"]), 0)
    updated_distances = [
        (vertex, depth + 2.0) for vertex, depth in CHAINS if vertex != 59
    ]
    assert_same_rows(
        stream.result().collect(), [(0, 0.0), (1, 3.0), (2, 1.0), *updated_distances]
    )
    assert len(large_lookups) == 2
