"""Test edge table filters, transformations and statistics."""

import math

import pytest

from edgewalk.operators import edges
from tests.brute_force import LINKS_SCHEMA, ROADS_SCHEMA
from tests.comparison import assert_same_rows, rows

VALID_EDGES = [(1, 2, 3.0), (1, 2, 0.0), (1, 2, 0.0), (2, 1, 5.0), (4, 4, math.inf)]
INVALID_WEIGHT_EDGES = [(2, 6, -1.0), (2, 6, math.nan), (2, 6, None)]


@pytest.fixture
def roads(frame):
    return frame(
        [*VALID_EDGES, *INVALID_WEIGHT_EDGES, (None, 8, 1.0), (9, None, 1.0)],
        ROADS_SCHEMA,
    )


def test_weight_filters(roads):
    assert_same_rows(edges.nonnegative_edges(roads).collect(), VALID_EDGES)
    assert_same_rows(edges.filter_traversable_edges(roads).collect(), VALID_EDGES[:-1])


def test_reverse_edges_swaps_endpoints_and_preserves_weights(roads):
    expected = [
        (dst, src, weight) for src, dst, weight in VALID_EDGES + INVALID_WEIGHT_EDGES
    ]
    assert_same_rows(edges.reverse_edges(roads).collect(), expected)


def test_deduplicating_parallel_edges_keeps_min_weight(roads):
    valid_df = edges.nonnegative_edges(roads)
    deduped_df = edges.dedupe_edges(valid_df, count_as="n")
    assert rows(deduped_df) == [(1, 2, 0.0, 3), (2, 1, 5.0, 1), (4, 4, math.inf, 1)]
    assert rows(edges.symmetrize(valid_df)) == [
        (1, 2, 0.0),
        (2, 1, 0.0),
        (4, 4, math.inf),
    ]


def test_vertices_degrees_and_size(roads):
    assert rows(edges.vertices(roads)) == [(1,), (2,), (4,), (6,)]
    assert rows(edges.compute_id_usage(roads)) == [
        (n, n in (1, 2, 4, 6)) for n in range(7)
    ]
    assert rows(edges.degrees(roads)) == [
        (1, 1, 1, 1),
        (2, 2, 1, 2),
        (4, 1, 1, 1),
        (6, 0, 1, 1),
    ]
    assert rows(edges.graph_size(roads)) == [(4, 5, 4, 6)]


def test_graph_without_edges(frame):
    null_src_df = frame([(None, 3)], LINKS_SCHEMA)
    assert rows(edges.graph_size(null_src_df)) == [(0, 0, 0, None)]
    assert rows(edges.compute_id_usage(null_src_df)) == [(0, False)]


def test_dense_ids_cannot_be_negative(frame):
    with pytest.raises(ValueError, match="vertex -1"):
        edges.vertices(frame([(-1, 3)], LINKS_SCHEMA), dense=True)
