"""Test that estimates approximate exact counts and are unaffected by row order or duplicates."""

import random

import numpy as np
import pytest

from edgewalk.operators import estimates
from tests.brute_force import LINKS_SCHEMA, symmetrize_pairs
from tests.comparison import rows

NUM_VERTICES = 1200
_rng = random.Random(4)
EDGES = [
    (_rng.randrange(NUM_VERTICES - 1), v)
    for v in range(1, NUM_VERTICES - 1)
    for _ in range(v % 3 + 1)
]
EDGES += [(0, vertex) for vertex in range(1, NUM_VERTICES - 1, 4)] + [
    (NUM_VERTICES - 1, NUM_VERTICES - 1)
]
DIRTY_EDGES = [*EDGES, *EDGES[:50], (None, 5000), (5001, None)]


def compute_hop_matrix(edges):
    """Return the all-pairs shortest-path matrix, measured in hops."""
    adjacency = np.zeros((NUM_VERTICES, NUM_VERTICES), dtype=np.float32)
    adjacency[tuple(zip(*edges))] = 1
    distances = np.full((NUM_VERTICES, NUM_VERTICES), np.inf)
    frontier = np.eye(NUM_VERTICES, dtype=bool)
    depth = 0
    while frontier.any():
        distances[frontier] = depth
        frontier = (frontier @ adjacency > 0) & np.isinf(distances)
        depth = depth + 1
    return distances


def collect_vertex_values(df):
    vertices, values = zip(*rows(df))
    assert vertices == tuple(range(NUM_VERTICES))
    return np.array(values)


def test_reach_counts(frame):
    exact = (compute_hop_matrix(EDGES) <= 3).sum(axis=1)
    estimated = collect_vertex_values(
        estimates.estimate_reach(frame(DIRTY_EDGES, LINKS_SCHEMA), 3)
    )
    assert np.mean(abs(estimated - exact) <= 0.2 * exact) >= 0.95
    assert (
        (exact == 1).any()
        and (estimated[exact == 1] == 1).all()
        and estimated.min() == 1
    )
    shuffled_df = frame(EDGES[::-1], LINKS_SCHEMA).repartition(5)
    assert (
        collect_vertex_values(estimates.estimate_reach(shuffled_df, 3)) == estimated
    ).all()


def test_hop_plot(frame, sharded_plans):
    distances = compute_hop_matrix(symmetrize_pairs(EDGES))
    hops, pair_counts = zip(
        *rows(estimates.estimate_hop_plot(frame(DIRTY_EDGES, LINKS_SCHEMA), 20))
    )
    assert hops == tuple(range(21)) and list(pair_counts) == sorted(pair_counts)
    assert pair_counts == pytest.approx(
        [(distances <= limit).sum() for limit in hops], rel=0.15
    )


def test_harmonic_centrality(frame):
    distances = compute_hop_matrix(EDGES)
    np.fill_diagonal(distances, np.inf)
    exact = (1 / distances).sum(axis=0)
    estimated = collect_vertex_values(
        estimates.estimate_harmonic_centrality(frame(DIRTY_EDGES, LINKS_SCHEMA))
    )
    assert np.mean((abs(estimated - exact) <= 0.2 * exact)[exact > 0]) >= 0.9
    assert (
        (exact == 0).any()
        and (estimated[exact == 0] == 0).all()
        and estimated.min() == 0
    )


def test_growth_is_exact_for_small_input_with_nulls_and_duplicates(frame):
    events = [
        (1, 2, 1),
        (1, 2, 1),
        (None, 7, 1),
        (8, None, 2),
        (2, 1, 5),
        (0, 0, 5),
        (1, 2, 6),
    ]
    estimated = estimates.estimate_growth(
        frame(events, f"{LINKS_SCHEMA}, batch_no INT")
    )
    assert rows(estimated) == [(1, 2, 1, 2), (5, 4, 3, 3), (6, 5, 3, 3)]


def test_growth_is_within_tolerance_beyond_sketch_exact_range(spark):
    events_df = spark.range(150_000).selectExpr(
        "id % 100000 AS src",
        "id % 100000 div 2 AS dst",
        "int(id div 50000) AS batch_no",
    )
    estimated = rows(estimates.estimate_growth(events_df))
    assert [row[:2] for row in estimated] == [(0, 50_000), (1, 100_000), (2, 150_000)]
    for row, distinct_count in zip(estimated, (50_000, 100_000, 100_000)):
        assert row[2:] == pytest.approx((distinct_count, distinct_count), rel=0.05)
    estimated_with_duplicates = rows(
        estimates.estimate_growth(events_df.union(events_df).repartition(7))
    )
    assert [row[2:] for row in estimated_with_duplicates] == [
        row[2:] for row in estimated
    ]
