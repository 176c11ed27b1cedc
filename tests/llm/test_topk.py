"""Test the pivot index against brute-force top-k inner product search."""

import math

import numpy as np
import pytest

from edgewalk.llm.pivots import Annuli, Pivots
from edgewalk.llm.topk import PivotIndex

INTEGER_VECTOR_SCHEMA = "vec_id BIGINT, embedding ARRAY<BIGINT>"
FLOAT_VECTOR_SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>"


def brute_force_top_k(vectors, queries, k):
    expected = []
    for query_id, query in queries:
        scores = [
            (-sum(map(math.prod, zip(query, v))), vec_id)
            for vec_id, v in vectors
            if vec_id != query_id
        ]
        ranked = enumerate(sorted(scores)[:k], 1)
        expected += [
            (query_id, rank, vec_id, -score) for rank, (score, vec_id) in ranked
        ]
    return sorted(expected)


def collect_search_results(index, queries, k):
    return sorted(map(tuple, index.search(queries, k).collect()))


@pytest.mark.parametrize("dimensions", [1, 2, 5, 40])
def test_scores_do_not_exceed_annulus_upper_bound(dimensions):
    rng = np.random.default_rng(dimensions)
    shape = (2, 600, dimensions)
    vectors, queries = rng.integers(-4, 5, shape) * rng.choice(
        [0, 0.01, 1, 3], (2, 600, 1)
    )
    pivots = Pivots.fit(
        vectors[:100], np.linalg.norm(vectors, axis=1).max(), count=9, rings=3
    )
    keys, distances = pivots.key(vectors)
    unique_keys, key_indices = np.unique(keys, return_inverse=True)
    distance_ranges = [
        (distances[keys == key].min(), distances[keys == key].max())
        for key in unique_keys
    ]
    upper_bounds = Annuli(pivots, unique_keys, *np.transpose(distance_ranges)).ceilings(
        queries
    )
    assert (queries @ vectors.T <= upper_bounds[:, key_indices]).all()


def test_search_handles_ties_and_skew_across_blocks(frame):
    matrix = np.random.default_rng(1).integers(-3, 4, (300, 6))
    matrix[::3] = [3, 3, -3, 3, 3, 3]
    rows = list(enumerate(matrix.tolist(), -20))
    index = PivotIndex(
        frame(rows, INTEGER_VECTOR_SCHEMA),
        pivots=4,
        rings=3,
        sample_rows=50,
        block_rows=16,
    )
    assert collect_search_results(
        index, frame(rows[::7], INTEGER_VECTOR_SCHEMA), 5
    ) == brute_force_top_k(rows, rows[::7], 5)


def test_clustered_vectors_are_mostly_pruned(frame):
    rng = np.random.default_rng(2)
    centroids = 1000 * np.eye(16, dtype=int)
    matrix = centroids[rng.integers(16, size=1500)] + rng.integers(-40, 40, (1500, 16))
    rows = list(enumerate(matrix.tolist()))
    index = PivotIndex(frame(rows, INTEGER_VECTOR_SCHEMA), pivots=48)
    assert collect_search_results(
        index, frame(rows[::50], INTEGER_VECTOR_SCHEMA), 5
    ) == brute_force_top_k(rows, rows[::50], 5)
    assert index.comparisons < 0.2 * 1500 * 30


def test_scores_beyond_double_precision_stay_exact(frame):
    rows = [(n, [2**30, n]) for n in range(4)]
    vectors = frame(rows, INTEGER_VECTOR_SCHEMA)
    assert collect_search_results(
        PivotIndex(vectors, pivots=1), vectors, 2
    ) == brute_force_top_k(rows, rows, 2)


def test_search_ignores_invalid_and_duplicate_rows(frame):
    valid_rows = [(1, [1.0, 2.0]), (2, [-0.5]), (3, []), (4, [0.0, 1.0, 4.0])]
    ignored_rows = [
        (None, [9.0]),
        (5, None),
        (6, [9.0, None]),
        (7, [math.nan]),
        (8, [-math.inf]),
        (1, [1.0, 2.0]),
        (2, [7.0]),
    ]
    vectors = frame(valid_rows + ignored_rows, FLOAT_VECTOR_SCHEMA).selectExpr(
        "*", "0 AS vector", "0 AS score", "0 AS rank"
    )
    assert collect_search_results(
        PivotIndex(vectors, pivots=2), vectors, 5
    ) == brute_force_top_k(valid_rows, valid_rows, 5)


def test_zero_vector_ties_are_broken_by_id(frame):
    rows = [(n, [0, 0]) for n in range(4)]
    vectors = frame(rows, INTEGER_VECTOR_SCHEMA)
    assert collect_search_results(PivotIndex(vectors), vectors, 2) == brute_force_top_k(
        rows, rows, 2
    )


def test_search_handles_empty_inputs_and_rejects_zero_k(frame):
    empty_df = frame([], INTEGER_VECTOR_SCHEMA)
    single_row_df = frame([(1, [1])], INTEGER_VECTOR_SCHEMA)
    index = PivotIndex(single_row_df)
    assert (
        collect_search_results(PivotIndex(empty_df), single_row_df, 3)
        == collect_search_results(index, empty_df, 3)
        == collect_search_results(index, single_row_df, 3)
        == []
    )
    with pytest.raises(ValueError):
        index.search(single_row_df, 0)
