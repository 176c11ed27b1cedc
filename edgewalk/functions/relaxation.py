"""Relax one block of edges with signed weights to convergence within a single task."""

from __future__ import annotations

from itertools import count

import numpy as np

from edgewalk.functions.blocks import ranges

# Compare paths by an upper bound that pads each term by more than its rounding error, so that a
# zero-weight cycle such as 0.1, 0.2, -0.3 is never mistaken for a negative cycle.
_ROUNDING_TOLERANCE = 1e-15


def relax_block(
    src: np.ndarray,
    dst: np.ndarray,
    weight: np.ndarray,
    entry_vertices: np.ndarray,
    entry_bounds: np.ndarray,
    entry_distances: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Relax edges from the labelled ``entry_vertices``, which must be distinct and in ``src``.

    Returns the vertices whose initial label improved, with the upper bound, distance and entry
    vertex of the best path. The bound and distance are -Infinity for vertices reachable from a
    negative cycle within the block.
    """
    vertices, endpoint_idx = np.unique(np.concatenate([src, dst]), return_inverse=True)
    src_order = np.argsort(src, kind="stable")
    (src_idx, dst_idx), weight = (
        endpoint_idx.reshape(2, -1)[:, src_order],
        weight[src_order],
    )
    offsets = src_idx.searchsorted(np.arange(len(vertices) + 1))

    sentinel = len(vertices)
    parent = np.full(sentinel + 1, sentinel)
    entry = vertices.copy()
    upper_bound, distance = np.full((2, len(vertices)), np.inf)
    frontier = vertices.searchsorted(entry_vertices)
    upper_bound[frontier], distance[frontier] = entry_bounds, entry_distances

    for step in count(1):
        edges = ranges(offsets[frontier], offsets[frontier + 1])
        candidate_bounds = _add_tolerance(upper_bound[src_idx[edges]]) + _add_tolerance(
            weight[edges]
        )
        improved = np.flatnonzero(candidate_bounds < upper_bound[dst_idx[edges]])
        if not len(improved):
            break
        improved = improved[np.argsort(candidate_bounds[improved], kind="stable")]
        frontier, first_idx = np.unique(dst_idx[edges[improved]], return_index=True)
        best_edges = edges[improved[first_idx]]
        upper_bound[frontier] = candidate_bounds[improved[first_idx]]
        distance[frontier] = distance[src_idx[best_edges]] + weight[best_edges]
        parent[frontier], entry[frontier] = (
            src_idx[best_edges],
            entry[src_idx[best_edges]],
        )
        # Check for cycles at steps 1, 2, 4, ..., so late detection at most doubles the step count.
        if step.bit_count() == 1:
            unbounded = _find_cycle_descendants(parent)
            frontier = np.union1d(frontier, unbounded[upper_bound[unbounded] > -np.inf])
            upper_bound[unbounded] = distance[unbounded] = -np.inf

    reached = parent[:-1] != sentinel
    return vertices[reached], upper_bound[reached], distance[reached], entry[reached]


def _add_tolerance(values: np.ndarray) -> np.ndarray:
    return values * (1 + np.sign(values) * _ROUNDING_TOLERANCE)


def _find_cycle_descendants(parent: np.ndarray) -> np.ndarray:
    """Return the indices whose parent chain never reaches the sentinel at the last index."""
    for _ in range(len(parent).bit_length()):
        parent = parent[parent]
    return np.flatnonzero(parent != len(parent) - 1)
