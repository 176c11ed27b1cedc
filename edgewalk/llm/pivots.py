"""Geometry for a pivot-distance index: index keys for vectors and upper bounds on their scores.

Indexed vectors are augmented with one extra coordinate so they all have the same norm. Maximizing
the inner product then means minimizing the angular distance, which obeys the triangle inequality.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_KMEANS_ITERATIONS = 8
_ROWS_PER_MATMUL = 2048
# arccos can lose about half the significant digits, so upper bounds add this to their cosines.
_ROUNDING_TOLERANCE = 1e-5


@dataclass(frozen=True)
class Pivots:
    """Pivots and the distance rings that partition the vectors assigned to each pivot.

    Attributes:
        length: the maximum norm of the indexed vectors.
        directions: one unit vector in the augmented space per pivot.
        borders: for each pivot, the boundary distances between consecutive rings.
    """

    length: float
    directions: np.ndarray
    borders: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, max_norm: float, count: int, rings: int) -> Pivots:
        """Fit at most ``count`` pivots with k-means, with ring boundaries at distance quantiles."""
        points = _augment_vectors(sample, max_norm)
        directions = np.unique(points[:count], axis=0)
        for _ in range(_KMEANS_ITERATIONS):
            pivot_ids, _distances = _find_nearest_pivots(points, directions)
            sums = [
                points[pivot_ids == pivot].sum(axis=0) for pivot in np.unique(pivot_ids)
            ]
            directions = _normalize_rows(np.array(sums))

        pivot_ids, distances = _find_nearest_pivots(points, directions)
        borders = np.zeros((len(directions), rings - 1))
        for pivot in np.unique(pivot_ids):
            borders[pivot] = np.quantile(
                distances[pivot_ids == pivot], np.arange(1, rings) / rings
            )
        return cls(max_norm, directions, borders)

    @property
    def dimensions(self) -> int:
        """The dimensionality of the indexed vectors, before augmentation."""
        return self.directions.shape[1] - 1

    @property
    def rings(self) -> int:
        """The number of annuli around each pivot."""
        return self.borders.shape[1] + 1

    def key(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's annulus id (in pivot-major order) and distance to its pivot."""
        pivot_ids, distances = _find_nearest_pivots(
            _augment_vectors(vectors, self.length), self.directions
        )
        ring_indices = (self.borders[pivot_ids] < distances[:, None]).sum(axis=1)
        return pivot_ids * self.rings + ring_indices, distances


@dataclass(frozen=True)
class Annuli:
    """The non-empty annuli, with their sorted ids and minimum and maximum pivot distances."""

    pivots: Pivots
    numbers: np.ndarray
    inner: np.ndarray
    outer: np.ndarray

    def ceilings(self, queries: np.ndarray) -> np.ndarray:
        """Return an upper bound on the inner product for each query and annulus."""
        pivot_distances = _angles(
            _augment_vectors(queries, 0) @ self.pivots.directions.T
        )
        centre_distances = pivot_distances[:, self.numbers // self.pivots.rings]
        ring_lower_bounds = np.maximum(
            self.inner - centre_distances, centre_distances - self.outer
        )
        # A vector is no farther from its own pivot than from the pivot nearest to the query.
        voronoi_lower_bounds = (
            centre_distances - pivot_distances.min(axis=1, keepdims=True)
        ) / 2
        cosines = (
            np.cos(np.maximum(ring_lower_bounds, voronoi_lower_bounds))
            + _ROUNDING_TOLERANCE
        )
        return (
            np.linalg.norm(queries, axis=1, keepdims=True)
            * self.pivots.length
            * cosines
        )


def _augment_vectors(vectors: np.ndarray, target_norm: float) -> np.ndarray:
    """Append a coordinate that pads shorter vectors to ``target_norm``, then normalize."""
    squared_padding = np.maximum(target_norm**2 - np.square(vectors).sum(axis=1), 0)
    return _normalize_rows(np.column_stack([vectors, np.sqrt(squared_padding)]))


def _normalize_rows(points: np.ndarray) -> np.ndarray:
    """Scale rows to unit norm. Zero rows become the unit vector along the extra coordinate."""
    norms = np.linalg.norm(points, axis=1, keepdims=True)
    fallback = np.zeros_like(points)
    fallback[:, -1] = 1
    return np.divide(points, norms, out=fallback, where=norms > 0)


def _find_nearest_pivots(
    points: np.ndarray, directions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    blocks = np.array_split(points, len(points) // _ROWS_PER_MATMUL + 1)
    pivot_ids = np.concatenate(
        [(block @ directions.T).argmax(axis=1) for block in blocks]
    )
    return pivot_ids, _angles((points * directions[pivot_ids]).sum(axis=1))


def _angles(cosines: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(cosines, -1, 1))
