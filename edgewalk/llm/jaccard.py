"""Exact Jaccard similarity checks on full shingle sets, for individual pairs and large groups.

Texts are shuffled and then shingled in the task that compares them, since a compressed text is
half the size of its shingle set.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgewalk.llm.minhash import CirculantMinHash
from edgewalk.llm.rows import add_columns, list_array, iter_slices
from edgewalk.llm.tokens import run_starts

# Approximate number of shingles per tile side, or per partition when counting private shingles.
BLOCK_SHINGLES = 1 << 19
# Shingles in more nodes than this count as shared, which is always safe and bounds posting lists.
_MAX_PRIVATE_SHINGLE_NODES = 256
_SHARED_MARKER = -1
_SHUFFLE_BATCH_BYTES = 1 << 22
_SHINGLES_PER_MATMUL = 2048
_POSTING_COLUMNS = ("shingle", "node", "component")


@dataclass(frozen=True)
class JaccardVerifier:
    """Checks that texts' shingle sets have a Jaccard similarity of at least ``percent`` percent."""

    minhash: CirculantMinHash
    percent: int

    def holds(self, intersection_size, union_size):
        """Check whether the similarity threshold is met. Accepts scalars, arrays or columns."""
        return 100 * intersection_size >= self.percent * union_size

    def similar_pairs(self, pairs: DataFrame) -> DataFrame:
        """Filter to rows whose ``text`` and ``other_text`` meet the similarity threshold."""
        text_pair = F.struct("text", "other_text")
        return add_columns(pairs, text_pair, self._compare, "similar BOOLEAN").filter(
            "similar"
        )

    def private_counts(self, texts: DataFrame, total_shingles: int) -> DataFrame:
        """Return ``(node, private)``, a lower bound on a node's shingles unique to its component.

        ``texts`` has columns ``(node, component, text)``, with non-negative ids. Nodes without
        private shingles are omitted. Postings are combined map-side before the shuffle, so
        boilerplate shingles do not become hot keys.
        """
        num_partitions = math.ceil(total_shingles / BLOCK_SHINGLES)
        postings_schema = ", ".join(
            f"{name} ARRAY<BIGINT>" for name in _POSTING_COLUMNS
        )
        postings = texts.mapInArrow(
            lambda batches: self._deal(batches, num_partitions),
            f"part BIGINT, {postings_schema}",
        )
        counts = postings.groupBy("part").applyInArrow(
            _count_private_shingles, "node BIGINT, private BIGINT"
        )
        return counts.groupBy("node").agg(F.sum("private").alias("private"))

    def tile_links(self, tiled_docs: DataFrame) -> DataFrame:
        """Compare each tile's probe rows to its other rows and link the components of matches.

        ``tiled_docs`` has columns ``(tile, probe, component, text)``. Each tile's ``(src, dst)``
        edges form a forest, so a tile produces fewer edges than it has rows.
        """
        tiles = tiled_docs.select("tile", "probe", "component", "text").groupBy("tile")
        return tiles.applyInArrow(
            lambda tile: self._link(tile), "src BIGINT, dst BIGINT"
        )

    def _compare(self, pairs: pa.StructArray) -> list[list[bool]]:
        is_similar = []
        for left, right in zip(*map(self.minhash.shingle_sets, pairs.flatten())):
            overlap = len(np.intersect1d(left, right, assume_unique=True))
            is_similar.append(self.holds(overlap, len(left) + len(right) - overlap))
        return [is_similar]

    def _deal(
        self, batches: Iterator[pa.RecordBatch], num_partitions: int
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in iter_slices(batch.to_struct_array(), _SHUFFLE_BATCH_BYTES):
                shingle_sets = self.minhash.shingle_sets(rows.field("text"))
                sizes = list(map(len, shingle_sets))
                id_columns = [
                    np.repeat(rows.field(name).to_numpy(), sizes)
                    for name in _POSTING_COLUMNS[1:]
                ]
                shingles = np.concatenate(shingle_sets).view(np.int64)
                postings = _collapse_shared_shingles(np.stack([shingles, *id_columns]))
                partition_ids = postings[0] % num_partitions
                nonempty_partitions, counts = np.unique(
                    partition_ids, return_counts=True
                )
                arrays = [
                    list_array(column, counts)
                    for column in postings[:, np.argsort(partition_ids)]
                ]
                yield pa.record_batch(
                    [nonempty_partitions, *arrays], ["part", *_POSTING_COLUMNS]
                )

    def _link(self, tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("probe", "descending")])
        num_probes = int(tile["probe"].to_numpy().sum())
        shingle_sets = self.minhash.shingle_sets(tile["text"].combine_chunks())
        sizes = np.array(list(map(len, shingle_sets)))
        overlaps = _intersection_sizes(
            shingle_sets[:num_probes], shingle_sets[num_probes:]
        )
        union_sizes = sizes[:num_probes, None] + sizes[num_probes:] - overlaps
        rows, columns = np.nonzero(self.holds(overlaps, union_sizes))
        components, inverse = np.unique(
            tile["component"].to_numpy(), return_inverse=True
        )
        roots = components[
            _find_component_roots(
                len(components), inverse[rows], inverse[num_probes + columns]
            )
        ]
        is_non_root = components != roots
        return pa.table({"src": components[is_non_root], "dst": roots[is_non_root]})


def _collapse_shared_shingles(postings: np.ndarray) -> np.ndarray:
    """Collapse each shared shingle's ``(shingle, node, component)`` postings into one marker."""
    postings = postings[:, np.argsort(postings[0])]
    starts = run_starts(postings[0])
    components = postings[2]
    posting_counts = np.diff(starts, append=postings.shape[1])
    min_component = np.minimum.reduceat(components, starts)
    max_component = np.maximum.reduceat(components, starts)
    is_shared = (
        (min_component != max_component)
        | (min_component == _SHARED_MARKER)
        | (posting_counts > _MAX_PRIVATE_SHINGLE_NODES)
    )
    keep_mask = np.repeat(~is_shared, posting_counts)
    keep_mask[starts[is_shared]] = True
    postings[1:, starts[is_shared]] = _SHARED_MARKER
    return postings[:, keep_mask]


def _count_private_shingles(part: pa.Table) -> pa.Table:
    columns = [
        part[name].combine_chunks().flatten().to_numpy() for name in _POSTING_COLUMNS
    ]
    posting_nodes = _collapse_shared_shingles(np.stack(columns))[1]
    nodes, counts = np.unique(
        posting_nodes[posting_nodes != _SHARED_MARKER], return_counts=True
    )
    return pa.table({"node": nodes, "private": counts})


def _intersection_sizes(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying incidence matrices of common shingles."""
    sizes = np.zeros((len(left), len(right)), np.int64)
    if not sizes.size:
        return sizes
    sides = [_sort_by_shingle(shingle_sets) for shingle_sets in (left, right)]
    common_shingles = np.intersect1d(
        *(shingles[run_starts(shingles)] for shingles, _ in sides), assume_unique=True
    )
    for start in range(0, len(common_shingles), _SHINGLES_PER_MATMUL):
        chunk = common_shingles[start : start + _SHINGLES_PER_MATMUL]
        left_matrix, right_matrix = (
            _build_incidence_matrix(*side, num_rows, chunk)
            for side, num_rows in zip(sides, sizes.shape)
        )
        sizes += (left_matrix @ right_matrix.T).astype(np.int64)
    return sizes


def _sort_by_shingle(shingle_sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    shingles = np.concatenate(shingle_sets)
    order = np.argsort(shingles)
    return (
        shingles[order],
        np.repeat(np.arange(len(shingle_sets)), list(map(len, shingle_sets)))[order],
    )


def _build_incidence_matrix(
    shingles: np.ndarray, row_indices: np.ndarray, rows: int, wanted: np.ndarray
) -> np.ndarray:
    shingle_range = slice(
        shingles.searchsorted(wanted[0]), shingles.searchsorted(wanted[-1], "right")
    )
    col_indices = wanted.searchsorted(shingles[shingle_range])
    is_match = wanted[col_indices] == shingles[shingle_range]
    matrix = np.zeros((rows, len(wanted)), np.float32)
    matrix[row_indices[shingle_range][is_match], col_indices[is_match]] = 1
    return matrix


def _find_component_roots(count: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each of ``count`` nodes with the minimum node index in its connected component."""
    roots = np.arange(count)
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
