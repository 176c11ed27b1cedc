"""Per-source shortest-path trees, computed block by block.

Distances are finalised first. Hops are then counted over shortest-path edges only, so hop counts
strictly decrease from child to parent regardless of floating-point rounding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgewalk.functions.blocks import Block, Fields, as_lists
from edgewalk.operators.crossings import portal_distances
from edgewalk.plans.blocks import BlockGraph, visit
from edgewalk.plans.skew import skew_join
from edgewalk.sources.arguments import Sources, build_per_source_seeds

_CANDIDATES_SCHEMA = (
    "source BIGINT, dst BIGINT, hops BIGINT, parent BIGINT, found_in BIGINT"
)
_TREES_SCHEMA = (
    "source BIGINT, vertex BIGINT, distance DOUBLE, hops BIGINT, parent BIGINT"
)


def build_block_trees(
    graph: BlockGraph, sources: Sources, targets: DataFrame | None = None
) -> DataFrame:
    """Return ``(source, vertex, distance, hops, parent)`` for every reachable pair.

    If ``targets`` is given as ``(source, vertex)`` rows, only those and the portals are returned.
    ``parent`` is then the previous portal on the path, and ``leg`` holds the vertices after it.
    """
    settled = graph.enter(portal_distances(graph, sources, two_way=False))
    settled = settled.select("block", "source", "src", "distance")
    # Co-partition the distances with their blocks to avoid shuffling them on every iteration.
    settled = graph.checkpoint(settled.repartition(graph.partitions, "block")).df

    def build_block_inputs(
        entry_labels: DataFrame, *extra_inputs: DataFrame
    ) -> DataFrame:
        labels = entry_labels.select("block", "source", "src", "hops", "parent")
        return graph.visits(labels, settled, *extra_inputs, by=["source"])

    def traverse_blocks(entry_labels: DataFrame) -> DataFrame:
        return visit(
            build_block_inputs(entry_labels), _traverse_block, _CANDIDATES_SCHEMA
        )

    source_vertices = build_per_source_seeds(graph.sparkSession, sources).distinct()
    seeds = source_vertices.selectExpr("*", "0L AS hops", "vertex AS parent")
    search = graph.search(traverse_blocks, seeds, ["hops", "parent"], ["source"])
    portals = graph.enter(graph.checkpoint(search.run()))
    roots = source_vertices.selectExpr("*", "0D", "0L", "NULL")
    if targets is None:
        return visit(
            build_block_inputs(portals), _build_tree_rows, _TREES_SCHEMA
        ).union(roots)
    target_blocks = skew_join(
        targets.select("source", "vertex").distinct(), graph.homes, ["vertex"]
    )
    segments = visit(
        build_block_inputs(portals, target_blocks),
        _build_tree_segments,
        f"{_TREES_SCHEMA}, leg ARRAY<BIGINT>",
    )
    return segments.union(roots.withColumn("leg", F.array("vertex")))


class _Tree:
    """One source's shortest-path tree within a block, seeded by portal hop counts in ``labels``.

    Attributes:
        parents: the local index of each vertex's parent, or the block size if it has no parent
            in this block.
        is_own: whether the local parent is the best across all blocks, once the labels are final.
    """

    def __init__(self, block: Block, source: int, labels: Fields, settled: Fields):
        self._block, self._source = block, source
        self.costs, self.hops = np.full((2, block.size), np.nan)
        _, portal, distance = (field[settled[0] == source] for field in settled)
        self.costs[block.places(portal)] = distance
        block.arcs(True).spread(self.costs)
        on_shortest_path = (
            self.costs[block.tails] + block.weights == self.costs[block.heads]
        )

        _, portal, hops, parent = (field[labels[0] == source] for field in labels)
        entry_indices = block.places(portal)
        self.hops[entry_indices] = hops
        block.arcs(True, on_shortest_path, weighted=False).spread(self.hops)
        on_min_hop_path = on_shortest_path & (
            self.hops[block.tails] + 1 == self.hops[block.heads]
        )

        self.parents = np.full(block.size, block.size)
        np.minimum.at(
            self.parents, block.heads[on_min_hop_path], block.tails[on_min_hop_path]
        )
        self.is_own = self.parents < block.size
        self.is_own[entry_indices] &= (
            block.vertices.take(self.parents[entry_indices], mode="clip") == parent
        )

    def rows(self, indices: np.ndarray, parent_indices: np.ndarray) -> tuple:
        """Return the source, vertex, distance, hops and parent columns selected by ``indices``."""
        ids = self._block.vertices
        hops = self.hops[indices].astype(np.int64)
        return (
            self._source,
            ids[indices],
            self.costs[indices],
            hops,
            ids[parent_indices],
        )


def _traverse_block(block: Block, labels: Fields, settled: Fields) -> Iterator[tuple]:
    for source in np.unique(labels[0]):
        tree = _Tree(block, source, labels, settled)
        is_reached = block.is_portal & (tree.parents < block.size)
        _source, vertex, _distance, hops, parent = tree.rows(
            is_reached, tree.parents[is_reached]
        )
        yield source, vertex, hops, parent, block.number


def _build_tree_rows(block: Block, labels: Fields, settled: Fields) -> Iterator[tuple]:
    for source in np.unique(labels[0]):
        tree = _Tree(block, source, labels, settled)
        yield tree.rows(tree.is_own, tree.parents[tree.is_own])


def _build_tree_segments(
    block: Block, labels: Fields, settled: Fields, targets: Fields
) -> Iterator[tuple]:
    for source in np.unique(labels[0]):
        tree = _Tree(block, source, labels, settled)
        is_selected = block.is_portal.copy()
        is_selected[block.places(targets[1][targets[0] == source])] = True
        indices = np.flatnonzero(is_selected & tree.is_own)
        row_ids = np.arange(len(indices))
        ancestors = indices.copy()
        path_steps = []
        while len(row_ids):
            path_steps.append((row_ids, ancestors[row_ids]))
            ancestors[row_ids] = tree.parents[ancestors[row_ids]]
            row_ids = row_ids[~block.is_portal[ancestors[row_ids]]]
        if path_steps:
            row_ids, path_indices = map(np.concatenate, zip(*reversed(path_steps)))
            path_vertices = block.vertices[
                path_indices[np.argsort(row_ids, kind="stable")]
            ]
            yield *tree.rows(indices, ancestors), as_lists(
                row_ids, len(indices), path_vertices
            )
