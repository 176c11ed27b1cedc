"""Pair distances within the blocks that contain their endpoints, excluding given vertices."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgewalk.functions.blocks import Arcs, Block, Fields
from edgewalk.plans.blocks import BlockGraph, visit
from edgewalk.plans.checkpoints import CountedFrame
from edgewalk.plans.skew import skew_join

_PAIRS_PER_BATCH = 4096
# Searches are vectorized in batches sized to keep the cost and candidate matrices below this limit.
_MAX_MATRIX_CELLS = 1 << 22

_PAIR_KEYS = ["origin", "destination"]
_SIDES_SCHEMA = "origin BIGINT, destination BIGINT, distance DOUBLE, to_portal DOUBLE"


def search_within_blocks(
    graph: BlockGraph, pairs: CountedFrame, avoided: Sequence[int]
) -> DataFrame:
    """Tighten the upper bound in ``(origin, destination, distance)`` rows and add ``is_open``.

    A path that leaves a block costs at least the sum of the distances from both endpoints to their
    nearest portals. A pair is open (unresolved) only if that sum is less than its distance. Pairs
    with no incident edges are omitted.
    """
    endpoints_expr = "stack(2, true, origin, false, destination) AS (outbound, vertex)"
    endpoints = CountedFrame(
        pairs.df.selectExpr(*_PAIR_KEYS, "distance", endpoints_expr), 2 * pairs.rows
    )
    endpoint_blocks = skew_join(endpoints, graph.homes, ["vertex"]).drop("vertex")
    visits = graph.visits(endpoint_blocks, by=_PAIR_KEYS, searches=_PAIRS_PER_BATCH)
    # Spread the batches of a block with many pairs across tasks to avoid skew.
    visits = visits.repartition(graph.partitions, "block", F.expr("list_0[0]"))
    return (
        visit(visits, partial(_search_block, avoided), _SIDES_SCHEMA)
        .groupBy(*_PAIR_KEYS)
        .agg(
            F.min("distance").alias("distance"),
            F.expr(
                "count(to_portal) = 2 AND sum(to_portal) < min(distance) AS is_open"
            ),
        )
    )


def find_portal_connected_edges(graph: BlockGraph, avoided: Sequence[int]) -> DataFrame:
    """Return the ``(src, dst, weight)`` edges that open pairs can use: those connected to a portal."""
    portals = graph.edges.filter(~F.col("src").isin(list(avoided)))
    edge_schema = "src BIGINT, dst BIGINT, weight DOUBLE"
    return visit(
        graph.visits(portals),
        partial(_find_connected_block_edges, avoided),
        edge_schema,
    )


def _get_usable_edge_mask(block: Block, avoided: Sequence[int]) -> np.ndarray:
    is_avoided = np.isin(block.vertices, avoided)
    return ~(is_avoided[block.tails] | is_avoided[block.heads])


def _search_block(
    avoided: Sequence[int], block: Block, sides: Fields
) -> Iterator[tuple]:
    origin, destination, upper_bound, outbound = sides
    usable_mask = _get_usable_edge_mask(block, avoided)
    portals = np.flatnonzero(block.is_portal)
    batch_size = max(_MAX_MATRIX_CELLS // max(block.size, len(usable_mask)), 1)
    for is_forward, sources, targets in (
        (True, origin, destination),
        (False, destination, origin),
    ):
        arcs = block.arcs(is_forward, usable_mask)
        pending = np.flatnonzero(outbound == is_forward)
        # An extra column holds the upper bound for pairs whose other endpoint is outside the block.
        target_indices = np.where(
            np.isin(targets, block.vertices), block.places(targets), block.size
        )
        for offset in range(0, len(pending), batch_size):
            batch = pending[offset : offset + batch_size]
            rows = np.arange(len(batch))
            costs = np.full((len(batch), block.size + 1), np.nan)
            costs[rows, target_indices[batch]] = upper_bound[batch]
            costs[rows, block.places(sources[batch])] = 0.0
            arcs.spread(costs, goals=target_indices[batch])
            portal_distance = np.fmin.reduce(costs[:, portals], axis=1, initial=np.nan)
            yield origin[batch], destination[batch], costs[
                rows, target_indices[batch]
            ], portal_distance


def _find_connected_block_edges(
    avoided: Sequence[int], block: Block, portals: Fields
) -> Iterator[tuple]:
    usable_mask = _get_usable_edge_mask(block, avoided)
    costs = np.full(block.size, np.nan)
    costs[block.places(*portals)] = 0.0
    endpoints = np.array([block.tails[usable_mask], block.heads[usable_mask]])
    Arcs(
        endpoints.ravel(), endpoints[::-1].ravel(), np.zeros(endpoints.size), block.size
    ).spread(costs)
    connected_mask = usable_mask & (costs[block.tails] == 0)
    yield block.src[connected_mask], block.dst[connected_mask], block.weights[
        connected_mask
    ]
