"""Shortest distances with positive or negative edge weights, in graphs of any diameter.

The graph is partitioned into compact blocks, and each search step propagates labels all the way
through the blocks they enter (Tian et al., 2013). This takes one Spark job per block boundary on a
shortest path rather than one per edge, and stores labels only for portals (boundary vertices).

A negative cycle would prevent convergence, but it soon appears as a cycle in the parent pointers
(Tarjan, 1981), within a block or across blocks. Its vertices and their descendants get distance
-Infinity, which propagates like any other distance and cannot be improved by further iterations.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgewalk.functions.blocks import Block, Fields
from edgewalk.functions.relaxation import relax_block
from edgewalk.functions.weights import fill_null_with_infinity
from edgewalk.operators.edges import drop_null_endpoints, dedupe_edges
from edgewalk.operators.regions import compact_blocks
from edgewalk.operators.trees import find_tree_roots
from edgewalk.plans.blocks import BlockGraph, visit
from edgewalk.plans.checkpoints import materialize
from edgewalk.sources.arguments import Sources, to_sources_df

STEPS_BETWEEN_CYCLE_CHECKS = 8

# found_in is the block that produced the label; parent is the vertex where its path entered it.
_CANDIDATES_SCHEMA = (
    "dst BIGINT, ceiling DOUBLE, distance DOUBLE, parent BIGINT, found_in BIGINT"
)


def signed_distances(edges: DataFrame, source: Sources) -> DataFrame:
    """Return ``(vertex, status, distance)`` for the source and endpoints of finite-weight edges.

    The status is ``unreachable`` with +Infinity, ``negative_cycle`` with -Infinity if a path from
    the source can pass through such a cycle, or else ``ok`` with the shortest-path distance.
    Parallel edges use their minimum weight. The result is empty if there is no source.
    """
    weighted_edges = drop_null_endpoints(edges).select(
        "src", "dst", F.col("weight").cast("double")
    )
    valid_edges = materialize(
        dedupe_edges(weighted_edges.filter(F.abs("weight") < math.inf))
    )
    seeds = _init_labels(to_sources_df(edges.sparkSession, source), 0.0)
    with BlockGraph(compact_blocks(valid_edges), seeds) as graph:
        search = graph.search(
            partial(_propagate_through_blocks, graph, to_portals=True),
            seeds,
            ["ceiling"],
        )
        vertices = graph.homes.df if search.active else graph.homes.df.limit(0)
        while search.active:
            labels = search.run(search.steps + STEPS_BETWEEN_CYCLE_CHECKS)
            if search.active:
                search.offer(
                    _mark_cycle_descendants(materialize(labels, as_table=True).df)
                )
        portal_labels = graph.checkpoint(search.labels())
        interior_labels = _propagate_through_blocks(
            graph, graph.enter(portal_labels), to_portals=False
        )
    reached = interior_labels.withColumnRenamed("dst", "vertex").unionByName(
        portal_labels.df
    )

    distance = fill_null_with_infinity("distance")
    status = F.when(distance == math.inf, "unreachable")
    status = status.when(distance == -math.inf, "negative_cycle").otherwise("ok")
    joined = vertices.join(reached, "vertex", "full")
    return joined.select("vertex", status.alias("status"), distance.alias("distance"))


def _propagate_through_blocks(
    graph: BlockGraph, entering: DataFrame, *, to_portals: bool
) -> DataFrame:
    """Propagate each block's incoming labels to either its portals or its interior vertices."""
    visits = graph.visits(entering.select("block", "src", "ceiling", "distance"))
    return visit(visits, partial(_relax_block, to_portals), _CANDIDATES_SCHEMA)


def _relax_block(to_portals: bool, block: Block, labels: Fields) -> Iterator[tuple]:
    # A cycle check can duplicate a vertex. Labels are sorted, so its first label is the minimum.
    vertices, first_indices = np.unique(labels[0], return_index=True)
    entry_indices = first_indices[np.isin(vertices, block.src)]
    entry_labels = (field[entry_indices] for field in labels)
    candidates = relax_block(block.src, block.dst, block.weights, *entry_labels)
    output_mask = block.is_portal[block.places(candidates[0])] == to_portals
    yield *(field[output_mask] for field in candidates), block.number


def _mark_cycle_descendants(labels: DataFrame) -> DataFrame:
    """Assign -Infinity to every vertex whose parent chain does not lead back to a source."""
    finite_labels = labels.filter(F.col("distance") > -math.inf)
    return _init_labels(
        finite_labels.join(find_tree_roots(finite_labels), "vertex", "left_anti"),
        -math.inf,
    )


def _init_labels(vertices: DataFrame, distance: float) -> DataFrame:
    """Create a label at ``distance`` for each ``vertex``, with no parent or originating block."""
    cost_cols = [F.lit(distance).alias(name) for name in ("ceiling", "distance")]
    return vertices.select(
        "vertex", *cost_cols, F.expr("BIGINT(NULL) parent"), F.expr("-1L found_in")
    )
