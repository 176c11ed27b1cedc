"""Diameter bounds for a graph's largest component, computed from a few targeted BFS sweeps."""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgewalk.operators.bfs import LEVELS, as_roots, build_hop_graph
from edgewalk.operators.components import (
    find_pivot_vertex,
    colour_components,
    find_largest_component,
)
from edgewalk.operators.results import traversal_summary
from edgewalk.plans.adjacency import Adjacency
from edgewalk.plans.checkpoints import CountedFrame, materialize
from edgewalk.plans.search import Search
from edgewalk.plans.skew import skew_join
from edgewalk.sources.arguments import build_per_source_seeds

# The number of sources per sweep starts at one and doubles each time, up to this limit.
MAX_SWEEP_SOURCES = 32

_OUTPUT_COLUMNS = (
    "component",
    "n_vertices",
    "lower_bound",
    "upper_bound",
    "vertex_a",
    "vertex_b",
)


class _VertexPair(NamedTuple):
    hops: int
    start: int
    end: int


def compute_diameter_bounds(edges: DataFrame, ratio: float = 1.5) -> DataFrame:
    """Bound the largest component's undirected diameter within a factor of ``ratio`` (1 is exact).

    Returns one row, or none if there are no edges: the component's smallest vertex and size, the
    lower and upper bounds, and two vertices that are ``lower_bound`` hops apart.

    Each vertex has an upper bound on its distance to any vertex at the same or a shallower depth
    in the initial BFS: twice its own depth (Crescenzi et al., 2013), or its distance from a sweep
    source plus that source's eccentricity (Takes and Kosters, 2011). The vertices with the highest
    bounds are searched next, until no bound exceeds ``ratio`` times the largest observed distance,
    rounded up.
    """
    if not ratio >= 1:
        raise ValueError(f"ratio must be at least 1, not {ratio}")
    one_row = edges.sparkSession.range(1, numPartitions=1)
    with build_hop_graph(edges, directed=False) as graph:
        if not graph.size:
            return one_row.select(
                *[F.col("id").alias(name) for name in _OUTPUT_COLUMNS]
            ).limit(0)

        levels, farthest_pair = _run_bfs_sweep(graph, find_pivot_vertex(graph))
        if 2 * levels.count() <= graph.edges.select("src").distinct().count():
            levels, farthest_pair = _run_bfs_sweep(
                graph, find_largest_component(colour_components(graph))
            )
        component, size = levels.agg(F.min("vertex"), F.count("*")).first()

        vertex_bounds, batch_size = (
            levels.selectExpr("vertex", "2 * dist AS ceiling"),
            1,
        )
        while True:
            top_bounds = vertex_bounds.orderBy(
                F.desc("ceiling"), F.xxhash64("vertex")
            ).take(batch_size)
            threshold = math.ceil(ratio * farthest_pair.hops)
            if top_bounds[0].ceiling <= threshold:
                break
            levels, sweep_pair = _run_bfs_sweep(
                graph, [row.vertex for row in top_bounds if row.ceiling > threshold]
            )
            farthest_pair, batch_size = max(farthest_pair, sweep_pair), min(
                2 * batch_size, MAX_SWEEP_SOURCES
            )
            candidates = vertex_bounds.union(
                levels.selectExpr("vertex", "dist + eccentricity")
            )
            vertex_bounds = materialize(
                candidates.groupBy("vertex").agg(F.expr("min(ceiling) ceiling"))
            ).df

    upper_bound = max(farthest_pair.hops, top_bounds[0].ceiling)
    values = (
        component,
        size,
        farthest_pair.hops,
        upper_bound,
        farthest_pair.start,
        farthest_pair.end,
    )
    return one_row.select(*[F.lit(value).cast("bigint") for value in values]).toDF(
        *_OUTPUT_COLUMNS
    )


def _run_bfs_sweep(
    graph: Adjacency, sources: list[int]
) -> tuple[DataFrame, _VertexPair]:
    """Run BFS from each source. Return the levels with eccentricities, and the farthest pair."""
    roots = as_roots(build_per_source_seeds(graph.edges.sparkSession, sources))
    levels = Search(graph, LEVELS, roots, ["source"]).run()
    summary = materialize(traversal_summary(levels, ["source"]))
    farthest_pair = summary.df.agg(
        F.max(F.struct("max_dist", "source", "farthest"))
    ).first()[0]
    eccentricities = CountedFrame(
        summary.df.selectExpr("source", "max_dist eccentricity"), summary.rows
    )
    return skew_join(levels, eccentricities, ["source"]), _VertexPair(*farthest_pair)
