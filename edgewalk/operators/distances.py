"""Shortest-path distances over weighted edges.

Each iteration relaxes the out-edges of all vertices whose distance just improved (Bellman, 1958),
so the iteration count depends on the number of edges on a shortest path, not on the vertex count.
Edges with a null, NaN or negative weight are ignored, and parallel edges use the minimum weight.

Functions that take ``Edges`` also accept the result of :func:`build_weighted_graph`, so searches
can share its preprocessing. Independent full-graph searches run per block instead of per edge.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgewalk.functions.weights import fill_null_with_infinity
from edgewalk.operators.block_trees import build_block_trees
from edgewalk.operators.crossings import block_distances, block_graph
from edgewalk.operators.edges import (
    dedupe_edges,
    nonnegative_edges,
    filter_traversable_edges,
    symmetrize,
    vertices,
)
from edgewalk.plans.adjacency import Adjacency, Edges
from edgewalk.plans.blocks import BlockGraph
from edgewalk.plans.checkpoints import materialize
from edgewalk.plans.rules import Rule
from edgewalk.plans.search import Search
from edgewalk.sources.arguments import Sources, build_per_source_seeds, to_sources_df

DISTANCES_RULE = Rule({"distance": "distance + weight"}, rank=["distance"])
NEAREST_SOURCE_RULE = Rule(
    {**DISTANCES_RULE.offer, "source": "source"}, rank=["distance", "source"]
)
# Breaking ties by hop count prevents parent pointers from forming a cycle over zero-weight edges.
# A candidate sent back to the parent could therefore never rank first, so it is filtered out.
PREDECESSORS_RULE = Rule(
    {**DISTANCES_RULE.offer, "hops": "hops + 1", "parent": "src"},
    rank=["distance", "hops", "parent"],
    where="dst IS DISTINCT FROM parent",
)
HOP_COUNTS_RULE = Rule(
    {**DISTANCES_RULE.offer, "hops": "hops + 1"}, rank=["distance", "hops"]
)
# On a graph from `build_bidirectional_graph`, `outbound` searches traverse the forward edges and
# all others traverse the reversed edges.
BIDIRECTIONAL_DISTANCES_RULE = replace(DISTANCES_RULE, where="outbound = forward")


def build_weighted_graph(edges: Edges, *, directed: bool = True) -> Adjacency:
    """Build an adjacency for weighted searches from the deduplicated traversable edges."""
    if isinstance(edges, Adjacency):
        return edges.reused(directed=directed)
    prepare_edges = dedupe_edges if directed else symmetrize
    return Adjacency(
        prepare_edges(filter_traversable_edges(edges)), symmetric=not directed
    )


def build_bidirectional_graph(edges: DataFrame) -> Adjacency:
    """Build an adjacency of the deduplicated traversable edges (``forward``) and their reverses."""
    both_directions_expr = (
        "stack(2, src, dst, true, dst, src, false) AS (src, dst, forward)"
    )
    return Adjacency(
        dedupe_edges(filter_traversable_edges(edges)).selectExpr(
            both_directions_expr, "weight"
        )
    )


def init_source_labels(sources: DataFrame) -> DataFrame:
    """Initialize source rows with zero distance, zero hops and a null parent."""
    return sources.selectExpr(
        "*", "0D AS distance", "0L AS hops", "CAST(NULL AS BIGINT) AS parent"
    )


def shortest_distances(
    edges: Edges,
    source: Sources,
    *,
    directed: bool = True,
    dense: bool = False,
    settle_limit: int | None = None,
) -> DataFrame:
    """Return each vertex's distance from ``source``, or +Infinity if there is no finite path.

    The result covers the source and the endpoints of all edges with a non-negative weight. It is
    empty if there is no source.

    Args:
        edges: ``(src, dst, weight)`` rows.
        source: the vertex or vertices to search from.
        directed: whether edges lead from ``src`` to ``dst`` only.
        dense: return every id from 0 to the largest edge endpoint instead.
        settle_limit: settle only this many nearest vertices. They get exact distances, their
            out-neighbours get upper bounds, and all other vertices +Infinity.
    """
    if settle_limit is not None and settle_limit < 1:
        raise ValueError(f"settle_limit must be at least 1, not {settle_limit}")
    edges_df = edges.edges if isinstance(edges, Adjacency) else edges
    all_vertices = (
        vertices(edges_df, dense=True)
        if dense
        else vertices(nonnegative_edges(edges_df))
    )
    with build_weighted_graph(edges, directed=directed) as graph:
        search = Search(
            graph,
            DISTANCES_RULE,
            init_source_labels(to_sources_df(edges.sparkSession, source)),
        )
        if not search.active:
            return search.labels()
        reached = (
            search.run()
            if settle_limit is None
            else _settle_nearest_vertices(graph, search, settle_limit)
        )
    return all_vertices.join(reached, "vertex", "full").withColumn(
        "distance", fill_null_with_infinity("distance")
    )


def _settle_nearest_vertices(graph: Adjacency, search: Search, limit: int) -> DataFrame:
    """Find the ``limit`` nearest vertices and relax their out-edges once.

    A vertex beyond the current ``limit``-th smallest distance cannot lead to a nearer one, so the
    frontier is pruned to that distance after every iteration.
    """

    def get_nearest_labels() -> DataFrame:
        return search.labels().orderBy("distance", "vertex").limit(limit)

    seeds = search.frontier.df
    while search.active:
        search.advance()
        num_found, radius = (
            get_nearest_labels().agg(F.count("*"), F.max("distance")).first()
        )
        if num_found == limit:
            search.narrow(search.frontier.df.filter(F.col("distance") <= radius))
    settled = materialize(get_nearest_labels())
    candidates = DISTANCES_RULE.offers(graph.expand(settled, rows_per_vertex=1))
    return DISTANCES_RULE.best(candidates.union(settled.df).union(seeds), ["vertex"])


def shortest_path_tree(edges: Edges, source: Sources) -> DataFrame:
    """Return ``(vertex, distance, hops, parent)`` for every vertex reachable from ``source``.

    Ties between shortest paths are broken by fewest hops, then by smallest parent id.
    """
    seeds = init_source_labels(to_sources_df(edges.sparkSession, source))
    with build_weighted_graph(edges) as graph:
        return Search(graph, PREDECESSORS_RULE, seeds).run()


def shortest_path_trees(
    edges: Edges, sources: Sources, targets: DataFrame | None = None
) -> DataFrame:
    """Build one :func:`shortest_path_tree` per source, with ``source`` as the first column.

    If ``targets`` holds ``(source, vertex)`` rows, the trees are compressed to those vertices and
    a few intermediate ones. ``parent`` is then an ancestor, and ``leg`` lists the vertices that
    follow it on the path.
    """
    with block_graph(
        edges.edges if isinstance(edges, Adjacency) else edges, sources
    ) as graph:
        return build_block_trees(graph, sources, targets)


def distances_per_source(
    edges: Edges, sources: Sources, *, radius: float | None = None
) -> DataFrame:
    """Return ``(source, vertex, distance)`` for each pair with a path, up to ``radius`` if set."""
    if radius is None and not isinstance(edges, Adjacency):
        with block_graph(edges, sources) as blocks:
            reached = block_distances(blocks, sources, two_way=False)
        return reached.selectExpr("source", "vertex", "out_distance AS distance")
    rule = DISTANCES_RULE
    if radius is not None:
        if not radius >= 0:
            raise ValueError(f"radius must be at least 0, not {radius}")
        rule = replace(rule, where=f"distance + weight <= DOUBLE('{float(radius)}')")
    seeds = init_source_labels(build_per_source_seeds(edges.sparkSession, sources))
    with build_weighted_graph(edges) as graph:
        return Search(graph, rule, seeds, ["source"]).run()


def nearest_source_distances(edges: Edges, sources: Sources) -> DataFrame:
    """Return each reachable vertex's nearest source and distance, breaking ties by smallest id."""
    seeds = init_source_labels(build_per_source_seeds(edges.sparkSession, sources))
    with build_weighted_graph(edges) as graph:
        return (
            Search(graph, NEAREST_SOURCE_RULE, seeds)
            .run()
            .select("vertex", "source", "distance")
        )


def hop_limited_distances(edges: Edges, source: Sources, max_hops: int) -> DataFrame:
    """Return ``(vertex, distance, hops)`` of the shortest paths with at most ``max_hops`` edges."""
    if max_hops < 0:
        raise ValueError(f"max_hops must be at least 0, not {max_hops}")
    seeds = init_source_labels(to_sources_df(edges.sparkSession, source))
    with build_weighted_graph(edges) as graph:
        return Search(graph, HOP_COUNTS_RULE, seeds).run(max_hops)


def bottleneck_distances(edges: Edges, source: Sources) -> DataFrame:
    """Return ``(vertex, bottleneck)``, the largest edge weight on a minimax path to each vertex.

    This is the range that a vehicle needs if it can refuel at every vertex.
    """
    rule = Rule({"bottleneck": "greatest(bottleneck, weight)"}, rank=["bottleneck"])
    seeds = to_sources_df(edges.sparkSession, source).withColumn(
        "bottleneck", F.lit(0.0)
    )
    with build_weighted_graph(edges) as graph:
        return Search(graph, rule, seeds).run()


def hop_weight_tradeoffs(edges: Edges, source: Sources) -> DataFrame:
    """Compare each vertex's minimum-weight path with the cheapest of its minimum-hop paths.

    Returns ``(vertex, distance, hops, direct_distance, direct_hops)``, which shows the extra
    distance incurred by searching breadth-first instead of by weight.
    """
    seeds = init_source_labels(to_sources_df(edges.sparkSession, source))
    with build_weighted_graph(edges) as graph:
        min_weight_paths = Search(graph, HOP_COUNTS_RULE, seeds).run()
        min_hop_paths = Search(graph, replace(HOP_COUNTS_RULE, rank=()), seeds).run()
    return min_weight_paths.join(
        min_hop_paths.toDF("vertex", "direct_distance", "direct_hops"), "vertex"
    )


def bidirectional_distances(
    edges: DataFrame | BlockGraph, sources: Sources, targets: Sources | None = None
) -> DataFrame:
    """Return distances from and to each source as ``(source, vertex, out_distance, back_distance)``.

    Both directions run in one loop. The distance is null for a direction with no path, and pairs
    with no path in either direction are omitted. ``edges`` may also be a :func:`block_graph` built
    for these sources. ``targets`` only filters the output; the whole graph is still searched.
    """
    with block_graph(edges, sources) as graph:
        return block_distances(graph, sources, two_way=True, targets=targets)


def round_trip_distances(edges: DataFrame, source: int | DataFrame) -> DataFrame:
    """Return each vertex's outbound, return and round-trip distance, +Infinity if unreachable."""
    distances = materialize(bidirectional_distances(edges, source).drop("source"))
    result = distances.df
    if distances.rows:
        result = vertices(filter_traversable_edges(edges)).join(
            result, "vertex", "full"
        )
    result = result.withColumns(
        {
            name: fill_null_with_infinity(name)
            for name in ("out_distance", "back_distance")
        }
    )
    return result.withColumn(
        "round_trip", F.col("out_distance") + F.col("back_distance")
    )
