"""Connected components, strongly connected components (SCCs), and operators built on them.

Components are found by label propagation. Each vertex starts with a colour, a bijective hash of
its id, and adopts the minimum colour it receives. Hashing keeps the number of colour updates per
vertex logarithmic, even on a chain with sorted ids.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgewalk.operators.bfs import ROOTED_PARENTS, as_roots, build_hop_graph
from edgewalk.operators.edges import (
    dedupe_edges,
    join_endpoint_labels,
    build_bidirectional_edges,
)
from edgewalk.operators.reachability import DIRECTION_FILTER, search_all_directions
from edgewalk.plans.adjacency import Adjacency, Edges
from edgewalk.plans.checkpoints import CountedFrame, materialize
from edgewalk.plans.frames import union_all
from edgewalk.plans.rules import Rule
from edgewalk.plans.search import Search
from edgewalk.plans.skew import skew_join
from edgewalk.sources.arguments import to_sources_df

# Propagation iterations to run before contracting each colour to one vertex of a smaller graph.
STEPS_BEFORE_CONTRACTING = 24

MIN_COLOUR_RULE = Rule({"colour": "colour"}, rank=["colour"])

_EXPLODE_DIRECTIONS = "explode(array(1, -1)) AS way"


class _DirectedColourRule(Rule):
    """Propagates each colour forward or backward along edges, according to its ``heading``."""

    def offers(self, expanded: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        # Aliasing a key to its own name would drop the checkpoint's partitioning metadata.
        return expanded.filter(DIRECTION_FILTER).selectExpr(
            *by, "dst AS vertex", "colour"
        )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each vertex with its component's smallest vertex and size, ignoring direction."""
    with build_hop_graph(edges, directed=False) as graph:
        return _assign_component_ids(colour_components(graph))


def spanning_forest(edges: Edges) -> DataFrame:
    """Build an undirected BFS spanning forest, rooted at each component's smallest vertex id."""
    with build_hop_graph(edges, directed=False) as graph:
        roots = compute_component_sizes(colour_components(graph)).selectExpr(
            "component AS vertex", "component AS root"
        )
        forest = Search(graph, ROOTED_PARENTS, as_roots(roots)).run()
    return forest.select("vertex", "root", "dist", "parent")


def strongly_connected_components(edges: DataFrame) -> DataFrame:
    """Label each vertex with the smallest id and size of its strongly connected component."""
    with Adjacency(build_bidirectional_edges(edges)) as graph:
        return _assign_component_ids(_colour_strong_components(graph))


def assign_dependency_stages(edges: DataFrame) -> DataFrame:
    """Return ``(vertex, component, stage)`` with the earliest stage at which each vertex can run.

    An edge means that ``dst`` depends on ``src``. Vertices in the same SCC, identified by its
    smallest vertex, share a stage: the length of the longest path to it in the condensation DAG.
    """
    pairs = materialize(dedupe_edges(edges.select("src", "dst")))
    membership = materialize(
        strongly_connected_components(pairs.df).drop("component_size")
    )
    cross_edges = join_endpoint_labels(pairs, membership, "component").filter(
        "src_component <> dst_component"
    )
    with Adjacency(
        cross_edges.selectExpr(
            "src_component AS src", "dst_component AS dst"
        ).distinct()
    ) as graph:
        endpoints = graph.edges.selectExpr(
            "stack(2, src, false, dst, true) AS (vertex, entered)"
        )
        roots = (
            endpoints.groupBy("vertex")
            .agg(F.max("entered").alias("entered"))
            .filter("NOT entered")
        )
        # In a DAG, the longest path is the shortest path when every edge has weight -1.
        longest_path_rule = Rule({"depth": "depth - 1"}, rank=["depth"])
        depths = Search(
            graph, longest_path_rule, roots.selectExpr("vertex", "0L AS depth")
        ).run()
    vertex_depths = skew_join(
        membership, depths.toDF("component", "depth"), ["component"], "left"
    )
    return vertex_depths.selectExpr(
        "vertex", "component", "coalesce(-depth, 0) AS stage"
    )


def classify_bow_tie_zones(edges: DataFrame) -> DataFrame:
    """Assign each vertex a bow-tie ``zone`` relative to the largest SCC (Broder et al., 2000).

    The zones are ``core``, ``in`` (can reach the core), ``out`` (reachable from the core),
    ``attached`` (only weakly connected to the core) and ``apart`` (disconnected from it).
    """
    with Adjacency(build_bidirectional_edges(edges)) as graph:
        zones = _classify_zones(graph, find_pivot_vertex(graph))
        zone_sizes = dict(zones.groupBy("zone").count().collect())
        # Every other SCC lies within a single zone. A core larger than each other zone must
        # therefore be the largest SCC, so the full decomposition can be skipped.
        if zone_sizes.pop("core", 1) > max(zone_sizes.values(), default=0):
            return zones
        return _classify_zones(
            graph, find_largest_component(_colour_strong_components(graph))
        )


def find_pivot_vertex(graph: Adjacency) -> list[int]:
    """Return a vertex likely to be in the largest component of a symmetric graph, if any."""
    return _select_pivot(_compute_pivot_scores(graph))


def find_largest_component(colours: DataFrame) -> list[int]:
    """Return the smallest vertex of the largest component, if any, breaking ties by smallest id."""
    ranked = compute_component_sizes(colours).orderBy(
        F.desc("component_size"), "component"
    )
    return [row.component for row in ranked.take(1)]


def compute_component_sizes(colours: DataFrame) -> DataFrame:
    """Return ``(colour, component, component_size)``; ``component`` is the smallest vertex id."""
    return colours.groupBy("colour").agg(
        F.min("vertex").alias("component"), F.count("*").alias("component_size")
    )


def colour_components(graph: Adjacency) -> DataFrame:
    """Return ``(vertex, colour)`` with one colour per component of a symmetric graph.

    If propagation has not converged after a few iterations, each colour is contracted to a vertex
    and the contracted graph is coloured recursively. This keeps the iteration count logarithmic,
    even on a long chain.
    """
    search = Search(
        graph,
        MIN_COLOUR_RULE,
        _init_colours(graph, _hash_vertex_id(find_pivot_vertex(graph))),
    )
    colours = search.run(STEPS_BEFORE_CONTRACTING)
    if not search.active:
        return colours
    with Adjacency(contract_colours(graph.edges, colours)) as contracted_graph:
        colour_mapping = _assign_component_ids(colour_components(contracted_graph))
    colour_mapping = colour_mapping.selectExpr("vertex AS colour", "component")
    recoloured = skew_join(colours, colour_mapping, ["colour"], "left")
    return recoloured.selectExpr("vertex", "coalesce(component, colour) AS colour")


def contract_colours(edges: DataFrame, colours: DataFrame) -> CountedFrame:
    """Contract each colour to a vertex and return the distinct edges between different colours."""
    cross_edges = join_endpoint_labels(edges, colours, "colour").filter(
        "src_colour <> dst_colour"
    )
    contracted = cross_edges.selectExpr(
        "src_colour AS src", "dst_colour AS dst"
    ).distinct()
    return materialize(contracted, as_table=True)


def _colour_strong_components(graph: Adjacency) -> DataFrame:
    """Return ``(vertex, colour)`` with one colour per SCC, given bidirectional edges.

    Colours propagate forward and backward. A vertex that receives the same colour in both
    directions belongs to that colour's SCC. The endpoints of an edge within any remaining SCC
    match on both colours, so only such edges are kept for the next pass.

    An initial pass propagates only the colour of a high-degree pivot. This removes what is usually
    the largest SCC while traversing each edge at most once per direction.
    """
    pivot_scores = materialize(_compute_pivot_scores(graph)).df
    pivot = _select_pivot(pivot_scores)
    vertex_hash = _hash_vertex_id(pivot)
    pivot_seed = to_sources_df(graph.sparkSession, pivot).withColumn(
        "colour", vertex_hash
    )
    pivot_seed = pivot_seed.toDF("src", "colour").selectExpr("*", _EXPLODE_DIRECTIONS)
    reachability = pivot_scores.join(
        _spread_both_ways(graph, pivot_seed, alone=True).df, "vertex", "left"
    )
    reachability = materialize(
        reachability.selectExpr("vertex", "traffic", "pair.ahead", "pair.behind")
    ).df
    in_core = F.isnotnull("ahead") & F.isnotnull("behind")
    colour = F.when(in_core, F.col("ahead")).otherwise(vertex_hash)
    assignments = [reachability.select("vertex", colour.alias("colour"))]

    # A vertex can only be on a cycle if it has both incoming and outgoing edges.
    remaining = reachability.filter(~in_core & (F.col("traffic") > 0))
    remaining = materialize(
        remaining.selectExpr("vertex", "isnull(ahead) up", "isnull(behind) down")
    )
    out_edges = graph.expand(remaining, rows_per_vertex=1).filter("src <> dst")
    join_keys = ["dst", "up", "down"]
    matching_edges = skew_join(
        out_edges, remaining.renamed(*join_keys), join_keys, "left_semi"
    )
    while (
        active_edges := materialize(
            matching_edges.select(*graph.edges.columns), as_table=True
        )
    ).rows:
        with Adjacency(active_edges) as subgraph:
            # Seed a direction only where an edge enters in that direction, so source and sink
            # vertices are missing a colour and get pruned.
            seeds = _init_colours(subgraph, vertex_hash, "*", _EXPLODE_DIRECTIONS)
            colours = _spread_both_ways(
                subgraph, seeds.filter("IF(way = 1, backward, forward)")
            )
        resolved = colours.df.filter("pair.ahead = pair.behind")
        assignments.append(resolved.selectExpr("vertex", "pair.ahead AS colour"))
        unresolved = CountedFrame(
            colours.df.filter("pair.ahead <> pair.behind"), colours.rows
        )
        matching_edges = join_endpoint_labels(active_edges, unresolved, "pair").filter(
            "src_pair = dst_pair"
        )
    # An SCC takes the minimum initial colour of its members; a singleton keeps its own.
    return MIN_COLOUR_RULE.best(union_all(assignments), ["vertex"])


def _compute_pivot_scores(graph: Adjacency) -> DataFrame:
    has_directions = "backward" in graph.edges.columns
    score_expr = (
        "sqrt(count_if(forward)) * sqrt(count_if(backward))"
        if has_directions
        else "count(1)"
    )
    return graph.edges.groupBy(F.col("src").alias("vertex")).agg(
        F.expr(score_expr).alias("traffic")
    )


def _select_pivot(pivot_scores: DataFrame) -> list[int]:
    return [
        row.vertex for row in pivot_scores.orderBy(F.desc("traffic"), "vertex").take(1)
    ]


def _spread_both_ways(
    graph: Adjacency, seeds: DataFrame, *, alone: bool = False
) -> CountedFrame:
    """Propagate ``(src, way, colour)`` seeds. Set ``alone`` to skip ranking for a single colour."""
    rule = _DirectedColourRule(
        MIN_COLOUR_RULE.offer, rank=() if alone else MIN_COLOUR_RULE.rank
    )
    seeds = seeds.selectExpr("way AS heading", "src AS vertex", "colour")
    colours = Search(graph, rule, seeds, ["heading"]).run()
    colour_pair = F.struct(
        F.expr("min(colour) FILTER (WHERE heading = -1) AS ahead"),
        F.expr("min(colour) FILTER (WHERE heading = 1) AS behind"),
    )
    return materialize(colours.groupBy("vertex").agg(colour_pair.alias("pair")))


def _hash_vertex_id(pivot: list[int]) -> Column:
    """Hash ``vertex`` to a unique 64-bit integer, mapping ``pivot`` to the minimum value.

    The hash of a single 64-bit value is a bijection. Assigning the minimum colour to a
    high-degree vertex lets it propagate through the component in a few iterations.
    """
    xor_mask = F.xxhash64(F.lit(min(pivot, default=0)).cast("bigint")).bitwiseXOR(
        -(2**63)
    )
    return F.xxhash64("vertex").bitwiseXOR(xor_mask)


def _init_colours(graph: Adjacency, vertex_hash: Column, *columns: str) -> DataFrame:
    return graph.edges.selectExpr("src AS vertex", *columns).withColumn(
        "colour", vertex_hash
    )


def _assign_component_ids(colours: DataFrame) -> DataFrame:
    colours = materialize(colours).df
    membership = skew_join(colours, compute_component_sizes(colours), ["colour"])
    return membership.select("vertex", "component", "component_size")


def _classify_zones(graph: Adjacency, pivot: list[int]) -> DataFrame:
    reached = search_all_directions(
        graph, to_sources_df(graph.edges.sparkSession, pivot)
    )
    reaches_pivot = F.isnotnull("in_dist")
    reachable_from_pivot = F.isnotnull("out_dist")
    zone = (
        F.when(reaches_pivot & reachable_from_pivot, "core")
        .when(reaches_pivot, "in")
        .when(reachable_from_pivot, "out")
        .when(F.isnotnull("undirected_dist"), "attached")
        .otherwise("apart")
    )
    all_vertices = graph.edges.selectExpr("src AS vertex").distinct()
    zones = all_vertices.join(reached, "vertex", "left").select(
        "vertex", zone.alias("zone")
    )
    return materialize(zones).df
