"""Reachability queries: which vertices a source can reach, and through which edges."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgewalk.operators.bfs import (
    LEVELS,
    PARENTS,
    as_roots,
    build_hop_graph,
    split_levels,
)
from edgewalk.operators.edges import (
    drop_null_endpoints,
    reverse_edges,
    build_bidirectional_edges,
)
from edgewalk.plans.adjacency import Adjacency
from edgewalk.plans.checkpoints import CountedFrame, materialize
from edgewalk.plans.frames import create_empty_df, union_all
from edgewalk.plans.rules import Rule
from edgewalk.plans.search import Search
from edgewalk.plans.skew import skew_join
from edgewalk.sources.arguments import Sources, build_per_source_seeds, to_sources_df

# On bidirectional edges, heading 1 traverses forward, -1 backward and 0 in either direction.
DIRECTION_FILTER = (
    "CASE heading WHEN 1 THEN forward WHEN -1 THEN backward ELSE true END"
)

_CONNECTING_EDGES_SCHEMA = (
    "source BIGINT, target BIGINT, src BIGINT, dst BIGINT, step BIGINT, dist BIGINT"
)


def compare_directions(edges: DataFrame, sources: Sources) -> DataFrame:
    """Compute the undirected, forward and backward hop counts to each connected vertex.

    Returns ``(vertex, undirected_dist, out_dist, in_dist)``, with null where there is no path.
    """
    with Adjacency(build_bidirectional_edges(edges)) as graph:
        return search_all_directions(graph, to_sources_df(edges.sparkSession, sources))


def search_all_directions(graph: Adjacency, sources: DataFrame) -> DataFrame:
    """Run the three searches of :func:`compare_directions` in one loop over bidirectional edges."""
    roots = as_roots(sources).selectExpr("*", "explode(array(0, 1, -1)) AS heading")
    reached = Search(
        graph, replace(LEVELS, where=DIRECTION_FILTER), roots, ["heading"]
    ).run()
    return reached.groupBy("vertex").agg(
        F.expr("min(dist) FILTER (WHERE heading = 0) AS undirected_dist"),
        F.expr("min(dist) FILTER (WHERE heading = 1) AS out_dist"),
        F.expr("min(dist) FILTER (WHERE heading = -1) AS in_dist"),
    )


def compute_blocking_impact(
    edges: DataFrame, sources: Sources, blocked: Sources
) -> DataFrame:
    """Return vertices that become farther from the sources or unreachable without ``blocked``.

    Returns ``(vertex, dist_before, dist_after)``; ``dist_after`` is null if no path remains.
    """
    spark = edges.sparkSession
    roots = as_roots(to_sources_df(spark, sources))
    roots = roots.selectExpr("*", "explode(array(false, true)) AS avoiding")
    blocked_df = to_sources_df(spark, blocked).distinct()
    # Mark blocked vertices as already visited so that the `avoiding` search never enters them.
    visited = as_roots(blocked_df).withColumn("avoiding", F.lit(True))
    with build_hop_graph(edges, directed=True) as graph:
        reached = Search(graph, LEVELS, roots, ["avoiding"], known=visited).run()
    return (
        reached.groupBy("vertex")
        .agg(
            F.expr("min(dist) FILTER (WHERE NOT avoiding) AS dist_before"),
            F.expr("min(dist) FILTER (WHERE avoiding) AS dist_after"),
        )
        .filter("dist_after IS DISTINCT FROM dist_before")
        .join(blocked_df, "vertex", "left_anti")
    )


def find_shortest_cycles(edges: DataFrame, sources: Sources) -> DataFrame:
    """Find each source's shortest directed cycle, excluding self-loops.

    Returns ``(source, cycle_length, last_vertex)``, with nulls for a source that is not on a cycle.
    Each search starts at its source's out-neighbours, leaving the source itself unvisited, and
    stops once it reaches the source.
    """
    roots = materialize(
        as_roots(build_per_source_seeds(edges.sparkSession, sources).distinct())
    )
    with build_hop_graph(edges.filter("src <> dst"), directed=True) as graph:
        first_level = PARENTS.offers(graph.expand(roots, rows_per_vertex=1), ["source"])
        search = Search(graph, PARENTS, first_level, ["source"])
        while search.active:
            search.advance()
            completed_sources = (
                search.labels().filter("vertex = source").select("source")
            )
            completed_sources = CountedFrame(completed_sources, roots.rows)
            search.narrow(
                skew_join(
                    search.frontier.df, completed_sources, ["source"], "left_anti"
                )
            )
    cycles = search.labels().filter("vertex = source").drop("vertex")
    joined = roots.df.select("source").join(cycles, "source", "left")
    return joined.selectExpr("source", "dist AS cycle_length", "parent AS last_vertex")


def find_connecting_subgraph(edges: DataFrame, terminals: Sources) -> DataFrame:
    """Find every edge on any minimum-hop path between each ordered pair of ``terminals``.

    Returns ``(source, target, src, dst, step, dist)``. After one search per terminal, the paths
    are traced back level by level, so only vertices on those paths are expanded.
    """
    spark = edges.sparkSession
    roots = materialize(build_per_source_seeds(spark, terminals).distinct())
    with build_hop_graph(edges, directed=True) as graph:
        reached = Search(graph, LEVELS, as_roots(roots.df), ["source"]).run()
    targets = CountedFrame(roots.df.select("vertex"), roots.rows)
    pairs = skew_join(reached.filter("dist > 0"), targets, ["vertex"], "left_semi")
    pairs = materialize(
        pairs.selectExpr("source", "vertex AS target", "vertex", "dist")
    )
    max_dist = pairs.df.agg(F.max("dist")).first()[0] or 0
    levels = split_levels(reached.filter(F.col("dist") < max_dist))

    edges_by_level = [CountedFrame(create_empty_df(spark, _CONNECTING_EDGES_SCHEMA), 0)]
    with Adjacency(
        CountedFrame(reverse_edges(graph.edges), graph.size)
    ) as reversed_graph:
        for step in range(max_dist, 0, -1):
            frontier = (
                edges_by_level[-1]
                .df.selectExpr("source", "target", "src AS vertex", "dist")
                .distinct()
            )
            frontier = frontier.union(pairs.df.filter(F.col("dist") == step))
            in_edges = reversed_graph.expand(
                CountedFrame(frontier, edges_by_level[-1].rows + pairs.rows)
            )
            in_edges = in_edges.selectExpr(
                "source", "target", "dst AS src", "src AS dst", "dist"
            )
            previous_level = levels[step - 1].renamed("source", "src", "step")
            path_edges = skew_join(in_edges, previous_level, ["source", "src"])
            edges_by_level.append(
                reversed_graph.checkpoint(
                    path_edges.withColumn("step", F.col("step") + 1)
                )
            )
    return union_all(level_edges.df for level_edges in edges_by_level)


def compute_earliest_arrivals(
    edges: DataFrame, sources: Sources, time_col: str = "seen_at"
) -> DataFrame:
    """Compute the earliest arrival time at each non-source vertex of a temporal graph.

    An edge can be traversed only at the time in ``time_col``. A path may wait at a vertex, and may
    traverse several edges with the same timestamp. Returns ``(vertex, arrived_at)``.
    """
    temporal_edges = drop_null_endpoints(edges).select(
        "src", "dst", F.col(time_col).alias("moved_at")
    )
    roots = materialize(to_sources_df(edges.sparkSession, sources).distinct())
    first_hop_rule = Rule({"arrived_at": "moved_at"}, rank=["arrived_at"])
    next_hop_rule = replace(first_hop_rule, where="moved_at >= arrived_at")
    with Adjacency(temporal_edges.dropna().distinct()) as graph:
        first_hops = first_hop_rule.offers(graph.expand(roots, rows_per_vertex=1))
        return (
            Search(graph, next_hop_rule, first_hops)
            .run()
            .join(roots.df, "vertex", "left_anti")
        )
