"""Exact hop-based centrality metrics for selected sources in a directed graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edgewalk.operators.bfs import (
    LEVELS,
    PATH_COUNTS,
    as_roots,
    build_hop_graph,
    split_levels,
    init_path_counts,
)
from edgewalk.operators.edges import reverse_edges, vertices
from edgewalk.plans.adjacency import Adjacency
from edgewalk.plans.checkpoints import CountedFrame
from edgewalk.plans.frames import union_all
from edgewalk.plans.rules import Rule
from edgewalk.plans.search import Search
from edgewalk.plans.skew import skew_join
from edgewalk.sources.arguments import Sources, build_per_source_seeds

_DEPENDENCY_RULE = Rule(
    {"credit": "(1 + dependency) / n_paths"}, merge={"credit": "sum(credit)"}
)


def compute_level_profile(edges: DataFrame, sources: Sources) -> DataFrame:
    """Compute per-level BFS statistics for each source.

    Returns ``(source, dist, n_vertices, reached, out_edges)``: the level's vertex count, the
    cumulative vertex count, and the level's total out-degree.
    """
    roots = as_roots(build_per_source_seeds(edges.sparkSession, sources))
    with build_hop_graph(edges, directed=True) as graph:
        levels = Search(graph, LEVELS, roots, ["source"]).run()
    out_degrees = graph.edges.groupBy(F.col("src").alias("vertex")).count()
    profile = (
        skew_join(levels, out_degrees, ["vertex"], "left")
        .groupBy("source", "dist")
        .agg(
            F.count("*").alias("n_vertices"),
            F.expr("coalesce(sum(count), 0) AS out_edges"),
        )
    )
    running_total = F.sum("n_vertices").over(
        Window.partitionBy("source").orderBy("dist")
    )
    return profile.select(
        "source", "dist", "n_vertices", running_total.alias("reached"), "out_edges"
    )


def compute_closeness(edges: DataFrame, sources: Sources) -> DataFrame:
    """Compute each source's closeness and harmonic centrality over the vertices it reaches.

    Returns ``(source, n_others, eccentricity, closeness, harmonic)``. All metrics are 0 for a
    source that reaches no other vertex.
    """
    roots = as_roots(build_per_source_seeds(edges.sparkSession, sources))
    with build_hop_graph(edges, directed=True) as graph:
        levels = Search(graph, LEVELS, roots, ["source"]).run()
    level_sizes = levels.groupBy("source", "dist").agg(F.count("*").alias("size"))
    return level_sizes.groupBy("source").agg(
        F.expr("sum(size) - 1 AS n_others"),
        F.expr("max(dist) AS eccentricity"),
        F.expr("coalesce(try_divide(sum(size) - 1, sum(size * dist)), 0) AS closeness"),
        F.expr("coalesce(sum(try_divide(size, dist)), 0) AS harmonic"),
    )


def compute_betweenness(edges: DataFrame, sources: Sources) -> DataFrame:
    """Compute betweenness centrality over the unweighted shortest paths from ``sources``.

    A forward pass counts paths and a backward pass accumulates dependencies, level by level and
    for all sources together (Brandes, 2001). Returns ``(vertex, betweenness)``, not normalised.
    """
    key_cols = ["source", "vertex"]
    seeds = init_path_counts(
        build_per_source_seeds(edges.sparkSession, sources).distinct()
    )
    with build_hop_graph(edges, directed=True) as graph:
        levels = split_levels(Search(graph, PATH_COUNTS, seeds, ["source"]).run())

    contributions = [vertices(graph.edges).withColumn("dependency", F.lit(0.0))]
    if len(levels) > 2:
        successors = CountedFrame(
            levels[-1].df.withColumn("dependency", F.lit(0.0)), levels[-1].rows
        )
        with Adjacency(
            CountedFrame(reverse_edges(graph.edges), graph.size)
        ) as reversed_graph:
            for level in reversed(levels[1:-1]):
                messages = _DEPENDENCY_RULE.offers(
                    reversed_graph.expand(successors, levels[0].rows), ["source"]
                )
                joined = level.df.join(
                    _DEPENDENCY_RULE.best(messages, key_cols), key_cols, "left"
                )
                dependency_expr = "n_paths * coalesce(credit, 0) AS dependency"
                successors = reversed_graph.checkpoint(
                    joined.selectExpr(*key_cols, "n_paths", dependency_expr)
                )
                contributions.append(successors.df.select("vertex", "dependency"))
    return (
        union_all(contributions)
        .groupBy("vertex")
        .agg(F.sum("dependency").alias("betweenness"))
    )
