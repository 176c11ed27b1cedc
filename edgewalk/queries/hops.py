"""Breadth-first search (BFS) queries over ``links`` from the vertices in ``source_lists``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgewalk.operators import bfs, centrality, reachability, trees
from edgewalk.sources.tables import (
    read_listed_vertices,
    read_table,
    read_min_listed_vertex,
)


def nearest_by_hops(spark: SparkSession, folder: str) -> DataFrame:
    """Print and return the 20 vertices nearest the start (undirected), with their parents."""
    nearest = bfs.bfs_nearest(_read_links(spark, folder), _start(spark, folder), 20)
    nearest.show(truncate=False)
    return nearest


def directed_bfs_forest(spark: SparkSession, folder: str) -> DataFrame:
    """Build a directed BFS forest from the ``watch`` vertices, including each vertex's root."""
    sources = read_listed_vertices(spark, folder, "watch")
    return bfs.bfs_forest(
        _read_links(spark, folder), sources, directed=True, with_root=True
    )


def undirected_trees_per_source(spark: SparkSession, folder: str) -> DataFrame:
    """Build an independent undirected BFS tree for each ``watch`` vertex."""
    sources = read_listed_vertices(spark, folder, "watch")
    return bfs.bfs_per_source(_read_links(spark, folder), sources, directed=False)


def nearest_labelled_vertex(spark: SparkSession, folder: str) -> DataFrame:
    """For each vertex, return the nearest labelled vertex and its topic."""
    labelled = (
        read_table(spark, folder, "vertex_topics").select("vertex", "topic").dropna()
    )
    return bfs.nearest_labelled(_read_links(spark, folder), labelled)


def bfs_level_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute per-level BFS statistics for each landmark."""
    return centrality.compute_level_profile(
        _read_links(spark, folder), _read_landmarks(spark, folder)
    )


def bfs_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Return an unweighted shortest directed path from the start to each reachable vertex."""
    tree = bfs.bfs_tree(
        _read_links(spark, folder), _start(spark, folder), directed=True
    )
    return trees.tree_paths(tree).selectExpr(
        "vertex", "size(path) - 1L AS dist", "path"
    )


def bfs_subtree_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each vertex's subtree size in the undirected BFS tree rooted at the start."""
    return trees.compute_subtree_sizes(
        bfs.bfs_tree(_read_links(spark, folder), _start(spark, folder))
    )


def blocked_vertex_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Find vertices that are farther from the start, or unreachable, without blocked vertices."""
    blocked = read_listed_vertices(spark, folder, "blocked")
    return reachability.compute_blocking_impact(
        _read_links(spark, folder), _start(spark, folder), blocked
    )


def direction_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the undirected, forward and backward hop counts from the start."""
    return reachability.compare_directions(
        _read_links(spark, folder), _start(spark, folder)
    )


def connecting_subgraph(spark: SparkSession, folder: str) -> DataFrame:
    """Return the edges on all unweighted shortest paths between each pair of landmarks."""
    return reachability.find_connecting_subgraph(
        _read_links(spark, folder), _read_landmarks(spark, folder)
    )


def bfs_over_fact_table(spark: SparkSession, folder: str) -> DataFrame:
    """Run BFS on the bipartite supplier-part graph of ``lineitem`` from the lowest supplier ID."""
    edges = read_table(spark, folder, "lineitem").toDF("supplier", "part").dropna()
    return bfs.bipartite_bfs(edges, edges.agg(F.min("supplier").alias("vertex")))


def shortest_path_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count each vertex's BFS predecessors and unweighted shortest paths from the start."""
    return bfs.count_shortest_paths(_read_links(spark, folder), _start(spark, folder))


def source_closeness(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each landmark's closeness centrality over its reachable vertices."""
    return centrality.compute_closeness(
        _read_links(spark, folder), _read_landmarks(spark, folder)
    )


def source_betweenness(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each vertex's unweighted betweenness centrality, using the landmarks as sources."""
    return centrality.compute_betweenness(
        _read_links(spark, folder), _read_landmarks(spark, folder)
    )


def shortest_cycles(spark: SparkSession, folder: str) -> DataFrame:
    """Find the length of the shortest directed cycle through each ``watch`` vertex."""
    sources = read_listed_vertices(spark, folder, "watch")
    return reachability.find_shortest_cycles(_read_links(spark, folder), sources)


def earliest_arrival(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each vertex's earliest arrival time over time-respecting paths from the start."""
    return reachability.compute_earliest_arrivals(
        _read_links(spark, folder), _start(spark, folder)
    )


def _read_links(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "links")


def _start(spark: SparkSession, folder: str) -> DataFrame:
    return read_min_listed_vertex(spark, folder, "start")


def _read_landmarks(spark: SparkSession, folder: str) -> DataFrame:
    return read_listed_vertices(spark, folder, "landmarks")
