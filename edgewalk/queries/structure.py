"""Exact and approximate queries on the structure of ``links`` that need no source vertex."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from edgewalk.operators import components, diameter, estimates, spanner
from edgewalk.sources.tables import read_table


def connected_components(spark: SparkSession, folder: str) -> DataFrame:
    """Label each vertex with its connected component, ignoring edge direction."""
    return components.connected_components(read_table(spark, folder, "links"))


def spanning_forest(spark: SparkSession, folder: str) -> DataFrame:
    """Build a spanning forest with one BFS tree per component."""
    return components.spanning_forest(read_table(spark, folder, "links"))


def strong_components(spark: SparkSession, folder: str) -> DataFrame:
    """Label each vertex with its strongly connected component."""
    return components.strongly_connected_components(read_table(spark, folder, "links"))


def bow_tie_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Classify vertices into bow-tie zones around the largest strongly connected component."""
    return components.classify_bow_tie_zones(read_table(spark, folder, "links"))


def diameter_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Bound the diameter of the largest component to within a factor of 1.5."""
    return diameter.compute_diameter_bounds(
        read_table(spark, folder, "links"), ratio=1.5
    )


def distance_spanner(spark: SparkSession, folder: str) -> DataFrame:
    """Build a sparse spanner that preserves hop distances within a stretch factor of 5."""
    return spanner.build_spanner(read_table(spark, folder, "links"), stretch=5)


def approx_graph_size(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the distinct edge and vertex counts after each batch."""
    return estimates.estimate_growth(read_table(spark, folder, "links"))


def approx_reach_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate how many vertices are reachable from each vertex within three directed hops."""
    return estimates.estimate_reach(read_table(spark, folder, "links"), max_hops=3)


def approx_hop_plot(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of vertex pairs within 0 to 20 undirected hops."""
    return estimates.estimate_hop_plot(read_table(spark, folder, "links"), max_hops=20)


def approx_harmonic_centrality(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the harmonic centrality of each vertex."""
    return estimates.estimate_harmonic_centrality(read_table(spark, folder, "links"))
