"""Single-step operations and audits on the saved state of interrupted searches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from edgewalk.operators import audits, steps
from edgewalk.operators.edges import nonnegative_edges, vertices
from edgewalk.operators.states import (
    get_min_distances,
    get_min_depth_rows,
    split_last_level,
)
from edgewalk.sources.tables import read_table, read_min_listed_vertex

_SEARCH_KEYS = ["search_id"]


def expand_frontier(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the next BFS level over ``links`` for each search in ``hop_states``."""
    visited = _read_saved_trees(spark, folder)
    _previous_levels, frontier = split_last_level(visited, _SEARCH_KEYS)
    return steps.expand_frontier(
        read_table(spark, folder, "links"), frontier, visited, _SEARCH_KEYS
    )


def merge_visited(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the frontier of each search in ``hop_states`` into its visited set."""
    visited, frontier = split_last_level(
        read_table(spark, folder, "hop_states"), _SEARCH_KEYS
    )
    return steps.merge_visited(visited, frontier, _SEARCH_KEYS)


def initial_distances(spark: SparkSession, folder: str) -> DataFrame:
    """Build the initial distance table for a search over ``roads`` from the origin."""
    all_vertices = vertices(nonnegative_edges(read_table(spark, folder, "roads")))
    return steps.init_distances(
        all_vertices, read_min_listed_vertex(spark, folder, "origin")
    )


def nearest_unsettled(spark: SparkSession, folder: str) -> DataFrame:
    """Return the nearest unsettled vertex for each search in ``distance_states``."""
    return steps.nearest_unsettled(
        _distances(spark, folder).filter("NOT settled"), by=_SEARCH_KEYS
    )


def relax_distances(spark: SparkSession, folder: str) -> DataFrame:
    """Run one relaxation step over ``roads`` from the unsettled vertices in ``distance_states``."""
    state = _distances(spark, folder)
    return steps.relax(
        read_table(spark, folder, "roads"),
        state,
        state.filter("NOT settled"),
        _SEARCH_KEYS,
    )


def audit_bfs_state(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each row of the BFS trees in ``hop_states`` against the current ``links``."""
    return audits.audit_tree(
        read_table(spark, folder, "links"),
        _read_saved_trees(spark, folder),
        _SEARCH_KEYS,
    )


def audit_distance_state(spark: SparkSession, folder: str) -> DataFrame:
    """Flag values in ``distance_states`` that are too high or unsupported by current ``roads``."""
    roads = read_table(spark, folder, "roads")
    return audits.audit_distances(roads, _distances(spark, folder), _SEARCH_KEYS)


def _read_saved_trees(spark: SparkSession, folder: str) -> DataFrame:
    return get_min_depth_rows(read_table(spark, folder, "hop_states"), _SEARCH_KEYS)


def _distances(spark: SparkSession, folder: str) -> DataFrame:
    return get_min_distances(read_table(spark, folder, "distance_states"), _SEARCH_KEYS)
