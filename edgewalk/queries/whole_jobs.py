"""Rerun the file-based jobs on archived edge lists, with their recorded source arguments."""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgewalk.jobs import bfs, distances, resume, structure
from edgewalk.plans.checkpoints import make_scratch_path
from edgewalk.plans.frames import create_empty_df
from edgewalk.sources.arguments import InvalidSourceError
from edgewalk.sources.replay import write_text_files
from edgewalk.sources.tables import read_table

logger = logging.getLogger(__name__)

_TREE_SCHEMA = "vertex BIGINT, dist BIGINT, parent BIGINT"
_INDEXED_TREES_SCHEMA = f"source_index INT, source BIGINT, {_TREE_SCHEMA}"
_DISTANCES_SCHEMA = "vertex BIGINT, distance DOUBLE"


def single_source_bfs_job(spark: SparkSession, folder: str) -> DataFrame:
    """Build the undirected BFS tree from the ``single_bfs`` source over ``edge_lines``."""
    return _run_recorded_job(
        spark, folder, bfs.show_tree, "edge_lines", "single_bfs", _TREE_SCHEMA
    )


def multi_source_forest_job(spark: SparkSession, folder: str) -> DataFrame:
    """Build one undirected BFS forest from the ``multi_bfs`` sources over ``edge_lines``."""
    return _run_recorded_job(
        spark, folder, bfs.show_forest, "edge_lines", "multi_bfs", _TREE_SCHEMA
    )


def directed_parent_bfs_job(spark: SparkSession, folder: str) -> DataFrame:
    """Export the directed BFS tree from the ``single_bfs`` source over ``edge_lines``."""
    job = partial(bfs.export_directed_tree, output=make_scratch_path(spark, "tree"))
    return _run_recorded_job(
        spark, folder, job, "edge_lines", "single_bfs", _TREE_SCHEMA
    )


def per_source_parent_bfs_job(spark: SparkSession, folder: str) -> DataFrame:
    """Export a directed BFS tree over ``edge_lines`` for each entry in the ``multi_bfs`` list."""
    job = partial(bfs.export_directed_trees, output=make_scratch_path(spark, "trees"))
    return _run_recorded_job(
        spark, folder, job, "edge_lines", "multi_bfs", _INDEXED_TREES_SCHEMA
    )


def shortest_distances_job(spark: SparkSession, folder: str) -> DataFrame:
    """Compute shortest distances from the ``shortest_path`` source over ``weighted_lines``."""
    job = distances.show_distances
    return _run_recorded_job(
        spark, folder, job, "weighted_lines", "shortest_path", _DISTANCES_SCHEMA
    )


def settle_limited_distances_job(spark: SparkSession, folder: str) -> DataFrame:
    """Compute distances over ``weighted_lines``, settling only the 40 nearest vertices."""
    job = distances.show_nearest_distances
    return _run_recorded_job(
        spark, folder, job, "weighted_lines", "shortest_path", _DISTANCES_SCHEMA
    )


def dense_distances_job(spark: SparkSession, folder: str) -> DataFrame:
    """Export a distance for every vertex id from 0 to the maximum in ``weighted_lines``."""
    job = partial(
        distances.export_distance_vector, output=make_scratch_path(spark, "vector")
    )
    return _run_recorded_job(
        spark, folder, job, "weighted_lines", "shortest_path", _DISTANCES_SCHEMA
    )


def many_runs_job(spark: SparkSession, folder: str) -> DataFrame:
    """Export and summarise a BFS forest over ``edge_lines`` for each row of ``run_args``."""
    input_path = _restore_input_files(spark, folder, "edge_lines")
    runs = read_table(spark, folder, "run_args")
    return bfs.export_runs(spark, input_path, runs, make_scratch_path(spark, "runs"))


def failure_points_job(spark: SparkSession, folder: str) -> DataFrame:
    """Export the articulation points and bridges of ``edge_lines``."""
    input_path = _restore_input_files(spark, folder, "edge_lines")
    return structure.export_failure_points(
        spark, input_path, make_scratch_path(spark, "failures")
    )


def dependency_order_job(spark: SparkSession, folder: str) -> DataFrame:
    """Export the earliest stage of each vertex, treating ``edge_lines`` as a dependency graph."""
    input_path = _restore_input_files(spark, folder, "edge_lines")
    return structure.export_dependency_order(
        spark, input_path, make_scratch_path(spark, "stages")
    )


def resume_bfs_job(spark: SparkSession, folder: str) -> DataFrame:
    """Resume the BFS runs saved in ``hop_states`` over ``links``."""
    links = read_table(spark, folder, "links")
    state_path = f"{folder}/hop_states.parquet"
    return resume.resume_bfs(links, state_path, make_scratch_path(spark, "resumed"))


def resume_distances_job(spark: SparkSession, folder: str) -> DataFrame:
    """Resume the shortest-path searches saved in ``distance_states`` over ``roads``."""
    roads = read_table(spark, folder, "roads")
    state_path = f"{folder}/distance_states.parquet"
    return resume.resume_distances(
        roads, state_path, make_scratch_path(spark, "resumed")
    )


def _restore_input_files(spark: SparkSession, folder: str, table_name: str) -> str:
    path = make_scratch_path(spark, table_name)
    write_text_files(read_table(spark, folder, table_name), path)
    return path


def _run_recorded_job(
    spark: SparkSession,
    folder: str,
    job: Callable[[SparkSession, str, str], DataFrame],
    table_name: str,
    run_name: str,
    schema: str,
) -> DataFrame:
    """Run ``job`` with its recorded source argument.

    If the argument is missing or invalid, log the error and return an empty DataFrame.
    """
    run = (
        read_table(spark, folder, "run_args")
        .filter(F.col("run_name") == run_name)
        .first()
    )
    try:
        if run is None:
            raise InvalidSourceError("no source is recorded")
        return job(
            spark, _restore_input_files(spark, folder, table_name), run.sources_text
        )
    except InvalidSourceError as error:
        logger.error("run %s: %s", run_name, error)
        return create_empty_df(spark, schema)
