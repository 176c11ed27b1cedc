"""Queries that import, export, clean and profile a dataset's edge tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from edgewalk.jobs.transfer import EdgeImporter, export_compact
from edgewalk.operators import edges
from edgewalk.plans.checkpoints import make_scratch_path
from edgewalk.sources.edge_lists import check_files, parse_edges
from edgewalk.sources.tables import read_table


def import_edge_list(spark: SparkSession, folder: str) -> DataFrame:
    """Import ``edge_lines``, quarantine malformed lines, and return each line's status."""
    importer = EdgeImporter(spark, make_scratch_path(spark, "import"))
    return importer.add(read_table(spark, folder, "edge_lines"))


def import_weighted_edge_list(spark: SparkSession, folder: str) -> DataFrame:
    """Import ``weighted_lines`` like :func:`import_edge_list`; missing weights default to 1."""
    importer = EdgeImporter(spark, make_scratch_path(spark, "import"), weighted=True)
    return importer.add(read_table(spark, folder, "weighted_lines"))


def strict_file_check(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each file in ``edge_lines`` for a strict load, reporting its first bad line."""
    return check_files(read_table(spark, folder, "edge_lines"))


def weighted_file_check(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each file in ``weighted_lines`` for a strict load; weights must be numeric."""
    return check_files(read_table(spark, folder, "weighted_lines"), weighted=True)


def export_compact_edge_list(spark: SparkSession, folder: str) -> DataFrame:
    """Write ``links`` as edge-list text with ids renumbered from 0."""
    return export_compact(
        read_table(spark, folder, "links"), make_scratch_path(spark, "compact")
    )


def nonnegative_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Filter ``roads`` to edges with non-null endpoints and a non-negative weight."""
    return edges.nonnegative_edges(read_table(spark, folder, "roads"))


def reverse_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Reverse the edges in ``roads`` for backward searches from a target vertex."""
    return edges.reverse_edges(read_table(spark, folder, "roads"))


def lightest_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate valid ``roads``, returning the minimum weight and row count per edge."""
    return edges.dedupe_edges(nonnegative_edges(spark, folder), count_as="n_rows")


def symmetric_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Return every edge in ``links`` once in each direction."""
    return edges.symmetrize(read_table(spark, folder, "links"))


def vertex_degrees(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the degrees of each vertex in ``links`` to identify hubs and sinks."""
    return edges.degrees(read_table(spark, folder, "links"))


def dense_vertices(spark: SparkSession, folder: str) -> DataFrame:
    """Return every id from 0 to the maximum in ``weighted_lines``, flagging those in use."""
    lines = read_table(spark, folder, "weighted_lines")
    return edges.compute_id_usage(parse_edges(lines, weighted=True, negative_ids=False))


def graph_size(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct edge and vertex counts and the maximum vertex id of ``links``."""
    return edges.graph_size(read_table(spark, folder, "links"))
