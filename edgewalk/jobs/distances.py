"""Shortest-distance jobs over weighted edge-list files and tables.

Sources, ``strict`` and ``output`` behave as in :mod:`edgewalk.jobs.bfs`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from edgewalk.operators.distances import distances_per_source, shortest_distances
from edgewalk.operators.results import distance_report, traversal_summary
from edgewalk.plans.checkpoints import materialize
from edgewalk.sources.arguments import Sources, parse_source
from edgewalk.sources.edge_lists import read_edges
from edgewalk.sources.stored import StoredTable

DEFAULT_SETTLE_LIMIT = 40
SHOWN_ROWS = 20


def show_distances(
    spark: SparkSession, path: str, source: str, *, strict: bool = False
) -> DataFrame:
    """Compute single-source distances; print the reachable vertex count and the first rows."""
    source_id = parse_source(source)
    return _show(shortest_distances(_read(spark, path, strict), source_id))


def show_nearest_distances(
    spark: SparkSession,
    path: str,
    source: str,
    limit: int = DEFAULT_SETTLE_LIMIT,
    *,
    strict: bool = False,
) -> DataFrame:
    """Settle only the nearest vertices, leaving upper bounds on their neighbours' distances."""
    source_id = parse_source(source)
    return _show(
        shortest_distances(_read(spark, path, strict), source_id, settle_limit=limit)
    )


def export_distance_vector(
    spark: SparkSession, path: str, source: str, output: str, *, strict: bool = False
) -> DataFrame:
    """Write a dense distance vector from id 0 to the maximum. Negative ids count as malformed."""
    source_id = parse_source(source)
    vector = shortest_distances(
        _read(spark, path, strict, negative_ids=False), source_id, dense=True
    )
    vector.write.parquet(output)
    return spark.read.schema(vector.schema).parquet(output)


def open_distance_table(spark: SparkSession, path: str) -> StoredTable:
    """Open the table written by :func:`store_distances`."""
    return StoredTable(spark, path, "source BIGINT, vertex BIGINT, distance DOUBLE")


def store_distances(edges: DataFrame, sources: Sources, path: str) -> DataFrame:
    """Store the distances from each source for later lookups, and return the stored table.

    Rows are sorted by source and vertex, so a filter on ``source`` can prune row groups
    regardless of the number of sources.
    """
    table = open_distance_table(edges.sparkSession, path)
    table.replace(distances_per_source(edges, sources).orderBy("source", "vertex"))
    return table.read()


def _read(
    spark: SparkSession, path: str, strict: bool, negative_ids: bool = True
) -> DataFrame:
    """Parse and materialize the edges once, for reuse by the search and the vertex list."""
    mode = "fail" if strict else "drop"
    edges = read_edges(
        spark, path, weighted=True, negative_ids=negative_ids, on_malformed=mode
    )
    return materialize(edges).df


def _show(distances: DataFrame) -> DataFrame:
    distances = materialize(distances).df
    print(
        f"Vertices reached: {traversal_summary(distances).select('reached').first()[0]}"
    )
    distance_report(distances, SHOWN_ROWS).show(SHOWN_ROWS, truncate=False)
    return distances
