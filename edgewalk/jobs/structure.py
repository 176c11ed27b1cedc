"""Whole-graph structural analysis jobs over edge-list files. No source vertex is required.

With ``strict``, a malformed line raises ``MalformedLineError``. The ``output`` directory must not
already exist.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from edgewalk.operators.components import assign_dependency_stages
from edgewalk.operators.failures import find_failure_points
from edgewalk.sources.edge_lists import read_edges


def export_failure_points(
    spark: SparkSession, path: str, output: str, *, strict: bool = False
) -> DataFrame:
    """Write articulation points and bridges, with the number of vertices each would disconnect."""
    edges = read_edges(spark, path, on_malformed="fail" if strict else "drop")
    return _written(find_failure_points(edges), output)


def export_dependency_order(
    spark: SparkSession, path: str, output: str, *, strict: bool = False
) -> DataFrame:
    """Write each vertex's earliest topological stage, grouping strongly connected components."""
    edges = read_edges(spark, path, on_malformed="fail" if strict else "drop")
    return _written(assign_dependency_stages(edges), output)


def _written(result: DataFrame, output: str) -> DataFrame:
    result.write.parquet(output)
    return result.sparkSession.read.schema(result.schema).parquet(output)
