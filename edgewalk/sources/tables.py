"""Schemas and readers for the Parquet tables of a graph dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_LINES_SCHEMA = "file_name STRING, line_no BIGINT, line_text STRING"

SCHEMAS = {
    "edge_lines": _LINES_SCHEMA,
    "weighted_lines": _LINES_SCHEMA,
    "run_args": "run_name STRING, sources_text STRING",
    "links": "src BIGINT, dst BIGINT, seen_at TIMESTAMP_NTZ, batch_no INT",
    "roads": "src BIGINT, dst BIGINT, weight DOUBLE",
    "hill_roads": "src BIGINT, dst BIGINT, weight DOUBLE",
    "source_lists": "list_name STRING, source_index INT, vertex BIGINT",
    "hop_states": "search_id BIGINT, vertex BIGINT, dist BIGINT, parent BIGINT",
    "distance_states": "search_id BIGINT, vertex BIGINT, distance DOUBLE, settled BOOLEAN",
    "road_changes": (
        "change_id BIGINT, src BIGINT, dst BIGINT, change_kind STRING, weight DOUBLE, "
        "changed_at TIMESTAMP_NTZ, batch_no INT"
    ),
    "road_sites": "site_id BIGINT, vertex BIGINT",
    "trips": (
        "trip_id BIGINT, origin BIGINT, destination BIGINT, started_at TIMESTAMP_NTZ, "
        "observed_cost DOUBLE, batch_no INT"
    ),
    "vertex_topics": "vertex BIGINT, topic STRING, held_out BOOLEAN",
    "lineitem": "l_suppkey BIGINT, l_partkey BIGINT",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``folder/name.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


def read_listed_vertices(spark: SparkSession, folder: str, list_name: str) -> DataFrame:
    """Return the non-null vertices of one named list in ``source_lists``."""
    source_lists = read_table(spark, folder, "source_lists")
    return (
        source_lists.filter(F.col("list_name") == list_name).select("vertex").dropna()
    )


def read_min_listed_vertex(
    spark: SparkSession, folder: str, list_name: str
) -> DataFrame:
    """Return the minimum vertex id of a named list as one row, or no rows if the list is empty."""
    return (
        read_listed_vertices(spark, folder, list_name)
        .agg(F.min("vertex").alias("vertex"))
        .dropna()
    )
