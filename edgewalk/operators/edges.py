"""Cleaning, transformations and statistics for edge tables ``(src, dst[, weight])``.

Every operator ignores rows with a null endpoint and keeps self-loops.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgewalk.functions.weights import is_finite_cost, is_nonnegative
from edgewalk.plans.checkpoints import CountedFrame, materialize
from edgewalk.plans.numbering import number_in_order
from edgewalk.plans.skew import skew_join


def drop_null_endpoints(edges: DataFrame) -> DataFrame:
    """Drop rows with a null ``src`` or ``dst`` and cast both columns to bigint."""
    valid_edges = edges.filter("src IS NOT NULL AND dst IS NOT NULL")
    return valid_edges.withColumns(
        {name: F.col(name).cast("bigint") for name in ("src", "dst")}
    )


def nonnegative_edges(edges: DataFrame) -> DataFrame:
    """Keep edges with a non-negative weight, including +Infinity but excluding null and NaN."""
    return drop_null_endpoints(edges).filter(is_nonnegative("weight"))


def filter_traversable_edges(edges: DataFrame) -> DataFrame:
    """Return ``(src, dst, weight)`` for edges with a finite, non-negative weight."""
    traversable = drop_null_endpoints(edges).filter(is_finite_cost("weight"))
    return traversable.select("src", "dst", F.col("weight").cast("double"))


def reverse_edges(edges: DataFrame) -> DataFrame:
    """Swap ``src`` and ``dst``, leaving the other columns unchanged."""
    return drop_null_endpoints(edges).withColumns(
        {"src": F.col("dst"), "dst": F.col("src")}
    )


def dedupe_edges(edges: DataFrame, *, count_as: str | None = None) -> DataFrame:
    """Deduplicate edges by ``(src, dst)``, keeping the minimum weight if they are weighted.

    ``count_as`` names an extra column that holds the number of input rows per edge.
    """
    aggregates = [F.min("weight").alias("weight")] if "weight" in edges.columns else []
    if count_as:
        aggregates.append(F.count("*").alias(count_as))
    if not aggregates:
        return drop_null_endpoints(edges).select("src", "dst").distinct()
    return drop_null_endpoints(edges).groupBy("src", "dst").agg(*aggregates)


def deduplicate_undirected_edges(edges: DataFrame) -> DataFrame:
    """Return one row per undirected edge, with ``src <= dst`` and the minimum weight."""
    return dedupe_edges(drop_null_endpoints(edges).withColumns(_sort_endpoints()))


def symmetrize(edges: DataFrame) -> DataFrame:
    """Return every edge once per direction, with the minimum weight across both directions."""
    return _add_reverse_edges(
        deduplicate_undirected_edges(edges), {"src": "dst", "dst": "src"}
    )


def build_bidirectional_edges(edges: DataFrame) -> DataFrame:
    """Symmetrize edges, adding ``forward`` and ``backward`` flags for their input directions."""
    endpoint_cols = [expr.alias(name) for name, expr in _sort_endpoints().items()]
    undirected_edges = (
        drop_null_endpoints(edges)
        .groupBy(*endpoint_cols)
        .agg(
            F.expr("bool_or(src <= dst) AS forward"),
            F.expr("bool_or(src >= dst) AS backward"),
        )
    )
    column_swaps = {
        "src": "dst",
        "dst": "src",
        "forward": "backward",
        "backward": "forward",
    }
    return _add_reverse_edges(undirected_edges, column_swaps)


def vertices(edges: DataFrame, *, dense: bool = False) -> DataFrame:
    """Return the distinct endpoint ids, or all ids from 0 to the largest if ``dense`` is set."""
    endpoints = drop_null_endpoints(edges).select(
        F.explode(F.array("src", "dst")).alias("vertex")
    )
    if not dense:
        return endpoints.distinct()
    min_id, max_id = endpoints.agg(F.min("vertex"), F.max("vertex")).first()
    if min_id is not None and min_id < 0:
        raise ValueError(f"dense ids start at 0, but the graph has vertex {min_id}")
    return edges.sparkSession.range((max_id or 0) + 1).toDF("vertex")


def compute_id_usage(edges: DataFrame) -> DataFrame:
    """Return ``(vertex, has_edge)`` for every id from 0 to the largest."""
    edges = materialize(edges.select("src", "dst")).df
    used_ids = vertices(edges).withColumn("has_edge", F.lit(True))
    return (
        vertices(edges, dense=True)
        .join(used_ids, "vertex", "left")
        .fillna({"has_edge": False})
    )


def degrees(edges: DataFrame) -> DataFrame:
    """Count each vertex's distinct out-neighbours, in-neighbours and neighbours of either kind."""
    return (
        build_bidirectional_edges(edges)
        .groupBy(F.col("src").alias("vertex"))
        .agg(
            F.count_if("forward").alias("out_degree"),
            F.count_if("backward").alias("in_degree"),
            F.count("*").alias("degree"),
        )
    )


def graph_size(edges: DataFrame) -> DataFrame:
    """Return one row with the distinct edge and vertex counts and the largest vertex id."""
    return degrees(edges).agg(
        F.coalesce(F.sum("out_degree"), F.lit(0)).alias("num_edges"),
        F.coalesce(F.sum("degree"), F.lit(0)).alias("num_symmetric_edges"),
        F.count("*").alias("num_vertices"),
        F.max("vertex").alias("max_vertex"),
    )


def compact_ids(edges: DataFrame) -> DataFrame:
    """Map vertices to consecutive zero-based ids in id order, as ``(vertex, new_id)``."""
    return number_in_order(vertices(edges), "vertex", "new_id")


def join_endpoint_labels(
    edges: DataFrame | CountedFrame, labels: DataFrame | CountedFrame, column: str
) -> DataFrame:
    """Add ``src_<column>`` and ``dst_<column>`` from a table with one row per ``vertex``.

    Edges with an endpoint missing from ``labels`` are dropped. Materialized edges are sampled
    directly for skewed keys; otherwise sampling for the second join recomputes the first.
    """
    lookup = materialize(labels.select("vertex", column))
    materialized_edges = edges if isinstance(edges, CountedFrame) else None
    for key in ("src", "dst"):
        edges = skew_join(
            edges,
            lookup.renamed(key, f"{key}_{column}"),
            [key],
            keys_from=materialized_edges,
        )
    return edges


def _sort_endpoints() -> dict[str, Column]:
    return {"src": F.least("src", "dst"), "dst": F.greatest("src", "dst")}


def _add_reverse_edges(edges: DataFrame, column_swaps: dict[str, str]) -> DataFrame:
    """Add a column-swapped copy of every edge except self-loops, without another shuffle."""
    exploded = edges.withColumn(
        "_mirrored", F.explode(F.array(F.lit(False), F.lit(True)))
    )
    swapped_cols = {
        name: F.expr(f"IF(_mirrored, {other}, {name})")
        for name, other in column_swaps.items()
    }
    return (
        exploded.filter("NOT _mirrored OR src <> dst")
        .withColumns(swapped_cols)
        .drop("_mirrored")
    )
