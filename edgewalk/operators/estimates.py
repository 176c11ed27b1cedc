"""Approximate metrics for all vertices at once, where exact results need a search per vertex.

Every vertex holds a sketch of the vertices within *h* hops, and one iteration of merging sketches
along the edges extends that to *h* + 1 (Palmer, Gibbons and Faloutsos, 2002).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edgewalk.operators.edges import drop_null_endpoints, reverse_edges
from edgewalk.operators.rings import ring_sizes

# Theta sketches keep the 2^14 smallest hashes: exact up to that count, then within about 0.8%.
SIZE_SKETCH_BITS = 14
_MERGE_BUCKETS = 256


def estimate_growth(edges: DataFrame, batch_col: str = "batch_no") -> DataFrame:
    """Estimate the cumulative distinct edge and vertex counts after each batch, in one pass.

    Returns ``(<batch_col>, n_rows, est_edges, est_vertices)``. The cumulative window processes
    only one pair of fixed-size sketches per batch.
    """
    lg_k = SIZE_SKETCH_BITS
    vertex_sketch = F.theta_union(
        F.theta_sketch_agg("src", lg_k), F.theta_sketch_agg("dst", lg_k), lg_k
    )
    # Merge in two stages so that no single task receives a sketch from every input split.
    partial_sketches = (
        drop_null_endpoints(edges)
        .withColumn("lane", F.spark_partition_id() % _MERGE_BUCKETS)
        .groupBy(batch_col, "lane")
        .agg(
            F.count("*").alias("rows"),
            F.theta_sketch_agg(F.xxhash64("src", "dst"), lg_k).alias("edges"),
            vertex_sketch.alias("ends"),
        )
    )
    row_count = F.sum("rows")
    edge_union = F.theta_union_agg("edges", lg_k)
    vertex_union = F.theta_union_agg("ends", lg_k)
    batch_sketches = partial_sketches.groupBy(batch_col).agg(
        row_count.alias("rows"), edge_union.alias("edges"), vertex_union.alias("ends")
    )
    cumulative_window = Window.orderBy(batch_col).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return batch_sketches.select(
        batch_col,
        row_count.over(cumulative_window).alias("n_rows"),
        F.theta_sketch_estimate(edge_union.over(cumulative_window)).alias("est_edges"),
        F.theta_sketch_estimate(vertex_union.over(cumulative_window)).alias(
            "est_vertices"
        ),
    )


def estimate_reach(edges: DataFrame, max_hops: int = 3) -> DataFrame:
    """Estimate how many vertices each vertex reaches within ``max_hops``, including itself."""
    rings = ring_sizes(reverse_edges(edges), directed=True, max_hops=max_hops)
    return rings.groupBy("vertex").agg(
        F.rint(F.max("within")).cast("bigint").alias("est_reach")
    )


def estimate_hop_plot(edges: DataFrame, max_hops: int = 20) -> DataFrame:
    """Estimate the number of ordered pairs within each of 0 to ``max_hops`` undirected hops."""
    rings = ring_sizes(edges, directed=False, max_hops=max_hops).select("hops", "size")
    all_hops = edges.sparkSession.range(max_hops + 1, numPartitions=1).selectExpr(
        "int(id)", "0D"
    )
    pair_counts = (
        rings.union(all_hops).groupBy("hops").agg(F.sum("size").alias("pairs"))
    )
    return pair_counts.select(
        "hops", F.sum("pairs").over(Window.orderBy("hops")).alias("est_pairs")
    )


def estimate_harmonic_centrality(edges: DataFrame) -> DataFrame:
    """Estimate each vertex's sum of 1 / hops over all other vertices that reach it."""
    return (
        ring_sizes(edges, directed=True, max_hops=None)
        .groupBy("vertex")
        .agg(F.expr("coalesce(sum(try_divide(size, hops)), 0) AS est_harmonic"))
    )
