"""Summaries, reports and exports of search results."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgewalk.plans.checkpoints import CountedFrame
from edgewalk.plans.skew import skew_join
from edgewalk.sources.arguments import index_sources


def traversal_summary(result: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Summarise a tree or a distance table as ``(*by, reached, max_dist, farthest)``.

    Only finite distances are included. ``farthest`` is the smallest vertex id at ``max_dist``.
    """
    distance = F.col("distance" if "distance" in result.columns else "dist")
    return (
        result.filter(distance < math.inf)
        .groupBy(*by)
        .agg(
            F.count("*").alias("reached"),
            F.max(distance).alias("max_dist"),
            F.min(F.struct(-distance, "vertex"))["vertex"].alias("farthest"),
        )
    )


def nearest_by_hops(result: DataFrame, n: int = 20) -> DataFrame:
    """Return the first ``n`` rows of a tree, ordered by hop count and then vertex id."""
    return result.orderBy("dist", "vertex").limit(n)


def distance_report(result: DataFrame, n: int | None = None) -> DataFrame:
    """Return distances ordered by vertex, optionally limited to the first ``n`` rows."""
    ordered = result.orderBy("vertex")
    return ordered if n is None else ordered.limit(n)


def to_coo(result: DataFrame, sources: Sequence[int] | None = None) -> DataFrame:
    """Convert a result to a sparse vector or matrix in coordinate (COO) format.

    A stored entry cannot be null, so each root becomes its own parent. With ``sources``, the
    trees of a per-source result are indexed by ``source_index``, their position in that list,
    and a duplicate source produces a duplicate tree.
    """
    if "parent" in result.columns:
        result = result.withColumn("parent", F.coalesce("parent", "vertex"))
    if sources is None:
        return result
    source_indices = CountedFrame(
        index_sources(result.sparkSession, sources), len(sources)
    )
    return skew_join(result, source_indices, ["source"]).select(
        "source_index", *result.columns
    )
