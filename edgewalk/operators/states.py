"""Clean up state tables from interrupted searches, which may have duplicate or conflicting rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgewalk.functions.weights import is_nonnegative
from edgewalk.plans.skew import skew_join


def get_min_depth_rows(
    state: DataFrame, by: Sequence[str] = (), first_by: Sequence[str] = ()
) -> DataFrame:
    """Return each vertex's minimum ``dist`` and the smallest non-null ``parent`` at that level.

    Columns in ``first_by`` are compared before ``dist``.
    """
    sort_key = F.struct(*first_by, "dist", F.isnull("parent").alias("orphan"), "parent")
    deduped = (
        state.dropna(subset="vertex")
        .groupBy(*by, "vertex")
        .agg(F.min(sort_key).alias("kept"))
    )
    return deduped.select(*by, "vertex", "kept.dist", "kept.parent")


def get_min_distances(state: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each vertex's minimum valid ``distance`` and whether any valid row is ``settled``."""
    return (
        state.filter(F.col("vertex").isNotNull() & is_nonnegative("distance"))
        .groupBy(*by, "vertex")
        .agg(F.min("distance").alias("distance"), F.bool_or("settled").alias("settled"))
    )


def split_last_level(
    state: DataFrame, by: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split each search's rows into those with less than its maximum ``dist`` and those at it."""
    state = state.dropna(subset="vertex")
    joined = skew_join(state, state.groupBy(*by).agg(F.max("dist").alias("_last")), by)
    return joined.filter("dist < _last").drop("_last"), joined.filter(
        "dist = _last"
    ).drop("_last")
