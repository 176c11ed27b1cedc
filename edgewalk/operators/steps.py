"""Single search steps over plain DataFrames, for inspecting a search or running it manually.

``by`` lists the grouping columns that identify independent searches.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edgewalk.functions.weights import is_finite_cost, fill_null_with_infinity
from edgewalk.operators.bfs import PARENTS
from edgewalk.operators.distances import DISTANCES_RULE
from edgewalk.operators.edges import drop_null_endpoints, filter_traversable_edges
from edgewalk.operators.states import get_min_depth_rows
from edgewalk.plans.checkpoints import materialize
from edgewalk.plans.rules import Rule
from edgewalk.plans.skew import skew_join
from edgewalk.sources.arguments import Sources, to_sources_df


def compute_best_candidates(
    edges: DataFrame, labels: DataFrame, rule: Rule, by: Sequence[str] = ()
) -> DataFrame:
    """Propagate ``labels`` one hop using ``rule`` and keep the best candidate per vertex."""
    src_labels = labels.withColumnRenamed("vertex", "src")
    expanded = skew_join(edges, src_labels, ["src"], many_to_many=bool(by))
    return rule.best(rule.offers(expanded, by), [*by, "vertex"])


def expand_frontier(
    edges: DataFrame, frontier: DataFrame, visited: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return the unvisited out-neighbours of ``frontier`` as ``(*by, vertex, dist, parent)``."""
    key = [*by, "vertex"]
    valid_edges = drop_null_endpoints(edges).select("src", "dst")
    candidates = compute_best_candidates(
        valid_edges, frontier.select(*key, "dist"), PARENTS, by
    )
    return candidates.join(visited, key, "left_anti")


def merge_visited(
    visited: DataFrame, new_level: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Merge a level into ``visited``, keeping one row per vertex. Existing rows take precedence."""
    combined = visited.withColumn("is_new", F.lit(False)).unionByName(
        new_level.withColumn("is_new", F.lit(True))
    )
    return get_min_depth_rows(combined, by, first_by=["is_new"])


def init_distances(vertices: DataFrame, source: Sources) -> DataFrame:
    """Initialise distances to 0 at the source and +Infinity elsewhere; empty without a source."""
    sources = materialize(to_sources_df(vertices.sparkSession, source).distinct())
    seeds = sources.df.withColumn("distance", F.lit(0.0))
    if not sources.rows:
        return seeds
    return vertices.join(seeds, "vertex", "full").withColumn(
        "distance", fill_null_with_infinity("distance")
    )


def nearest_unsettled(
    distances: DataFrame,
    settled: DataFrame | None = None,
    k: int = 1,
    by: Sequence[str] = (),
) -> DataFrame:
    """Select the ``k`` vertices not in ``settled`` with the smallest finite distance, then id."""
    key = [*by, "vertex"]
    candidates = distances.filter(F.col("distance") < math.inf).select(*key, "distance")
    if settled is not None:
        candidates = candidates.join(settled, key, "left_anti")
    if not by:
        return candidates.orderBy("distance", "vertex").limit(k)
    # Spark applies this rank limit inside each task before the shuffle.
    rank = F.row_number().over(Window.partitionBy(*by).orderBy("distance", "vertex"))
    return (
        candidates.withColumn("place", rank).filter(F.col("place") <= k).drop("place")
    )


def relax(
    edges: DataFrame, distances: DataFrame, active: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Run one relaxation step over the out-edges of ``active``, a subset of ``distances``.

    Returns ``(*by, vertex, distance, improved)``. Newly discovered vertices count as improved.
    """
    key = [*by, "vertex"]
    frontier = active.filter(is_finite_cost("distance")).select(*key, "distance")
    candidates = compute_best_candidates(
        filter_traversable_edges(edges), frontier, DISTANCES_RULE, by
    )
    joined = distances.join(
        candidates.withColumnRenamed("distance", "offer"), key, "full"
    )
    min_distance = F.least("distance", "offer")
    improved = ~min_distance.eqNullSafe(F.col("distance"))
    return joined.select(
        *key, min_distance.alias("distance"), improved.alias("improved")
    )
