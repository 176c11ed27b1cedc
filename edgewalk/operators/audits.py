"""Validate saved search results against a graph using joins, without rerunning the search."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgewalk.functions.weights import is_finite_cost, fill_null_with_infinity
from edgewalk.operators.distances import DISTANCES_RULE
from edgewalk.operators.edges import drop_null_endpoints, filter_traversable_edges
from edgewalk.operators.steps import compute_best_candidates
from edgewalk.plans.checkpoints import materialize
from edgewalk.plans.rules import Rule
from edgewalk.plans.skew import skew_join

_MIN_NEIGHBOUR_DIST = Rule({"neighbour_dist": "dist"})


def audit_tree(edges: DataFrame, tree: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Assign a ``verdict`` to each row of a directed BFS tree. Any tied parent is accepted.

    The verdict is the first match among: ``bad_root`` (level 0 with a parent, or another level
    without one), ``root``, ``parent_missing``, ``edge_missing``, ``wrong_level`` (not the parent's
    level plus one), ``shortcut`` (an in-neighbour is at least two levels closer to the root)
    and ``ok``.
    """
    key_cols = [*by, "vertex"]
    tree = materialize(tree).df
    edge_pairs = drop_null_endpoints(edges).select("src", "dst")

    parents = tree.selectExpr(*by, "vertex AS parent", "dist AS parent_dist")
    tree_edges = tree.selectExpr(*by, "parent AS src", "vertex AS dst").dropna()
    matched = skew_join(edge_pairs, tree_edges, ["src", "dst"], many_to_many=bool(by))
    matched = matched.selectExpr(*by, "dst AS vertex", "true AS has_edge").distinct()
    neighbours = compute_best_candidates(
        edge_pairs, tree.select(*key_cols, "dist"), _MIN_NEIGHBOUR_DIST, by
    )

    dist = F.col("dist")
    verdict = (
        F.when((dist == 0) != F.isnull("parent"), "bad_root")
        .when(dist == 0, "root")
        .when(F.isnull("parent_dist"), "parent_missing")
        .when(F.isnull("has_edge"), "edge_missing")
        .when(~dist.eqNullSafe(F.try_add("parent_dist", F.lit(1))), "wrong_level")
        .when(F.col("neighbour_dist") < F.col("parent_dist"), "shortcut")
        .otherwise("ok")
    )
    return (
        skew_join(tree, parents, [*by, "parent"], "left")
        .join(matched, key_cols, "left")
        .join(neighbours, key_cols, "left")
        .select(*key_cols, verdict.alias("verdict"))
    )


def audit_distances(
    edges: DataFrame, distances: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Validate each distance by relaxing the incoming edges from other vertices in ``distances``.

    ``best_offer`` is the minimum candidate distance. ``verdict`` is ``source`` at distance 0,
    ``too_high`` above ``best_offer``, ``unsupported`` below it, and otherwise ``ok``.
    """
    key_cols = [*by, "vertex"]
    distances = materialize(distances.select(*key_cols, "distance")).df
    finite_distances = distances.filter(is_finite_cost("distance"))
    candidates = compute_best_candidates(
        filter_traversable_edges(edges).filter("src <> dst"),
        finite_distances,
        DISTANCES_RULE,
        by,
    )
    distance = F.col("distance")
    best_candidate = fill_null_with_infinity("offer")
    verdict = (
        F.when(distance == 0, "source")
        .when(best_candidate < distance, "too_high")
        .when(best_candidate > distance, "unsupported")
        .otherwise("ok")
    )
    joined = distances.join(
        candidates.withColumnRenamed("distance", "offer"), key_cols, "left"
    )
    return joined.select(
        *key_cols,
        "distance",
        best_candidate.alias("best_offer"),
        verdict.alias("verdict"),
    )
