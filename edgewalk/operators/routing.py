"""Routes, edge loads and distance bounds for trip tables with ``origin`` and ``destination``.

Pairs and endpoints are deduplicated before searching, so frequent ones add no search cost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgewalk.functions.weights import fill_null_with_infinity
from edgewalk.operators.distances import shortest_path_trees, bidirectional_distances
from edgewalk.operators.edges import dedupe_edges, filter_traversable_edges
from edgewalk.operators.pairs import (
    PAIR_KEYS,
    get_distinct_pairs,
    cast_endpoints_to_long,
)
from edgewalk.operators.trees import tree_paths
from edgewalk.plans.checkpoints import CountedFrame, materialize
from edgewalk.plans.lookup import sparse_join
from edgewalk.plans.skew import skew_join
from edgewalk.sources.arguments import Sources, to_sources_df


def add_depot_routes(edges: DataFrame, trips: DataFrame, depots: Sources) -> DataFrame:
    """Add ``distance`` and ``route`` to the trips that start at a depot; null if unreachable.

    Ties between shortest paths are broken by fewest edges, then by smallest vertex ids, compared
    from the destination backwards.
    """
    origins = to_sources_df(edges.sparkSession, depots).distinct().toDF("origin")
    depot_trips = skew_join(
        cast_endpoints_to_long(trips), origins, ["origin"], "left_semi"
    )
    targets = get_distinct_pairs(depot_trips).toDF("source", "vertex")
    trees = materialize(shortest_path_trees(edges, origins, targets))
    legs = trees.select("source", "vertex", "distance", "parent", "leg")
    legs = legs.renamed(*PAIR_KEYS, "distance", "_fork", "_leg")
    routed_trips = materialize(skew_join(depot_trips, legs, PAIR_KEYS, "left"))

    # Many routes share all but their last leg. Only these prefixes are traced back to the depots,
    # so full routes are never shuffled or stored.
    parents = trees.df.selectExpr("source", "parent AS vertex").distinct()
    internal_nodes = sparse_join(trees.df, parents, ["source", "vertex"], "left_semi")
    prefix_ends = routed_trips.df.selectExpr("origin AS source", "_fork AS vertex")
    prefixes = tree_paths(internal_nodes, ["source"], prefix_ends, "leg").toDF(
        "origin", "_fork", "_stem"
    )
    route = F.expr("IF(_fork IS NULL, _leg, concat(_stem, _leg)) AS route")
    joined = skew_join(routed_trips, prefixes, ["origin", "_fork"], "left")
    return joined.select("*", route).drop("_fork", "_leg", "_stem")


def compute_edge_loads(edges: DataFrame, routed_trips: DataFrame) -> DataFrame:
    """Count the trips whose ``route`` uses each edge: ``(src, dst, n_trips, total_weight)``."""
    route_edges = routed_trips.filter("size(route) > 1").selectExpr(
        "inline(arrays_zip(slice(route, 1, size(route) - 1), slice(route, 2, size(route) - 1)))"
        " AS (src, dst)"
    )
    loads = route_edges.groupBy("src", "dst").agg(F.count("*").alias("n_trips"))
    weighted_loads = loads.join(
        dedupe_edges(filter_traversable_edges(edges)), ["src", "dst"]
    )
    return weighted_loads.selectExpr(
        "src", "dst", "n_trips", "n_trips * weight AS total_weight"
    )


def landmark_bounds(
    edges: DataFrame, trips: DataFrame, landmarks: Sources
) -> DataFrame:
    """Add ``lower_bound`` and ``upper_bound`` on the distance of trips with non-null endpoints.

    Both follow from the triangle inequality and the distances to and from the landmarks
    (Goldberg and Harrelson, 2005), so the search cost does not grow with the number of trips.
    """
    trips = cast_endpoints_to_long(trips).dropna(subset=PAIR_KEYS)
    endpoints = trips.select(F.explode(F.array(*PAIR_KEYS)))
    # Collect all landmarks into one map per vertex so the joins do not fan out per landmark.
    by_landmark = F.expr(
        "map_from_entries(collect_list((source, (out_distance, back_distance))))"
    )
    lookup = bidirectional_distances(edges, landmarks, endpoints).groupBy("vertex")
    lookup = materialize(lookup.agg(by_landmark.alias("by_landmark")))
    joined = trips
    for endpoint in ("destination", "origin"):
        joined = skew_join(
            joined, lookup.renamed(endpoint, f"_at_{endpoint}"), [endpoint], "left"
        )

    def evaluate_per_landmark(bound_sql: str) -> Column:
        zipped = F.expr(
            f"map_zip_with(_at_origin, _at_destination, (landmark, o, t) -> {bound_sql})"
        )
        return F.map_values(zipped)

    lower_bound_sql = (
        "greatest(t.out_distance - o.out_distance, o.back_distance - t.back_distance)"
    )
    lower_bound = F.array_max(evaluate_per_landmark(lower_bound_sql))
    upper_bound = F.array_min(evaluate_per_landmark("o.back_distance + t.out_distance"))
    same_endpoints = F.col("origin") == F.col("destination")
    return joined.select(
        *trips.columns,
        F.greatest(lower_bound, F.lit(0.0)).alias("lower_bound"),
        F.when(same_endpoints, 0.0)
        .otherwise(fill_null_with_infinity(upper_bound))
        .alias("upper_bound"),
    )


def look_up_distances(
    trips: DataFrame, distances: DataFrame | CountedFrame
) -> DataFrame:
    """Add ``status`` and ``distance`` to each trip from stored ``(source, vertex, distance)`` rows.

    The status is ``invalid`` for a null endpoint, ``not_depot`` if the origin is not a source,
    and otherwise ``unreachable`` or ``ok``. The distance is null unless the status is ``ok``.
    """
    materialized = materialize(distances)
    lookup = materialized.df.select("source", "vertex", "distance").toDF(
        *PAIR_KEYS, "distance"
    )
    depots = lookup.filter("origin = destination").selectExpr(
        "origin", "true AS is_depot"
    )
    joined = skew_join(cast_endpoints_to_long(trips), depots, ["origin"], "left")
    joined = skew_join(
        joined, CountedFrame(lookup, materialized.rows), PAIR_KEYS, "left"
    )
    status = (
        F.when(F.isnull("origin") | F.isnull("destination"), "invalid")
        .when(F.isnull("is_depot"), "not_depot")
        .when(F.isnull("distance"), "unreachable")
        .otherwise("ok")
    )
    return joined.select(*trips.columns, status.alias("status"), "distance")
