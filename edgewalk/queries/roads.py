"""Shortest-path queries over ``roads`` and the related site and trip tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from edgewalk.jobs.distances import store_distances
from edgewalk.operators import (
    distances,
    pairs,
    results,
    routing,
    signed,
    sites,
    spanning,
)
from edgewalk.operators.edges import filter_traversable_edges
from edgewalk.plans.checkpoints import materialize, make_scratch_path
from edgewalk.sources.tables import (
    read_listed_vertices,
    read_table,
    read_min_listed_vertex,
)

REPORT_ROWS = 20
HOP_LIMIT = 8
SITES_PER_VERTEX = 3
CATCHMENT_RADIUS = 60.0


def traversal_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the reachable vertex count and the farthest vertex for each depot."""
    depot_distances = distances.distances_per_source(
        _read_roads(spark, folder), _read_depots(spark, folder)
    )
    return results.traversal_summary(depot_distances, ["source"])


def distance_report(spark: SparkSession, folder: str) -> DataFrame:
    """Print and return the distances from the origin for the 20 smallest vertex ids."""
    origin_distances = distances.shortest_distances(
        _read_roads(spark, folder), _read_origin(spark, folder)
    )
    report = results.distance_report(materialize(origin_distances).df, REPORT_ROWS)
    report.show(REPORT_ROWS, truncate=False)
    return report


def shortest_path_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distance and predecessor of each vertex reachable from the origin."""
    return distances.shortest_path_tree(
        _read_roads(spark, folder), _read_origin(spark, folder)
    )


def distances_per_source(spark: SparkSession, folder: str) -> DataFrame:
    """Store the distances from every depot as a lookup table."""
    path = make_scratch_path(spark, "distances")
    return store_distances(
        _read_roads(spark, folder), _read_depots(spark, folder), path
    )


def nearest_source_distances(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each vertex to the depot with the shortest distance to it."""
    return distances.nearest_source_distances(
        _read_roads(spark, folder), _read_depots(spark, folder)
    )


def undirected_distances(spark: SparkSession, folder: str) -> DataFrame:
    """Compute shortest distances from the origin, treating roads as undirected."""
    roads = filter_traversable_edges(_read_roads(spark, folder))
    return distances.shortest_distances(
        roads, _read_origin(spark, folder), directed=False
    )


def round_trip_distances(spark: SparkSession, folder: str) -> DataFrame:
    """Compute round-trip distances from the origin, revealing vertices with no return path."""
    return distances.round_trip_distances(
        _read_roads(spark, folder), _read_origin(spark, folder)
    )


def hop_limited_distances(spark: SparkSession, folder: str) -> DataFrame:
    """Compute shortest distances from the origin using at most 8 hops."""
    return distances.hop_limited_distances(
        _read_roads(spark, folder), _read_origin(spark, folder), HOP_LIMIT
    )


def bottleneck_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the bottleneck (minimax) edge weight from the origin to each vertex."""
    return distances.bottleneck_distances(
        _read_roads(spark, folder), _read_origin(spark, folder)
    )


def hop_weight_tradeoffs(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the minimum-weight and minimum-hop paths from the origin to each vertex."""
    return distances.hop_weight_tradeoffs(
        _read_roads(spark, folder), _read_origin(spark, folder)
    )


def nearest_sites(spark: SparkSession, folder: str) -> DataFrame:
    """Rank each vertex's three nearest sites by site-to-vertex distance."""
    road_sites = read_table(spark, folder, "road_sites")
    return sites.find_nearest_sites(
        _read_roads(spark, folder), road_sites, SITES_PER_VERTEX
    )


def site_catchments(spark: SparkSession, folder: str) -> DataFrame:
    """Return the vertices within a distance of 60 from each site."""
    road_sites = read_table(spark, folder, "road_sites")
    return sites.compute_site_catchments(
        _read_roads(spark, folder), road_sites, CATCHMENT_RADIUS
    )


def trip_distances(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the exact shortest distance for every trip, regardless of its origin."""
    trips_with_distances = pairs.pair_distances(
        _read_roads(spark, folder), _read_trips(spark, folder)
    )
    return trips_with_distances.select("trip_id", "distance")


def depot_trip_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the shortest route for every trip that starts at a depot."""
    trips = _read_trips(spark, folder)
    depots = _read_depots(spark, folder)
    return routing.add_depot_routes(_read_roads(spark, folder), trips, depots).drop(
        "origin", "destination"
    )


def edge_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Count the depot trips whose shortest route uses each road."""
    return routing.compute_edge_loads(
        _read_roads(spark, folder), depot_trip_routes(spark, folder)
    )


def landmark_distance_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Compute lower and upper bounds on each trip's distance, using ``beacons`` as landmarks."""
    landmarks = read_listed_vertices(spark, folder, "beacons")
    trips_with_bounds = routing.landmark_bounds(
        _read_roads(spark, folder), _read_trips(spark, folder), landmarks
    )
    return trips_with_bounds.drop("origin", "destination")


def _read_roads(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "roads")


def _read_trips(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "trips").select("trip_id", "origin", "destination")


def _read_origin(spark: SparkSession, folder: str) -> DataFrame:
    return read_min_listed_vertex(spark, folder, "origin")


def _read_depots(spark: SparkSession, folder: str) -> DataFrame:
    return read_listed_vertices(spark, folder, "depots")


def minimum_spanning_forest(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the minimum spanning forest of ``roads``, ignoring edge direction."""
    return spanning.minimum_spanning_forest(read_table(spark, folder, "roads"))


def negative_weight_distances(spark: SparkSession, folder: str) -> DataFrame:
    """Compute minimum energy costs from the origin on ``hill_roads``; descents may be negative."""
    origin = read_min_listed_vertex(spark, folder, "origin")
    return signed.signed_distances(read_table(spark, folder, "hill_roads"), origin)
