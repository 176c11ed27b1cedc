"""Every exact analysis returns the same result as its DuckDB SQL reference query."""

import pytest

from edgewalk.queries import (
    hops,
    hops_sql,
    preparation,
    preparation_sql,
    roads,
    roads_sql,
    saved_states,
    saved_states_sql,
    structure,
    structure_sql,
    updates,
    updates_sql,
    whole_jobs,
    whole_jobs_sql,
)
from tests.comparison import assert_matches_sql

CASES = [
    (whole_jobs.single_source_bfs_job, whole_jobs_sql.UNDIRECTED_TREE),
    (whole_jobs.multi_source_forest_job, whole_jobs_sql.UNDIRECTED_FOREST),
    (whole_jobs.directed_parent_bfs_job, whole_jobs_sql.DIRECTED_TREE),
    (whole_jobs.per_source_parent_bfs_job, whole_jobs_sql.DIRECTED_TREES_BY_POSITION),
    (whole_jobs.shortest_distances_job, whole_jobs_sql.SHORTEST_DISTANCES),
    (whole_jobs.settle_limited_distances_job, whole_jobs_sql.SETTLE_LIMITED_DISTANCES),
    (whole_jobs.dense_distances_job, whole_jobs_sql.DENSE_DISTANCES),
    (whole_jobs.many_runs_job, whole_jobs_sql.RUN_SUMMARIES),
    (whole_jobs.resume_bfs_job, whole_jobs_sql.RESUMED_FORESTS),
    (whole_jobs.resume_distances_job, whole_jobs_sql.RESUMED_DISTANCES),
    (preparation.import_edge_list, preparation_sql.IMPORTED_LINES),
    (preparation.import_weighted_edge_list, preparation_sql.IMPORTED_WEIGHTED_LINES),
    (preparation.strict_file_check, preparation_sql.FILE_CHECKS),
    (preparation.weighted_file_check, preparation_sql.WEIGHTED_FILE_CHECKS),
    (preparation.export_compact_edge_list, preparation_sql.COMPACT_EDGES),
    (preparation.nonnegative_edges, preparation_sql.NONNEGATIVE_EDGES),
    (preparation.reverse_edges, preparation_sql.REVERSED_EDGES),
    (preparation.lightest_edges, preparation_sql.LIGHTEST_EDGES),
    (preparation.symmetric_edges, preparation_sql.SYMMETRIC_EDGES),
    (preparation.vertex_degrees, preparation_sql.VERTEX_DEGREES),
    (preparation.dense_vertices, preparation_sql.ID_USAGE),
    (preparation.graph_size, preparation_sql.GRAPH_SIZE),
    (saved_states.expand_frontier, saved_states_sql.NEXT_LEVELS),
    (saved_states.merge_visited, saved_states_sql.MERGED_VISITED),
    (saved_states.initial_distances, saved_states_sql.INITIAL_DISTANCES),
    (saved_states.nearest_unsettled, saved_states_sql.NEAREST_UNSETTLED),
    (saved_states.relax_distances, saved_states_sql.RELAXED_DISTANCES),
    (saved_states.audit_bfs_state, saved_states_sql.TREE_VERDICTS),
    (saved_states.audit_distance_state, saved_states_sql.DISTANCE_VERDICTS),
    (hops.nearest_by_hops, hops_sql.NEAREST_BY_HOPS),
    (hops.directed_bfs_forest, hops_sql.DIRECTED_FOREST),
    (hops.undirected_trees_per_source, hops_sql.UNDIRECTED_TREES),
    (hops.nearest_labelled_vertex, hops_sql.NEAREST_LABELLED),
    (hops.bfs_level_profile, hops_sql.LEVEL_PROFILES),
    (hops.bfs_paths, hops_sql.FEWEST_HOP_PATHS),
    (hops.bfs_subtree_sizes, hops_sql.SUBTREE_SIZES),
    (hops.blocked_vertex_impact, hops_sql.BLOCKING_IMPACT),
    (hops.direction_comparison, hops_sql.DIRECTION_COMPARISON),
    (hops.connecting_subgraph, hops_sql.CONNECTING_EDGES),
    (hops.bfs_over_fact_table, hops_sql.SUPPLIER_PART_TREE),
    (hops.shortest_path_counts, hops_sql.PATH_COUNTS),
    (hops.source_closeness, hops_sql.CLOSENESS),
    (hops.source_betweenness, hops_sql.BETWEENNESS),
    (hops.shortest_cycles, hops_sql.SHORTEST_CYCLES),
    (hops.earliest_arrival, hops_sql.EARLIEST_ARRIVALS),
    (roads.traversal_summary, roads_sql.SEARCH_SUMMARIES),
    (roads.distance_report, roads_sql.FIRST_DISTANCES),
    (roads.shortest_path_tree, roads_sql.SHORTEST_PATH_TREE),
    (roads.distances_per_source, roads_sql.DEPOT_DISTANCES),
    (roads.nearest_source_distances, roads_sql.NEAREST_DEPOTS),
    (roads.undirected_distances, roads_sql.UNDIRECTED_DISTANCES),
    (roads.round_trip_distances, roads_sql.ROUND_TRIP_DISTANCES),
    (roads.hop_limited_distances, roads_sql.HOP_LIMITED_DISTANCES),
    (roads.bottleneck_weights, roads_sql.BOTTLENECKS),
    (roads.hop_weight_tradeoffs, roads_sql.HOP_WEIGHT_TRADEOFFS),
    (roads.nearest_sites, roads_sql.NEAREST_SITES),
    (roads.site_catchments, roads_sql.SITE_CATCHMENTS),
    (roads.trip_distances, roads_sql.TRIP_DISTANCES),
    (roads.depot_trip_routes, roads_sql.DEPOT_ROUTES),
    (roads.edge_loads, roads_sql.EDGE_LOADS),
    (roads.landmark_distance_bounds, roads_sql.LANDMARK_BOUNDS),
    (structure.connected_components, structure_sql.CONNECTED_COMPONENTS),
    (structure.spanning_forest, structure_sql.SPANNING_FOREST),
    (structure.strong_components, structure_sql.STRONG_COMPONENTS),
    (structure.bow_tie_classes, structure_sql.BOW_TIE_ZONES),
    (updates.merge_road_changes, updates_sql.CHANGED_EDGES),
    (updates.distance_changes, updates_sql.DISTANCE_CHANGES),
    (updates.incremental_bfs_update, updates_sql.TREE_CHANGES),
    (updates.stream_edge_import, updates_sql.LINES_PER_EDGE),
    (updates.stream_reachability, updates_sql.REACHABILITY),
    (updates.stream_road_distances, updates_sql.CHANGED_DISTANCES),
    (updates.stream_graph_growth, updates_sql.DAILY_GROWTH),
    (updates.stream_trip_distances, updates_sql.TRIP_ANSWERS),
]


@pytest.mark.parametrize(
    ("query", "sql"), CASES, ids=[query.__name__ for query, _sql in CASES]
)
def test_query_matches_sql(spark, small_tables, query, sql):
    assert_matches_sql(query(spark, small_tables), sql, small_tables)
