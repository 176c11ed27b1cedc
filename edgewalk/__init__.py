"""Breadth-first search and shortest paths over edge tables in PySpark.

The core operators are re-exported here. The README lists the rest by module.
"""

from edgewalk.operators.bfs import bfs_forest, bfs_forests, bfs_per_source, bfs_tree
from edgewalk.operators.distances import (
    distances_per_source,
    shortest_distances,
    shortest_path_tree,
)
from edgewalk.operators.edges import (
    dedupe_edges,
    degrees,
    graph_size,
    nonnegative_edges,
    reverse_edges,
    symmetrize,
    vertices,
)
from edgewalk.operators.results import (
    distance_report,
    nearest_by_hops,
    to_coo,
    traversal_summary,
)
from edgewalk.operators.steps import (
    expand_frontier,
    init_distances,
    merge_visited,
    nearest_unsettled,
    relax,
)
from edgewalk.operators.trees import tree_paths
from edgewalk.sources.arguments import InvalidSourceError, parse_sources
from edgewalk.sources.edge_lists import MalformedLineError, parse_edges, read_edges

__all__ = [
    "InvalidSourceError",
    "MalformedLineError",
    "bfs_forest",
    "bfs_forests",
    "bfs_per_source",
    "bfs_tree",
    "dedupe_edges",
    "degrees",
    "distance_report",
    "distances_per_source",
    "expand_frontier",
    "graph_size",
    "init_distances",
    "merge_visited",
    "nearest_by_hops",
    "nearest_unsettled",
    "nonnegative_edges",
    "parse_edges",
    "parse_sources",
    "read_edges",
    "relax",
    "reverse_edges",
    "shortest_distances",
    "shortest_path_tree",
    "symmetrize",
    "to_coo",
    "traversal_summary",
    "tree_paths",
    "vertices",
]
