"""Cut vertices (articulation points) and bridges of a graph (Tarjan and Vishkin, 1985).

Depth-first search cannot be distributed, but any spanning forest works instead. Its vertices are
numbered in preorder, so that every subtree is an interval. The minimum and maximum preorder numbers
adjacent to a subtree then show whether an edge leaves it, and whether one also leaves its parent's
subtree.

Only internal vertices take part in the iterative bottom-up and top-down passes. Leaf values are
aggregated into the parent beforehand, and leaf numbers are derived from the parent afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgewalk.operators.components import connected_components, spanning_forest
from edgewalk.operators.edges import join_endpoint_labels, deduplicate_undirected_edges
from edgewalk.operators.trees import aggregate_subtrees, find_tree_roots
from edgewalk.plans.adjacency import Adjacency
from edgewalk.plans.checkpoints import CountedFrame, materialize
from edgewalk.plans.numbering import assign_offsets
from edgewalk.plans.skew import skew_join


def find_failure_points(edges: DataFrame) -> DataFrame:
    """Return ``(kind, src, dst, n_pieces, n_cut_off)`` for each cut vertex and bridge.

    Direction is ignored. A ``vertex`` row has its id in both ``src`` and ``dst``, and an ``edge``
    row has ``src < dst``. Removing it splits its component into ``n_pieces`` components, with
    ``n_cut_off`` vertices outside the largest one.
    """
    undirected_edges = materialize(
        deduplicate_undirected_edges(edges.select("src", "dst")).filter("src <> dst")
    )
    symmetric_edges = undirected_edges.df.selectExpr(
        "stack(2, src, dst, dst, src) AS (src, dst)"
    )
    forest = spanning_forest(
        Adjacency(
            CountedFrame(symmetric_edges, 2 * undirected_edges.rows), symmetric=True
        )
    )
    tree = _number_in_preorder(materialize(forest.select("vertex", "parent")).df)

    # Roots have no label, so the join drops their edges. In a BFS forest those are all tree edges.
    labelled_edges = join_endpoint_labels(
        undirected_edges, tree.select("vertex", "(parent, first) AS place"), "place"
    )
    non_tree_edges = labelled_edges.filter(
        "src_place.parent <> dst AND dst_place.parent <> src"
    )
    non_tree_edges = materialize(non_tree_edges).df
    tree_edges = _summarize_tree_edges(tree.df, non_tree_edges)

    bridges = tree_edges.df.filter("is_bridge").selectExpr(
        "'edge' AS kind",
        "least(vertex, parent) AS src",
        "greatest(vertex, parent) AS dst",
        "2L AS n_pieces",
        "least(size, total - size) AS n_cut_off",
    )
    return bridges.union(_find_cut_vertices(tree_edges, non_tree_edges))


def _number_in_preorder(forest: DataFrame) -> CountedFrame:
    """Compute the subtree ``size`` and preorder number (``first``) of each non-root vertex.

    The parent's subtree spans the interval ``[start, stop)``. ``total`` is the component size.
    """
    children = forest.filter("parent IS NOT NULL")
    child_counts = children.groupBy(F.col("parent").alias("vertex")).agg(
        F.count("*").alias("below")
    )
    subtree_sizes = aggregate_subtrees(
        forest.join(child_counts, "vertex"), {"below": "sum"}
    )
    subtree_sizes = subtree_sizes.selectExpr("vertex", "below + 1 AS size")
    with_sizes = materialize(
        forest.join(subtree_sizes, "vertex", "left").fillna({"size": 1})
    ).df
    with_offsets = assign_offsets(
        with_sizes.filter("parent IS NOT NULL"), "parent", "vertex", "size", "offset"
    )
    with_offsets = materialize(with_offsets)

    roots = with_sizes.filter("parent IS NULL").selectExpr(
        "vertex", "parent", "0L first", "size total"
    )
    relative_offsets = with_offsets.df.filter("size > 1").selectExpr(
        "vertex", "parent", "offset + 1", "0L"
    )
    parent_intervals = find_tree_roots(
        roots.union(relative_offsets), ["first", "total"]
    ).join(subtree_sizes, "vertex")
    parent_intervals = parent_intervals.selectExpr(
        "vertex AS parent", "first AS start", "first + size AS stop", "total"
    )
    with_intervals = skew_join(with_offsets, parent_intervals, ["parent"])
    return materialize(
        with_intervals.selectExpr("* EXCEPT (offset)", "start + offset + 1 AS first"),
        as_table=True,
    )


def _summarize_tree_edges(tree: DataFrame, non_tree_edges: DataFrame) -> CountedFrame:
    """Classify each tree edge, keyed by its child vertex.

    ``low`` and ``high`` are the minimum and maximum preorder numbers reached by the subtree's
    non-tree edges, if any. ``is_bridge`` is true unless either falls outside that subtree, and
    ``escapes`` is true if either also falls outside the parent's subtree.
    """
    bound_aggs = [F.min("low").alias("low"), F.max("high").alias("high")]
    neighbour_numbers = non_tree_edges.selectExpr(
        "stack(2, src, src_place, dst_place, dst, dst_place, src_place) AS (vertex, near, far)"
    ).selectExpr("vertex", "near.parent", "far.first AS low", "far.first AS high")
    vertex_bounds = materialize(
        neighbour_numbers.groupBy("vertex", "parent").agg(*bound_aggs)
    ).df

    # No edge leaves a root's subtree, so the aggregation stops at the root's children.
    internal_vertices = tree.filter("size > 1").selectExpr(
        "vertex", "IF(start > 0, parent, NULL) AS parent"
    )
    child_bounds = vertex_bounds.groupBy(F.col("parent").alias("vertex")).agg(
        *bound_aggs
    )
    descendant_bounds = aggregate_subtrees(
        internal_vertices.join(child_bounds, "vertex", "left"),
        {"low": "min", "high": "max"},
    )
    subtree_bounds = (
        vertex_bounds.drop("parent")
        .union(descendant_bounds.drop("height"))
        .groupBy("vertex")
        .agg(*bound_aggs)
    )

    tree_edges = tree.join(subtree_bounds, "vertex", "left").selectExpr(
        "vertex",
        "parent",
        "size",
        "total",
        "(low < first OR high >= first + size) IS NOT TRUE AS is_bridge",
        "(low < start OR high >= stop) IS TRUE AS escapes",
    )
    return materialize(tree_edges, as_table=True)


def _find_cut_vertices(
    tree_edges: CountedFrame, non_tree_edges: DataFrame
) -> DataFrame:
    """Find cut vertices by grouping tree edges into biconnected components.

    Removing a vertex disconnects each biconnected component directly below it.
    """
    # In a BFS forest no non-tree edge connects a vertex to its ancestor, so each one forms a cycle
    # with the parent edges of both its endpoints.
    escaping_edges = tree_edges.df.filter("escapes").select("vertex", "parent")
    auxiliary_edges = non_tree_edges.select("src", "dst").union(escaping_edges)
    with_components = tree_edges.df.join(
        connected_components(auxiliary_edges), "vertex", "left"
    )
    child_groups = with_components.groupBy(
        "parent", "total", F.coalesce("component", "vertex")
    )
    disconnected = child_groups.agg(
        F.expr("sum(size) size"), F.expr("any(escapes) held")
    ).filter("NOT held")
    removal_stats = disconnected.groupBy("parent", "total").agg(
        F.count("*").alias("below"),
        F.max("size").alias("largest"),
        F.expr("total - 1 - sum(size) AS rest"),
    )
    return removal_stats.selectExpr(
        "'vertex' AS kind",
        "parent AS src",
        "parent AS dst",
        "below + INT(rest > 0) AS n_pieces",
        "total - 1 - greatest(largest, rest) AS n_cut_off",
    ).filter("n_pieces > 1")
