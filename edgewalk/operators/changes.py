"""Edge change feeds and incremental updates to search results.

A feed has the schema ``(change_id, src, dst, change_kind, weight, changed_at)``. The latest change
per edge is applied, with ties broken by highest id, so duplicate or out-of-order delivery does
not affect the result.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgewalk.functions.weights import is_finite_cost, fill_null_with_infinity
from edgewalk.operators.bfs import LEVELS, PARENTS, as_roots
from edgewalk.operators.distances import PREDECESSORS_RULE, init_source_labels
from edgewalk.operators.edges import (
    drop_null_endpoints,
    dedupe_edges,
    filter_traversable_edges,
)
from edgewalk.operators.steps import compute_best_candidates
from edgewalk.plans.adjacency import Adjacency, StoredAdjacency
from edgewalk.plans.checkpoints import CountedFrame, materialize
from edgewalk.plans.frames import union_all
from edgewalk.plans.lookup import Lookup, as_lookup
from edgewalk.plans.rules import Rule
from edgewalk.plans.search import Search
from edgewalk.plans.skew import skew_join
from edgewalk.sources.arguments import Sources, to_sources_df

# Above this many changes, so much of the graph is affected that preparing it once is cheaper
# than running lookups on every iteration.
MAX_LOOKED_UP_CHANGES = 10_000

_EDGE_KEYS = ["src", "dst"]
# Edges carry the current label of their ``dst``, so candidates that do not improve on it are
# filtered out before the shuffle.
_IMPROVING_PREDECESSORS_RULE = replace(
    PREDECESSORS_RULE,
    where=f"{PREDECESSORS_RULE.where} AND (held_distance IS NULL"
    " OR (distance + weight, hops + 1, src) < (held_distance, held_hops, held_parent))",
)


def is_valid_change() -> Column:
    """True for a timestamped edge ``remove``, or ``set`` with a finite, non-negative weight."""
    kind = F.col("change_kind")
    is_valid_operation = (kind == "remove") | (
        (kind == "set") & is_finite_cost("weight")
    )
    has_required_fields = (
        F.isnotnull("src") & F.isnotnull("dst") & F.isnotnull("changed_at")
    )
    return F.coalesce(has_required_fields & is_valid_operation, F.lit(False))


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest valid change per edge as ``(src, dst, weight, changed_at, change_id)``.

    ``weight`` is null for removals.
    """
    weight = F.when(F.col("change_kind") == "set", F.col("weight")).alias("weight")
    return (
        drop_null_endpoints(changes.filter(is_valid_change()))
        .groupBy(*_EDGE_KEYS)
        .agg(F.max(F.struct("changed_at", "change_id", weight)).alias("winner"))
        .select(*_EDGE_KEYS, "winner.weight", "winner.changed_at", "winner.change_id")
    )


def compute_distance_changes(
    edges: DataFrame, changes: DataFrame, source: Sources
) -> DataFrame:
    """Return ``(vertex, old_distance, new_distance)`` where a feed changes a shortest distance.

    Both versions of the graph share a single search. Unreachable vertices have distance +Infinity.
    """
    old_edges = dedupe_edges(filter_traversable_edges(edges)).withColumnRenamed(
        "weight", "old_weight"
    )
    versioned_edges = old_edges.join(
        get_latest_changes(changes), _EDGE_KEYS, "full"
    ).selectExpr(
        *_EDGE_KEYS,
        "old_weight",
        "IF(changed_at IS NULL, old_weight, weight) AS new_weight",
    )
    weight = "IF(changed, new_weight, old_weight)"
    rule = Rule(
        {"distance": f"distance + {weight}"},
        ["distance"],
        where=f"{weight} IS NOT NULL",
    )
    seeds = init_source_labels(to_sources_df(edges.sparkSession, source))
    seeds = seeds.selectExpr("*", "explode(array(false, true)) AS changed")
    with Adjacency(versioned_edges) as graph:
        distances = Search(graph, rule, seeds, ["changed"]).run()
    comparison = distances.groupBy("vertex").agg(
        fill_null_with_infinity(
            F.expr("min(distance) FILTER (WHERE NOT changed)")
        ).alias("old_distance"),
        fill_null_with_infinity(F.expr("min(distance) FILTER (WHERE changed)")).alias(
            "new_distance"
        ),
    )
    return comparison.filter("old_distance <> new_distance")


def propagate_added_edges(
    edges: Lookup,
    labels: Lookup,
    rule: Rule,
    added_edges: CountedFrame,
    by: Sequence[str] = (),
) -> CountedFrame:
    """Return the labels that improve on the stored ``labels`` as a result of ``added_edges``.

    The search starts at the added edges and stops when no label improves. Stored edges and labels
    are fetched on demand, unless the search visits a large number of them.
    """
    seeds = compute_best_candidates(
        added_edges.df, labels(added_edges.select("src AS vertex")), rule, by
    )
    with StoredAdjacency(edges) as graph:
        graph.make_room(added_edges)
        search = Search(graph, rule, seeds, by, labels)
        return CountedFrame(search.run(), search.size)


def extend_bfs_tree(
    edges: DataFrame, tree: DataFrame | Lookup, added_edges: DataFrame
) -> DataFrame:
    """Return the rows of a directed BFS tree that change when edges are added.

    ``edges`` is the full updated graph and ``added_edges`` the subset added since ``tree`` was
    built. Returns ``(vertex, old_dist, old_parent, dist, parent)``.
    """
    rule = replace(PARENTS, rank=["dist", "parent"])
    tree = as_lookup(tree)
    all_edges, added_edges = (
        drop_null_endpoints(df).select(*_EDGE_KEYS) for df in (edges, added_edges)
    )
    updated_labels = propagate_added_edges(
        as_lookup(all_edges), tree, rule, materialize(added_edges)
    )
    old_labels = tree(updated_labels.select("vertex")).selectExpr(
        "vertex", "dist old_dist", "parent old_parent"
    )
    return old_labels.join(updated_labels.df, "vertex", "right")


def compute_shortest_path_repairs(
    edges: Lookup, tree: Lookup, tree_edges: Lookup, changed_edges: DataFrame
) -> DataFrame:
    """Return the rows to upsert into a shortest-path tree to account for ``changed_edges``.

    Labels are invalidated in the subtree below any tree edge that was removed or whose weight
    increased. Other labels are retained, and the search restarts from the changed edges and the
    incoming edges of invalidated vertices (based on Ramalingam and Reps, 1996). A vertex that
    becomes unreachable is returned with null labels.

    Args:
        edges: the traversable edges of the updated graph.
        tree: the previous tree as ``(vertex, distance, hops, parent)``.
        tree_edges: the edges of ``tree`` as ``(src, dst)``. Stale edges from earlier trees affect
            performance but not correctness.
        changed_edges: the ``(src, dst)`` pairs that were added, reweighted or removed.
    """
    changed_edges = materialize(changed_edges.select(*_EDGE_KEYS).distinct())
    if changed_edges.rows > MAX_LOOKED_UP_CHANGES:
        labels = materialize(tree(None).select("vertex", *PREDECESSORS_RULE.offer))
        return _compute_bulk_repairs(
            edges(None),
            labels,
            _find_invalidated_vertices(edges, as_lookup(labels.df), changed_edges),
        )
    invalidated_roots = as_roots(_find_invalidated_vertices(edges, tree, changed_edges))
    with StoredAdjacency(tree_edges) as tree_graph:
        invalidated = materialize(
            Search(tree_graph, LEVELS, invalidated_roots).run().select("vertex")
        )

    def get_retained_labels(vertices: CountedFrame | None) -> DataFrame:
        labels = (
            tree(None)
            if vertices is None
            else CountedFrame(tree(vertices), vertices.rows)
        )
        return skew_join(labels, invalidated, ["vertex"], "left_anti")

    seed_edges = materialize(
        edges(invalidated.renamed("dst")).unionByName(edges(changed_edges))
    )
    return invalidated.df.join(
        propagate_added_edges(
            edges, get_retained_labels, PREDECESSORS_RULE, seed_edges
        ).df,
        "vertex",
        "full",
    )


def _find_invalidated_vertices(
    edges: Lookup, tree: Lookup, changed_edges: CountedFrame
) -> DataFrame:
    """Return each ``vertex`` whose parent edge was removed or now yields a greater distance."""
    dst_labels = tree(changed_edges.select("dst AS vertex"))
    dst_labels = dst_labels.selectExpr(
        "parent AS src", "vertex AS dst", "distance AS held_distance"
    )
    tree_edges = materialize(
        skew_join(
            CountedFrame(dst_labels, changed_edges.rows),
            changed_edges,
            _EDGE_KEYS,
            "left_semi",
        )
    )
    weighted_edges = materialize(
        tree_edges.df.join(edges(tree_edges.select(*_EDGE_KEYS)), _EDGE_KEYS, "left")
    )
    src_labels = tree(tree_edges.select("src AS vertex")).selectExpr(
        "vertex AS src", "distance"
    )
    is_invalidated = "weight IS NULL OR distance + weight > held_distance"
    return (
        skew_join(weighted_edges, src_labels, ["src"])
        .filter(is_invalidated)
        .selectExpr("dst AS vertex")
    )


def _compute_bulk_repairs(
    edges: DataFrame, tree: CountedFrame, invalidated_roots: DataFrame
) -> DataFrame:
    """Compute repairs for the full tree, reading retained labels once instead of per iteration."""
    invalidated = _find_subtree_vertices(
        tree, materialize(invalidated_roots.distinct())
    )
    retained_labels = materialize(tree.df.join(invalidated, "vertex", "left_anti"))
    dst_labels = retained_labels.renamed(
        "dst", "held_distance", "held_hops", "held_parent"
    )
    with Adjacency(skew_join(edges, dst_labels, ["dst"], "left")) as graph:
        seeds = _IMPROVING_PREDECESSORS_RULE.offers(
            graph.expand(retained_labels, rows_per_vertex=1)
        )
        return invalidated.join(
            Search(graph, _IMPROVING_PREDECESSORS_RULE, seeds).run(), "vertex", "full"
        )


def _find_subtree_vertices(tree: CountedFrame, roots: CountedFrame) -> DataFrame:
    """Return ``roots``, which must be distinct, and all their descendants as ``vertex`` rows.

    Dropping the edges into the roots ensures no vertex is visited twice, so the traversal needs
    no visited set.
    """
    tree_edges = skew_join(
        tree.select("vertex", "parent"), roots, ["vertex"], "left_anti"
    ).dropna()
    levels = [roots]
    with Adjacency(tree_edges.toDF("dst", "src")) as tree_graph:
        while levels[-1].rows:
            children = tree_graph.expand(levels[-1], rows_per_vertex=1).selectExpr(
                "dst AS vertex"
            )
            levels.append(tree_graph.checkpoint(children))
    return materialize(
        union_all(level.df for level in levels).coalesce(tree_graph.partitions)
    ).df


def repair_shortest_path_tree(
    edges: DataFrame, tree: DataFrame, changed_edges: DataFrame
) -> DataFrame:
    """Apply :func:`compute_shortest_path_repairs` to ``tree``; ``edges`` is the updated graph."""
    tables = (
        filter_traversable_edges(edges),
        tree,
        tree.selectExpr("parent AS src", "vertex AS dst"),
    )
    repairs = materialize(
        compute_shortest_path_repairs(*map(as_lookup, tables), changed_edges)
    )
    unchanged = skew_join(tree, repairs.select("vertex"), ["vertex"], "left_anti")
    return unchanged.unionByName(repairs.df.filter("distance IS NOT NULL"))
