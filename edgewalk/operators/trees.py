"""Operators on parent trees ``(*by, vertex, parent)``, where a root's parent is null."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgewalk.plans.checkpoints import CountedFrame, ScratchTable
from edgewalk.plans.skew import skew_join

_HAS_PARENT = "parent IS NOT NULL"


def tree_paths(
    tree: DataFrame,
    by: Sequence[str] = (),
    targets: DataFrame | None = None,
    leg_col: str | None = None,
) -> DataFrame:
    """Return ``(*by, vertex, path)`` with the vertices from the root down to each vertex.

    Each iteration doubles the known suffix of every path. With ``targets``, only those keys are
    returned, and other rows are pruned once no row references them. Vertices whose parent chain
    does not end at a root are omitted. If rows skip vertices, ``leg_col`` names the column that
    lists the vertices after the parent.
    """
    key = [*by, "vertex"]
    is_target = F.lit(True)
    if targets is not None:
        tree = tree.join(
            targets.select(*key).distinct().withColumn("_target", is_target),
            key,
            "left",
        )
        is_target = F.isnotnull("_target")

    def jump(state: CountedFrame, active: CountedFrame, _stride: int) -> DataFrame:
        rows = ancestors = state.df
        if targets is not None:
            parent_keys = active.df.selectExpr(*by, "parent AS vertex").distinct()
            ancestors = rows.join(parent_keys, key, "left_semi")
            rows = rows.filter("wanted").union(ancestors.filter("NOT wanted"))
        ancestors = ancestors.selectExpr(
            *by, "vertex AS parent", "parent AS above", "path AS upper_path"
        )
        descendants = CountedFrame(rows.filter(_HAS_PARENT), active.rows)
        joined = skew_join(
            descendants, CountedFrame(ancestors, state.rows), [*by, "parent"]
        )
        updated = joined.select(*key, "above", F.concat("upper_path", "path"), "wanted")
        return rows.filter("parent IS NULL").union(updated)

    path = F.col(leg_col) if leg_col else F.array("vertex")
    initial_state = tree.select(
        *key, "parent", path.alias("path"), is_target.alias("wanted")
    )
    return _run_pointer_jumping(initial_state, jump).filter("wanted").drop("wanted")


def find_tree_roots(tree: DataFrame, sum_cols: Sequence[str] = ()) -> DataFrame:
    """Return ``(vertex, root, *sum_cols)``, summing those columns from each vertex to its root.

    Vertices whose parent chain does not end at a root are omitted.
    """

    def jump(state: CountedFrame, active: CountedFrame, _stride: int) -> DataFrame:
        ancestors = state.renamed(
            "parent", "above", "top", *(f"upper_{name}" for name in sum_cols)
        )
        sum_exprs = [f"{name} + upper_{name}" for name in sum_cols]
        updated = skew_join(active, ancestors, ["parent"]).selectExpr(
            "vertex", "above", "top", *sum_exprs
        )
        return state.df.filter("parent IS NULL").union(updated)

    return _run_pointer_jumping(
        tree.selectExpr("vertex", "parent", "vertex AS root", *sum_cols), jump
    )


def aggregate_subtrees(
    tree: DataFrame, aggs: Mapping[str, str], by: Sequence[str] = ()
) -> DataFrame:
    """Return ``(*by, vertex, *aggs, height)``, aggregating columns over each vertex's subtree.

    ``aggs`` maps each column to ``sum``, ``min`` or ``max``. Before an iteration, a vertex's partial
    aggregate covers the levels above the descendants that point to it. The iteration then merges
    in those descendants' partial aggregates, so the state only ever has one row per vertex.
    """
    key, aggs = [*by, "vertex"], {**aggs, "height": "max"}
    agg_exprs = [
        F.expr(f"{agg_func}({name}) AS {name}") for name, agg_func in aggs.items()
    ]

    def jump(state: CountedFrame, active: CountedFrame, stride: int) -> DataFrame:
        ancestors = state.select(*by, "vertex AS parent", "parent AS above")
        contributions = state.df.selectExpr(
            *by, "posexplode(array(vertex, parent)) AS (_jumps, vertex)", *aggs
        ).withColumn("height", F.expr(f"height + _jumps * {stride}"))
        totals = (
            contributions.filter("vertex IS NOT NULL").groupBy(*key).agg(*agg_exprs)
        )
        updated = skew_join(active, ancestors, [*by, "parent"]).select(*key, "above")
        pointers = (
            state.df.filter("parent IS NULL").select(*key, "parent").union(updated)
        )
        return pointers.join(totals, key)

    return _run_pointer_jumping(
        tree.withColumn("height", F.expr("0L")).select(*key, "parent", *aggs), jump
    )


def compute_subtree_sizes(tree: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return subtree statistics per vertex: ``(*by, vertex, n_children, subtree_size, height)``."""
    sizes = aggregate_subtrees(
        tree.selectExpr("*", "1L AS subtree_size"), {"subtree_size": "sum"}, by
    )
    child_counts = tree.groupBy(*by, F.col("parent").alias("vertex")).count()
    return sizes.join(child_counts, [*by, "vertex"], "left").selectExpr(
        *by, "vertex", "coalesce(count, 0) AS n_children", "subtree_size", "height"
    )


def _run_pointer_jumping(
    state: DataFrame, jump: Callable[[CountedFrame, CountedFrame, int], DataFrame]
) -> DataFrame:
    """Double the span of every ``parent`` pointer until it passes the root (Wyllie, 1979).

    ``jump`` computes the next state from all rows, the active rows (non-null parent), and the
    number of levels each pointer spans. A tree of depth *d* takes about log2(*d*) iterations.
    """
    table = ScratchTable()
    prev_num_active = None
    stride = 1
    while True:
        state, (num_rows, num_active) = table.write(state, "true", _HAS_PARENT)
        # In a forest, every iteration resolves at least one row, so no progress implies a cycle.
        if num_active in (0, prev_num_active):
            return state.filter("parent IS NULL").drop("parent")
        state = jump(
            CountedFrame(state, num_rows),
            CountedFrame(state.filter(_HAS_PARENT), num_active),
            stride,
        )
        prev_num_active, stride = num_active, 2 * stride
