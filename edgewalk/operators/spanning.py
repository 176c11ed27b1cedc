"""Minimum spanning forest by edge contraction (Borůvka, 1926).

In each iteration, every component merges with a neighbour along its minimum-weight outgoing edge.
This at least halves the number of components, and the contracted graph shrinks accordingly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgewalk.operators.edges import (
    join_endpoint_labels,
    filter_traversable_edges,
    deduplicate_undirected_edges,
)
from edgewalk.operators.trees import find_tree_roots
from edgewalk.plans.checkpoints import CountedFrame, ScratchTable, materialize
from edgewalk.plans.frames import create_empty_df
from edgewalk.plans.skew import skew_join


def minimum_spanning_forest(edges: DataFrame) -> DataFrame:
    """Return the edges of the minimum spanning forest as ``(src, dst, weight, component)``.

    Edge direction is ignored, as are self-loops and edges without a finite, non-negative weight.
    ``src`` is the smaller endpoint and ``component`` the smallest vertex id in its component. Ties
    in weight are broken by smaller ``src``, then smaller ``dst``, so the result is deterministic.
    """
    undirected_edges = deduplicate_undirected_edges(
        filter_traversable_edges(edges)
    ).filter("src <> dst")
    table, iterations = ScratchTable(), []
    # Adding the endpoints makes each weight unique and identifies its edge after contraction.
    keyed_edges = undirected_edges.withColumn(
        "weight", F.struct("weight", "src", "dst")
    )
    remaining_edges, (num_edges,) = table.write(keyed_edges, "true")
    while num_edges:
        min_edges = _select_min_weight_edges(remaining_edges)
        roots = materialize(find_tree_roots(min_edges.df))
        iterations.append((min_edges, roots))
        cut_edges = join_endpoint_labels(remaining_edges, roots.df, "root").filter(
            "src_root <> dst_root"
        )
        contracted = deduplicate_undirected_edges(
            cut_edges.selectExpr("src_root src", "dst_root dst", "weight")
        )
        remaining_edges, (num_edges,) = table.write(contracted, "true")

    forest = create_empty_df(
        edges.sparkSession, "src BIGINT, dst BIGINT, weight DOUBLE, root BIGINT"
    )
    # Iterate in reverse to propagate the final component ids to progressively larger tables.
    final_roots = None
    for min_edges, roots in reversed(iterations):
        if final_roots is not None:
            joined = skew_join(
                roots, final_roots.renamed("root", "top"), ["root"], "left"
            )
            roots = materialize(
                joined.selectExpr("vertex", "coalesce(top, root) AS root"),
                as_table=True,
            )
        tree_edges = min_edges.df.filter("parent IS NOT NULL").join(roots.df, "vertex")
        forest = forest.unionByName(tree_edges.select("weight.*", "root"))
        final_roots = roots
    forest = materialize(forest)
    component_ids = forest.df.groupBy("root").agg(F.min("src").alias("component"))
    return skew_join(forest, component_ids, ["root"]).drop("root")


def _select_min_weight_edges(edges: DataFrame) -> CountedFrame:
    """Return each vertex's minimum-weight edge as ``(vertex, parent, weight)``.

    ``parent`` is the other endpoint. If two vertices select each other, the smaller becomes a root.
    """
    incident_edges = edges.selectExpr(
        "stack(2, src, dst, dst, src) AS (vertex, parent)", "weight"
    )
    min_edges = incident_edges.groupBy("vertex").agg(
        F.expr("min((weight, parent)) AS pick")
    )
    is_root = "vertex < pick.parent AND count(1) OVER (PARTITION BY pick.weight) = 2"
    parent_sql = f"IF({is_root}, NULL, pick.parent) AS parent"
    return materialize(min_edges.selectExpr("vertex", parent_sql, "pick.weight"))
