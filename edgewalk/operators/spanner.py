"""Sparsify an undirected graph while preserving all distances within a stretch factor."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgewalk.operators.edges import join_endpoint_labels, build_bidirectional_edges
from edgewalk.plans.adjacency import Adjacency
from edgewalk.plans.checkpoints import materialize
from edgewalk.plans.frames import union_all
from edgewalk.plans.rules import Rule
from edgewalk.plans.search import Search

_BEST_CENTRE_RULE = Rule(
    {"standing": "standing", "centre": "centre", "hops": "hops + 1", "parent": "src"},
    rank=["standing", "centre", "hops", "parent"],
)


def build_spanner(edges: DataFrame, stretch: int = 5) -> DataFrame:
    """Select edges so that no undirected hop count grows by more than a factor of ``stretch``.

    With *r* = (``stretch`` - 1) / 2, every vertex joins the cluster of the highest-degree vertex
    within *r* hops and keeps a path to it (``role`` is ``tree``). It also keeps one edge into
    each neighbouring cluster that has a higher-ranked centre (``bridge``). Any dropped edge can
    then be replaced by at most one bridge and two paths of *r* edges. Clustering follows Baswana
    and Sen (2007), but selects centres by degree rather than at random.

    Returns ``(src, dst, role)`` with one row per edge, in a direction present in the input.
    """
    if stretch < 1:
        raise ValueError(f"stretch must be at least 1, not {stretch}")
    with Adjacency(build_bidirectional_edges(edges).filter("src <> dst")) as graph:
        seeds = (
            graph.edges.groupBy("src")
            .count()
            .selectExpr(
                "src AS vertex",
                "-count AS standing",
                "src AS centre",
                "0 AS hops",
                "src AS parent",
            )
        )
        search = Search(graph, _BEST_CENTRE_RULE, seeds)
        frontiers = [search.frontier.df]
        while search.active and search.steps < (stretch - 1) // 2:
            search.advance()
            frontiers.append(search.frontier.df)
        assignments = materialize(search.labels()).df

    clusters = assignments.selectExpr("vertex", "struct(standing, centre) AS cluster")
    cut_edges = join_endpoint_labels(graph.edges, clusters, "cluster").filter(
        "dst_cluster < src_cluster"
    )
    bridges = cut_edges.groupBy("src", "dst_cluster.centre").agg(
        F.min("dst").alias("dst")
    )
    selected_edges = [bridges.selectExpr("src", "dst", "false AS in_tree")]

    # A path to a centre may pass through vertices later reassigned to a higher-ranked one. Each
    # held this centre's label one step earlier, so backtrack through the frontiers step by step.
    parents = assignments.select("vertex").limit(0)
    for hops in range(len(frontiers) - 1, 0, -1):
        path_vertices = (
            assignments.filter(F.col("hops") == hops)
            .select("vertex")
            .union(parents)
            .distinct()
        )
        tree_edges = materialize(
            frontiers[hops].join(path_vertices, "vertex", "left_semi")
        ).df
        selected_edges.append(
            tree_edges.selectExpr("vertex AS src", "parent AS dst", "true AS in_tree")
        )
        parents = tree_edges.select("parent")

    grouped_edges = union_all(selected_edges).groupBy(
        F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")
    )
    spanner = grouped_edges.agg(F.bool_or("in_tree").alias("in_tree")).join(
        graph.edges, ["src", "dst"]
    )
    return spanner.selectExpr(
        "IF(forward, src, dst) AS src",
        "IF(forward, dst, src) AS dst",
        "IF(in_tree, 'tree', 'bridge') AS role",
    )
