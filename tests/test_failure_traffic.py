"""Failure points are found without scanning leaves on every pass or recomputing a join."""

import pytest

from edgewalk.operators.edges import join_endpoint_labels
from edgewalk.operators.failures import find_failure_points
from edgewalk.operators.trees import aggregate_subtrees
from edgewalk.plans import skew
from edgewalk.plans.checkpoints import materialize
from tests.brute_force import LINKS_SCHEMA
from tests.comparison import assert_same_rows, rows
from tests.work import work_done


def test_forest_passes_exclude_leaves(spark, frame):
    path_edges = [(vertex, vertex + 1) for vertex in range(4)]
    leaf_edges = [(4, leaf) for leaf in range(5, 1000)]
    with work_done(spark) as metrics:
        actual = find_failure_points(
            frame(path_edges + leaf_edges, LINKS_SCHEMA)
        ).collect()
    expected = [("edge", src, dst, 2, dst) for src, dst in path_edges]
    expected += [("edge", src, dst, 2, 1) for src, dst in leaf_edges]
    expected += [("vertex", vertex, vertex, 2, vertex) for vertex in (1, 2, 3)]
    assert_same_rows(actual, [*expected, ("vertex", 4, 4, 996, 995)])
    assert metrics.rows_read < 10 * 1000


def test_failure_points_ignore_null_endpoints_duplicates_and_self_loops(
    frame, both_plans
):
    bow_tie = [(1, 2), (2, 3), (3, 1), (1, 4), (4, 5), (5, 1)]
    cycle_with_tail = [(5, 6), (6, 7), (6, 8), (7, 9), (8, 9)]
    ignored_edges = [
        (None, 1),
        (7, None),
        (None, None),
        (6, 5),
        (5, 6),
        (9, 9),
        (30, 30),
    ]
    actual = find_failure_points(
        frame([*bow_tie, *cycle_with_tail, (21, 20), *ignored_edges], LINKS_SCHEMA)
    ).collect()
    cut_vertices = [
        ("vertex", 1, 1, 2, 2),
        ("vertex", 5, 5, 2, 4),
        ("vertex", 6, 6, 2, 3),
    ]
    assert_same_rows(
        actual, [*cut_vertices, ("edge", 5, 6, 2, 4), ("edge", 20, 21, 2, 1)]
    )


@pytest.mark.parametrize("links", [[], [(None, 1), (2, 2)]], ids=["empty", "no pair"])
def test_no_failure_points_without_connected_vertices(frame, links):
    assert find_failure_points(frame(links, LINKS_SCHEMA)).collect() == []


def test_subtree_aggregation_reads_retained_and_propagated_values_in_one_scan(spark):
    star = spark.range(100).selectExpr(
        "id AS vertex", "IF(id > 0, 0, NULL) AS parent", "1L AS n"
    )
    star = materialize(star).df  # Otherwise the generated rows count towards rows_read.
    with work_done(spark) as metrics:
        aggregated = aggregate_subtrees(star, {"n": "sum"})
    assert rows(aggregated) == [(0, 100, 1), *[(leaf, 1, 0) for leaf in range(1, 100)]]
    assert metrics.rows_read <= 4 * 100


def test_materialized_edges_are_shuffled_once_per_endpoint_with_hot_keys_sharded(
    spark, monkeypatch
):
    monkeypatch.setattr(skew, "BROADCAST_ROWS", -1)
    monkeypatch.setattr(skew, "SHARD_ROWS", 2000)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    endpoint_exprs = [
        "IF(id % 2 = 0, 0, id % 100) AS src",
        "IF(id % 3 = 0, 1, id % 97) AS dst",
    ]
    edges = materialize(session.range(20_000).selectExpr(*endpoint_exprs))
    labels = materialize(session.range(100).selectExpr("id AS vertex", "-id AS mark"))
    with work_done(spark) as metrics:
        labelled = join_endpoint_labels(edges, labels, "mark")
        actual = rows(labelled)
    assert actual == [(src, dst, -src, -dst) for src, dst in rows(edges.df)]
    assert metrics.rows_shuffled < 2.1 * edges.rows
    plan = labelled._jdf.queryExecution().sparkPlan().toString().splitlines()
    assert ["_shard" in line for line in plan if "SortMergeJoin" in line] == [
        True,
        True,
    ]
