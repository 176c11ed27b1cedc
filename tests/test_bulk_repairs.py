"""Test that shortest-path tree repairs recompute only affected rows and batch their lookups."""

import random
from datetime import datetime

import pytest

from edgewalk.jobs.updates import EdgeStore, PathTreeStore
from edgewalk.operators import changes
from edgewalk.plans.lookup import as_lookup
from edgewalk.sources.stored import StoredTable
from edgewalk.sources.tables import SCHEMAS
from tests import brute_force
from tests.brute_force import LINKS_SCHEMA, ROADS_SCHEMA
from tests.comparison import assert_same_rows
from tests.work import work_done

MONDAY = datetime(2025, 3, 3)
TREE_SCHEMA = "vertex BIGINT, distance DOUBLE, hops BIGINT, parent BIGINT"


@pytest.fixture
def store(spark, tmp_path):
    return EdgeStore(spark, str(tmp_path))


def test_bulk_repair_uses_constant_number_of_lookups(
    spark, frame, store, tmp_path, monkeypatch, both_plans
):
    rng = random.Random(4)
    roads = brute_force.make_edge_case_roads()
    weights, tree_store = brute_force.get_traversable_weights(roads), PathTreeStore(
        spark, str(tmp_path / "tree")
    )
    store.initialise(frame(roads, ROADS_SCHEMA))
    tree_store.initialise(store, 1)
    calls, original_look_up = [], StoredTable.look_up
    monkeypatch.setattr(
        StoredTable,
        "look_up",
        lambda *args: calls.append(args) or original_look_up(*args),
    )
    monkeypatch.setattr(changes, "MAX_LOOKED_UP_CHANGES", 3, raising=False)
    for batch in range(2):
        tree_edges = [
            (row[3], row[0])
            for row in brute_force.reference_path_tree(weights, 1)
            if row[2]
        ]
        changed_edges = [
            *rng.sample(tree_edges, 6),
            *rng.sample(sorted(weights), 6),
            (1, 70 + batch),
        ]
        new_weights = {
            edge: (0.0, None, 6.0, 0.5)[i % 4] for i, edge in enumerate(changed_edges)
        }
        weights = {
            edge: weight
            for edge, weight in (weights | new_weights).items()
            if weight is not None
        }
        change_feed = [
            (
                100 * batch + i,
                *edge,
                "remove" if weight is None else "set",
                weight,
                MONDAY,
                1,
            )
            for i, (edge, weight) in enumerate(new_weights.items())
        ]
        tree_store.repair(
            store, store.merge(frame(change_feed, SCHEMAS["road_changes"]))
        )
        assert_same_rows(
            tree_store.tree().collect(), brute_force.reference_path_tree(weights, 1)
        )
        assert len(calls) == 3 * (batch + 1)


@pytest.mark.parametrize("looked_up", [0, 10])
def test_subtree_is_invalidated_only_when_edge_cost_increases(
    frame, monkeypatch, looked_up
):
    monkeypatch.setattr(changes, "MAX_LOOKED_UP_CHANGES", looked_up, raising=False)
    remaining_edges = [(0, 1, 1.0), (1, 2, 1.0), (3, 4, 0.0), (4, 3, 0.0)]
    tree = frame(
        brute_force.reference_path_tree(
            brute_force.get_traversable_weights([*remaining_edges, (0, 3, 1.0)]), 0
        ),
        TREE_SCHEMA,
    )
    tables = (
        frame(remaining_edges, ROADS_SCHEMA),
        tree,
        tree.selectExpr("parent AS src", "vertex AS dst"),
    )
    repairs = changes.compute_shortest_path_repairs(
        *map(as_lookup, tables), frame([(0, 1), (0, 3)], LINKS_SCHEMA)
    )
    assert_same_rows(repairs.collect(), [(3, None, None, None), (4, None, None, None)])


def test_unchanged_edges_are_not_shuffled(spark, frame, store):
    store.initialise(
        spark.range(20_000).selectExpr("id AS src", "id + 1 AS dst", "1D AS weight")
    )
    change_feed = [
        (1, 5, 6, "set", 3.0),
        (2, 6, 7, "remove", None),
        (3, 7, 5, "set", 2.0),
    ]
    store.merge(
        frame([(*change, MONDAY, 1) for change in change_feed], SCHEMAS["road_changes"])
    )
    with work_done(spark) as metrics:
        actual = store.look_up(None).collect()
    unchanged_edges = [
        (vertex, vertex + 1, 1.0) for vertex in range(20_000) if vertex not in (5, 6)
    ]
    assert sorted(actual) == sorted([*unchanged_edges, (5, 6, 3.0), (7, 5, 2.0)])
    assert metrics.rows_shuffled < len(actual) / 10
