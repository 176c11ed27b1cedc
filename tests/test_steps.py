"""Test individual search steps, saved state cleanup and audits."""

from math import inf, nan

from edgewalk.operators import audits, states, steps
from tests.brute_force import LINKS_SCHEMA, ROADS_SCHEMA
from tests.comparison import rows

TREE_SCHEMA = "vertex BIGINT, dist BIGINT, parent BIGINT"
DISTANCE_SCHEMA = "vertex BIGINT, distance DOUBLE"


def test_expands_and_merges_one_bfs_level(frame, both_plans):
    links_df = frame([(2, 4), (3, 4), (3, 1), (3, None), *[(3, 5)] * 9], LINKS_SCHEMA)
    visited_df = frame([(1, 0, None), (2, 1, 1), (3, 1, 1)], TREE_SCHEMA)
    level_df = steps.expand_frontier(
        links_df, visited_df.filter("dist = 1"), visited_df
    )
    assert rows(level_df) == [(4, 2, 2), (5, 2, 3)]
    assert rows(steps.merge_visited(visited_df, level_df.union(level_df))) == rows(
        visited_df.union(level_df)
    )


def test_merge_does_not_overwrite_visited_rows(frame):
    merged_df = steps.merge_visited(
        frame([(1, 5, None)], TREE_SCHEMA), frame([(1, 2, 0)], TREE_SCHEMA)
    )
    assert rows(merged_df) == [(1, 5, None)]


def test_individual_dijkstra_steps(frame):
    roads_df = frame(
        [(1, 2, 4.0), (1, 2, 3.0), (1, 3, 3.0), (2, 4, 1.0), (1, 5, -1.0)], ROADS_SCHEMA
    )
    initial_df = steps.init_distances(frame([(2,), (4,)], "vertex BIGINT"), 1)
    assert rows(initial_df) == [(1, 0), (2, inf), (4, inf)]
    settled_df = steps.nearest_unsettled(initial_df, k=2)
    relaxed_df = steps.relax(roads_df, initial_df, settled_df)
    assert rows(relaxed_df) == [
        (1, 0, False),
        (2, 3, True),
        (3, 3, True),
        (4, inf, False),
    ]
    assert rows(steps.nearest_unsettled(relaxed_df, settled_df)) == [(2, 3)]


def test_saved_state_is_deduplicated_by_vertex(frame):
    saved_df = frame(
        [(1, 2, None), (1, 2, 8), (1, 2, 7), (1, 3, 0), (2, 0, None), (None, 0, 1)],
        TREE_SCHEMA,
    )
    assert rows(states.get_min_depth_rows(saved_df)) == [(1, 2, 7), (2, 0, None)]
    tentative = [
        (1, 5.0, True),
        (1, 4.0, False),
        (2, inf, False),
        (2, nan, True),
        (3, -1.0, True),
    ]
    cleaned_df = states.get_min_distances(
        frame(tentative, f"{DISTANCE_SCHEMA}, settled BOOLEAN")
    )
    assert rows(cleaned_df) == [(1, 4.0, True), (2, inf, False)]


def test_audit_tree_reports_each_verdict(frame, sharded_plans):
    links_df = frame(
        [(0, 1), (0, 2), (1, 3), (2, 3), (3, 4), (1, 4), (0, 7), (0, 0), (0, 9)],
        LINKS_SCHEMA,
    )
    cases = [
        ((0, 0, None), "root"),
        ((1, 1, 0), "ok"),
        ((2, 1, 0), "ok"),
        ((3, 2, 2), "ok"),
        ((4, 3, 3), "shortcut"),
        ((5, 1, 0), "edge_missing"),
        ((6, 1, 99), "parent_missing"),
        ((7, 2, 0), "wrong_level"),
        ((8, 1, None), "bad_root"),
        ((9, 0, 0), "bad_root"),
    ]
    audit_df = audits.audit_tree(
        links_df, frame([row for row, _verdict in cases], TREE_SCHEMA)
    )
    assert rows(audit_df) == [(row[0], verdict) for row, verdict in cases]


def test_audit_distances_reports_each_verdict(frame):
    roads_df = frame([(0, 1, 2.0), (0, 2, 2.0), (3, 3, 0.0), (4, 1, 0.0)], ROADS_SCHEMA)
    expected = [
        (0, 0.0, inf, "source"),
        (1, 2.0, 2.0, "ok"),
        (2, inf, 2.0, "too_high"),
        (3, 1.0, inf, "unsupported"),
        (4, inf, inf, "ok"),
    ]
    saved_df = frame([row[:2] for row in expected], DISTANCE_SCHEMA)
    assert rows(audits.audit_distances(roads_df, saved_df)) == expected
