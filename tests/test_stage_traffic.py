"""Test that dependency staging avoids shuffling search state and relabelling trivial SCCs."""

from edgewalk.operators import components
from edgewalk.plans.search import Search
from tests.brute_force import LINKS_SCHEMA
from tests.comparison import rows
from tests.work import work_done


def test_traversing_long_cycle_does_not_shuffle_core_state(spark, frame, monkeypatch):
    shuffle_counts = []
    original_advance = Search.advance

    def advance_spy(search):
        with work_done(spark) as metrics:
            original_advance(search)
        shuffle_counts.append(metrics.rows_shuffled)

    monkeypatch.setattr(Search, "advance", advance_spy)
    core_edges = [
        edge for spoke in range(100, 200) for edge in ((0, spoke), (spoke, 0))
    ]
    cycle_edges = [(vertex, (vertex + 1) % 11) for vertex in range(11)]
    actual = rows(
        components.strongly_connected_components(
            frame(core_edges + cycle_edges, LINKS_SCHEMA)
        )
    )
    assert actual == [(vertex, 0, 111) for vertex in (*range(11), *range(100, 200))]
    assert max(shuffle_counts[2:]) <= 2


def test_trivial_sccs_are_pruned_after_one_pass(frame, monkeypatch):
    sizes_per_pass = []
    original_spread = components._spread_both_ways

    def spread_spy(graph, *args, **kwargs):
        sizes_per_pass.append(graph.size)
        return original_spread(graph, *args, **kwargs)

    monkeypatch.setattr(components, "_spread_both_ways", spread_spy)
    dag_edges = [
        (v, v // 100 * 100 + 100 + (v + step) % 100)
        for v in range(400)
        for step in (0, 1)
    ]
    actual = rows(
        components.strongly_connected_components(frame(dag_edges, LINKS_SCHEMA))
    )
    assert actual == [(vertex, vertex, 1) for vertex in range(500)]
    assert len(sizes_per_pass) == 2


def test_null_endpoints_duplicates_and_self_loops_do_not_affect_stages(
    frame, both_plans
):
    links = [
        (1, 2),
        (2, 1),
        (2, 3),
        (3, 4),
        (4, 5),
        (5, 4),
        (5, 6),
        (6, 7),
        (1, 7),
        (0, 1),
    ]
    dirty_links = [(None, 1), (8, None), (None, None), (2, 3), (3, 3), (9, 9)]
    actual = rows(
        components.assign_dependency_stages(frame(links + dirty_links, LINKS_SCHEMA))
    )
    sccs = [[0], [1, 2], [3], [4, 5], [6], [7]]
    expected = [(v, scc[0], stage) for stage, scc in enumerate(sccs) for v in scc]
    assert actual == [*expected, (9, 9, 0)]
