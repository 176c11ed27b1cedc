"""Test that streaming results are unaffected by mid-batch failures and late-arriving rows."""

import random
from datetime import date, datetime, timedelta
from functools import partial

import pytest

from edgewalk.jobs.updates import TreeStore
from edgewalk.operators.changes import repair_shortest_path_tree
from edgewalk.sources.replay import split_into_batches
from edgewalk.sources.tables import SCHEMAS
from edgewalk.streaming.distances import ChangingDistancesStream, TripAnswerStream
from edgewalk.streaming.edge_import import EdgeImportStream
from edgewalk.streaming.growth import GraphGrowthStream
from edgewalk.streaming.reachability import ReachabilityStream
from tests import brute_force
from tests.brute_force import LINKS_SCHEMA, ROADS_SCHEMA
from tests.comparison import assert_same_rows, rows
from tests.faults import stopped_at_write
from tests.work import work_done

MONDAY = datetime(2025, 3, 3, 23, 59)
TUESDAY = datetime(2025, 3, 4)


@pytest.fixture
def inbox(tmp_path):
    return str(tmp_path / "inbox")


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "state")


@pytest.fixture
def deliver(frame, inbox):
    def write_batch(table_name, *records):
        frame(records, SCHEMAS[table_name]).coalesce(1).write.mode("append").parquet(
            inbox
        )

    return write_batch


def test_lines_are_counted_exactly_once(spark, tmp_path, inbox, folder):
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "a.txt").write_text("7 12\n# note\n\nmade-up junk\n")
    assert rows(EdgeImportStream(spark, folder).catch_up(inbox)) == [(7, 12, 1)]
    (tmp_path / "inbox" / "b.txt").write_text("+7 012\n12 7\n1 2 3")
    with stopped_at_write(2):
        EdgeImportStream(spark, folder).catch_up(inbox)
    job = EdgeImportStream(spark, folder)
    assert rows(job.catch_up(inbox)) == [(7, 12, 2), (12, 7, 1)]
    assert rows(job.quarantine.read().select("line_text")) == [
        ("1 2 3",),
        ("made-up junk",),
    ]


def test_earliest_reachable_batch_is_kept_when_shorter_path_arrives(
    spark, deliver, inbox, folder
):
    deliver("links", (0, 1, None, 2), (1, 2, None, 4), (2, 3, None, 1), (8, 9, None, 1))
    initial_df = ReachabilityStream(spark, folder, [0, 0, 50]).catch_up(inbox)
    assert rows(initial_df) == [
        (0, 0, None),
        (1, 1, 2),
        (2, 2, 4),
        (3, 3, 4),
        (50, 0, None),
    ]
    deliver("links", (0, 3, None, 9), (1, 8, None, 3), (9, 2, None, 3), (3, 0, None, 1))
    with stopped_at_write(2):
        ReachabilityStream(spark, folder, [0, 50]).catch_up(inbox)
    final_df = ReachabilityStream(spark, folder, [0, 50]).catch_up(inbox)
    reached = [(1, 1, 2), (2, 2, 3), (3, 1, 3), (8, 2, 3), (9, 3, 3)]
    assert rows(final_df) == [(0, 0, None), *reached, (50, 0, None)]


def test_edge_removal_increases_distances_and_drops_unreachable_vertices(
    spark, frame, deliver, inbox, folder
):
    roads_df = frame(
        [(0, 1, 1.0), (1, 2, 0.0), (2, 1, 0.0), (2, 3, 1.0), (0, 3, 9.0)], ROADS_SCHEMA
    )
    job = ChangingDistancesStream(spark, folder, roads_df, 0)
    assert rows(job.result()) == [(0, 0), (1, 1), (2, 1), (3, 2)]
    deliver("road_changes", (1, 0, 1, "remove", None, TUESDAY, 1))
    with stopped_at_write(3):
        job.catch_up(inbox)
    deliver(
        "road_changes",
        (2, 0, 1, "set", 1.0, MONDAY, 2),
        (3, 3, 4, "set", 2.0, MONDAY, 2),
    )
    final_df = ChangingDistancesStream(spark, folder, roads_df, 0).catch_up(inbox)
    assert rows(final_df) == [(0, 0), (3, 9), (4, 11)]


def test_incremental_repair_matches_full_recompute(frame, both_plans):
    rng = random.Random(8)
    old_weights = brute_force.get_traversable_weights(
        brute_force.make_edge_case_roads()
    )
    changed_edges = [*rng.sample(sorted(old_weights), 20), (2, 40), (41, 9)]
    new_weights = {
        edge: weight
        for edge, weight in old_weights.items()
        if edge not in changed_edges
    }
    new_weights |= {edge: rng.choice([0.0, 0.5, 6.0]) for edge in changed_edges[8:]}
    repaired_df = repair_shortest_path_tree(
        frame([(*edge, weight) for edge, weight in new_weights.items()], ROADS_SCHEMA),
        frame(
            brute_force.reference_path_tree(old_weights, 1),
            "vertex BIGINT, distance DOUBLE, hops BIGINT, parent BIGINT",
        ),
        frame(changed_edges, LINKS_SCHEMA),
    )
    assert_same_rows(
        repaired_df.collect(), brute_force.reference_path_tree(new_weights, 1)
    )


def test_late_events_reassign_counts_to_event_date(spark, frame, inbox, folder):
    events = [
        (1, 2, TUESDAY, 9),
        (1, 2, TUESDAY, 9),
        (2, 3, TUESDAY, 9),
        (1, 2, MONDAY, 10),
    ]
    events += [(2, 3, TUESDAY, 10), (4, None, MONDAY, 10), (5, 6, None, 10)]
    batches = split_into_batches(frame(events[::-1], SCHEMAS["links"]), 28)
    assert len(batches) == 2
    job = GraphGrowthStream(spark, folder)
    with stopped_at_write(6):
        job.replay(batches, inbox)
    assert rows(job.result()) == [(date(2025, 3, 4), 3, 2, 3)]
    final_df = GraphGrowthStream(spark, folder).catch_up(inbox)
    assert rows(final_df) == [(date(2025, 3, 3), 1, 1, 2), (date(2025, 3, 4), 4, 1, 1)]


@pytest.mark.parametrize(
    "make_job",
    [GraphGrowthStream, partial(ReachabilityStream, sources=[0, 1])],
    ids=["growth", "reach"],
)
def test_result_is_independent_of_batch_count(spark, frame, tmp_path, make_job):
    rng = random.Random(9)
    events = [
        (
            rng.randrange(30),
            rng.randrange(30),
            MONDAY + timedelta(rng.randrange(day)),
            day,
        )
        for day in range(1, 29)
        for _ in range(2)
    ]

    def replay_in_batches(num_batches):
        run_dir = tmp_path / str(num_batches)
        batches = split_into_batches(
            frame(events, SCHEMAS["links"]).coalesce(1), num_batches
        )
        assert len(batches) == num_batches
        return rows(
            make_job(spark, str(run_dir / "state")).replay(
                batches, str(run_dir / "inbox")
            )
        )

    assert replay_in_batches(28) == replay_in_batches(3)


def test_distances_match_reference_after_each_change(spark, frame, tmp_path):
    rng = random.Random(10)
    roads = brute_force.make_edge_case_roads()
    weights, job = brute_force.get_traversable_weights(roads), ChangingDistancesStream(
        spark, str(tmp_path), frame(roads, ROADS_SCHEMA), 43
    )
    for batch_id, weight in enumerate([None, 0.0, 7.0]):
        vertex, *_, parent = rng.choice(
            brute_force.reference_path_tree(weights, 43)[2:8]
        )
        edge = parent, vertex
        weights = {
            pair: value
            for pair, value in (weights | {edge: weight}).items()
            if value is not None
        }
        change = (
            batch_id,
            *edge,
            "remove" if weight is None else "set",
            weight,
            MONDAY,
            1,
        )
        job.process(frame([change], SCHEMAS["road_changes"]), batch_id)
        assert dict(rows(job.result())) == brute_force.reference_distances(weights, 43)


def test_single_row_batch_does_not_rewrite_or_shuffle_stored_state(
    spark, frame, tmp_path
):
    star_df = spark.range(1, 5000).selectExpr(
        "0L AS src",
        "id AS dst",
        "2D AS weight",
        "TIMESTAMP_NTZ '2025-03-03' AS seen_at",
        "1 AS batch_no",
    )
    new_link_df = frame([(7, 5000, TUESDAY, 2)], SCHEMAS["links"])
    distances_job = ChangingDistancesStream(spark, str(tmp_path / "roads"), star_df, 0)
    reach_job = ReachabilityStream(spark, str(tmp_path / "reach"), 0)
    growth_job = GraphGrowthStream(spark, str(tmp_path / "growth"))
    tree_store = TreeStore(spark, str(tmp_path / "tree"))
    tree_store.initialise(star_df, 0)
    reach_job.process(star_df, 0)
    growth_job.process(star_df, 0)
    with work_done(spark) as metrics:
        distances_job.process(
            frame([(1, 0, 7, "set", 3.0, MONDAY, 2)], SCHEMAS["road_changes"]), 1
        )
        reach_job.process(new_link_df, 1)
        growth_job.process(new_link_df, 1)
        changed_df = tree_store.add_edges(
            star_df.drop("weight").union(new_link_df), new_link_df
        )
    assert metrics.rows_shuffled < 100 and metrics.rows_written < 20
    assert rows(changed_df) == [(5000, None, None, 2, 7)]
    assert (7, 3.0) in rows(distances_job.result()) and (5000, 2, 2) in rows(
        reach_job.result()
    )
    assert rows(growth_job.result())[-1] == (date(2025, 3, 4), 1, 1, 1)


def test_trips_are_processed_exactly_once(
    spark, frame, deliver, inbox, folder, tmp_path
):
    roads_df = frame([(0, 1, 2.0), (2, 0, 1.0)], ROADS_SCHEMA)
    deliver("trips", (1, 0, 1), (2, 0, 2))
    TripAnswerStream(spark, folder, roads_df, [0]).catch_up(inbox)
    # Delete the commit log to simulate a failure after writing output but before committing.
    for commit_file in tmp_path.glob("state/offsets/commits/*"):
        commit_file.unlink()
    deliver("trips", (3, 2, 0), (4, None, 0))
    final_df = TripAnswerStream(spark, folder, roads_df, [0]).catch_up(inbox)
    statuses = [(2, "unreachable", None), (3, "not_depot", None), (4, "invalid", None)]
    assert rows(final_df) == [(1, "ok", 2.0), *statuses]
