"""Landmark bounds avoid shuffling a row per (landmark, vertex) or (landmark, trip) pair."""

from math import inf

from edgewalk.operators import distances, routing
from edgewalk.plans import skew
from tests import towns
from tests.brute_force import ROADS_SCHEMA
from tests.comparison import assert_same_rows
from tests.towns import SOURCES, STREETS, VERTICES
from tests.work import work_done

TRIP_SCHEMA = "origin BIGINT, destination BIGINT"
WEIGHTED_EDGES = [
    (0, 1, 1.0),
    (1, 2, 2.0),
    (2, 3, 4.0),
    (3, 2, 1.0),
    (7, 8, 1.0),
    (8, 9, 3.0),
]


def test_trips_are_not_replicated_per_landmark(spark, frame, monkeypatch):
    monkeypatch.setattr(skew, "BROADCAST_ROWS", 2 * len(STREETS))
    trips = [(start, end) for start in VERTICES[3::100] for end in VERTICES[8::12]]
    with work_done(spark) as metrics:
        bounds = routing.landmark_bounds(
            frame(STREETS, ROADS_SCHEMA), frame(trips, TRIP_SCHEMA), SOURCES
        )
        actual = bounds.collect()
    routes = [
        (towns.routes(source), towns.routes(source, outbound=False))
        for source in SOURCES
    ]
    expected = [
        (
            start,
            end,
            max(
                max(
                    0,
                    outbound[end][0] - outbound[start][0],
                    inbound[start][0] - inbound[end][0],
                )
                for outbound, inbound in routes
            ),
            min(inbound[start][0] + outbound[end][0] for outbound, inbound in routes),
        )
        for start, end in trips
    ]
    assert sorted(actual) == sorted(expected)
    assert metrics.rows_shuffled < len(trips) * len(SOURCES)


def test_bounds_for_endpoints_without_a_common_landmark(frame):
    expected = [
        *[(0, 3, 0.0, 7.0)] * 2,
        (2, 3, 4.0, inf),
        (7, 9, 0.0, 4.0),
        (0, 9, 0.0, inf),
        (0, 50, 0.0, inf),
        (50, 50, 0.0, 0.0),
        (60, 60, 0.0, 0.0),
    ]
    trips = frame([*(row[:2] for row in expected), (None, 1)], TRIP_SCHEMA)
    bounds = routing.landmark_bounds(
        frame(WEIGHTED_EDGES, ROADS_SCHEMA), trips, [1, 8, 8, 60]
    )
    assert_same_rows(bounds.collect(), expected)


def test_bidirectional_distances_include_only_targets(frame):
    actual = distances.bidirectional_distances(
        frame(WEIGHTED_EDGES, ROADS_SCHEMA), [2], [0, 3, 3, 9]
    ).collect()
    assert_same_rows(actual, [(2, 0, None, 3.0), (2, 3, 4.0, 1.0)])
