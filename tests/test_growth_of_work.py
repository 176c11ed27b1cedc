"""Analyses of a full road network return exact results while shuffling only a few rows per edge."""

import random
from collections import Counter
from itertools import pairwise

import pytest
from edgewalk.operators import distances, pairs, routing, signed
from edgewalk.plans.search import Search
from tests import towns
from tests.brute_force import ROADS_SCHEMA
from tests.comparison import assert_same_rows
from tests.towns import SOURCES, STREETS, VERTICES
from tests.work import work_done

TRIP_SCHEMA = "origin BIGINT, destination BIGINT"
DEPOT_TRIPS = [(depot, vertex) for depot in SOURCES for vertex in VERTICES[5::200]]


@pytest.fixture
def roads(frame):
    return frame(STREETS, ROADS_SCHEMA)


@pytest.fixture
def measured(spark):
    """Provide a runner that returns an analysis's result and its shuffled row count per edge."""

    def run(analysis, *args):
        with work_done(spark) as metrics:
            result = analysis(*args).collect()
        return result, metrics.rows_shuffled / len(STREETS)

    return run


def test_short_trip_distances_are_computed_within_blocks(frame, roads, measured):
    town_size = towns.SIDE**2
    trips = [
        (v, v // town_size * town_size + offset)
        for v in VERTICES[2::11]
        for offset in range(town_size)
    ]
    actual, shuffled_per_edge = measured(
        pairs.pair_distances, roads, frame(trips, TRIP_SCHEMA), 2
    )
    assert_same_rows(
        actual, [(*trip, towns.routes(trip[0])[trip[1]][0]) for trip in trips]
    )
    assert shuffled_per_edge < 60


def test_landmarks_share_one_block_partitioning(frame, roads, measured):
    rng = random.Random(1)
    trips = [tuple(rng.sample(VERTICES, 2)) for _ in range(30)]
    actual, shuffled_per_edge = measured(
        routing.landmark_bounds, roads, frame(trips, TRIP_SCHEMA), SOURCES
    )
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
    assert_same_rows(actual, expected)
    assert shuffled_per_edge < 15


def test_edge_loads_avoid_shuffling_all_depot_vertex_pairs(frame, roads, measured):
    def compute_loads():
        routed_trips = routing.add_depot_routes(
            roads, frame(DEPOT_TRIPS, TRIP_SCHEMA), SOURCES
        )
        return routing.compute_edge_loads(roads, routed_trips)

    actual, shuffled_per_edge = measured(compute_loads)
    routes = (
        towns.routes(origin)[destination][1] for origin, destination in DEPOT_TRIPS
    )
    edge_counts = Counter(edge for route in routes for edge in pairwise(route))
    assert_same_rows(
        actual, [(*edge, n, n * towns.WEIGHTS[edge]) for edge, n in edge_counts.items()]
    )
    assert shuffled_per_edge < 20


def test_signed_search_stores_labels_only_for_portals(roads, monkeypatch):
    sizes, advance = [], Search.advance
    monkeypatch.setattr(
        Search, "advance", lambda search: (advance(search), sizes.append(search.size))
    )
    actual = signed.signed_distances(roads, 100).collect()
    assert_same_rows(
        actual, [(v, "ok", cost) for v, (cost, _path) in towns.routes(100).items()]
    )
    assert sizes[-1] < len(VERTICES) / 4


def test_per_source_distances_are_not_shuffled(roads, measured):
    actual, shuffled_per_edge = measured(distances.distances_per_source, roads, SOURCES)
    expected = [
        (s, v, cost) for s in SOURCES for v, (cost, _path) in towns.routes(s).items()
    ]
    assert sorted(actual) == sorted(expected)
    assert shuffled_per_edge < 12
