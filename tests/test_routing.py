"""Test trip distances, routes, edge loads and landmark bounds against Dijkstra's algorithm."""

import random
from collections import Counter
from itertools import pairwise, product
from math import inf

import pytest

from edgewalk.operators import pairs, routing
from edgewalk.operators.pairs import pair_distances
from edgewalk.plans.search import Search
from tests import brute_force
from tests.brute_force import ABSENT, HUB, ROADS_SCHEMA
from tests.comparison import assert_same_rows

EDGE_CASE_ROADS = brute_force.make_edge_case_roads()
WEIGHTS = brute_force.get_traversable_weights(EDGE_CASE_ROADS)
VERTICES = [*sorted(brute_force.get_endpoints(WEIGHTS)), ABSENT]
ROUTES = {origin: brute_force.reference_routes(WEIGHTS, origin) for origin in VERTICES}
TRIPS = [
    (trip_id, *pair)
    for trip_id, pair in enumerate(
        [*product([*VERTICES, None], repeat=2), *[(43, 44)] * 200]
    )
]
DEPOTS = [43, HUB, ABSENT]


def cost(origin, destination):
    return ROUTES[origin].get(destination, [inf])[0]


@pytest.fixture
def roads(frame):
    return frame(EDGE_CASE_ROADS, ROADS_SCHEMA)


@pytest.fixture
def trips(frame):
    return frame(TRIPS, "trip_id BIGINT, origin BIGINT, destination BIGINT")


def assert_exact_routes(result_df):
    expected = [
        (trip_id, *pair, None if None in pair else cost(*pair))
        for trip_id, *pair in TRIPS
    ]
    assert_same_rows(result_df.collect(), expected)


def test_pair_distances_through_hubs(roads, trips, both_plans):
    assert_exact_routes(pair_distances(roads, trips, hubs=3))


def test_pair_distances_without_hubs(roads, trips):
    assert_exact_routes(pair_distances(roads, trips, hubs=0))


def test_search_continues_past_costlier_path_with_fewer_hops(frame):
    edges = [(0, 12, 13.0), *[(vertex, vertex + 1, 1.0) for vertex in range(40)]]
    trip_df = frame([(0, 12)], "origin BIGINT, destination BIGINT")
    assert pair_distances(frame(edges, ROADS_SCHEMA), trip_df, hubs=0).collect() == [
        (0, 12, 12.0)
    ]


@pytest.fixture
def peak_state(frame, monkeypatch):
    """Return a function that measures peak search state size on a random graph without hubs.

    The function also checks a sample of the trip distances against the reference.
    """
    state_sizes, original_advance = [], Search.advance
    monkeypatch.setattr(
        Search,
        "advance",
        lambda search: (original_advance(search), state_sizes.append(search.size)),
    )

    def measure(num_vertices, **options):
        rng = random.Random(num_vertices)
        roads = [
            (src, rng.randrange(num_vertices), rng.randint(1, 4) / 1)
            for src in range(num_vertices)
            for _ in range(4)
        ]
        trip_pairs = [
            (origin, rng.randrange(num_vertices)) for origin in range(num_vertices // 2)
        ]
        state_sizes.clear()
        result_df = pair_distances(
            frame(roads, ROADS_SCHEMA),
            frame(trip_pairs, "origin BIGINT, destination BIGINT"),
            **options
        )
        for origin, destination, distance in result_df.take(20):
            assert distance == brute_force.reference_distances(
                brute_force.get_traversable_weights(roads), origin
            ).get(destination, inf)
        return max(state_sizes)

    return measure


def test_state_grows_far_slower_than_trips_times_vertices(peak_state):
    assert peak_state(1000) < 3 * peak_state(500) < 500 * 500


def test_batch_exceeding_max_state_rows_is_split(peak_state, monkeypatch):
    monkeypatch.setattr(pairs, "EXPECTED_ROWS_PER_PAIR", 1)
    assert peak_state(200, max_state_rows=3000) < 0.7 * peak_state(200)


def test_depot_routes_and_edge_loads(roads, trips, sharded_plans):
    expected = [
        (trip_id, origin, destination, *ROUTES[origin].get(destination, (None, None)))
        for trip_id, origin, destination in TRIPS
        if origin in DEPOTS
    ]
    routes_df = routing.add_depot_routes(roads, trips, DEPOTS * 2)
    assert_same_rows(routes_df.collect(), expected)
    edge_counts = Counter(
        edge for *_trip, route in expected for edge in pairwise(route or ())
    )
    expected_loads = [
        (*edge, count, count * WEIGHTS[edge]) for edge, count in edge_counts.items()
    ]
    assert_same_rows(
        routing.compute_edge_loads(roads, routes_df).collect(), expected_loads
    )


def test_distances_are_within_landmark_bounds(roads, trips, sharded_plans):
    bounds = routing.landmark_bounds(roads, trips, [HUB, 5]).collect()
    assert len(bounds) == sum(None not in trip for trip in TRIPS)
    for _trip_id, origin, destination, lower, upper in bounds:
        assert lower <= cost(origin, destination) <= upper
        if origin != destination:
            assert upper == min(
                cost(origin, via) + cost(via, destination) for via in (HUB, 5)
            )
        if HUB in (origin, destination) and upper < inf:
            assert lower == upper


def test_lookup_statuses(frame, sharded_plans):
    distances_df = frame(
        [(1, 1, 0.0), (1, 2, 3.0)], "source BIGINT, vertex BIGINT, distance DOUBLE"
    )
    expected = [
        *[(1, 2, "ok", 3.0)] * 9,
        (1, 1, "ok", 0.0),
        (1, 3, "unreachable", None),
        (2, 2, "not_depot", None),
        (1, None, "invalid", None),
        (None, 1, "invalid", None),
    ]
    trips_df = frame([row[:2] for row in expected], "origin INT, destination INT")
    assert_same_rows(
        routing.look_up_distances(trips_df, distances_df).collect(), expected
    )
