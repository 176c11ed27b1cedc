"""Test that shared route prefixes are reconstructed only once."""

from edgewalk.operators import routing
from tests import towns
from tests.brute_force import ROADS_SCHEMA
from tests.towns import SOURCES, STREETS, VERTICES
from tests.work import work_done


def test_routes_are_not_rewritten_on_every_iteration(spark, frame):
    depots = SOURCES[:4]
    pairs = [(depot, vertex) for depot in depots for vertex in VERTICES]
    trips_df = frame(pairs, "origin BIGINT, destination BIGINT")
    with work_done(spark) as metrics:
        actual = routing.add_depot_routes(
            frame(STREETS, ROADS_SCHEMA), trips_df, depots
        ).collect()
    assert sorted(actual) == sorted(
        (*pair, *towns.routes(pair[0])[pair[1]]) for pair in pairs
    )
    assert metrics.rows_written < len(pairs)
