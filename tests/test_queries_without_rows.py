"""Test analyses on a dataset with no usable edges and on one with no source vertices."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from edgewalk.queries import roads, saved_states, structure, whole_jobs
from edgewalk.sources.tables import SCHEMAS
from tests.comparison import assert_matches_sql, rows
from tests.test_queries_match_sql import CASES

EDGE_TABLES = {
    "edge_lines",
    "weighted_lines",
    "links",
    "roads",
    "road_changes",
    "lineitem",
}


def copy_with_empty_tables(source_dir, empty_tables, output_dir):
    for name in SCHEMAS:
        table = pq.read_table(Path(source_dir, f"{name}.parquet"))
        pq.write_table(
            table.slice(0, 0) if name in empty_tables else table,
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


@pytest.fixture(scope="module")
def no_edges(small_tables, tmp_path_factory):
    return copy_with_empty_tables(
        small_tables, EDGE_TABLES, tmp_path_factory.mktemp("no_edges")
    )


@pytest.fixture(scope="module")
def no_sources(small_tables, tmp_path_factory):
    empty_tables = {"run_args", "source_lists"}
    return copy_with_empty_tables(
        small_tables, empty_tables, tmp_path_factory.mktemp("no_sources")
    )


@pytest.mark.parametrize(
    ("query", "sql"), CASES, ids=[query.__name__ for query, _sql in CASES]
)
def test_exact_analyses_without_edges(spark, no_edges, query, sql):
    assert_matches_sql(query(spark, no_edges), sql, no_edges)


@pytest.mark.parametrize(
    "query",
    [
        structure.diameter_bounds,
        structure.distance_spanner,
        structure.approx_graph_size,
        structure.approx_reach_counts,
        structure.approx_harmonic_centrality,
        roads.minimum_spanning_forest,
        whole_jobs.failure_points_job,
        whole_jobs.dependency_order_job,
    ],
)
def test_other_analyses_without_edges_are_empty(spark, no_edges, query):
    assert rows(query(spark, no_edges)) == []


def test_hop_plot_without_edges_is_zero(spark, no_edges):
    assert rows(structure.approx_hop_plot(spark, no_edges)) == [
        (hops, 0.0) for hops in range(21)
    ]


@pytest.mark.parametrize(
    "query",
    [
        whole_jobs.per_source_parent_bfs_job,
        whole_jobs.dense_distances_job,
        saved_states.initial_distances,
        roads.distance_report,
        roads.round_trip_distances,
        roads.negative_weight_distances,
    ],
)
def test_analyses_without_sources_are_empty(spark, no_sources, query):
    assert rows(query(spark, no_sources)) == []
