"""Test that approximate queries meet their accuracy targets on the shared tables."""

import math
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from edgewalk.queries import structure, structure_sql
from edgewalk.queries.shared_sql import LINK_EDGES
from edgewalk.sources.tables import read_table
from tests.comparison import rows, run_sql


class AllPairsBFS:
    """Bit-parallel all-pairs breadth-first search, using one bit per source."""

    def __init__(self, src, dst):
        self.ids, edge_index = np.unique([src, dst], return_inverse=True)
        self._src, dst = edge_index[:, np.argsort(edge_index[1])]
        self._targets, self._starts = np.unique(dst, return_index=True)

    @classmethod
    def undirected(cls, src, dst):
        return cls(np.append(src, dst), np.append(dst, src))

    def levels(self, sources):
        """Yield per-vertex bitmasks of the sources (up to 64) first arriving at hop 0, 1, 2, ..."""
        frontier = np.zeros(len(self.ids), dtype=np.uint64)
        frontier[np.searchsorted(self.ids, sources)] = 1 << np.arange(
            len(sources), dtype=np.uint64
        )
        visited = frontier
        while frontier.any():
            yield frontier
            reached = np.zeros_like(frontier)
            reached[self._targets] = np.bitwise_or.reduceat(
                frontier[self._src], self._starts
            )
            frontier = reached & ~visited
            visited = reached | visited

    def ring_sizes(self):
        """Count the sources at each exact distance to each vertex, indexed by [hops, vertex]."""
        counts_by_hop = Counter()
        for offset in range(0, len(self.ids), 64):
            for hops, frontier in enumerate(
                self.levels(self.ids[offset : offset + 64])
            ):
                counts_by_hop[hops] += np.bitwise_count(frontier).astype(int)
        return np.array(list(counts_by_hop.values()))

    def hops(self, source, target):
        target_idx = np.searchsorted(self.ids, target)
        return next(
            hops
            for hops, frontier in enumerate(self.levels([source]))
            if frontier[target_idx]
        )


def fetch_sql_rows(sql, data_dir):
    return list(zip(*run_sql(sql, data_dir).to_pydict().values()))


@pytest.fixture(scope="module")
def links(medium_tables):
    return np.array(
        fetch_sql_rows(f"WITH {LINK_EDGES} FROM edges ORDER BY ALL", medium_tables)
    ).T


@pytest.fixture(scope="module")
def undirected_rings(links):
    return AllPairsBFS.undirected(*links).ring_sizes()


def assert_mostly_close(df, vertex_ids, exact, min_fraction, trivial_value):
    vertices, estimates = map(np.array, zip(*rows(df)))
    assert (vertices == vertex_ids).all()
    assert (estimates[exact == trivial_value] == trivial_value).all()
    assert (
        np.mean((abs(estimates - exact) <= 0.2 * exact)[exact > trivial_value])
        >= min_fraction
    )


def test_graph_size_estimates(spark, medium_tables):
    exact_sql = """
        WITH complete AS (FROM links WHERE src IS NOT NULL AND dst IS NOT NULL)
        SELECT upto, count(*) // 2, count(DISTINCT (src, dst)), count(DISTINCT vertex)
        FROM (SELECT DISTINCT batch_no AS upto FROM complete)
        JOIN (SELECT *, unnest([src, dst]) AS vertex FROM complete) ON batch_no <= upto
        GROUP BY upto ORDER BY upto
    """
    actual = rows(structure.approx_graph_size(spark, medium_tables))
    for estimate, exact in zip(
        actual, fetch_sql_rows(exact_sql, medium_tables), strict=True
    ):
        assert estimate[:2] == exact[:2] and estimate[2:] == pytest.approx(
            exact[2:], rel=0.05
        )


def test_reach_estimates(spark, medium_tables, links):
    reverse_bfs = AllPairsBFS(*links[::-1])
    result_df = structure.approx_reach_counts(spark, medium_tables)
    assert_mostly_close(
        result_df, reverse_bfs.ids, reverse_bfs.ring_sizes()[:4].sum(axis=0), 0.95, 1
    )


def test_harmonic_estimates(spark, medium_tables, links):
    forward_bfs = AllPairsBFS(*links)
    exact = sum(
        counts / hops for hops, counts in enumerate(forward_bfs.ring_sizes()) if hops
    )
    result_df = structure.approx_harmonic_centrality(spark, medium_tables)
    assert_mostly_close(result_df, forward_bfs.ids, exact, 0.9, 0)


def test_hop_plot_estimates(spark, medium_tables, undirected_rings):
    exact = {hops: undirected_rings[: hops + 1].sum() for hops in range(21)}
    actual = dict(rows(structure.approx_hop_plot(spark, medium_tables)))
    assert actual == pytest.approx(exact, rel=0.15)


def test_diameter_is_within_bounds(spark, medium_tables, links, undirected_rings):
    labels = np.array(
        sorted(fetch_sql_rows(structure_sql.CONNECTED_COMPONENTS, medium_tables))
    )
    [bounds] = structure.diameter_bounds(spark, medium_tables).collect()
    component_mask = labels[:, 1] == bounds.component
    assert component_mask.sum() == bounds.n_vertices == labels[:, 2].max()
    diameter = undirected_rings[:, component_mask].any(axis=1).sum() - 1
    assert (
        bounds.lower_bound
        <= diameter
        <= bounds.upper_bound
        <= math.ceil(1.5 * bounds.lower_bound)
    )
    endpoint_distance = AllPairsBFS.undirected(*links).hops(
        bounds.vertex_a, bounds.vertex_b
    )
    assert endpoint_distance == bounds.lower_bound


def test_spanner_is_sparse_with_bounded_stretch(spark, medium_tables, links):
    spanner_edges = (
        structure.distance_spanner(spark, medium_tables).select("src", "dst").collect()
    )
    assert len(spanner_edges) < 0.4 * links.shape[1]
    spanner_bfs = AllPairsBFS.undirected(*np.array(spanner_edges).T)
    sample = links.T[:: links.shape[1] // 300]
    assert all(spanner_bfs.hops(src, dst) <= 5 for src, dst in sample if src != dst)
