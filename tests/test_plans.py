"""Tests for checkpointing, skew handling and the physical plans of searches."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from edgewalk.operators.bfs import (
    PARENTS,
    as_roots,
    bfs_forests,
    bfs_tree,
    build_hop_graph,
)
from edgewalk.operators.distances import (
    shortest_distances,
    shortest_path_tree,
    build_weighted_graph,
)
from edgewalk.plans import adjacency, lookup, partitioned, skew
from edgewalk.plans.checkpoints import (
    ScratchTable,
    materialize,
    make_scratch_path,
    get_checkpoint_dir,
)
from edgewalk.plans.numbering import number_in_order, assign_offsets
from edgewalk.plans.rules import Rule
from edgewalk.plans.search import Search
from edgewalk.plans.skew import HotKeys, skew_join
from edgewalk.sources.arguments import build_per_source_seeds, to_sources_df
from tests import brute_force
from tests.brute_force import LINKS_SCHEMA, ROADS_SCHEMA
from tests.comparison import assert_same_rows, rows
from tests.work import work_done

CHAIN = [(vertex, vertex + 1) for vertex in range(1, 22)]


@pytest.fixture
def lopsided(spark):
    """Return skewed rows: a third are exact duplicates with key 0, and a sixth have a null key."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 6 <> 1 THEN id END AS key"
    return spark.range(0, 600, numPartitions=12).selectExpr(key_expr, "id % 3 AS value")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_sharded_join_matches_plain_join(frame, lopsided, sharded_plans, how):
    right = frame(
        [(0, "a"), (0, "b"), (2, "c"), (None, "d"), (-1, "e")], "key BIGINT, tag STRING"
    )
    assert rows(skew_join(lopsided, right, ["key"], how)) == rows(
        lopsided.join(right, "key", how)
    )


def test_join_handles_skew_on_both_sides(frame, lopsided, sharded_plans):
    right = frame(
        [(key, tag) for key in (0, 2) for tag in range(9)], "key INT, tag INT"
    )
    joined = skew_join(lopsided, right, ["key"], many_to_many=True)
    assert rows(joined) == rows(lopsided.join(right, "key"))


def test_duplicate_rows_are_distributed_across_shards(lopsided, sharded_plans):
    sharded_df = HotKeys.find(lopsided, ["key"]).split(lopsided, ["key"], "shard")
    assert (
        max(
            size for *_key, size in sharded_df.groupBy("key", "shard").count().collect()
        )
        <= 60
    )


def test_hot_keys_with_slot_collisions_are_all_sharded(
    frame, lopsided, sharded_plans, monkeypatch
):
    monkeypatch.setattr(skew, "SHARD_SLOTS", 1)
    sharded_df = HotKeys.find(lopsided, ["value"]).split(lopsided, ["value"], "shard")
    assert (
        max(
            size
            for *_key, size in sharded_df.groupBy("value", "shard").count().collect()
        )
        <= 60
    )
    right = frame([(0,), (1,), (2,)], "value BIGINT")
    assert rows(skew_join(lopsided, right, ["value"])) == rows(lopsided)


def test_hot_keys_are_detected_by_sampling(spark):
    skewed_df = spark.range(1_500_000).selectExpr("IF(id % 3 = 0, 0, id) AS key")
    with work_done(spark) as metrics:
        (slot,) = HotKeys.find(skewed_df, ["key"]).slots.df.collect()
    assert 4 <= slot._shards <= 6 and metrics.rows_shuffled < 2000


@pytest.mark.parametrize("count", [0, 3, 100])
def test_lookup_matches_semi_join(spark, lopsided, both_plans, monkeypatch, count):
    monkeypatch.setattr(lookup, "BITMAP_WORDS", 2)
    keys = materialize(spark.range(count).selectExpr("id AS key", "id % 4 AS value"))
    expected = lopsided.join(keys.df, ["key", "value"], "left_semi")
    assert rows(lookup.matching_rows(lopsided, keys)) == rows(expected)


def test_only_small_fixed_width_tables_are_broadcast(spark):
    small_table = materialize(spark.range(3))
    assert small_table.rows == 3 and skew.can_broadcast(small_table)
    assert not skew.can_broadcast(small_table._replace(rows=skew.BROADCAST_ROWS + 1))
    assert not skew.can_broadcast(
        small_table._replace(df=small_table.df.selectExpr("array(id)"))
    )


def test_large_search_shuffles_neither_edges_nor_state(
    spark, frame, sharded_plans, monkeypatch, capsys
):
    def explain_and_materialize(df):
        df.explain()
        return materialize(df)

    with build_hop_graph(frame(CHAIN, LINKS_SCHEMA), directed=True) as graph:
        search = Search(graph, PARENTS, as_roots(to_sources_df(spark, 1)))
        monkeypatch.setattr(partitioned, "materialize", explain_and_materialize)
        assert_same_rows(
            search.run().collect(), brute_force.reference_forest(CHAIN, [1])
        )

    plans = capsys.readouterr().out.split("== Physical Plan ==")[1:]
    step_plans = [plan for plan in plans if "LeftAnti" in plan]
    assert len(step_plans) == len(CHAIN) + 1
    assert all(plan.count("ENSURE_REQUIREMENTS") == 1 for plan in step_plans)
    assert not any("Exchange" in plan for plan in plans if plan not in step_plans)
    # At any search depth, a step scans the edges, the frontier and a bounded number of state parts.
    assert (
        max(plan.count("Scan ExistingRDD") for plan in step_plans)
        == 2 + PARENTS.max_parts
    )
    for forbidden_node in ("Python", "Cartesian", "NestedLoop", "SinglePartition"):
        assert not any(forbidden_node in plan for plan in plans)


def test_small_frontier_scans_a_fraction_of_the_edges(spark):
    edges = spark.range(0, 1_000_000, 1, 2).selectExpr(
        "id * 7919 % 1000000 AS src", "id AS dst"
    )
    with adjacency.Adjacency(edges) as graph:
        expanded = graph.expand(materialize(to_sources_df(spark, 7919)))
        assert [row.dst for row in expanded.collect()] == [1]
        with work_done(spark) as metrics:
            expanded = graph.expand(materialize(to_sources_df(spark, 7919)))
            graph.checkpoint(expanded)
    assert 0 < metrics.most_rows < 50_000


def test_non_rank_columns_come_from_best_ranked_label(spark, frame, both_plans):
    rule = Rule({"cost": "cost + weight", "via": "src"}, rank=["cost"])
    with build_weighted_graph(
        frame(
            [(9, 5, 1.0), (9, 1, 1.0), (1, 5, 50.0), (1, 7, 3.0), (5, 7, 1.0)],
            ROADS_SCHEMA,
        )
    ) as graph:
        labels = Search(
            graph, rule, spark.sql("SELECT 9L vertex, 0D cost, 9L via")
        ).run()
    assert rows(labels) == [(1, 1, 9), (5, 1, 9), (7, 2, 5), (9, 0, 9)]


def test_searches_reuse_a_prepared_graph(spark, frame):
    with build_weighted_graph(frame([(1, 2, 4.0), (2, 3, 1.0)], ROADS_SCHEMA)) as graph:
        assert rows(shortest_distances(graph, 1)) == [(1, 0), (2, 4), (3, 5)]
        cached_rdd_ids = set(spark.sparkContext._jsc.getPersistentRDDs())
        assert rows(bfs_tree(graph, 2, directed=True)) == [(2, 0, None), (3, 1, 2)]
        assert (
            set(spark.sparkContext._jsc.getPersistentRDDs()) == cached_rdd_ids != set()
        )
        with pytest.raises(ValueError, match="without direction"):
            bfs_tree(graph, 2)


def test_settle_limit_bounds_search_state_size(spark, monkeypatch):
    sizes, advance = [], Search.advance
    monkeypatch.setattr(
        Search, "advance", lambda search: (advance(search), sizes.append(search.size))
    )
    tree = spark.range(1, 30_000).selectExpr(
        "id DIV 4 AS src", "id AS dst", "1D + id / 1e6 AS weight"
    )
    assert (
        shortest_distances(tree, 0, settle_limit=40).filter("distance < 99").count()
        == 160
    )
    assert max(sizes) < 200


def test_search_switches_join_strategy_as_it_grows(frame, monkeypatch):
    monkeypatch.setattr(skew, "BROADCAST_ROWS", 5)
    monkeypatch.setattr(skew, "SHARD_ROWS", 4)
    roads = brute_force.make_edge_case_roads()
    tree = shortest_path_tree(frame(roads, ROADS_SCHEMA), 43)
    assert_same_rows(
        tree.collect(),
        brute_force.reference_path_tree(brute_force.get_traversable_weights(roads), 43),
    )
    expected_bfs = brute_force.reference_forest(
        brute_force.symmetrize_pairs(brute_force.get_edge_pairs(roads)), [43]
    )
    assert_same_rows(bfs_tree(frame(roads, ROADS_SCHEMA), 43).collect(), expected_bfs)


def test_partition_count_increases_when_state_outgrows_graph(spark, frame, monkeypatch):
    # Each partition fits eight four-column labels.
    monkeypatch.setattr(adjacency, "MAX_BYTES_PER_PARTITION", 8 * 40)
    star = [(0, leaf) for leaf in range(1, 7)]
    with build_hop_graph(frame(star, LINKS_SCHEMA), directed=False) as graph:
        assert graph.partitions == 2
        roots = as_roots(build_per_source_seeds(spark, range(7)))
        trees = Search(graph, PARENTS, roots, ["source"]).run()
    assert graph.partitions == 7
    assert [row[:2] for row in rows(trees)] == [
        (s, v) for s in range(7) for v in range(7)
    ]


def test_multiple_searches_handle_a_shared_hot_vertex(frame, sharded_plans):
    hub_edges = [(src, 100) for src in range(12)] + [
        (100, dst) for dst in range(200, 209)
    ]
    seeds = frame([(src, src) for src in range(12)], "run BIGINT, vertex BIGINT")
    forests = bfs_forests(frame(hub_edges, LINKS_SCHEMA), seeds, ["run"], directed=True)
    expected = [
        (run, *row)
        for run in range(12)
        for row in brute_force.reference_forest(hub_edges, [run])
    ]
    assert_same_rows(forests.collect(), expected)


def test_search_does_not_mutate_session(spark, frame, sharded_plans, monkeypatch):
    def record_conf_and_materialize(df):
        conf_snapshots.append(spark.conf.getAll)
        return materialize(df)

    initial_conf = spark.conf.getAll
    conf_snapshots = []
    monkeypatch.setattr(partitioned, "materialize", record_conf_and_materialize)
    assert bfs_tree(frame(CHAIN[:2], LINKS_SCHEMA), 1).sparkSession is spark
    assert conf_snapshots and all(
        conf == initial_conf for conf in [*conf_snapshots, spark.conf.getAll]
    )
    assert spark.sparkContext._jsc.getPersistentRDDs().isEmpty()


def test_scratch_path_uses_configured_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in make_scratch_path(spark, "table")


def test_scratch_table_retains_only_latest_write(spark):
    table = ScratchTable()
    first_df, _ = table.write(spark.range(3), "true")
    first_dir = Path(first_df.inputFiles()[0].removeprefix("file://")).parent
    second_df, counts = table.write(
        first_df.selectExpr("id + 1 AS id"), "true", "id > 1"
    )
    assert (
        counts == [3, 2]
        and rows(second_df) == [(1,), (2,), (3,)]
        and not first_dir.exists()
    )


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=r"spark\.checkpoint\.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_row_numbers_are_consecutive_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    values = session.range(500).select(F.xxhash64("id").alias("value"))
    numbered = rows(number_in_order(values, "value", "place"))
    assert [row_number for _value, row_number in numbered] == list(range(500))


def test_offsets_are_contiguous_within_each_group(spark):
    sizes_df = spark.range(9000).selectExpr(
        "id % 2 AS team", "id", "id % 5 + 1 AS size"
    )
    next_offsets = {0: 0, 1: 0}
    for team, start, size in rows(
        assign_offsets(sizes_df, "team", "id", "size", "start").select(
            "team", "start", "size"
        )
    ):
        assert start == next_offsets[team]
        next_offsets[team] += size
