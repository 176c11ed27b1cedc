"""The compact export remaps vertex IDs once and reuses the edges for its files and its result."""

from edgewalk.jobs.transfer import export_compact
from edgewalk.operators.edges import join_endpoint_labels
from edgewalk.plans import skew
from edgewalk.plans.checkpoints import materialize
from tests.brute_force import LINKS_SCHEMA
from tests.comparison import rows
from tests.work import work_done


def test_edges_are_shuffled_for_deduplication_and_once_per_endpoint(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(skew, "BROADCAST_ROWS", -1)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    edges = session.range(10_000).selectExpr(
        "id % 100 * 7 AS src", "id DIV 100 * 7 AS dst"
    )
    with work_done(spark) as metrics:
        actual = rows(export_compact(edges, str(tmp_path)))
    assert actual == [
        (7 * a, 7 * b, a, b, f"{a} {b}") for a in range(100) for b in range(100)
    ]
    assert metrics.rows_shuffled < 3.5 * 10_000


def test_only_skewed_endpoint_is_sharded(spark, sharded_plans):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    star = materialize(session.range(1, 50).selectExpr("0L AS src", "id AS dst"))
    labelled = join_endpoint_labels(
        star, session.range(50).selectExpr("id AS vertex", "-id AS mark"), "mark"
    )
    assert rows(labelled) == [(0, leaf, 0, -leaf) for leaf in range(1, 50)]
    plan = labelled._jdf.queryExecution().sparkPlan().toString().splitlines()
    dst_join, src_join = [line for line in plan if "SortMergeJoin" in line]
    assert "_shard" in src_join and "_shard" not in dst_join


def test_drops_null_endpoints_and_duplicates_but_keeps_self_loops(
    spark, frame, tmp_path, both_plans
):
    links = [(9, -4), (9, -4), (-4, 9), (5, 5), (None, 7), (8, None), (None, None)]
    actual = rows(export_compact(frame(links, LINKS_SCHEMA), str(tmp_path)))
    assert actual == [(-4, 9, 0, 2, "0 2"), (5, 5, 1, 1, "1 1"), (9, -4, 2, 0, "2 0")]
    assert rows(spark.read.text(str(tmp_path / "lines"))) == [
        ("0 2",),
        ("1 1",),
        ("2 0",),
    ]
    assert rows(spark.read.parquet(str(tmp_path / "ids"))) == [(-4, 0), (5, 1), (9, 2)]


def test_empty_input_writes_empty_files(spark, frame, tmp_path, both_plans):
    assert rows(export_compact(frame([], LINKS_SCHEMA), str(tmp_path))) == []
    assert rows(spark.read.text(str(tmp_path / "lines"))) == []
    assert rows(spark.read.parquet(str(tmp_path / "ids"))) == []
