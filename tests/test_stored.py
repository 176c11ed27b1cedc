"""Test that stored tables stay consistent after retried and uncommitted writes."""

from pathlib import Path

import pytest

from edgewalk.plans.checkpoints import materialize
from edgewalk.sources import stored
from edgewalk.sources.stored import StoredTable
from tests.comparison import rows
from tests.work import work_done

COUNT_SCHEMA = "key BIGINT, n BIGINT"


@pytest.fixture
def open_table(spark, tmp_path):
    return lambda: StoredTable(
        spark, str(tmp_path / "t"), COUNT_SCHEMA, ["key"], {"n": "sum(n)"}
    )


def test_missing_table_reads_as_empty(open_table):
    assert not open_table().exists()
    assert rows(open_table().read()) == []


def test_upsert_is_idempotent_per_version(frame, open_table):
    open_table().upsert(frame([(1, 1), (2, 1)], COUNT_SCHEMA), 0)
    for _attempt in range(2):
        open_table().upsert(frame([(2, 5), (3, 5)], COUNT_SCHEMA), 1)
    assert rows(open_table().read()) == [(1, 1), (2, 6), (3, 5)]
    assert rows(open_table().read(before=1)) == [(1, 1), (2, 1)]


def test_uncommitted_write_is_ignored(frame, open_table, tmp_path):
    open_table().replace(frame([(1, 1)], COUNT_SCHEMA))
    open_table().replace(frame([(9, 9)], COUNT_SCHEMA))
    max(tmp_path.glob("t/*/_SUCCESS")).unlink()
    assert rows(open_table().read()) == [(1, 1)]
    open_table().upsert(frame([(1, 2)], COUNT_SCHEMA))
    assert rows(open_table().read()) == [(1, 3)]


def test_accumulated_upserts_are_compacted(frame, open_table, monkeypatch):
    monkeypatch.setattr(stored, "MAX_UPSERTS", 1)
    table = open_table()
    for version in (0, 1, 2, 2, 3):
        table.upsert(frame([(1, 1), (version + 10, 1)], COUNT_SCHEMA), version)
    assert rows(table.read()) == [(1, 4), (10, 1), (11, 1), (12, 1), (13, 1)]
    superseded = {Path(path).name for path in table.superseded_paths()}
    assert len(superseded) == 3
    assert superseded.isdisjoint(
        Path(file).parent.name for file in table.read().inputFiles()
    )


def test_small_upserts_do_not_rewrite_large_table(
    spark, frame, open_table, monkeypatch
):
    monkeypatch.setattr(stored, "MAX_UPSERTS", 2)
    table = open_table()
    table.upsert(spark.range(20_000).selectExpr("id AS key", "1L AS n"))
    with work_done(spark) as metrics:
        for version in (1, 2, 3, 3, 4, 5, 6):
            table.upsert(frame([(7, 1)], COUNT_SCHEMA), version)
        assert rows(table.look_up(materialize(spark.range(6, 8).toDF("key")))) == [
            (6, 1),
            (7, 7),
        ]
    assert metrics.rows_written < 10 and metrics.rows_shuffled < 30
    assert table.read().groupBy().sum("n").first()[0] == 20_006
