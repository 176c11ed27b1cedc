"""Fixtures for the shared local Spark session, test data and join strategy selection."""

import os
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from edgewalk.plans import lookup, skew
from edgewalk.session import get_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = get_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            # Test jobs are too small to benefit from the optimising JIT or large memory pages.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseSerialGC"
            ),
            "spark.buffer.pageSize": "1m",
            # Disable checksum files, verbose plan descriptions and per-stream class loaders.
            "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.leafNodeDefaultParallelism": "2",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def get_dataset_path(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def small_tables():
    """Return the path to the smallest shared dataset."""
    return get_dataset_path("sf0.001")


@pytest.fixture(scope="session")
def medium_tables():
    """Return the path to a shared dataset large enough to evaluate estimates and models."""
    return get_dataset_path("sf0.01")


@pytest.fixture(scope="session")
def frame(spark):
    """Return a factory that creates a DataFrame from tuples and a DDL schema."""

    def create_df(rows, schema):
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
        table = pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
        return spark.createDataFrame(table, schema)

    return create_df


@pytest.fixture
def sharded_plans(monkeypatch):
    """Force large-table plans by disabling broadcasts and lowering the hot-key threshold."""
    monkeypatch.setattr(lookup, "LISTED_KEYS", -1)
    monkeypatch.setattr(skew, "BROADCAST_ROWS", -1)
    monkeypatch.setattr(skew, "SHARD_ROWS", 4)


@pytest.fixture(params=["broadcast", "sharded"])
def both_plans(request):
    """Run a test with both the broadcast and sharded join strategies."""
    if request.param == "sharded":
        request.getfixturevalue("sharded_plans")
