"""Reliable checkpoints that truncate lineage and survive executor loss.

All data is written to the shared directory configured in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


class CountedFrame(NamedTuple):
    """A DataFrame that is cheap to re-read, with an upper bound on its row count."""

    df: DataFrame
    rows: int

    def renamed(self, *names: str) -> CountedFrame:
        """Rename the columns by position, preserving the row count."""
        return CountedFrame(self.df.toDF(*names), self.rows)

    def select(self, *expressions: str) -> CountedFrame:
        """Select SQL ``expressions``, which must produce one output row per input row."""
        return CountedFrame(self.df.selectExpr(*expressions), self.rows)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return this application's checkpoint directory.

    If ``spark.checkpoint.dir`` is unset, fall back to a temporary directory in local mode only,
    because cluster nodes cannot read each other's local files.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not checkpoint_dir:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="edgewalk-")
            atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
        sc.setCheckpointDir(checkpoint_dir)
    return sc.getCheckpointDir()


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


class ScratchTable:
    """A temporary Parquet table in the checkpoint directory, rewritten on each loop iteration.

    A checkpoint inherits its plan's size estimate. In an iterative self-join, that estimate is
    squared on every iteration until computing it takes longer than the job itself. Reading from
    Parquet resets the estimate to the actual file size.

    Each write creates a new directory and deletes the previous one. The last directory is
    deleted when the application exits.
    """

    def __init__(self) -> None:
        self._written = None

    def write(self, df: DataFrame, *conditions: str) -> tuple[DataFrame, list[int]]:
        """Write ``df`` and count the rows matching each condition in a single pass."""
        spark = df.sparkSession
        observation = Observation()
        counts = [
            F.expr(f"count_if({cond}) AS n{index}")
            for index, cond in enumerate(conditions)
        ]
        path = make_scratch_path(spark, "table")
        df.observe(observation, *counts).write.parquet(path)

        previous_path, self._written = (
            self._written,
            spark._jvm.org.apache.hadoop.fs.Path(path),
        )
        fs = self._written.getFileSystem(spark._jsc.hadoopConfiguration())
        fs.deleteOnExit(self._written)
        if previous_path is not None:
            fs.delete(previous_path, True)
        metrics = observation.get
        saved_df = spark.read.schema(df.schema).parquet(path)
        return saved_df, [metrics[f"n{index}"] for index in range(len(conditions))]


def materialize(
    df: DataFrame | CountedFrame, *, as_table: bool = False
) -> CountedFrame:
    """Truncate the lineage of ``df`` and count its rows, unless it is already a ``CountedFrame``.

    ``as_table`` uses a :class:`ScratchTable` instead of a checkpoint.
    """
    if isinstance(df, CountedFrame):
        return df
    if as_table:
        saved_df, (row_count,) = ScratchTable().write(df, "true")
        return CountedFrame(saved_df, row_count)
    get_checkpoint_dir(df.sparkSession)
    observation = Observation()
    saved_df = df.observe(observation, F.expr("count(1) AS rows")).checkpoint()
    return CountedFrame(saved_df, observation.get["rows"])
