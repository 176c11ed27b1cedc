"""Run corpus processing stages as a resumable pipeline."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from edgewalk.llm.tables import read_table
from edgewalk.sources.folders import Folder

# Takes a SparkSession, the current documents and the input table directory.
Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def run_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    input_dir: str,
    work_dir: str,
) -> Iterator[tuple[str, DataFrame]]:
    """Run named stages on ``documents`` in ``input_dir``, yielding each output path and DataFrame.

    Each output is written as Parquet under ``work_dir`` and read back by the next stage. Stages
    completed by an earlier run in the same directory are skipped, so use a new directory for new
    input. Incomplete output is left in place, and the retry writes to a sibling directory.
    """
    docs = read_table(spark, input_dir, "documents")
    folder = Folder(spark, work_dir)
    for stage_number, (name, stage) in enumerate(stages, 1):
        attempt_dirs = (f"{stage_number}-{name}-{attempt}" for attempt in count())
        output_dir = next(
            d for d in attempt_dirs if folder.is_complete(d) or not folder.has(d)
        )
        if not folder.has(output_dir):
            folder.write(output_dir, stage(spark, docs, input_dir))
        path = f"{folder.path}/{output_dir}"
        docs = spark.read.parquet(path)
        yield path, docs
