"""Restore archived tables to their original file layout for reruns and backfills."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_text_files(lines: DataFrame, path: str) -> None:
    """Write ``(file_name, line_no, line_text)`` rows as text, preserving each line verbatim.

    The output is partitioned by file name, so several tasks can write parts of a very large file.
    """
    sorted_lines = lines.sortWithinPartitions("file_name", "line_no")
    sorted_lines.select("file_name", "line_text").write.partitionBy("file_name").text(
        path
    )


def split_into_batches(df: DataFrame, max_batches: int) -> list[DataFrame]:
    """Split ``df`` into at most ``max_batches`` contiguous ``batch_no`` ranges, earliest first."""
    min_batch_no, max_batch_no = df.agg(F.min("batch_no"), F.max("batch_no")).first()
    if min_batch_no is None:
        return [df]
    range_size = math.ceil((max_batch_no + 1 - min_batch_no) / max_batches)
    starts = range(min_batch_no, max_batch_no + 1, range_size)
    return [
        df.filter(F.col("batch_no").between(start, start + range_size - 1))
        for start in starts
    ]
