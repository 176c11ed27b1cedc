"""Consecutive row numbering without moving all rows to a single partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from edgewalk.plans.checkpoints import materialize
from edgewalk.plans.skew import skew_join

# Hash buckets per group for running totals, so that a skewed group is spread across tasks.
_NUM_BUCKETS = 4096


def number_rows_by_block(
    df: DataFrame, block_col: str, output_col: str, within: Sequence[str] = ()
) -> DataFrame:
    """Add zero-based row numbers as ``output_col``, restarting for each ``within`` group.

    The rows of each block, such as a file split, must be contiguous and ordered within one
    partition. The running total processes only one row per block.
    """
    indexed_df = materialize(
        df.withColumn(output_col, F.monotonically_increasing_id())
    ).df
    key = [*within, block_col]
    block_stats = indexed_df.groupBy(*key).agg(
        F.min(output_col).alias("first"), F.count("*").alias("size")
    )
    block_offset = F.sum("size").over(
        Window.partitionBy(*within).orderBy(block_col)
    ) - F.col("size")
    shifts = block_stats.select(*key, (block_offset - F.col("first")).alias("_shift"))
    numbered_df = skew_join(indexed_df, shifts, key).withColumn(
        output_col, F.col(output_col) + F.col("_shift")
    )
    return numbered_df.drop(block_col, "_shift")


def number_in_order(
    df: DataFrame, order_by: str | list[str], output_col: str
) -> DataFrame:
    """Add zero-based row numbers in ascending order of ``order_by``, which must be unique."""
    sorted_df = df.orderBy(order_by).withColumn("_range", F.spark_partition_id())
    return number_rows_by_block(sorted_df, "_range", output_col)


def assign_offsets(
    df: DataFrame, group_col: str, key_col: str, size_col: str, output_col: str
) -> DataFrame:
    """Add each row's zero-based start offset within its group as ``output_col``.

    The offset is the exclusive prefix sum of ``size_col``. Row order is arbitrary but
    deterministic, based on ``key_col``, whose values must be distinct.
    """

    def exclusive_prefix_sum(order_by: str, *within: str) -> Column:
        return F.sum(size_col).over(
            Window.partitionBy(*within).orderBy(order_by)
        ) - F.col(size_col)

    bucketed_df = df.withColumn(
        "_dealt", F.pmod(F.xxhash64(key_col), F.lit(_NUM_BUCKETS))
    )
    bucket_sizes = bucketed_df.groupBy(group_col, "_dealt").agg(
        F.sum(size_col).alias(size_col)
    )
    bucket_offsets = bucket_sizes.select(
        group_col, "_dealt", exclusive_prefix_sum("_dealt", group_col).alias(output_col)
    )
    joined_df = bucketed_df.join(bucket_offsets, [group_col, "_dealt"])
    return joined_df.withColumn(
        output_col,
        F.col(output_col) + exclusive_prefix_sum(key_col, group_col, "_dealt"),
    ).drop("_dealt")
