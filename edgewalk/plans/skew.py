"""Joins that handle data skew by broadcasting or by salting hot keys."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    NumericType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from edgewalk.plans.checkpoints import CountedFrame, materialize

# Maximum row count for broadcasting a table. Only fixed-width schemas are eligible.
BROADCAST_ROWS = 100_000
# Keys with more rows than this are salted into shards of about this size.
SHARD_ROWS = 100_000
# Approximate number of rows sampled per shard when estimating key frequencies.
SAMPLED_ROWS_PER_SHARD = 100
# Shard counts are stored per hash slot, so the table stays small enough to broadcast regardless
# of the number of hot keys. A non-skewed key that collides with a hot key is harmlessly salted too.
SHARD_SLOTS = 1 << 20

_SHARD_COUNT_EXPR = "coalesce(_shards, 1)"
_FIXED_WIDTH_TYPES = (
    NumericType,
    BooleanType,
    DateType,
    TimestampType,
    TimestampNTZType,
)


def has_fixed_width(data_type: DataType) -> bool:
    """Return whether ``data_type`` is fixed-width, checking struct fields recursively."""
    if isinstance(data_type, StructType):
        return all(has_fixed_width(field.dataType) for field in data_type)
    return isinstance(data_type, _FIXED_WIDTH_TYPES)


def can_broadcast(table: CountedFrame) -> bool:
    """Return whether ``table`` is safe to broadcast, based on its row count and schema."""
    return table.rows <= BROADCAST_ROWS and has_fixed_width(table.df.schema)


@dataclass(frozen=True)
class HotKeys:
    """Shard counts for a table's skewed keys, stored as ``(_slot, _shards)`` rows."""

    slots: CountedFrame
    # Equal values of different types hash differently, so join keys are cast to these types first.
    key_types: Sequence[str]

    @classmethod
    def find(cls, df: DataFrame, key: Sequence[str]) -> HotKeys:
        """Detect hot keys by estimating row counts from a sample. Only the sample is shuffled."""
        samples_per_shard = min(SAMPLED_ROWS_PER_SHARD, SHARD_ROWS)
        sample = df.select(F.xxhash64(*key).alias("key_hash")).sample(
            samples_per_shard / SHARD_ROWS, seed=0
        )
        hot_keys = (
            sample.groupBy("key_hash")
            .count()
            .filter(F.col("count") > samples_per_shard)
        )
        slots = hot_keys.groupBy(F.expr(f"pmod(key_hash, {SHARD_SLOTS}) AS _slot")).agg(
            F.expr(f"INT(ceil(max(count) / {samples_per_shard})) AS _shards")
        )
        return cls(
            materialize(slots),
            [data_type for _name, data_type in df.select(*key).dtypes],
        )

    def __bool__(self) -> bool:
        return self.slots.rows > 0

    def split(self, df: DataFrame, key: Sequence[str], name: str) -> DataFrame:
        """Add salt column ``name``, assigning each row to one shard of its key.

        The salt depends on the row's values and input partition but not on row order, so it is
        stable across task retries and also spreads duplicate rows across shards.
        """
        fixed_width_cols = [
            f"`{field.name}`" for field in df.schema if has_fixed_width(field.dataType)
        ]
        unambiguous_cols = [
            column for column in fixed_width_cols if df.columns.count(column[1:-1]) == 1
        ]
        salt = F.xxhash64(*unambiguous_cols, F.spark_partition_id())
        return self._add(
            df, key, name, F.pmod(salt, F.expr(_SHARD_COUNT_EXPR)).cast("int")
        )

    def replicate(self, df: DataFrame, key: Sequence[str], name: str) -> DataFrame:
        """Add salt column ``name``, replicating each row once per shard of its key."""
        return self._add(
            df, key, name, F.expr(f"explode(sequence(0, {_SHARD_COUNT_EXPR} - 1))")
        )

    def _add(
        self, df: DataFrame, key: Sequence[str], name: str, shard: Column
    ) -> DataFrame:
        cast_keys = [
            f"try_cast(`{column}` AS {dtype})"
            for column, dtype in zip(key, self.key_types)
        ]
        join_condition = F.expr(
            f"pmod(xxhash64({', '.join(cast_keys)}), {SHARD_SLOTS}) = _slot"
        )
        joined_df = df.join(F.broadcast(self.slots.df), join_condition, "left")
        return joined_df.withColumn(name, shard).drop("_slot", "_shards")


def skew_join(
    left: DataFrame | CountedFrame,
    right: DataFrame | CountedFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    many_to_many: bool = False,
    keys_from: CountedFrame | None = None,
) -> DataFrame:
    """Join ``left`` to ``right``, handling skewed join keys in ``left``.

    ``right`` is broadcast if it is small enough. Otherwise the hot keys of ``left`` are salted and
    the matching ``right`` rows are replicated per shard, which is correct for inner, left, left
    semi and left anti joins. ``many_to_many`` also salts the hot keys of ``right`` (inner joins
    only). The result has the columns of ``left`` in order, then the remaining ``right`` columns.

    Hot key detection evaluates ``left`` an extra time. To avoid this, pass a materialized table
    with the same keys as ``keys_from``, which is sampled instead.
    """
    if how not in (
        ("inner",) if many_to_many else ("inner", "left", "left_semi", "left_anti")
    ):
        raise ValueError(f"a {how} join cannot be split into shards this way")
    left, left_row_count = left if isinstance(left, CountedFrame) else (left, math.inf)
    right = materialize(right)
    right_columns = right.df.drop(*on).columns if how in ("inner", "left") else []
    output_columns = [*left.columns, *right_columns]
    if can_broadcast(right):
        return left.join(F.broadcast(right.df), list(on), how).select(*output_columns)

    right_df, salt_columns = right.df, []
    keys_df, key_row_count = keys_from or (left, left_row_count)
    if key_row_count > SHARD_ROWS and (hot_keys := HotKeys.find(keys_df, on)):
        left = hot_keys.split(left, on, "_shard")
        right_df = hot_keys.replicate(right_df, on, "_shard")
        salt_columns.append("_shard")
    if (
        many_to_many
        and right.rows > SHARD_ROWS
        and (hot_keys := HotKeys.find(right.df, on))
    ):
        left = hot_keys.replicate(left, on, "_lane")
        right_df = hot_keys.split(right_df, on, "_lane")
        salt_columns.append("_lane")
    return left.join(right_df, [*on, *salt_columns], how).select(*output_columns)
