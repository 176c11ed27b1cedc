"""Key lookups on large tables without copying or shuffling the full table."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgewalk.plans import skew
from edgewalk.plans.checkpoints import CountedFrame, materialize

# Returns the rows of a table that match any of the given keys on all key columns.
# Passing None returns the whole table.
Lookup = Callable[[CountedFrame | None], DataFrame]

# Maximum number of keys pushed down as an IN filter, which enables data skipping on sorted data.
LISTED_KEYS = 64
# Maximum bitmap size in 64-bit words. Key sets too large to broadcast use 32 bitmap bits per key.
BITMAP_WORDS = 1 << 20


def matching_rows(table: DataFrame, keys: CountedFrame | None) -> DataFrame:
    """Return the rows of ``table`` that match a row of ``keys``. Key types must be the same.

    Small key sets are pushed down to the scan. If ``keys`` is None, return the whole table.
    """
    if keys is None:
        return table
    if keys.rows <= LISTED_KEYS:
        table = filter_by_key_values(table, keys.df)
    return sparse_join(table, keys, keys.df.columns, "left_semi")


def sparse_join(
    table: DataFrame,
    partners: DataFrame | CountedFrame,
    on: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Perform an inner or left semi join where most rows of ``table`` have no match.

    If ``partners`` is too large to broadcast, a bitmap of its key hashes is broadcast instead to
    prefilter ``table`` before the shuffle. Both sides must have the same join key types.
    """
    partners = materialize(partners)
    if not skew.can_broadcast(partners):
        table, _unmatched_df = split_by_key_bitmap(table, partners, on)
    return skew.skew_join(table, partners, on, how)


def split_by_key_bitmap(
    table: DataFrame, keys: CountedFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``table`` into possible matches for ``keys`` and non-matches, without shuffling it.

    Uses a bounded-size bitmap of key hashes, so rows with equal keys go to the same output.
    """
    key_hash = F.xxhash64(*on)
    word_idx = F.pmod(
        F.shiftright(key_hash, 6), F.lit(min(keys.rows // 2 + 1, BITMAP_WORDS))
    )
    mask = F.call_function(
        "shiftleft", F.expr("1L"), key_hash.bitwiseAND(63).cast("int")
    )
    bitmap = F.broadcast(
        keys.df.groupBy(word_idx.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    )
    is_set = (word_idx == F.col("_word")) & (mask.bitwiseAND(F.col("_bits")) != 0)
    return table.join(bitmap, is_set, "left_semi"), table.join(
        bitmap, is_set, "left_anti"
    )


def filter_by_key_values(table: DataFrame, keys: DataFrame) -> DataFrame:
    """Apply an IN filter for each column of ``keys``, which has at most ``LISTED_KEYS`` rows."""
    key_rows = keys.collect()
    for name in keys.columns:
        table = table.filter(F.col(name).isin([row[name] for row in key_rows]))
    return table


def as_lookup(table: DataFrame | Lookup) -> Lookup:
    """Wrap a DataFrame as a ``Lookup``, or return an existing lookup unchanged."""
    return partial(matching_rows, table) if isinstance(table, DataFrame) else table
