"""Helpers to apply vectorized functions to a column and to identify, sample and filter rows."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from edgewalk.plans.checkpoints import CountedFrame, materialize
from edgewalk.plans.lookup import sparse_join
from edgewalk.plans.skew import skew_join
from edgewalk.plans.workers import add_package_to_worker_path

# Approximate input size per vectorized call, chosen so temporary arrays fit in the CPU cache.
SLICE_BYTES = 1 << 19
_ROW_OVERHEAD_BYTES = 128


def add_columns(
    df: DataFrame,
    input_col: Column | str,
    func: Callable[[pa.Array], Sequence],
    schema: str,
) -> DataFrame:
    """Add or replace the columns in the DDL ``schema`` using an Arrow UDF, without a shuffle.

    ``func`` receives slices of ``input_col`` and returns one array or list per new column.
    """
    add_package_to_worker_path(df.sparkSession)
    return_type = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(return_type))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for values in iter_slices(batch):
                columns = map(_as_array, func(values), (field.type for field in fields))
                yield pa.StructArray.from_arrays(list(columns), fields=fields)
            _release_memory()

    # Mark the UDF nondeterministic so the optimizer does not duplicate it in a downstream filter.
    udf = F.arrow_udf(process_batches, return_type).asNondeterministic()
    result_col = unique_column_name()
    output_cols = {name: F.col(result_col)[name] for name in return_type.names}
    return (
        df.withColumn(result_col, udf(input_col))
        .withColumns(output_cols)
        .drop(result_col)
    )


def map_texts(
    docs: DataFrame,
    func: Callable[[Iterator[pa.Array]], Iterator[Sequence]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's iterator of text slices; it yields lists of columns."""
    add_package_to_worker_path(docs.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for result in func(
            texts for batch in batches for texts in iter_slices(batch[0])
        ):
            yield pa.record_batch(
                list(map(_as_array, result, arrow_schema.types)), schema=arrow_schema
            )

    return docs.select("text").mapInArrow(process_batches, schema)


def iter_slices(values: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Split an array at row boundaries into slices of at most ``max_bytes`` plus one row."""
    slice_ids = np.cumsum(_row_bytes(values) + _ROW_OVERHEAD_BYTES) // max_bytes
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return (values[start:end] for start, end in pairwise([*starts, len(values)]))


def list_array(
    values: np.ndarray | pa.Array, lengths: Sequence[int] | np.ndarray
) -> pa.ListArray:
    """Group consecutive ``values`` into lists of the given lengths."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def row_key() -> Column:
    """Build a join key from a document's id and text hashes, tolerating null or duplicate ids."""
    return F.struct(
        F.xxhash64("doc_id").alias("id_hash"), F.xxhash64("text").alias("text_hash")
    )


def join_on_row_key(docs: DataFrame, right_df: DataFrame, how: str) -> DataFrame:
    """Join ``docs`` to ``right_df``, whose ``row`` column holds values of :func:`row_key`."""
    key_col = unique_column_name()
    join = sparse_join if how == "inner" else skew_join
    keyed_df = docs.withColumn(key_col, row_key())
    return join(
        keyed_df, right_df.withColumnRenamed("row", key_col), [key_col], how
    ).drop(key_col)


def bounded_sample(table: CountedFrame, key_col: str, max_rows: int) -> DataFrame:
    """Sample at most ``max_rows`` rows by the hash of ``key_col``, independent of partitioning."""
    key_hash = F.xxhash64(key_col)
    # Prefilter to avoid each task sending its own ``max_rows`` rows to the final sort.
    candidates = table.df.where(
        F.pmod(key_hash, F.lit(max(table.rows, 1))) < 2 * max_rows
    )
    return candidates.orderBy(key_hash, *table.df.columns).limit(max_rows)


def checkpoint_as_table(df: DataFrame) -> CountedFrame:
    """Write ``df`` as a table in the shared checkpoint directory to enable column pruning."""
    return materialize(df, as_table=True)


def unique_column_name() -> str:
    """Return a random column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def _release_memory() -> None:
    """Release unused Arrow memory so a reused worker does not stay at its peak memory usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _row_bytes(values: pa.Array) -> np.ndarray:
    if pa.types.is_struct(values.type):
        return sum(map(_row_bytes, values.flatten()))
    if pa.types.is_primitive(values.type):
        return np.full(len(values), 8)
    if pa.types.is_list(values.type):
        return 8 * pc.list_value_length(values).fill_null(0).to_numpy().astype(np.int64)
    return pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64)


def _as_array(values: Sequence | pa.Array, data_type: pa.DataType) -> pa.Array:
    return (
        values.cast(data_type)
        if isinstance(values, pa.Array)
        else pa.array(values, data_type)
    )
