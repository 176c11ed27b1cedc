"""Small helpers for building DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def to_aliased_columns(expressions: Mapping[str, str]) -> list[Column]:
    """Build aliased columns from a mapping of column names to SQL expressions."""
    return [F.expr(f"{expr} AS {name}") for name, expr in expressions.items()]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame with the given DDL schema, without starting a Python worker."""
    null_struct = F.lit(None).cast(f"STRUCT<{schema}>").alias("row")
    return spark.range(0).select(null_struct).select("row.*")
