"""Parse and normalize source vertices given as strings, Python integers or a DataFrame."""

from __future__ import annotations

import operator
import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edgewalk.functions import text

Sources = int | Iterable[int] | DataFrame

_VERTEX_ID_RANGE = range(-(2**63), 2**63)


class InvalidSourceError(ValueError):
    """Raised when a source argument cannot be parsed as 64-bit integers."""


def parse_source(argument: str) -> int:
    """Parse one vertex id, ignoring surrounding whitespace: ``" 21 "`` is vertex 21."""
    item = argument.strip(text.WHITE_SPACE)
    match = re.fullmatch(r"([+-]?)0*([0-9]{1,19})", item)
    if match is None or int(match[1] + match[2]) not in _VERTEX_ID_RANGE:
        raise InvalidSourceError(f"source {item!r} is not a 64-bit integer")
    return int(match[1] + match[2])


def parse_sources(argument: str) -> list[int]:
    """Parse comma-separated vertex ids, preserving order and duplicates."""
    return [parse_source(item) for item in argument.split(",")]


def parse_sources_column(argument: Column) -> Column:
    """Parse a column of comma-separated vertex ids into arrays, with null for invalid items."""
    return F.transform(
        F.split(argument, ","), lambda item: text.to_vertex(text.strip(item))
    )


def index_sources(spark: SparkSession, sources: Iterable[int]) -> DataFrame:
    """Convert a list of vertex ids to ``(source_index, source)`` rows."""
    ids = ", ".join(f"{operator.index(source)}L" for source in sources)
    return spark.sql(
        f"SELECT posexplode(CAST(array({ids}) AS ARRAY<BIGINT>)) AS (source_index, source)"
    )


def to_sources_df(spark: SparkSession, sources: Sources) -> DataFrame:
    """Return the non-null sources as a ``vertex`` column, preserving duplicates.

    For a DataFrame, use its ``vertex`` column, falling back to the first column. Strings are
    rejected to avoid iterating over their characters; parse them with :func:`parse_sources`.
    """
    if isinstance(sources, DataFrame):
        column = "vertex" if "vertex" in sources.columns else sources.columns[0]
        return sources.select(F.col(column).cast("bigint").alias("vertex")).dropna()
    if isinstance(sources, (str, bytes)):
        raise TypeError("sources must be integers; read text with parse_sources")
    ids = sources if isinstance(sources, Iterable) else [sources]
    return index_sources(spark, ids).select(F.col("source").alias("vertex"))


def build_per_source_seeds(spark: SparkSession, sources: Sources) -> DataFrame:
    """Return ``(source, vertex)`` seed rows for an independent search from each source."""
    return to_sources_df(spark, sources).select(
        F.col("vertex").alias("source"), "vertex"
    )
