"""Tokenization and numeric parsing for the edge-list text format.

Spark's casts are more lenient than the format: they accept control characters around a number
and suffixes such as ``1d``. Each token is therefore validated against a regex first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII whitespace. Non-breaking spaces and byte-order marks are not delimiters.
WHITE_SPACE = " \t\n\v\f\r"
COMMENT_PREFIX = "#"

# Patterns for vertex ids and edge weights, respectively.
INTEGER_PATTERN = r"[+-]?[0-9]+"
NUMBER_PATTERN = (
    r"(?i)[+-]?(?:(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:e[+-]?[0-9]+)?|nan|inf|infinity)"
)


def tokens(line: Column) -> Column:
    """Split ``line`` on runs of whitespace, ignoring leading and trailing whitespace."""
    return F.regexp_extract_all(line, F.lit(f"[^{WHITE_SPACE}]+"), 0)


def strip(text: Column) -> Column:
    """Trim leading and trailing whitespace from ``text``."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def to_vertex(token: Column) -> Column:
    """Parse ``token`` as a 64-bit integer, returning null if it is invalid."""
    return F.when(_matches(token, INTEGER_PATTERN), token.try_cast("bigint"))


def to_weight(token: Column) -> Column:
    """Parse ``token`` as a double, returning null if it is invalid. Accepts NaN and infinities."""
    # Signed NaN is the only input that matches the pattern but fails Spark's cast.
    value = F.coalesce(token.try_cast("double"), F.lit(float("nan")))
    return F.when(_matches(token, NUMBER_PATTERN), value)


def _matches(token: Column, pattern: str) -> Column:
    return token.rlike(rf"\A(?:{pattern})\z")
