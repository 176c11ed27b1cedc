"""Weight and distance predicates. Spark sorts NaN above +Infinity, so ``NaN >= 0`` is true."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_nonnegative(column: str) -> Column:
    """Check that ``column`` is non-negative. Accepts +Infinity but not NaN."""
    return F.col(column).between(0.0, math.inf)


def is_finite_cost(column: str) -> Column:
    """Check that ``column`` is non-negative and finite."""
    return (F.col(column) >= 0.0) & (F.col(column) < math.inf)


def fill_null_with_infinity(column: Column | str) -> Column:
    """Replace null distances with +Infinity."""
    return F.coalesce(column, F.lit(math.inf))
