"""Bitmap sketches for approximate distinct counts (Flajolet and Martin, 1985).

Each vertex sets one bit of a bit matrix: in row *j* with probability 2^-(*j*+1), and in a random
column. Sketches are merged with a bitwise OR, so input order and duplicates have no effect.
Cardinality is estimated from the number of set bits (Lang, 2017), with a standard error of
ln 2 / sqrt(columns), or 4.3%, and far less for small sets.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

ROW_BITS = 256


@dataclass(frozen=True)
class BitmapSketch:
    """Sketch layout for sets of up to ``capacity`` vertices."""

    capacity: int

    @property
    def rows(self) -> int:
        """The row count, sized so the last row, which also takes the overflow, stays sparse."""
        return math.ceil(math.log2(max(self.capacity / ROW_BITS, 4))) + 2

    @property
    def size(self) -> int:
        """The number of bits in a sketch."""
        return self.rows * ROW_BITS

    def bit_of(self, column: str) -> str:
        """Return a SQL expression for the bit index that the value in ``column`` hashes to."""
        hash_bits = (
            f"(shiftrightunsigned(xxhash64({column}), 8) | {1 << (self.rows - 1)}L)"
        )
        row_expr = f"bit_count(~{hash_bits} & ({hash_bits} - 1))"
        return f"({row_expr} * {ROW_BITS} + int(pmod(xxhash64({column}), {ROW_BITS})))"

    def estimate(self, bit_count_col: str) -> Column:
        """Look up the cardinality whose expected number of set bits matches ``bit_count_col``."""
        row_probs = 0.5 ** np.minimum(np.arange(1, self.rows + 1), self.rows - 1)
        cardinalities = np.concatenate(
            ([0.0], np.geomspace(1, max(self.capacity, 2), 4096))
        )
        fill_ratios = -np.expm1(
            np.outer(cardinalities, np.log1p(-row_probs / ROW_BITS))
        )
        estimates = np.interp(
            np.arange(self.size + 1), ROW_BITS * fill_ratios.sum(axis=1), cardinalities
        )
        # Encode the lookup table as JSON so the query plan holds one literal instead of thousands.
        lookup = F.from_json(
            F.lit(json.dumps(np.around(estimates, 3).tolist())), "ARRAY<DOUBLE>"
        )
        return F.get(lookup, bit_count_col)
