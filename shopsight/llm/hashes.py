"""A bit table that says which hashes may belong to a set, small enough for every task.

Its size follows the set up to ``MOST_BITS`` and stays there, so a task never
holds more than 16 MB.  A fuller table lets more strangers pass, which costs
time and never changes a result: whoever uses it looks up the true set later.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_BITS, MOST_BITS = 1 << 16, 1 << 27
# Of all strangers, one in so many passes while the table can still grow.
BITS_EACH = 4096


@dataclass
class HashFilter:
    cells: np.ndarray
    shift: int

    def __call__(self, hashes: np.ndarray) -> np.ndarray:
        """True where a hash may belong to the set."""
        slot = hashes >> np.uint64(self.shift)
        return (self.cells[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1) > 0


def hash_filter(hashes: DataFrame, column: str) -> HashFilter:
    """The bit table of a column of 64-bit hashes, merged in Spark into at most ``MOST_BITS`` / 64 rows."""
    n = hashes.agg(F.approx_count_distinct(column)).first()[0]
    bits = min(max(LEAST_BITS, 1 << int(BITS_EACH * n).bit_length()), MOST_BITS)
    shift = 64 - (bits.bit_length() - 1)
    slot = F.shiftrightunsigned(column, shift)
    cells = hashes.where(F.col(column).isNotNull()).groupBy(F.shiftright(slot, 6).alias("cell")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned({column}, {shift}) & 63 as int))")).alias("bits")
    )
    found = cells.toArrow()
    table = np.zeros(bits // 64, np.uint64)
    table[found["cell"].to_numpy()] = found["bits"].to_numpy().astype(np.int64).view(np.uint64)
    return HashFilter(table, shift)
