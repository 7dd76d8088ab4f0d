"""Small filters that tell every task which 64-bit keys a table may have (Bloom filters).

A filter is an array of 64-bit cells. A key sets two bits of one cell, so a look at
one place of the array tells whether it passes. Spark sets the bits, so only the
cells reach the driver. Some keys that the table lacks pass as well.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Most bits of a filter, which bound a task's memory.
FILTER_BITS = 1 << 27
#: Where the numbers of a key's two bits start in it, above those that name the cell.
BITS_FROM = (32, 48)


def bits_for(keys: int) -> int:
    """Bits of a filter that few other keys pass, up to ``FILTER_BITS``."""
    return min(FILTER_BITS, max(1 << 16, 1 << (64 * keys).bit_length()))


def key_filter(keys: DataFrame, bits: int = FILTER_BITS) -> np.ndarray:
    """``bits`` bits, a power of two, of which every ``key`` has set its two."""
    cell = F.col("key").bitwiseAND(F.lit((bits >> 6) - 1)).alias("cell")
    own = " | ".join(f"shiftleft(1L, cast(shiftrightunsigned(key, {by}) & 63 as int))" for by in BITS_FROM)
    table = keys.groupBy(cell).agg(F.expr(f"bit_or({own})").alias("bits")).toArrow()
    cells = np.zeros(bits >> 6, np.uint64)
    cells[table.column("cell").to_numpy()] = table.column("bits").to_numpy().view(np.uint64)
    return cells


def may_have(cells: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """False only for keys that the filter was not made of."""
    found = cells.take((keys & np.uint64(len(cells) - 1)).view(np.int64))
    first, second = (found >> (keys >> np.uint64(by) & np.uint64(63)) for by in BITS_FROM)
    return (first & second & np.uint64(1)).view(np.int64) > 0
