"""Broadcast only what is proven small.

``bounded_rows`` collects a small side only after checking that it holds at
most ``max_rows`` rows; callers broadcast the result and keep a shuffle join
for anything larger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest side, in rows, that jobs broadcast.  Delivery lists and catalogues
# hold one row per file and stay far below it.
DEFAULT_MAX_BROADCAST_ROWS = 200_000


def bounded_collect(df: DataFrame, max_rows: int | None = None) -> list | None:
    """The rows of ``df`` when it has at most ``max_rows`` rows, else None (one job).

    ``max_rows`` defaults to the module's ``DEFAULT_MAX_BROADCAST_ROWS``, read
    at call time.
    """
    if max_rows is None:
        max_rows = DEFAULT_MAX_BROADCAST_ROWS
    rows = df.limit(max_rows + 1).collect()
    return None if len(rows) > max_rows else rows


def bounded_rows(df: DataFrame, max_rows: int | None = None) -> DataFrame | None:
    """A local copy of ``df`` when it has at most ``max_rows`` rows, else None.

    One Spark job reads at most ``max_rows + 1`` rows; the copy is a local
    relation that Spark broadcasts without recomputing ``df``.
    """
    rows = bounded_collect(df, max_rows)
    return None if rows is None else df.sparkSession.createDataFrame(rows, df.schema)


def join_small(
    big: DataFrame,
    small: DataFrame,
    on,
    how: str = "inner",
    max_rows: int | None = None,
) -> DataFrame:
    """Join ``big`` with ``small``, broadcasting ``small`` only when its size is checked."""
    local = bounded_rows(small, max_rows)
    if local is None:
        return big.join(small, on, how)
    return big.join(F.broadcast(local), on, how)
