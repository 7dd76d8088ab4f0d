"""Group metrics over monthly series: counts, shares, dense ranks and the
previous calendar month's values.

Counts and sums are partially aggregated before the shuffle, so a dominant
company or zone adds no skew.  Shares and ranks run over the aggregated rows,
whose size is bounded by months times keys, never over trips.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelake.functions.numbers import round_half_away, round_ratio_half_away, share_percent
from ridelake.functions.trips import month_index


def count_by_group(df: DataFrame, keys: Sequence[str], name: str = "trips") -> DataFrame:
    """Row count per group; null keys form their own groups."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def mean_wait_by_group(
    df: DataFrame, keys: Sequence[str], value: str = "wait", name: str = "wait_minutes", count_name: str | None = None
) -> DataFrame:
    """Mean of integer waits per group, rounded half away from zero to a whole number.

    The mean is computed from an exact integer sum and count, so it does not
    depend on the order Spark adds values in.
    """
    aggs = [round_ratio_half_away(F.sum(value), F.count(value)).alias(name)]
    if count_name:
        aggs.insert(0, F.count(value).alias(count_name))
    return df.groupBy(*keys).agg(*aggs)


def share_of_total(
    df: DataFrame, partition: Sequence[str], value: str = "trips", name: str = "share", scale: int = 2
) -> DataFrame:
    """Add ``value`` as a percentage of its partition's total, rounded to ``scale`` decimals."""
    total = F.sum(value).over(Window.partitionBy(*partition))
    return df.withColumn(name, share_percent(F.col(value), total, scale))


def dense_rank_in_group(
    df: DataFrame, partition: Sequence[str], value: str = "trips", name: str = "zone_rank"
) -> DataFrame:
    """Dense rank by ``value``, largest first, within each partition; ties share a rank."""
    w = Window.partitionBy(*partition).orderBy(F.desc(value))
    return df.withColumn(name, F.dense_rank().over(w).cast("long"))


def with_previous_month(
    df: DataFrame,
    key: str,
    values: dict[str, str],
    month: str = "year_month",
    require_key: bool = True,
) -> DataFrame:
    """Attach the same key's values from the previous calendar month.

    ``values`` maps a column to the name of its previous-month copy.  A row
    gets them only when the key (if ``require_key``) and month are not null
    and the key had a row exactly one calendar month earlier; a gap gives
    nulls.  Runs over aggregated rows, one per (month, key).
    """
    idx = "__month_index"
    w = Window.partitionBy(key).orderBy(F.col(idx).asc_nulls_first())
    guard = F.col(idx).isNotNull() & (F.lag(idx).over(w) == F.col(idx) - 1)
    if require_key:
        guard = guard & F.col(key).isNotNull()
    out = df.withColumn(idx, month_index(F.col(month)))
    out = out.select(
        "*", *[F.when(guard, F.lag(col).over(w)).alias(prev) for col, prev in values.items()]
    )
    return out.drop(idx)


def change(current: Column, previous: Column, scale: int | None = None) -> Column:
    """``current - previous``; rounded to ``scale`` decimals when given; null propagates."""
    diff = current - previous
    return round_half_away(diff, scale) if scale is not None else diff


def top_with_ties(df: DataFrame, partition: Sequence[str], order: Sequence[Column], n: int, name: str) -> DataFrame:
    """Rows whose rank (1 + rows strictly ahead) is at most ``n`` per partition."""
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn(name, F.rank().over(w).cast("int")).where(F.col(name) <= n)
