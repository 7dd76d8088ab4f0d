"""Exact nearest-rank percentiles of integer-valued measures.

Waits are whole minutes, so each group's distribution is first reduced to a
histogram (group, value, count) with partial aggregation.  The percentile is
then read from cumulative counts of that histogram, so no group's raw values
are ever gathered in one task, however large the group.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def nearest_rank_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    quantiles: dict[str, float],
    count_name: str = "n",
) -> DataFrame:
    """Per group, the smallest value ``v`` with at least ``q * n`` values ``<= v``.

    ``q * n`` is compared exactly, as a fraction, so ``0.9 * 70`` is 63.
    """
    hist = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("__c"))
    group = Window.partitionBy(*keys)
    running = group.orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = hist.select(
        *keys,
        value,
        F.sum("__c").over(running).alias("__cum"),
        F.sum("__c").over(group).alias("__n"),
    )
    aggs = [F.first("__n").alias(count_name)]
    for name, q in quantiles.items():
        frac = Fraction(str(q))
        reached = F.col("__cum") * frac.denominator >= F.col("__n") * frac.numerator
        aggs.append(F.min(F.when(reached, F.col(value))).alias(name))
    return cum.groupBy(*keys).agg(*aggs)
