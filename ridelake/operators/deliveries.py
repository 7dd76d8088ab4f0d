"""Current deliveries of re-delivered files.

A trip file can be delivered several times; the newest delivery replaces the
older ones.  The set of deliveries is metadata (one row per file), so it is
computed with a partial aggregate over two pruned columns, checked for size
and broadcast into a semi-join.  The trips themselves are never shuffled, and
the smallest current delivery time is pushed into the scan so row groups of
older deliveries can be skipped.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelake.functions.trips import month_key, wall_clock
from ridelake.operators.bounded import bounded_collect


def latest_deliveries(rows: DataFrame, key: str = "source_file", version: str = "landed_at") -> DataFrame:
    """One row per ``key`` with its largest ``version``."""
    return rows.groupBy(key).agg(F.max(version).alias(version))


def current_rows(
    rows: DataFrame,
    key: str = "source_file",
    version: str = "landed_at",
    max_broadcast_rows: int | None = None,
) -> DataFrame:
    """Rows of the latest delivery of each ``key``; repeated rows are all kept."""
    latest = latest_deliveries(rows, key, version)
    found = bounded_collect(latest, max_broadcast_rows)
    if found is None:
        return rows.join(latest, [key, version], "left_semi")
    local = rows.sparkSession.createDataFrame(found, latest.schema)
    times = [r[version] for r in found if r[version] is not None]
    if times and isinstance(times[0], dt.datetime) and dict(rows.dtypes).get(version) == "timestamp_ntz":
        # Every current row is at least as new as the oldest current delivery;
        # the bound reaches the scan and skips row groups of old deliveries.
        rows = rows.where(F.col(version) >= wall_clock(min(times)))
    return rows.join(F.broadcast(local), [key, version], "left_semi")


def with_earlier_max(deliveries: DataFrame, value: str, name: str) -> DataFrame:
    """Add ``name``: the largest ``value`` among deliveries with an earlier ``landed_at``, null if there are none.

    Running maxima are taken within each landing month and over the months, so
    no task orders all deliveries.
    """
    month = month_key(F.col("landed_at")).alias("__month")
    times = deliveries.groupBy(month, "landed_at").agg(F.max(value).alias("__value"))
    earlier_months = Window.orderBy("__month").rowsBetween(Window.unboundedPreceding, -1)
    months = times.groupBy("__month").agg(F.max("__value").alias("__value")).select(
        "__month", F.max("__value").over(earlier_months).alias("__before_month")
    )
    earlier_times = Window.partitionBy("__month").orderBy("landed_at").rowsBetween(Window.unboundedPreceding, -1)
    before = F.greatest(F.max("__value").over(earlier_times), F.col("__before_month"))
    return deliveries.join(times.join(months, "__month").select("landed_at", before.alias(name)), "landed_at", "left")
