"""As-of lookups: the latest value that was known before a moment.

Rows are handled by key and calendar day, so a busy key's history is spread
over many tasks. A small table with each day's latest value, one row per key
and day, carries values over to later days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: A value with the time from which it is known, ordered so that the latest and least is the maximum.
KNOWN = "struct<at:timestamp_ntz,minus:double>"


def with_recent_value(rows: DataFrame, key: str, asked_at: str, known_at: str, value: str, name: str) -> DataFrame:
    """Add ``name``: a struct of ``known_at`` and ``value`` of the key's latest row known before ``asked_at``.

    Each row asks at ``asked_at`` and tells its own ``value`` from ``known_at``
    on. Only rows known strictly earlier count; of several known at the same
    moment the smallest value wins. The struct is null if there is none and for
    rows without a key. The value is a number.
    """
    # A struct's maximum is the latest row, and of those the one with the least value.
    known = F.struct(F.col(known_at).alias("at"), (-F.col(value)).alias("minus"))
    nothing = F.lit(None).cast(KNOWN)
    asks = F.struct(F.col(asked_at).alias("at"), F.lit(0).alias("tells"), nothing.alias("known"))
    tells = F.struct(F.col(known_at).alias("at"), F.lit(1).alias("tells"), known.cast(KNOWN).alias("known"))
    both = F.when(F.col(key).isNull(), F.array(asks)).otherwise(F.array(asks, tells))
    entries = rows.select(F.struct(*rows.columns).alias("row"), F.col(key).alias("key"), F.inline(both))
    entries = entries.withColumn("day", F.to_date("at")).withColumn("row", F.when(F.col("tells") == 0, F.col("row")))

    days = entries.groupBy("key", "day").agg(F.max("known").alias("known"))
    earlier = Window.partitionBy("key").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select(
        F.lit(None).cast(entries.schema["row"].dataType).alias("row"),
        "key",
        F.lit(None).cast("timestamp_ntz").alias("at"),
        F.lit(1).alias("tells"),
        F.max("known").over(earlier).alias("known"),
        "day",
    )
    # Rows that ask come before rows that tell at the same moment, so they don't see them.
    so_far = Window.partitionBy("key", "day").orderBy(F.col("at").asc_nulls_first(), "tells")
    latest = F.max("known").over(so_far.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    found = entries.union(carried).withColumn("latest", latest).where(F.col("tells") == 0)
    recent = F.when(
        F.col("latest").isNotNull(),
        F.struct(F.col("latest.at").alias(known_at), (-F.col("latest.minus") + F.lit(0.0)).alias(value)),
    )
    return found.select("row.*", recent.alias(name))

