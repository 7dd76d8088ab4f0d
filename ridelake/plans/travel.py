"""Ride times between all zones, also for pairs with few trips, by way of other zones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.config import ensure_checkpoint_dir
from ridelake.operators.deliveries import current_rows
from ridelake.sources.tables import trip_records

# Zones that stand for an unknown place.
UNKNOWN_ZONES = (264, 265)


def shortest_times(direct: DataFrame) -> DataFrame:
    """Columns ``from_zone, to_zone, seconds``: the least sum of ``seconds`` over all chains of ``direct`` links.

    Each round joins the chains found so far with each other, which doubles
    their length, and keeps the quickest for every pair. It ends when nothing
    gets quicker. Times are positive.
    """
    ensure_checkpoint_dir(direct.sparkSession)
    best = direct.select("from_zone", "to_zone", "seconds").checkpoint(eager=True)
    state = None
    while True:
        count, total = best.agg(F.count("*"), F.coalesce(F.sum("seconds"), F.lit(0.0))).first()
        # Sums of the same times in another order may differ in their last digits.
        if state is not None and state[0] == count and state[1] - total <= 1e-12 * total:
            return best
        state = count, total
        onward = best.select(F.col("from_zone").alias("via"), F.col("to_zone").alias("end"), F.col("seconds").alias("rest"))
        longer = best.join(onward, F.col("to_zone") == F.col("via")).where("from_zone != end").select(
            "from_zone", F.col("end").alias("to_zone"), (F.col("seconds") + F.col("rest")).alias("seconds")
        )
        best = best.union(longer).groupBy("from_zone", "to_zone").agg(F.min("seconds").alias("seconds")).checkpoint(eager=True)


def zone_travel_times_of(rows: DataFrame, min_trips: int = 5) -> DataFrame:
    """Seconds between every ordered pair of zones that trips link, and how many trips went there directly.

    A direct time is the mean over at least ``min_trips`` trips. Trips with an
    unknown zone, or that end no later than they start, don't count.
    """
    start, end = F.col("PULocationID"), F.col("DOLocationID")
    known = ~start.isin(*UNKNOWN_ZONES) & ~end.isin(*UNKNOWN_ZONES) & (start != end)
    micros = F.expr("timestampdiff(MICROSECOND, pickup_datetime, dropoff_datetime)")
    pairs = rows.where(known & (micros > 0)).groupBy(start.alias("from_zone"), end.alias("to_zone")).agg(
        F.count("*").alias("direct_trips"), (F.sum(micros) / F.count("*") / 1e6).alias("seconds")
    )
    ensure_checkpoint_dir(rows.sparkSession)
    pairs = pairs.checkpoint(eager=True)
    times = shortest_times(pairs.where(F.col("direct_trips") >= min_trips))
    return times.join(pairs.drop("seconds"), ["from_zone", "to_zone"], "left").select(
        "from_zone", "to_zone", "seconds", F.coalesce("direct_trips", F.lit(0)).cast("bigint").alias("direct_trips")
    )


def zone_travel_times(spark: SparkSession, tables_dir: str, min_trips: int = 5) -> DataFrame:
    """Ride times between all linked zones from current trips."""
    return zone_travel_times_of(current_rows(trip_records(spark, tables_dir)), min_trips)
