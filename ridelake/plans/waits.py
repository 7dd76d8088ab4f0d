"""What is known about the pickup wait when a ride is requested.

* ``recent_zone_wait`` adds to each training row the last wait known in its zone.
* ``wait_intervals`` gives each trip of the newest month a range that holds its
  wait nine times out of ten, judged on earlier months.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.functions.trips import wait_seconds
from ridelake.operators.bounded import join_small
from ridelake.operators.percentiles import nearest_rank_percentiles
from ridelake.operators.recent import with_recent_value
from ridelake.plans.approximate import draw_of
from ridelake.plans.trips import CURRENT_TRIPS_SQL, completed, current_trips

TRAINING_COLUMNS = ("company", "trip_date", "pickup_zone", "dropoff_zone", "wait_minutes")

#: Shares of the shortest waits that a range may leave out, in steps of a hundredth.
TAIL_STEPS = 10


def recent_zone_wait_of(trips: DataFrame) -> DataFrame:
    """Training rows with the last wait known in their pickup zone before the request, and its age.

    A wait becomes known when the car arrives, or with the request if it arrived
    earlier. Trips of all companies count, however old. Rows without a zone, or
    without an earlier wait there, get nulls.
    """
    rows = completed(trips).select(
        *TRAINING_COLUMNS, "request_datetime", F.greatest("request_datetime", "on_scene_datetime").alias("known_at")
    )
    found = with_recent_value(rows, "pickup_zone", "request_datetime", "known_at", "wait_minutes", "recent")
    return found.select(
        *TRAINING_COLUMNS,
        "request_datetime",
        F.col("recent.wait_minutes").alias("recent_wait"),
        wait_seconds(F.col("recent.known_at"), F.col("request_datetime")).alias("age_seconds"),
    )


def wait_ranges_of(trips: DataFrame, coverage: float = 0.9) -> DataFrame:
    """Per company the narrowest range of whole minutes that holds ``coverage`` of its waits.

    Whole minutes overshoot, so ``cut`` says for which share of trips the range
    may end a minute earlier and still hold ``coverage`` of all waits.
    """
    waits = trips.select("company", F.col("wait_minutes").cast("bigint").alias("wait"))
    tails = [round((1 - coverage) * i / TAIL_STEPS, 6) for i in range(TAIL_STEPS + 1)]
    bounds = {f"low{i}": tail for i, tail in enumerate(tails)} | {f"high{i}": round(tail + coverage, 6) for i, tail in enumerate(tails)}
    found = nearest_rank_percentiles(waits, ["company"], "wait", bounds)
    options = [
        F.struct((F.col(f"high{i}") - F.col(f"low{i}")).alias("width"), F.col(f"low{i}").alias("low"), F.col(f"high{i}").alias("high"))
        for i in range(len(tails))
    ]
    ranges = found.select(F.col("company").alias("of"), F.array_min(F.array(*options)).alias("range")).select("of", "range.*")
    inside = join_small(waits, ranges, F.col("company").eqNullSafe(F.col("of"))).groupBy("of", "low", "high").agg(
        F.avg(F.col("wait").between(F.col("low"), F.col("high")).cast("double")).alias("held"),
        F.avg((F.col("wait") == F.col("high")).cast("double")).alias("last"),
    )
    cut = F.when(F.col("high") > F.col("low"), F.least((F.col("held") - coverage) / F.col("last"), F.lit(1.0))).otherwise(0.0)
    return inside.select("of", "low", "high", F.greatest(cut, F.lit(0.0)).alias("cut"))


def wait_intervals_of(trips: DataFrame, coverage: float = 0.9) -> DataFrame:
    """Trips of the newest request month with the range that their wait should lie in, both ends included.

    Ranges come from all earlier months of the trip's company, or of all
    companies for one that is new. Which trips get the shorter range depends
    only on the request. Without an earlier month the ranges are null.
    """
    done = completed(trips)
    newest = done.agg(F.max("year_month")).first()[0]
    earlier, new = done.where(F.col("year_month") < newest), done.where(F.col("year_month") == newest)
    own = wait_ranges_of(earlier, coverage)
    overall = wait_ranges_of(earlier.withColumn("company", F.lit(None).cast("string")), coverage)
    rest = {f"any_{c}": F.col(c) for c in ("low", "high", "cut")}
    known = join_small(new, own, F.col("company").eqNullSafe(F.col("of")), "left")
    known = join_small(known, overall.select(*(c.alias(n) for n, c in rest.items())), F.lit(True), "left")
    low, high, cut = (F.coalesce(F.when(F.col("low").isNotNull(), F.col(c)), F.col(f"any_{c}")) for c in ("low", "high", "cut"))
    draw = draw_of(7, "company", "pickup_zone", "dropoff_zone", "request_datetime")
    return known.select(
        *TRAINING_COLUMNS,
        low.cast("double").alias("wait_low"),
        (high - F.when(draw < cut, 1).otherwise(0)).cast("double").alias("wait_high"),
    )


def recent_zone_wait(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wait training rows with the last wait known in their zone at the request."""
    return recent_zone_wait_of(current_trips(spark, tables_dir))


def wait_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranges that hold the pickup wait of nine in ten trips of the newest month."""
    return wait_intervals_of(current_trips(spark, tables_dir))


# Reference SQL (DuckDB).
RECENT_ZONE_WAIT_SQL = CURRENT_TRIPS_SQL + """
, done AS (SELECT * FROM trips WHERE request_datetime IS NOT NULL AND on_scene_datetime IS NOT NULL)
, known AS (SELECT pickup_zone, greatest(request_datetime, on_scene_datetime) AS known_at, min(wait_minutes) AS recent_wait
            FROM done WHERE pickup_zone IS NOT NULL GROUP BY 1, 2)
SELECT d.company, d.trip_date, d.pickup_zone, d.dropoff_zone, d.wait_minutes, d.request_datetime, k.recent_wait,
       CAST(floor(epoch(d.request_datetime)) - floor(epoch(k.known_at)) AS BIGINT) AS age_seconds
FROM done d ASOF LEFT JOIN known k ON d.pickup_zone = k.pickup_zone AND d.request_datetime > k.known_at
"""
