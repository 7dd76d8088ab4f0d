"""Distinct zone-to-zone routes from small stored summaries.

Each request month has one theta sketch of its routes, in a folder of its own.
Sketches can be united and intersected, so questions about any list of months
are answered without reading trips, and a late file renews only the sketches of
the months it touches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

from ridelake.config import new_output_dir
from ridelake.functions.trips import month_index, month_key
from ridelake.plans.quality import trips_for_months_of
from ridelake.plans.trips import CURRENT_TRIPS_SQL, current_trips
from ridelake.sources.tables import trip_records

#: Base-2 logarithm of a sketch's entries. Estimates are off by about 1%, and a sketch takes 128 KB at most.
SKETCH_SIZE = 14
SUMMARIES = StructType([StructField("routes", BinaryType()), StructField("year_month", StringType())])


def route_summaries_of(trips: DataFrame) -> DataFrame:
    """One sketch of the distinct (pickup zone, drop-off zone) pairs per request month.

    Trips without a request time or a zone have no route.
    """
    known = trips.dropna(subset=["year_month", "pickup_zone", "dropoff_zone"])
    route = F.shiftleft("pickup_zone", 32) + F.col("dropoff_zone")
    return known.groupBy("year_month").agg(F.theta_sketch_agg(route, SKETCH_SIZE).alias("routes"))


def store_route_summaries(trips: DataFrame, summaries_dir: str) -> None:
    """Write the sketches of the months in ``trips``, which has all their trips; other months' stay."""
    (
        route_summaries_of(trips)
        .select("routes", "year_month")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("year_month")
        .parquet(summaries_dir)
    )


def renew_route_summaries(spark: SparkSession, tables_dir: str, summaries_dir: str, files: Sequence[str]) -> list[str]:
    """Renew the sketches of all months that any delivery of ``files`` touches; returns these months.

    Only trips of these months are read again. A month that a new delivery
    leaves without trips keeps an empty sketch.
    """
    touched = trip_records(spark, tables_dir).where(F.col("source_file").isin(list(files)))
    found = touched.select(month_key(F.col("request_datetime")).alias("m")).where("m IS NOT NULL").distinct()
    months = sorted(row.m for row in found.collect())
    trips = trips_for_months_of(current_trips(spark, tables_dir), months)
    left = {row.year_month for row in trips.select("year_month").distinct().collect()}
    store_route_summaries(trips, summaries_dir)
    gone = [(month,) for month in months if month not in left]
    if gone:
        nothing = F.theta_sketch_agg(F.when(F.lit(False), F.lit(0)), SKETCH_SIZE).alias("routes")
        emptied = spark.createDataFrame(gone, "year_month string").groupBy("year_month").agg(nothing)
        emptied.select("routes", "year_month").write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).partitionBy("year_month").parquet(summaries_dir)
    return months


def read_route_summaries(spark: SparkSession, summaries_dir: str) -> DataFrame:
    """The stored sketches with their months."""
    return spark.read.schema(SUMMARIES).parquet(summaries_dir)


def distinct_routes_of(summaries: DataFrame, months: Sequence[str] | None = None) -> int:
    """About how many distinct routes the given months (all by default) had together."""
    chosen = summaries if months is None else summaries.where(F.col("year_month").isin(list(months)))
    return chosen.agg(_estimate(F.theta_union_agg("routes", SKETCH_SIZE))).first()[0] or 0


def _estimate(sketch: Column) -> Column:
    return F.theta_sketch_estimate(sketch)


def route_turnover_of(summaries: DataFrame) -> DataFrame:
    """Per month: its routes, those also used in the calendar month before, and all routes so far.

    Works on the sketches alone: one row per month, so the table is bounded by
    the calendar.
    """
    months = summaries.select("year_month", "routes", month_index(F.col("year_month")).alias("i"))
    before = months.select((F.col("i") + 1).alias("i"), F.col("routes").alias("routes_before"))
    kept = F.coalesce(_estimate(F.theta_intersection("routes", "routes_before")), F.lit(0))
    own = months.join(before, "i", "left").select("i", "year_month", _estimate(F.col("routes")).alias("routes"), kept.alias("kept_routes"))
    past = months.select(F.col("i").alias("past"), F.col("routes").alias("past_routes"))
    so_far = own.join(past, F.col("past") <= F.col("i")).groupBy("year_month", "routes", "kept_routes").agg(
        _estimate(F.theta_union_agg("past_routes", SKETCH_SIZE)).alias("routes_to_date")
    )
    return so_far.where("routes > 0")


def route_turnover(spark: SparkSession, tables_dir: str, summaries_dir: str | None = None) -> DataFrame:
    """Store one route sketch per month, then compare the months by their sketches."""
    path = summaries_dir or new_output_dir(spark, "route_summaries")
    store_route_summaries(current_trips(spark, tables_dir), path)
    return route_turnover_of(read_route_summaries(spark, path))


# Reference SQL (DuckDB) for the exact numbers that the estimates stay close to.
EXACT_ROUTE_TURNOVER_SQL = CURRENT_TRIPS_SQL + """
, r AS (SELECT DISTINCT year_month, pickup_zone, dropoff_zone,
               CAST(substr(year_month, 1, 4) AS INT) * 12 + CAST(substr(year_month, 5) AS INT) AS i
        FROM trips WHERE year_month IS NOT NULL AND pickup_zone IS NOT NULL AND dropoff_zone IS NOT NULL)
, first AS (SELECT pickup_zone, dropoff_zone, min(i) AS i FROM r GROUP BY 1, 2)
SELECT a.year_month, count(*) AS routes, count(b.i) AS kept_routes,
       (SELECT count(*) FROM first f WHERE f.i <= any_value(a.i)) AS routes_to_date
FROM r a LEFT JOIN r b ON b.i = a.i - 1 AND b.pickup_zone = a.pickup_zone AND b.dropoff_zone = a.dropoff_zone
GROUP BY a.year_month
"""
