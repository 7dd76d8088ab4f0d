"""Trips and shares at every level: all time, year or month, by company, by pickup zone, by both or by neither."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelake.functions.numbers import share_percent
from ridelake.operators.metrics import count_by_group
from ridelake.plans.trips import CURRENT_TRIPS_SQL, current_trips, round2_sql

PERIODS = {"all": [], "year": ["year"], "month": ["year", "year_month"]}


def trip_totals_of(trips: DataFrame) -> DataFrame:
    """One row per level and group, with its share of all trips of the same period.

    ``period``, ``by_company`` and ``by_zone`` name the level, so a total's
    empty company can be told from trips without one. Trips are counted once by
    month, company and zone; all levels are sums over these counts.
    """
    cells = count_by_group(trips, ["year_month", "company", "pickup_zone"])
    cells = cells.withColumn("year", F.left("year_month", F.lit(4)).cast("int"))
    keys = ["year", "year_month", "company", "pickup_zone"]
    levels = [[*period, *company, *zone] for period, company, zone in product(PERIODS.values(), ([], ["company"]), ([], ["pickup_zone"]))]
    split = {key: F.grouping(key) == 0 for key in keys}
    period = F.when(split["year_month"], "month").when(split["year"], "year").otherwise("all")
    totals = cells.groupingSets([[F.col(key) for key in level] for level in levels], *(F.col(key) for key in keys)).agg(
        period.alias("period"),
        split["company"].alias("by_company"),
        split["pickup_zone"].alias("by_zone"),
        F.sum("trips").alias("trips"),
    )
    of_period = F.sum("trips").over(Window.partitionBy("period", "by_company", "by_zone", "year", "year_month"))
    return totals.select("period", "by_company", "by_zone", *keys, "trips", share_percent(F.col("trips"), of_period).alias("share"))


def trip_totals_by_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips and shares by company, pickup zone, month and year, with totals at every level."""
    return trip_totals_of(current_trips(spark, tables_dir))


# Reference SQL (DuckDB): each level counts the trips for itself.
TRIP_TOTALS_BY_LEVEL_SQL = CURRENT_TRIPS_SQL + ", t AS (SELECT *, CAST(year(request_datetime) AS INTEGER) AS y FROM trips)" + (
    "\nUNION ALL\n".join(
        f"""
SELECT '{name}' AS period, {bool(company)} AS by_company, {bool(zone)} AS by_zone, year, year_month, company, pickup_zone, trips,
       {round2_sql("trips / sum(trips) OVER (PARTITION BY year, year_month) * 100")} AS share
FROM (SELECT {year} AS year, {month} AS year_month, {company or "CAST(NULL AS VARCHAR)"} AS company,
             {zone or "CAST(NULL AS BIGINT)"} AS pickup_zone, count(*) AS trips FROM t GROUP BY ALL)"""
        for name, year, month in (("all", "CAST(NULL AS INTEGER)", "CAST(NULL AS VARCHAR)"), ("year", "y", "CAST(NULL AS VARCHAR)"), ("month", "y", "year_month"))
        for company in ("", "company")
        for zone in ("", "pickup_zone")
    )
)
