"""The published trip reports.

* ``normalize_trips``: current trips as the seven-column month-partitioned table.
* ``average_wait_report``: mean whole-minute pickup wait per company and month.
* ``eta_training_export``: one labelled row per completed trip for a wait model.
* ``market_share_report``: each company's percentage of a month's trips.
* ``popular_locations_report``: pickup-zone demand, share, dense rank and
  movement against the previous calendar month.

Each ``*_of`` function takes current trips with derived columns and returns a
DataFrame with no action; the job functions read the tables, write the
published files and return the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.config import ensure_checkpoint_dir, new_output_dir
from ridelake.functions.numbers import round_ratio_half_away
from ridelake.operators.metrics import (
    change,
    count_by_group,
    dense_rank_in_group,
    mean_wait_by_group,
    share_of_total,
    with_previous_month,
)
from ridelake.plans.trips import CURRENT_TRIPS_SQL, completed, current_trips, normalised, round2_sql
from ridelake.sources.sinks import (
    read_partitioned_trips,
    write_partitioned_trips,
    write_report_csv,
    write_sharded_csv,
)


def average_wait_order():
    """Published row order of the average wait report: month, then company, nulls first."""
    return [F.col("year_month").asc_nulls_first(), F.col("company").asc_nulls_first()]


def market_share_order():
    """Published row order of the market share report: month, then company, nulls first."""
    return [F.col("year_month").asc_nulls_first(), F.col("company").asc_nulls_first()]


def popular_order(zone: str = "pickup_zone"):
    """Published row order of a zone report: month, biggest climb first (no change last), then zone."""
    return [
        F.col("year_month").asc_nulls_first(),
        F.col("rank_change").desc_nulls_last(),
        F.col(zone).asc_nulls_first(),
    ]


def average_wait_from_sums(sums: DataFrame) -> DataFrame:
    """Average wait report from per-month wait totals (rounded mean of rounded waits)."""
    return sums.select(
        "company", "year_month", round_ratio_half_away(F.col("wait_sum"), F.col("waits")).alias("wait_minutes")
    )


def average_wait_of(trips: DataFrame) -> DataFrame:
    """company, year_month, wait_minutes: rounded mean of rounded per-trip waits."""
    return mean_wait_by_group(completed(trips), ["company", "year_month"], value="wait_minutes").select(
        "company", "year_month", "wait_minutes"
    )


def eta_training_of(trips: DataFrame) -> DataFrame:
    """company, trip_date, pickup_zone, dropoff_zone, wait_minutes for every completed trip."""
    return completed(trips).select("company", "trip_date", "pickup_zone", "dropoff_zone", "wait_minutes")


def market_share_from_counts(counts: DataFrame) -> DataFrame:
    """Market share report from (company, year_month, trips) counts."""
    return share_of_total(counts, ["year_month"]).select("company", "year_month", "trips", "share")


def market_share_of(trips: DataFrame) -> DataFrame:
    """company, year_month, trips, share of the month's trips in percent."""
    return market_share_from_counts(count_by_group(trips, ["company", "year_month"]))


def zone_demand_of(trips: DataFrame, zone: str = "pickup_zone") -> DataFrame:
    """Zone demand per month with share, dense rank and previous-month movement."""
    return zone_demand_from_counts(count_by_group(trips, ["year_month", zone]), zone)


def zone_demand_from_counts(counts: DataFrame, zone: str = "pickup_zone") -> DataFrame:
    """Zone demand report from (year_month, zone, trips) counts."""
    ranked = dense_rank_in_group(share_of_total(counts, ["year_month"]), ["year_month"])
    moved = with_previous_month(
        ranked, zone, {"share": "prev_month_share", "zone_rank": "prev_month_rank"}
    )
    return moved.select(
        "year_month",
        zone,
        "trips",
        "share",
        "zone_rank",
        "prev_month_share",
        "prev_month_rank",
        change(F.col("share"), F.col("prev_month_share"), 2).alias("share_change"),
        (F.col("prev_month_rank") - F.col("zone_rank")).alias("rank_change"),
    )


def trip_cells_of(trips: DataFrame) -> DataFrame:
    """Trips and integer wait totals per (year_month, company, pickup_zone).

    The three small reports are sums over these cells, so one scan of the
    trips feeds all of them; the cells are bounded by months x companies x zones.
    """
    return trips.groupBy("year_month", "company", "pickup_zone").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count("wait_minutes").alias("waits"),
        F.coalesce(F.sum("wait_minutes"), F.lit(0)).cast("long").alias("wait_sum"),
    )


def reports_from_cells(cells: DataFrame) -> dict[str, DataFrame]:
    """Average wait, market share and pickup-zone reports from trip cells."""
    by_company = cells.groupBy("company", "year_month").agg(
        F.sum("trips").alias("trips"), F.sum("waits").alias("waits"), F.sum("wait_sum").alias("wait_sum")
    )
    by_zone = cells.groupBy("year_month", "pickup_zone").agg(F.sum("trips").alias("trips"))
    return {
        "average_wait": average_wait_from_sums(by_company.where(F.col("waits") > 0)),
        "market_share": market_share_from_counts(by_company.select("company", "year_month", "trips")),
        "popular_locations": zone_demand_from_counts(by_zone, "pickup_zone"),
    }


def popular_locations_of(trips: DataFrame) -> DataFrame:
    """Pickup-zone demand, share, dense rank and previous-calendar-month movement."""
    return zone_demand_of(trips, "pickup_zone")


def _publish_small(df: DataFrame, path: str, order) -> DataFrame:
    """Materialise a small report once, write it as one CSV, return the stored copy."""
    ensure_checkpoint_dir(df.sparkSession)
    stored = df.checkpoint(eager=True)
    write_report_csv(stored, path, order)
    return stored


def normalize_trips(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Overwrite the month-partitioned normalised table from current trips and read it back."""
    out = output_dir or new_output_dir(spark, "normalize_trips")
    path = f"{out}/trips"
    write_partitioned_trips(normalised(current_trips(spark, tables_dir)), path)
    return read_partitioned_trips(spark, path)


def average_wait_report(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Publish the average wait report as one CSV and return it."""
    out = output_dir or new_output_dir(spark, "average_wait_report")
    return _publish_small(average_wait_of(current_trips(spark, tables_dir)), f"{out}/avg_elapsed_by_month", average_wait_order())


def eta_training_export(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None, shards: int = 10
) -> DataFrame:
    """Write the per-trip training rows as at most ``shards`` CSV files and return them."""
    out = output_dir or new_output_dir(spark, "eta_training_export")
    rows = eta_training_of(current_trips(spark, tables_dir))
    write_sharded_csv(rows, f"{out}/elapsed_for_eta_prediction", shards)
    return rows


def market_share_report(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Publish the market share report as one CSV and return it."""
    out = output_dir or new_output_dir(spark, "market_share_report")
    return _publish_small(market_share_of(current_trips(spark, tables_dir)), f"{out}/market_share", market_share_order())


def popular_locations_report(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Publish the pickup-zone report as one CSV and return it."""
    out = output_dir or new_output_dir(spark, "popular_locations_report")
    return _publish_small(popular_locations_of(current_trips(spark, tables_dir)), f"{out}/popular_location", popular_order())


# Reference SQL (DuckDB) over the raw tables, one per job.

NORMALIZE_TRIPS_SQL = CURRENT_TRIPS_SQL + """
SELECT company, trip_date, year_month, pickup_zone, dropoff_zone, request_datetime, on_scene_datetime FROM trips
"""

AVERAGE_WAIT_SQL = CURRENT_TRIPS_SQL + """
SELECT company, year_month, round(avg(wait_minutes)) + 0.0 AS wait_minutes
FROM trips WHERE request_datetime IS NOT NULL AND on_scene_datetime IS NOT NULL
GROUP BY company, year_month
"""

ETA_TRAINING_SQL = CURRENT_TRIPS_SQL + """
SELECT company, trip_date, pickup_zone, dropoff_zone, wait_minutes
FROM trips WHERE request_datetime IS NOT NULL AND on_scene_datetime IS NOT NULL
"""

MARKET_SHARE_SQL = CURRENT_TRIPS_SQL + f"""
, counts AS (SELECT company, year_month, count(*) AS trips FROM trips GROUP BY company, year_month)
SELECT company, year_month, trips,
       {round2_sql("trips / sum(trips) OVER (PARTITION BY year_month) * 100")} AS share
FROM counts
"""


def zone_demand_sql(zone_column: str, zone_name: str) -> str:
    """Reference SQL for the zone demand report over ``zone_column``."""
    return CURRENT_TRIPS_SQL + f"""
, counts AS (SELECT year_month, {zone_column} AS {zone_name}, count(*) AS trips FROM trips GROUP BY 1, 2)
, ranked AS (
  SELECT *, {round2_sql("trips / sum(trips) OVER (PARTITION BY year_month) * 100")} AS share,
         CAST(dense_rank() OVER (PARTITION BY year_month ORDER BY trips DESC) AS BIGINT) AS zone_rank,
         strftime(strptime(year_month || '01', '%Y%m%d') - INTERVAL 1 MONTH, '%Y%m') AS prev_month
  FROM counts)
SELECT c.year_month, c.{zone_name}, c.trips, c.share, c.zone_rank,
       p.share AS prev_month_share, p.zone_rank AS prev_month_rank,
       {round2_sql("c.share - p.share")} AS share_change,
       p.zone_rank - c.zone_rank AS rank_change
FROM ranked c LEFT JOIN ranked p ON p.year_month = c.prev_month AND p.{zone_name} = c.{zone_name}
"""


POPULAR_LOCATIONS_SQL = zone_demand_sql("PULocationID", "pickup_zone")
