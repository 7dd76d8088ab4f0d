"""Trip analyses beyond the published reports.

Every function here takes current trips with derived columns (see
``ridelake.plans.trips``) and aggregates before any window or join, so the
rows that windows, ranks and joins see are bounded by months times keys.
Job functions of ``(spark, tables_dir)`` load current trips and apply them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelake.functions.numbers import round_half_away, round_ratio_half_away, share_percent
from ridelake.functions.trips import COMPANY_BY_LICENSE, hour_of, month_index, month_key_of_index, weekday_of
from ridelake.operators.metrics import (
    change,
    count_by_group,
    dense_rank_in_group,
    mean_wait_by_group,
    share_of_total,
    top_with_ties,
    with_previous_month,
)
from ridelake.operators.percentiles import nearest_rank_percentiles
from ridelake.plans.reports import average_wait_of, market_share_of, zone_demand_of, zone_demand_sql
from ridelake.plans.trips import CURRENT_TRIPS_SQL, completed, current_trips, round2_sql

COMPLETE = "request_datetime IS NOT NULL AND on_scene_datetime IS NOT NULL"


def _money(column: str):
    """A fare column as an exact decimal of its shortest text, so sums do not depend on order."""
    return F.col(column).cast("decimal(24,6)")


def _round_money(value) -> F.Column:
    return F.round(value, 2).cast("double") + F.lit(0.0)


# ---------------------------------------------------------------- waits


def wait_by_zone_month_of(trips: DataFrame) -> DataFrame:
    """Average whole-minute pickup wait per request month and pickup zone."""
    return mean_wait_by_group(completed(trips), ["year_month", "pickup_zone"], "wait_minutes", count_name="trips")


def wait_by_hour_of(trips: DataFrame) -> DataFrame:
    """Average pickup wait per company and wall-clock request hour over all months."""
    rows = completed(trips).withColumn("hour", hour_of(F.col("request_datetime")))
    return mean_wait_by_group(rows, ["company", "hour"], "wait_minutes", count_name="trips")


def exact_wait_percentiles_of(trips: DataFrame) -> DataFrame:
    """Exact nearest-rank median and 90th percentile wait per company and month."""
    return nearest_rank_percentiles(
        completed(trips), ["company", "year_month"], "wait_minutes", {"p50_wait": 0.5, "p90_wait": 0.9}
    )


def daily_trips_of(trips: DataFrame) -> DataFrame:
    """Trips and average pickup wait per calendar day and company."""
    rows = trips.where(F.col("request_datetime").isNotNull())
    return rows.groupBy("trip_date", "company").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count("wait_minutes").alias("waits"),
        round_ratio_half_away(F.sum("wait_minutes"), F.count("wait_minutes")).alias("wait_minutes"),
    )


def rolling_wait_3m_of(trips: DataFrame) -> DataFrame:
    """Trips and mean per-trip wait over this and the two previous calendar months."""
    monthly = completed(trips).groupBy("company", "year_month").agg(
        F.count(F.lit(1)).alias("n"), F.sum("wait_minutes").alias("s")
    )
    idx = month_index(F.col("year_month"))
    w = Window.partitionBy("company").orderBy(idx).rangeBetween(-2, 0)
    n3 = F.when(F.col("year_month").isNull(), F.col("n")).otherwise(F.sum("n").over(w))
    s3 = F.when(F.col("year_month").isNull(), F.col("s")).otherwise(F.sum("s").over(w))
    return monthly.select(
        "company",
        "year_month",
        n3.alias("trips_3m"),
        round_half_away(s3 / n3, 2).alias("wait_3m"),
    )


def wait_outlier_counts_of(trips: DataFrame, long_minutes: int = 60) -> DataFrame:
    """Completed trips, negative waits and waits above ``long_minutes`` per company and month."""
    return completed(trips).groupBy("company", "year_month").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count(F.when(F.col("wait_minutes") < 0, 1)).alias("negative_waits"),
        F.count(F.when(F.col("wait_minutes") > long_minutes, 1)).alias("long_waits"),
    )


def company_wait_gap_of(trips: DataFrame, first: str = "HV0003", second: str = "HV0005") -> DataFrame:
    """Monthly gap between two companies' average waits (Uber minus Lyft by default)."""
    a, b = COMPANY_BY_LICENSE[first], COMPANY_BY_LICENSE[second]
    waits = average_wait_of(trips)
    pivot = waits.groupBy("year_month").agg(
        F.max(F.when(F.col("company") == a, F.col("wait_minutes"))).alias("uber_wait"),
        F.max(F.when(F.col("company") == b, F.col("wait_minutes"))).alias("lyft_wait"),
    )
    return pivot.where(F.col("uber_wait").isNotNull() & F.col("lyft_wait").isNotNull()).select(
        "year_month", "uber_wait", "lyft_wait", (F.col("uber_wait") - F.col("lyft_wait") + F.lit(0.0)).alias("gap")
    )


def wait_and_fare_by_month_of(trips: DataFrame) -> DataFrame:
    """Average wait next to revenue, average fare and average driver pay per company and month."""
    return completed(trips).groupBy("company", "year_month").agg(
        F.count(F.lit(1)).alias("trips"),
        round_ratio_half_away(F.sum("wait_minutes"), F.count("wait_minutes")).alias("wait_minutes"),
        _round_money(F.sum(_money("base_passenger_fare"))).alias("revenue"),
        _round_money(F.avg(_money("base_passenger_fare"))).alias("avg_fare"),
        _round_money(F.avg(_money("driver_pay"))).alias("avg_driver_pay"),
    )


def wait_revenue_correlation_of(trips: DataFrame, min_months: int = 3) -> DataFrame:
    """Pearson correlation across months of a company's mean wait and revenue."""
    monthly = completed(trips).groupBy("company", "year_month").agg(
        (F.sum("wait_minutes") / F.count("wait_minutes")).alias("m"),
        F.sum(_money("base_passenger_fare")).cast("double").alias("r"),
    )
    return monthly.groupBy("company").agg(
        F.count(F.lit(1)).alias("months"),
        F.when(F.count(F.lit(1)) >= min_months, F.corr("m", "r")).alias("correlation"),
    ).select("company", "months", F.when(~F.isnan("correlation"), F.col("correlation")).alias("correlation"))


# ---------------------------------------------------------------- demand


def dropoff_popular_locations_of(trips: DataFrame) -> DataFrame:
    """Drop-off zone demand, share, rank and month-over-month movement."""
    return zone_demand_of(trips, "dropoff_zone")


def od_pair_top10_of(trips: DataFrame, n: int = 10) -> DataFrame:
    """The ten busiest pickup-to-drop-off pairs per month, ties at the edge kept."""
    rows = trips.where(
        F.col("year_month").isNotNull() & F.col("pickup_zone").isNotNull() & F.col("dropoff_zone").isNotNull()
    )
    pairs = count_by_group(rows, ["year_month", "pickup_zone", "dropoff_zone"])
    return top_with_ties(pairs, ["year_month"], [F.desc("trips")], n, "pair_rank")


def company_share_by_zone_of(trips: DataFrame) -> DataFrame:
    """Each company's share of the trips of a pickup zone in a month."""
    counts = count_by_group(trips, ["year_month", "pickup_zone", "company"])
    return share_of_total(counts, ["year_month", "pickup_zone"])


def market_share_change_of(trips: DataFrame) -> DataFrame:
    """Month-over-month change of each company's market share."""
    shares = with_previous_month(market_share_of(trips), "company", {"share": "prev_month_share"})
    return shares.select(
        "company",
        "year_month",
        "trips",
        "share",
        "prev_month_share",
        change(F.col("share"), F.col("prev_month_share"), 2).alias("share_change"),
    )


def rising_zones_top10_of(trips: DataFrame, n: int = 10) -> DataFrame:
    """Pickup zones that climbed most in rank each month."""
    moved = zone_demand_of(trips, "pickup_zone").where(F.col("rank_change").isNotNull())
    top = top_with_ties(moved, ["year_month"], [F.desc("rank_change")], n, "rise_rank")
    return top.select("year_month", "pickup_zone", "zone_rank", "prev_month_rank", "rank_change", "rise_rank")


def year_to_date_trips_of(trips: DataFrame) -> DataFrame:
    """Cumulative trips per company within each calendar year."""
    counts = count_by_group(trips.where(F.col("year_month").isNotNull()), ["company", "year_month"])
    w = (
        Window.partitionBy("company", F.substring("year_month", 1, 4))
        .orderBy("year_month")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return counts.withColumn("ytd_trips", F.sum("trips").over(w))


def weekday_hour_demand_of(trips: DataFrame) -> DataFrame:
    """Trips by ISO weekday and hour of request, with share of all trips."""
    rows = trips.where(F.col("request_datetime").isNotNull()).select(
        weekday_of(F.col("request_datetime")).alias("weekday"), hour_of(F.col("request_datetime")).alias("hour")
    )
    counts = count_by_group(rows, ["weekday", "hour"])
    # At most 7 x 24 rows reach this single-partition window.
    total = F.sum("trips").over(Window.partitionBy(F.lit(1)))
    return counts.withColumn("share", share_percent(F.col("trips"), total))


def yearly_summary_of(trips: DataFrame) -> DataFrame:
    """Trips, share of the year, average wait and active pickup zones per year and company."""
    rows = trips.where(F.col("request_datetime").isNotNull()).withColumn("year", F.year("request_datetime"))
    per = rows.groupBy("year", "company").agg(
        F.count(F.lit(1)).alias("trips"),
        round_ratio_half_away(F.sum("wait_minutes"), F.count("wait_minutes")).alias("wait_minutes"),
        F.countDistinct("pickup_zone").alias("active_zones"),
    )
    return share_of_total(per, ["year"]).select("year", "company", "trips", "share", "wait_minutes", "active_zones")


def vanished_zones_of(trips: DataFrame) -> DataFrame:
    """Zones with trips in the previous calendar month and none in this one."""
    counts = count_by_group(trips.where(F.col("year_month").isNotNull()), ["year_month", "pickup_zone"])
    ranked = dense_rank_in_group(counts, ["year_month"], name="prev_rank")
    months = counts.select("year_month").distinct()
    following = month_key_of_index(month_index(F.col("year_month")) + 1)
    candidates = ranked.where(F.col("pickup_zone").isNotNull()).select(
        following.alias("year_month"), "pickup_zone", F.col("trips").alias("prev_trips"), "prev_rank"
    )
    present = counts.where(F.col("pickup_zone").isNotNull()).select("year_month", "pickup_zone")
    return (
        candidates.join(months, "year_month", "left_semi")
        .join(present, ["year_month", "pickup_zone"], "left_anti")
        .select("year_month", "pickup_zone", "prev_trips", "prev_rank")
    )


def zone_activity_span_of(trips: DataFrame) -> DataFrame:
    """First and last active month, active months and trips per pickup zone."""
    rows = trips.where(F.col("year_month").isNotNull() & F.col("pickup_zone").isNotNull())
    per_month = count_by_group(rows, ["pickup_zone", "year_month"])
    return per_month.groupBy("pickup_zone").agg(
        F.min("year_month").alias("first_month"),
        F.max("year_month").alias("last_month"),
        F.count(F.lit(1)).alias("active_months"),
        F.sum("trips").alias("trips"),
    )


def zone_wait_change_of(trips: DataFrame) -> DataFrame:
    """Average wait per pickup zone and month with the same zone's previous-calendar-month wait."""
    waits = wait_by_zone_month_of(trips)
    moved = with_previous_month(waits, "pickup_zone", {"wait_minutes": "prev_month_wait"})
    return moved.select(
        "year_month",
        "pickup_zone",
        "trips",
        "wait_minutes",
        "prev_month_wait",
        (F.col("wait_minutes") - F.col("prev_month_wait") + F.lit(0.0)).alias("wait_change"),
    )


def request_match_rates_of(trips: DataFrame) -> DataFrame:
    """Shared-ride and wheelchair-accessible requests and how many were matched, per company and month."""
    yes = F.lit("Y")

    def rate(matched, requested):
        return F.when(requested > 0, share_percent(matched, requested))

    per = trips.groupBy("company", "year_month").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count(F.when(F.col("shared_request_flag") == yes, 1)).alias("shared_requests"),
        F.count(F.when((F.col("shared_request_flag") == yes) & (F.col("shared_match_flag") == yes), 1)).alias("shared_matched"),
        F.count(F.when(F.col("wav_request_flag") == yes, 1)).alias("wav_requests"),
        F.count(F.when((F.col("wav_request_flag") == yes) & (F.col("wav_match_flag") == yes), 1)).alias("wav_matched"),
    )
    return per.select(
        "company",
        "year_month",
        "trips",
        "shared_requests",
        "shared_matched",
        rate(F.col("shared_matched"), F.col("shared_requests")).alias("shared_match_rate"),
        "wav_requests",
        "wav_matched",
        rate(F.col("wav_matched"), F.col("wav_requests")).alias("wav_match_rate"),
    )


# ---------------------------------------------------------------- jobs


def wait_by_zone_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average whole-minute pickup wait per request month and pickup zone."""
    return wait_by_zone_month_of(current_trips(spark, tables_dir)).select(
        "year_month", "pickup_zone", "trips", "wait_minutes"
    )


def wait_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average pickup wait per company and wall-clock request hour over all months."""
    return wait_by_hour_of(current_trips(spark, tables_dir)).select("company", "hour", "trips", "wait_minutes")


def exact_wait_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact nearest-rank median and 90th percentile wait per company and month."""
    return exact_wait_percentiles_of(current_trips(spark, tables_dir)).select(
        "company", "year_month", "n", "p50_wait", "p90_wait"
    )


def dropoff_popular_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop-off zone demand, share, rank and month-over-month movement."""
    return dropoff_popular_locations_of(current_trips(spark, tables_dir))


def od_pair_top10(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten busiest pickup-to-drop-off pairs per month, ties at the edge kept."""
    return od_pair_top10_of(current_trips(spark, tables_dir)).select(
        "year_month", "pickup_zone", "dropoff_zone", "trips", "pair_rank"
    )


def company_share_by_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each company's share of the trips of a pickup zone in a month."""
    return company_share_by_zone_of(current_trips(spark, tables_dir)).select(
        "year_month", "pickup_zone", "company", "trips", "share"
    )


def market_share_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month-over-month change of each company's market share."""
    return market_share_change_of(current_trips(spark, tables_dir))


def daily_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips and average pickup wait per calendar day and company."""
    return daily_trips_of(current_trips(spark, tables_dir)).select(
        "trip_date", "company", "trips", "waits", "wait_minutes"
    )


def rising_zones_top10(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pickup zones that climbed most in rank each month."""
    return rising_zones_top10_of(current_trips(spark, tables_dir))


def rolling_wait_3m(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three-calendar-month rolling mean of per-trip waits per company."""
    return rolling_wait_3m_of(current_trips(spark, tables_dir))


def year_to_date_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cumulative trips per company within each calendar year."""
    return year_to_date_trips_of(current_trips(spark, tables_dir)).select(
        "company", "year_month", "trips", "ytd_trips"
    )


def weekday_hour_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips by ISO weekday and hour of request, with share of all trips."""
    return weekday_hour_demand_of(current_trips(spark, tables_dir)).select("weekday", "hour", "trips", "share")


def wait_and_fare_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average wait next to revenue, average fare and average driver pay per company and month."""
    return wait_and_fare_by_month_of(current_trips(spark, tables_dir)).select(
        "company", "year_month", "trips", "wait_minutes", "revenue", "avg_fare", "avg_driver_pay"
    )


def wait_revenue_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlation across months of a company's mean wait and revenue."""
    return wait_revenue_correlation_of(current_trips(spark, tables_dir))


def company_wait_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly gap between Uber's and Lyft's average pickup waits."""
    return company_wait_gap_of(current_trips(spark, tables_dir))


def yearly_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips, share of the year, average wait and active pickup zones per year and company."""
    return yearly_summary_of(current_trips(spark, tables_dir))


def vanished_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pickup zones that had trips last calendar month and none this month."""
    return vanished_zones_of(current_trips(spark, tables_dir))


def zone_activity_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last active month, active months and trips per pickup zone."""
    return zone_activity_span_of(current_trips(spark, tables_dir)).select(
        "pickup_zone", "first_month", "last_month", "active_months", "trips"
    )


def zone_wait_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month-over-month change of each pickup zone's average wait."""
    return zone_wait_change_of(current_trips(spark, tables_dir))


def request_match_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shared-ride and wheelchair-accessible request match rates per company and month."""
    return request_match_rates_of(current_trips(spark, tables_dir))


# ---------------------------------------------------------------- reference SQL (DuckDB)

WAIT_BY_ZONE_MONTH_SQL = CURRENT_TRIPS_SQL + f"""
SELECT year_month, pickup_zone, count(*) AS trips, round(avg(wait_minutes)) + 0.0 AS wait_minutes
FROM trips WHERE {COMPLETE} GROUP BY 1, 2
"""

WAIT_BY_HOUR_SQL = CURRENT_TRIPS_SQL + f"""
SELECT company, CAST(hour(request_datetime) AS INTEGER) AS hour, count(*) AS trips,
       round(avg(wait_minutes)) + 0.0 AS wait_minutes
FROM trips WHERE {COMPLETE} GROUP BY 1, 2
"""

EXACT_WAIT_PERCENTILES_SQL = CURRENT_TRIPS_SQL + f"""
, h AS (SELECT company, year_month, wait_minutes AS w, count(*) AS c FROM trips WHERE {COMPLETE} GROUP BY ALL)
, cum AS (SELECT *, sum(c) OVER (PARTITION BY company, year_month ORDER BY w) AS cum,
                 sum(c) OVER (PARTITION BY company, year_month) AS n FROM h)
SELECT company, year_month, CAST(max(n) AS BIGINT) AS n,
       min(w) FILTER (WHERE cum * 2 >= n) AS p50_wait,
       min(w) FILTER (WHERE cum * 10 >= n * 9) AS p90_wait
FROM cum GROUP BY ALL
"""

DROPOFF_POPULAR_LOCATIONS_SQL = zone_demand_sql("DOLocationID", "dropoff_zone")

OD_PAIR_TOP10_SQL = CURRENT_TRIPS_SQL + """
, pairs AS (SELECT year_month, pickup_zone, dropoff_zone, count(*) AS trips FROM trips
            WHERE year_month IS NOT NULL AND pickup_zone IS NOT NULL AND dropoff_zone IS NOT NULL GROUP BY ALL)
SELECT * FROM (SELECT *, CAST(rank() OVER (PARTITION BY year_month ORDER BY trips DESC) AS INTEGER) AS pair_rank FROM pairs)
WHERE pair_rank <= 10
"""

COMPANY_SHARE_BY_ZONE_SQL = CURRENT_TRIPS_SQL + f"""
, c AS (SELECT year_month, pickup_zone, company, count(*) AS trips FROM trips GROUP BY ALL)
SELECT *, {round2_sql("trips / sum(trips) OVER (PARTITION BY year_month, pickup_zone) * 100")} AS share FROM c
"""

MARKET_SHARE_CHANGE_SQL = CURRENT_TRIPS_SQL + f"""
, c AS (SELECT company, year_month, count(*) AS trips FROM trips GROUP BY ALL)
, s AS (SELECT *, {round2_sql("trips / sum(trips) OVER (PARTITION BY year_month) * 100")} AS share,
               strftime(strptime(year_month || '01', '%Y%m%d') - INTERVAL 1 MONTH, '%Y%m') AS prev_month FROM c)
SELECT a.company, a.year_month, a.trips, a.share, b.share AS prev_month_share,
       {round2_sql("a.share - b.share")} AS share_change
FROM s a LEFT JOIN s b ON b.company = a.company AND b.year_month = a.prev_month
"""

DAILY_TRIPS_SQL = CURRENT_TRIPS_SQL + """
SELECT trip_date, company, count(*) AS trips, count(wait_minutes) AS waits,
       round(avg(wait_minutes)) + 0.0 AS wait_minutes
FROM trips WHERE request_datetime IS NOT NULL GROUP BY 1, 2
"""

RISING_ZONES_TOP10_SQL = """
WITH pop AS (""" + zone_demand_sql("PULocationID", "pickup_zone") + """)
SELECT * FROM (
  SELECT year_month, pickup_zone, zone_rank, prev_month_rank, rank_change,
         CAST(rank() OVER (PARTITION BY year_month ORDER BY rank_change DESC) AS INTEGER) AS rise_rank
  FROM pop WHERE rank_change IS NOT NULL)
WHERE rise_rank <= 10
"""

ROLLING_WAIT_3M_SQL = CURRENT_TRIPS_SQL + f"""
, m AS (SELECT company, year_month, count(*) AS n, sum(wait_minutes) AS s FROM trips WHERE {COMPLETE} GROUP BY ALL)
, k AS (SELECT *, CAST(substr(year_month, 1, 4) AS INTEGER) * 12 + CAST(substr(year_month, 5, 2) AS INTEGER) AS idx FROM m)
SELECT a.company, a.year_month, CAST(sum(b.n) AS BIGINT) AS trips_3m, {round2_sql("sum(b.s) / sum(b.n)")} AS wait_3m
FROM k a JOIN k b ON a.company IS NOT DISTINCT FROM b.company
  AND ((a.idx IS NULL AND b.idx IS NULL) OR (b.idx BETWEEN a.idx - 2 AND a.idx))
GROUP BY a.company, a.year_month
"""

YEAR_TO_DATE_TRIPS_SQL = CURRENT_TRIPS_SQL + """
, c AS (SELECT company, year_month, count(*) AS trips FROM trips WHERE year_month IS NOT NULL GROUP BY ALL)
SELECT *, CAST(sum(trips) OVER (PARTITION BY company, substr(year_month, 1, 4) ORDER BY year_month) AS BIGINT) AS ytd_trips FROM c
"""

WEEKDAY_HOUR_DEMAND_SQL = CURRENT_TRIPS_SQL + f"""
, c AS (SELECT CAST(isodow(request_datetime) AS INTEGER) AS weekday, CAST(hour(request_datetime) AS INTEGER) AS hour,
               count(*) AS trips FROM trips WHERE request_datetime IS NOT NULL GROUP BY ALL)
SELECT *, {round2_sql("trips / sum(trips) OVER () * 100")} AS share FROM c
"""

WAIT_AND_FARE_BY_MONTH_SQL = CURRENT_TRIPS_SQL + f"""
SELECT company, year_month, count(*) AS trips, round(avg(wait_minutes)) + 0.0 AS wait_minutes,
       round(sum(CAST(base_passenger_fare AS DECIMAL(24,6))), 2)::DOUBLE + 0.0 AS revenue,
       {round2_sql("avg(CAST(base_passenger_fare AS DECIMAL(24,6)))")} AS avg_fare,
       {round2_sql("avg(CAST(driver_pay AS DECIMAL(24,6)))")} AS avg_driver_pay
FROM trips WHERE {COMPLETE} GROUP BY 1, 2
"""

WAIT_REVENUE_CORRELATION_SQL = CURRENT_TRIPS_SQL + f"""
, m AS (SELECT company, year_month, avg(wait_minutes) AS m, sum(base_passenger_fare) AS r
        FROM trips WHERE {COMPLETE} GROUP BY ALL)
SELECT company, count(*) AS months,
       CASE WHEN count(*) >= 3 AND stddev_pop(m) > 0 AND stddev_pop(r) > 0 THEN corr(m, r) END AS correlation
FROM m GROUP BY company
"""

COMPANY_WAIT_GAP_SQL = CURRENT_TRIPS_SQL + f"""
, w AS (SELECT company, year_month, round(avg(wait_minutes)) + 0.0 AS wait FROM trips WHERE {COMPLETE} GROUP BY ALL)
SELECT u.year_month, u.wait AS uber_wait, l.wait AS lyft_wait, u.wait - l.wait + 0.0 AS gap
FROM w u JOIN w l ON u.year_month IS NOT DISTINCT FROM l.year_month
WHERE u.company = 'Uber' AND l.company = 'Lyft'
"""

YEARLY_SUMMARY_SQL = CURRENT_TRIPS_SQL + f"""
, y AS (SELECT CAST(year(request_datetime) AS INTEGER) AS year, company, count(*) AS trips,
               round(avg(wait_minutes)) + 0.0 AS wait_minutes, count(DISTINCT pickup_zone) AS active_zones
        FROM trips WHERE request_datetime IS NOT NULL GROUP BY ALL)
SELECT year, company, trips, {round2_sql("trips / sum(trips) OVER (PARTITION BY year) * 100")} AS share,
       wait_minutes, active_zones FROM y
"""

VANISHED_ZONES_SQL = CURRENT_TRIPS_SQL + """
, c AS (SELECT year_month, pickup_zone, count(*) AS trips FROM trips WHERE year_month IS NOT NULL GROUP BY ALL)
, r AS (SELECT *, CAST(dense_rank() OVER (PARTITION BY year_month ORDER BY trips DESC) AS BIGINT) AS prev_rank,
               strftime(strptime(year_month || '01', '%Y%m%d') + INTERVAL 1 MONTH, '%Y%m') AS next_month FROM c)
SELECT r.next_month AS year_month, r.pickup_zone, r.trips AS prev_trips, r.prev_rank FROM r
WHERE r.pickup_zone IS NOT NULL
  AND r.next_month IN (SELECT year_month FROM c)
  AND NOT EXISTS (SELECT 1 FROM c x WHERE x.year_month = r.next_month AND x.pickup_zone = r.pickup_zone)
"""

ZONE_ACTIVITY_SPAN_SQL = CURRENT_TRIPS_SQL + """
SELECT pickup_zone, min(year_month) AS first_month, max(year_month) AS last_month,
       count(DISTINCT year_month) AS active_months, count(*) AS trips
FROM trips WHERE year_month IS NOT NULL AND pickup_zone IS NOT NULL GROUP BY pickup_zone
"""

ZONE_WAIT_CHANGE_SQL = CURRENT_TRIPS_SQL + f"""
, w AS (SELECT year_month, pickup_zone, count(*) AS trips, round(avg(wait_minutes)) + 0.0 AS wait_minutes,
               strftime(strptime(year_month || '01', '%Y%m%d') - INTERVAL 1 MONTH, '%Y%m') AS prev_month
        FROM trips WHERE {COMPLETE} GROUP BY 1, 2)
SELECT a.year_month, a.pickup_zone, a.trips, a.wait_minutes, b.wait_minutes AS prev_month_wait,
       a.wait_minutes - b.wait_minutes + 0.0 AS wait_change
FROM w a LEFT JOIN w b ON b.pickup_zone = a.pickup_zone AND b.year_month = a.prev_month
"""

REQUEST_MATCH_RATES_SQL = CURRENT_TRIPS_SQL + f"""
, r AS (SELECT company, year_month, count(*) AS trips,
               count(*) FILTER (WHERE shared_request_flag = 'Y') AS shared_requests,
               count(*) FILTER (WHERE shared_request_flag = 'Y' AND shared_match_flag = 'Y') AS shared_matched,
               count(*) FILTER (WHERE wav_request_flag = 'Y') AS wav_requests,
               count(*) FILTER (WHERE wav_request_flag = 'Y' AND wav_match_flag = 'Y') AS wav_matched
        FROM trips GROUP BY 1, 2)
SELECT company, year_month, trips, shared_requests, shared_matched,
       CASE WHEN shared_requests > 0 THEN {round2_sql("shared_matched / shared_requests * 100")} END AS shared_match_rate,
       wav_requests, wav_matched,
       CASE WHEN wav_requests > 0 THEN {round2_sql("wav_matched / wav_requests * 100")} END AS wav_match_rate
FROM r
"""
