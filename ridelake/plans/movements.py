"""How figures move: market share by pickup zone, reports as later files landed, rides under way over a day.

Every function aggregates trips before any window or join, and windows run
over the aggregated rows only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelake.functions.numbers import round_ratio_half_away
from ridelake.functions.trips import month_index, month_key_of_index
from ridelake.plans.trips import CURRENT_TRIPS_SQL, current_trips, with_trip_columns
from ridelake.sources.tables import trip_records


def share_change_by_zone_of(trips: DataFrame) -> DataFrame:
    """Points of market share that each company won or lost in each pickup zone since the month before.

    The points of a company's zones add up to the change of its share.  Months
    without trips in the month before are left out.
    """
    cells = trips.where(F.col("year_month").isNotNull()).groupBy("year_month", "company", "pickup_zone").count()
    month, none = month_index(F.col("year_month")), F.lit(0).cast("bigint")
    this_month = cells.select(month.alias("month"), "company", "pickup_zone", F.col("count").alias("trips"), none.alias("prev_trips"))
    next_month = cells.select((month + 1).alias("month"), "company", "pickup_zone", none.alias("trips"), F.col("count").alias("prev_trips"))
    both = this_month.union(next_month).groupBy("month", "company", "pickup_zone").agg(
        F.sum("trips").alias("trips"), F.sum("prev_trips").alias("prev_trips")
    )
    whole = Window.partitionBy("month")
    totals = both.withColumn("total", F.sum("trips").over(whole)).withColumn("prev_total", F.sum("prev_trips").over(whole))
    points = F.col("trips") / F.col("total") * 100 - F.col("prev_trips") / F.col("prev_total") * 100
    return totals.where("total > 0 AND prev_total > 0").select(
        month_key_of_index(F.col("month")).alias("year_month"),
        "company", "pickup_zone", "trips", "prev_trips", points.alias("points_change"),
    )


def report_revisions_of(deliveries: DataFrame) -> DataFrame:
    """Monthly trips and average wait of each company before and after every landing that revised them.

    ``deliveries`` holds the trips of all deliveries.  A delivery adds its own
    counts and takes away those of the delivery it replaces, so the figures at
    any landing time are running sums.  First appearances are no revisions.
    """
    sums = ["trips", "waits", "wait_sum"]
    cells = deliveries.groupBy("source_file", "landed_at", "company", "year_month").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count("wait_minutes").alias("waits"),
        F.coalesce(F.sum("wait_minutes"), F.lit(0.0)).cast("bigint").alias("wait_sum"),
    )
    of_file = Window.partitionBy("source_file").orderBy("landed_at")
    replaced = (
        deliveries.select("source_file", "landed_at").distinct()
        .withColumn("replaced_at", F.lead("landed_at").over(of_file))
        .where(F.col("replaced_at").isNotNull())
    )
    added = cells.select("landed_at", "company", "year_month", *sums)
    removed = cells.join(replaced, ["source_file", "landed_at"]).select(
        F.col("replaced_at").alias("landed_at"), "company", "year_month", *(-F.col(c) for c in sums)
    )
    steps = added.union(removed).groupBy("landed_at", "company", "year_month").agg(*(F.sum(c).alias(c) for c in sums))
    upto = Window.partitionBy("company", "year_month").orderBy("landed_at")
    figures = steps.select("landed_at", "company", "year_month", *(F.sum(c).over(upto).alias(c) for c in sums))
    wait = F.when(F.col("waits") > 0, round_ratio_half_away(F.col("wait_sum"), F.col("waits")))
    figures = figures.withColumn("wait_minutes", wait)
    before = upto.rowsBetween(Window.unboundedPreceding, -1)
    compared = figures.select(
        "landed_at", "company", "year_month",
        F.lag("trips").over(upto).alias("prev_trips"), "trips",
        F.lag("wait_minutes").over(upto).alias("prev_wait_minutes"), "wait_minutes",
        F.max("trips").over(before).alias("most_before"),
    )
    same = F.col("prev_trips").eqNullSafe(F.col("trips")) & F.col("prev_wait_minutes").eqNullSafe(F.col("wait_minutes"))
    return compared.where((F.col("most_before") > 0) & ~same).drop("most_before")


def peak_active_rides_of(trips: DataFrame) -> DataFrame:
    """Per company and day with pickups: pickups, the most rides under way at once, and when that was first reached.

    Pickups and drop-offs are counted per moment.  Running sums are taken within
    each hour and start from the sum of all hours before, so no task orders a
    company's whole history.
    """
    rides = trips.where(F.col("dropoff_datetime") > F.col("pickup_datetime"))
    none = F.lit(0).cast("bigint")
    starts = rides.groupBy("company", F.col("pickup_datetime").alias("at")).agg(F.count(F.lit(1)).alias("rides"))
    starts = starts.select("company", "at", F.col("rides").alias("step"), "rides")
    ends = rides.groupBy("company", F.col("dropoff_datetime").alias("at")).count()
    ends = ends.select("company", "at", (-F.col("count")).alias("step"), none.alias("rides"))
    midnights = starts.select("company", F.to_date("at").cast("timestamp_ntz").alias("at")).distinct()
    midnights = midnights.select("company", "at", none.alias("step"), none.alias("rides"))
    moments = starts.union(ends).union(midnights).groupBy("company", "at").agg(
        F.sum("step").alias("step"), F.sum("rides").alias("rides")
    ).withColumn("ride_date", F.to_date("at")).withColumn("hour", F.hour("at"))
    hours = moments.groupBy("company", "ride_date", "hour").agg(F.sum("step").alias("step"))
    earlier = Window.partitionBy("company").orderBy("ride_date", "hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = hours.select("company", "ride_date", "hour", F.coalesce(F.sum("step").over(earlier), none).alias("carried"))
    same = [F.col(f"m.{c}").eqNullSafe(F.col(f"c.{c}")) for c in ("company", "ride_date", "hour")]
    joined = moments.alias("m").join(carried.alias("c"), same).select("m.*", "c.carried")
    within = Window.partitionBy("company", "ride_date", "hour").orderBy("at")
    active = joined.withColumn("active", F.col("carried") + F.sum("step").over(within))
    return active.groupBy("company", "ride_date").agg(
        F.sum("rides").alias("rides"),
        F.max("active").alias("peak_rides"),
        F.min_by("at", F.struct(-F.col("active"), F.col("at"))).alias("peak_at"),
    ).where("rides > 0")


def share_change_by_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each company's monthly gain or loss of market share by pickup zone."""
    return share_change_by_zone_of(current_trips(spark, tables_dir))


def report_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How later trip files and re-deliveries revised each company's monthly figures."""
    return report_revisions_of(with_trip_columns(trip_records(spark, tables_dir)))


def peak_active_rides(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most rides each company had under way at one moment of each day."""
    return peak_active_rides_of(current_trips(spark, tables_dir))


# Reference SQL (DuckDB)

SHARE_CHANGE_BY_ZONE_SQL = CURRENT_TRIPS_SQL + """
, c AS (SELECT CAST(date_trunc('month', request_datetime) AS DATE) AS m, company, pickup_zone AS z, count(*) AS n
        FROM trips WHERE request_datetime IS NOT NULL GROUP BY ALL)
, t AS (SELECT m, sum(n) AS total FROM c GROUP BY m)
, p AS (SELECT t.m, t.total, b.m AS bm, b.total AS before FROM t JOIN t b ON b.m = t.m - INTERVAL 1 MONTH)
, k AS (SELECT DISTINCT p.*, company, z FROM p JOIN c ON c.m IN (p.m, p.bm))
SELECT strftime(k.m, '%Y%m') AS year_month, k.company, k.z AS pickup_zone, coalesce(a.n, 0) AS trips,
       coalesce(b.n, 0) AS prev_trips, coalesce(a.n, 0) / k.total * 100 - coalesce(b.n, 0) / k.before * 100 AS points_change
FROM k LEFT JOIN c a ON a.m = k.m AND a.company IS NOT DISTINCT FROM k.company AND a.z IS NOT DISTINCT FROM k.z
       LEFT JOIN c b ON b.m = k.bm AND b.company IS NOT DISTINCT FROM k.company AND b.z IS NOT DISTINCT FROM k.z
"""

# Recomputes all figures at every landing time.
REPORT_REVISIONS_SQL = """
WITH cells AS (
  SELECT source_file, landed_at, strftime(request_datetime, '%Y%m') AS ym,
         CASE hvfhs_license_num WHEN 'HV0002' THEN 'Juno' WHEN 'HV0003' THEN 'Uber'
                                WHEN 'HV0004' THEN 'Via' WHEN 'HV0005' THEN 'Lyft' END AS company,
         count(*) AS n, count(w) AS waits, sum(w) AS wait_sum
  FROM (SELECT *, round((floor(epoch(on_scene_datetime)) - floor(epoch(request_datetime))) / 60.0) AS w FROM trip_records)
  GROUP BY ALL),
d AS (SELECT DISTINCT source_file, landed_at FROM cells),
t AS (SELECT DISTINCT landed_at AS t FROM cells),
cur AS (SELECT t, source_file, max(landed_at) AS landed_at FROM t JOIN d ON landed_at <= t GROUP BY ALL),
fig AS (SELECT t, company, ym, sum(n) AS n, round(sum(wait_sum) / nullif(sum(waits), 0)) + 0.0 AS wait
        FROM cur JOIN cells USING (source_file, landed_at) GROUP BY ALL),
grid AS (SELECT t.t, g.company, g.ym, coalesce(fig.n, 0) AS n, fig.wait
         FROM t CROSS JOIN (SELECT DISTINCT company, ym FROM cells) g
         LEFT JOIN fig ON fig.t = t.t AND fig.company IS NOT DISTINCT FROM g.company AND fig.ym IS NOT DISTINCT FROM g.ym),
steps AS (SELECT *, lag(n) OVER w AS pn, lag(wait) OVER w AS pw,
                 max(n) OVER (PARTITION BY company, ym ORDER BY t ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS most
          FROM grid WINDOW w AS (PARTITION BY company, ym ORDER BY t))
SELECT t AS landed_at, company, ym AS year_month, pn::BIGINT AS prev_trips, n::BIGINT AS trips,
       pw AS prev_wait_minutes, wait AS wait_minutes
FROM steps WHERE most > 0 AND (pn IS DISTINCT FROM n OR pw IS DISTINCT FROM wait)
"""

# Counts the rides under way at every pickup and every midnight.
PEAK_ACTIVE_RIDES_SQL = CURRENT_TRIPS_SQL + """
, r AS (SELECT coalesce(company, '') AS c, pickup_datetime AS s, dropoff_datetime AS e
        FROM trips WHERE dropoff_datetime > pickup_datetime)
, days AS (SELECT c, CAST(s AS DATE) AS d, count(*) AS rides FROM r GROUP BY ALL)
, m AS (SELECT DISTINCT c, s AS at FROM r UNION SELECT c, CAST(d AS TIMESTAMP) FROM days)
, begun AS (SELECT c, s AS at, sum(count(*)) OVER (PARTITION BY c ORDER BY s) AS n FROM r GROUP BY c, s)
, ended AS (SELECT c, e AS at, sum(count(*)) OVER (PARTITION BY c ORDER BY e) AS n FROM r GROUP BY c, e)
, a AS (SELECT m.c, m.at, coalesce(begun.n, 0) - coalesce(ended.n, 0) AS n
        FROM m ASOF LEFT JOIN begun ON m.c = begun.c AND m.at >= begun.at
               ASOF LEFT JOIN ended ON m.c = ended.c AND m.at >= ended.at)
SELECT nullif(days.c, '') AS company, d AS ride_date, rides, max(n)::BIGINT AS peak_rides, arg_min(a.at, row(-n, a.at)) AS peak_at
FROM days JOIN a ON a.c = days.c AND CAST(a.at AS DATE) = d GROUP BY days.c, d, rides
"""
