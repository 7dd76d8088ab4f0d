"""Loading current trips with their derived columns.

``current_trips`` returns raw columns of the latest delivery of every file
plus the derived trip columns.  Jobs select what they need and Catalyst prunes
the scan to those columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.functions.trips import company, month_key, trip_date, wait_minutes
from ridelake.operators.deliveries import current_rows
from ridelake.schemas import NORMALISED_COLUMNS
from ridelake.sources.tables import trip_records


def with_trip_columns(raw: DataFrame) -> DataFrame:
    """Add company, trip_date, year_month, pickup/drop-off zone and the whole-minute wait."""
    return raw.select(
        "*",
        company(F.col("hvfhs_license_num")).alias("company"),
        trip_date(F.col("request_datetime")).alias("trip_date"),
        month_key(F.col("request_datetime")).alias("year_month"),
        F.col("PULocationID").alias("pickup_zone"),
        F.col("DOLocationID").alias("dropoff_zone"),
        wait_minutes(F.col("request_datetime"), F.col("on_scene_datetime")).alias("wait_minutes"),
    )


def current_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current trips (latest delivery per file, repeated rows kept) with derived columns."""
    return with_trip_columns(current_rows(trip_records(spark, tables_dir)))


def normalised(trips: DataFrame) -> DataFrame:
    """The seven columns of the normalised trip table."""
    return trips.select(*NORMALISED_COLUMNS)


def completed(trips: DataFrame) -> DataFrame:
    """Trips with both the request and the on-scene time."""
    return trips.where(F.col("request_datetime").isNotNull() & F.col("on_scene_datetime").isNotNull())


# Reference SQL (DuckDB) for the current trips and their derived columns, used
# as the opening of each job's reference query; ``round2_sql`` below writes
# the 2-decimal rounding of a value's shortest decimal text.
CURRENT_TRIPS_SQL = """
WITH latest AS (
  SELECT source_file, max(landed_at) AS landed_at FROM trip_records GROUP BY source_file
), cur AS (
  SELECT t.* FROM trip_records t
  SEMI JOIN latest l ON t.source_file = l.source_file AND t.landed_at = l.landed_at
), trips AS (
  SELECT *,
    CASE hvfhs_license_num WHEN 'HV0002' THEN 'Juno' WHEN 'HV0003' THEN 'Uber'
                           WHEN 'HV0004' THEN 'Via' WHEN 'HV0005' THEN 'Lyft' END AS company,
    CAST(request_datetime AS DATE) AS trip_date,
    strftime(request_datetime, '%Y%m') AS year_month,
    PULocationID AS pickup_zone,
    DOLocationID AS dropoff_zone,
    round((floor(epoch(on_scene_datetime)) - floor(epoch(request_datetime))) / 60.0) + 0.0 AS wait_minutes
  FROM cur
)
"""


def round2_sql(expr: str) -> str:
    """DuckDB text that rounds ``expr``'s shortest decimal text to 2 places, half away from zero."""
    return f"(round(CAST(CAST({expr} AS VARCHAR) AS DECIMAL(38,20)), 2)::DOUBLE + 0.0)"
