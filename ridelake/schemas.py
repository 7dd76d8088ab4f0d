"""Declared schemas of the input and output tables.

Reading with a declared schema keeps timestamps wall-clock (``timestamp_ntz``),
keeps ``year_month`` text when a month-partitioned table is read back, and
tolerates files whose integer widths differ.
"""

from pyspark.sql.types import (
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _fields(*pairs):
    return StructType([StructField(name, kind, True) for name, kind in pairs])


TRIP_RECORDS = _fields(
    ("hvfhs_license_num", StringType()),
    ("dispatching_base_num", StringType()),
    ("originating_base_num", StringType()),
    ("request_datetime", TimestampNTZType()),
    ("on_scene_datetime", TimestampNTZType()),
    ("pickup_datetime", TimestampNTZType()),
    ("dropoff_datetime", TimestampNTZType()),
    ("PULocationID", LongType()),
    ("DOLocationID", LongType()),
    ("trip_miles", DoubleType()),
    ("trip_time", LongType()),
    ("base_passenger_fare", DoubleType()),
    ("tolls", DoubleType()),
    ("bcf", DoubleType()),
    ("sales_tax", DoubleType()),
    ("congestion_surcharge", DoubleType()),
    ("airport_fee", DoubleType()),
    ("tips", DoubleType()),
    ("driver_pay", DoubleType()),
    ("shared_request_flag", StringType()),
    ("shared_match_flag", StringType()),
    ("access_a_ride_flag", StringType()),
    ("wav_request_flag", StringType()),
    ("wav_match_flag", StringType()),
    ("source_file", StringType()),
    ("landed_at", TimestampNTZType()),
)

# The raw columns of one delivered monthly file, without the delivery columns.
RAW_TRIP_COLUMNS = [f.name for f in TRIP_RECORDS.fields if f.name not in ("source_file", "landed_at")]

DATASET_META = _fields(("id", LongType()), ("dataset_link", StringType()))

DATASET_LOG = _fields(
    ("dataset_id", LongType()),
    ("dag", StringType()),
    ("run_id", StringType()),
    ("ti", StringType()),
    ("logical_date", TimestampNTZType()),
    ("message", StringType()),
    ("logged_at", TimestampNTZType()),
)

LAKE_OBJECTS = _fields(
    ("object_key", StringType()),
    ("size_bytes", LongType()),
    ("last_modified", TimestampNTZType()),
)

NORMALISED_TRIPS = _fields(
    ("company", StringType()),
    ("trip_date", DateType()),
    ("year_month", StringType()),
    ("pickup_zone", LongType()),
    ("dropoff_zone", LongType()),
    ("request_datetime", TimestampNTZType()),
    ("on_scene_datetime", TimestampNTZType()),
)

NORMALISED_COLUMNS = [f.name for f in NORMALISED_TRIPS.fields]

TABLE_SCHEMAS = {
    "trip_records": TRIP_RECORDS,
    "dataset_meta": DATASET_META,
    "dataset_log": DATASET_LOG,
    "lake_objects": LAKE_OBJECTS,
}

# Report headers as the published CSV files spell them; names not listed keep
# the library's own column name.
REPORT_HEADERS = {
    "company": "Company",
    "trip_date": "Date",
    "pickup_zone": "PULocationID",
    "dropoff_zone": "DOLocationID",
    "wait_minutes": "elapsed(m)",
    "trips": "count",
    "zone_rank": "rank",
    "share_change": "share_var(%p)",
    "rank_change": "rank_var",
}
