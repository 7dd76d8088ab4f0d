"""Small trip tables built by the tests.

Every trip, licence, zone and fare here is made up for the tests.

The thirteen golden trips cover rounding halves, double rounding, null
companies, zones and months, month boundaries, sub-second times, rank ties
and zones that skip a month.  ``golden_records`` wraps them as the current
delivery of their files and adds an older, superseded delivery whose rows
must never count.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import SparkSession

from ridelake.schemas import TRIP_RECORDS

T = dt.datetime

# (licence, request, on scene, pickup zone)
GOLDEN_TRIPS = [
    ("HV0003", T(2019, 12, 5, 8, 0, 0), T(2019, 12, 5, 8, 0, 30), 1),
    ("HV0003", T(2019, 12, 5, 9, 0, 0), T(2019, 12, 5, 9, 0, 20), 1),
    ("HV0004", T(2019, 12, 10, 10, 0, 0), None, 3),
    ("HV0005", T(2019, 12, 20, 10, 0, 0), T(2019, 12, 20, 10, 7, 0), 2),
    ("HV0005", T(2019, 12, 31, 23, 58, 0), T(2020, 1, 1, 0, 3, 0), 2),
    ("HV0003", T(2020, 1, 2, 8, 0, 0), T(2020, 1, 2, 7, 59, 30), 2),
    ("HV0005", T(2020, 1, 3, 8, 0, 0), T(2020, 1, 3, 8, 2, 30), 2),
    ("HV0002", T(2020, 1, 4, 8, 0, 0), T(2020, 1, 4, 8, 10, 0), 1),
    ("HV0009", T(2020, 1, 5, 8, 0, 0), T(2020, 1, 5, 8, 1, 0), None),
    ("HV0003", T(2020, 2, 1, 8, 0, 0, 900_000), T(2020, 2, 1, 8, 0, 30, 100_000), 3),
    ("HV0003", T(2020, 2, 29, 8, 0, 0), T(2020, 2, 29, 7, 59, 45), None),
    ("HV0005", T(2020, 2, 29, 9, 0, 0), T(2020, 2, 29, 9, 4, 0), 1),
    ("HV0003", None, T(2020, 2, 1, 8, 0, 0), 1),
]

EXPECTED_WAITS = [1.0, 0.0, None, 7.0, 5.0, -1.0, 3.0, 10.0, 1.0, 1.0, 0.0, 4.0, None]


def _file_for(request: dt.datetime | None) -> str:
    when = request or T(2020, 2, 1)
    return f"source/{when.year}/fhvhv_tripdata_{when.year}-{when.month:02d}.parquet"


def trip_row(licence, request, on_scene, zone, source_file, landed_at, dropoff_zone=9, fare=10.0):
    values = {name: None for name in TRIP_RECORDS.fieldNames()}
    values.update(
        hvfhs_license_num=licence,
        request_datetime=request,
        on_scene_datetime=on_scene,
        pickup_datetime=(on_scene or request or T(2020, 1, 1)) + dt.timedelta(minutes=2),
        dropoff_datetime=(on_scene or request or T(2020, 1, 1)) + dt.timedelta(minutes=20),
        PULocationID=zone,
        DOLocationID=dropoff_zone,
        base_passenger_fare=fare,
        driver_pay=fare * 0.8,
        source_file=source_file,
        landed_at=landed_at,
    )
    return tuple(values[name] for name in TRIP_RECORDS.fieldNames())


def golden_records() -> list[tuple]:
    first, second = T(2022, 3, 1, 0, 5), T(2022, 9, 1, 12, 0)
    rows = []
    for licence, request, on_scene, zone in GOLDEN_TRIPS:
        rows.append(trip_row(licence, request, on_scene, zone, _file_for(request), second))
    # An older delivery of the January file: superseded, it must not count.
    for _ in range(3):
        rows.append(trip_row("HV0003", T(2020, 1, 9, 9), T(2020, 1, 9, 9, 30), 7, _file_for(T(2020, 1, 1)), first))
    return rows


def write_tables(spark: SparkSession, folder: str, trip_rows: list[tuple]) -> str:
    """Write ``trip_rows`` as ``<folder>/trip_records.parquet`` and return the folder."""
    df = spark.createDataFrame(trip_rows, TRIP_RECORDS)
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, "trip_records.parquet"))
    return folder
