import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from ridelake.plans import waits
from ridelake.plans.trips import completed, current_trips, with_trip_columns
from ridelake.schemas import TRIP_RECORDS
from tests.fixtures import trip_row
from tests.oracle import assert_same, duck

T = dt.datetime


@pytest.mark.parametrize("folder", ["tables_dir", "odd_tables_dir"])
def test_recent_waits_match_reference_sql(spark, request, folder):
    tables = request.getfixturevalue(folder)
    assert_same(waits.recent_zone_wait(spark, tables), duck(tables), waits.RECENT_ZONE_WAIT_SQL)


def test_a_trip_sees_only_waits_known_before_its_request(spark):
    at = lambda h, m, s=0, us=0: T(2023, 5, 2, h, m, s, us)
    trips = [  # made-up trips: request, car's arrival, zone
        (at(8, 0), at(8, 5), 1),
        (at(8, 5), at(8, 9), 1),  # the first wait becomes known at this very moment
        (at(8, 5, 0, 1), at(8, 7), 1),
        (at(8, 20), at(8, 10), 1),  # arrived before the request: known with the request
        (at(8, 20), at(8, 30), 1),
        (T(2023, 5, 4, 1), T(2023, 5, 4, 2), 1),  # days later
        (at(9, 0), at(9, 1), None),
        (at(9, 5), at(9, 6), 2),
    ]
    rows = [trip_row("HV0003", a, b, zone, "source/2023/f_2023-05.parquet", T(2023, 6, 1)) for a, b, zone in trips]
    found = waits.recent_zone_wait_of(with_trip_columns(spark.createDataFrame(rows, TRIP_RECORDS))).collect()
    got = sorted((r.request_datetime, r.wait_minutes, r.recent_wait, r.age_seconds) for r in found if r.pickup_zone == 1)
    assert [x[2:] for x in got] == [(None, None), (None, None), (5.0, 0), (4.0, 660), (4.0, 660), (10.0, 145_800)]
    assert all(r.recent_wait is None and r.age_seconds is None for r in found if r.pickup_zone != 1)


def test_ranges_hold_nine_in_ten_waits_of_large_companies(spark, data_root):
    tables = f"{data_root}/sf0.1"
    rows = waits.wait_intervals(spark, tables).collect()
    done = completed(current_trips(spark, tables))
    newest = done.agg(F.max("year_month")).first()[0]
    assert len(rows) == done.where(F.col("year_month") == newest).count()
    for company in ("Uber", "Lyft"):
        own = [r for r in rows if r.company == company]
        held = sum(r.wait_low <= r.wait_minutes <= r.wait_high for r in own) / len(own)
        assert len(own) > 1000 and abs(held - 0.9) <= 0.02
    fixed = done.where(F.col("year_month") < newest).groupBy("company").agg(F.percentile("wait_minutes", [0.05, 0.95]).alias("p"))
    widths = {r.company: r.p[1] - r.p[0] for r in fixed.collect()}
    assert sum(r.wait_high - r.wait_low for r in rows) <= sum(widths[r.company] for r in rows)


def test_ranges_depend_on_earlier_months_only(spark, tables_dir):
    trips = current_trips(spark, tables_dir)
    newest = completed(trips).agg(F.max("year_month")).first()[0]
    changed = F.when(F.col("year_month") == newest, F.lit(500.0)).otherwise(F.col("wait_minutes"))
    key = lambda df: sorted(map(str, df.drop("wait_minutes").collect()))
    before = key(waits.wait_intervals_of(trips))
    assert before == key(waits.wait_intervals_of(trips.withColumn("wait_minutes", changed)))


def test_new_companies_use_all_waits_and_a_first_month_has_no_ranges(spark):
    file = "source/2023/f_2023-05.parquet"
    trip = lambda code, month, wait: trip_row(code, T(2023, month, 3, 8), T(2023, month, 3, 8, wait), 1, file, T(2023, 9, 1))
    old = [trip("HV0003", 4, 1 + i % 10) for i in range(50)]
    trips = with_trip_columns(spark.createDataFrame([*old, trip("HV0005", 5, 3)], TRIP_RECORDS))
    (row,) = waits.wait_intervals_of(trips).collect()
    assert row.company == "Lyft" and 1 <= row.wait_low < row.wait_high <= 10 and not math.isnan(row.wait_high)
    first = waits.wait_intervals_of(with_trip_columns(spark.createDataFrame(old, TRIP_RECORDS))).collect()
    assert len(first) == 50 and {r.wait_low for r in first} == {None}
