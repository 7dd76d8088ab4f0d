import collections
import datetime as dt

import pytest

from ridelake.plans import quality
from ridelake.schemas import RAW_TRIP_COLUMNS
from tests.fixtures import trip_row, write_tables
from tests.oracle import assert_same, duck, plan_text, rows_of_spark

NAMES = [
    "catalogue_check",
    "lake_reconciliation",
    "trip_quarantine",
    "duplicate_trip_rows",
    "late_trip_rows",
    "wait_outliers",
    "license_code_audit",
    "month_coverage",
    "rebuild_touched_months",
    "trips_for_months",
    "file_delivery_history",
]


@pytest.mark.parametrize("name", NAMES)
def test_quality_jobs_match_reference_sql(spark, tables_dir, odd_tables_dir, name):
    job = getattr(quality, name)
    sql = getattr(quality, f"{name.upper()}_SQL")
    for folder in (tables_dir, odd_tables_dir):
        assert_same(job(spark, folder), duck(folder), sql)


def _brute_force_history(con):
    rows = con.execute(f"SELECT source_file, landed_at, {', '.join(RAW_TRIP_COLUMNS)} FROM trip_records").fetchall()
    by_delivery = collections.defaultdict(collections.Counter)
    for r in rows:
        by_delivery[(r[0], r[1])][tuple(r[2:])] += 1
    out = []
    for source in {k[0] for k in by_delivery}:
        times = sorted(t for s, t in by_delivery if s == source)
        for i, t in enumerate(times):
            bag = by_delivery[(source, t)]
            changed = None
            if i > 0:
                prev = by_delivery[(source, times[i - 1])]
                changed = sum((bag - prev).values())
            out.append((source, t, sum(bag.values()), i + 1, i == len(times) - 1, changed))
    return sorted(out)


def test_file_delivery_history_equals_brute_force(spark, tables_dir, odd_tables_dir):
    for folder in (tables_dir, odd_tables_dir):
        got = sorted(tuple(r) for r in quality.file_delivery_history(spark, folder).collect())
        assert got == _brute_force_history(duck(folder))


def test_quarantine_writes_clean_and_quarantined_tables(spark, tmp_path):
    T = dt.datetime
    f = "source/2021/fhvhv_tripdata_2021-05.parquet"
    at = T(2022, 1, 1)
    rows = [
        trip_row("HV0003", T(2021, 5, 1, 8), T(2021, 5, 1, 8, 5), 4, f, at),
        trip_row("HV0003", T(2021, 5, 1, 8), T(2021, 5, 1, 8, 5), 4, f, at),
        trip_row("HV0009", None, None, None, f, at),
        trip_row("HV0005", None, T(2021, 5, 1, 8), 4, f, at),
        trip_row("HV0005", T(2021, 5, 1, 8), T(2021, 5, 1, 8), None, f, at),
        trip_row("HV0005", T(2021, 5, 1, 8), None, 3, f, at),
        trip_row("HV0004", T(2021, 5, 1, 8, 0, 0, 500_000), T(2021, 5, 1, 7, 59, 59, 900_000), 3, f, at),
    ]
    folder = write_tables(spark, str(tmp_path / "tables"), rows)
    out = str(tmp_path / "out")
    got = dict(((r["reason"], r["rows"]) for r in quality.trip_quarantine(spark, folder, out).collect()))
    assert got == {"ok": 2, "unknown_company": 1, "no_request_time": 1, "no_pickup_zone": 1,
                   "no_on_scene_time": 1, "negative_wait": 1}
    clean = spark.read.parquet(f"{out}/clean")
    quarantined = spark.read.parquet(f"{out}/quarantine")
    assert clean.count() == 2 and quarantined.count() == 5
    assert "reason" in quarantined.columns


def test_trips_for_months_filters_and_empty_list(spark, tables_dir):
    picked = quality.trips_for_months(spark, tables_dir, ["202001", "202002"])
    assert {r["year_month"] for r in picked.select("year_month").distinct().collect()} == {"202001", "202002"}
    want = duck(tables_dir).execute(
        quality.TRIPS_FOR_MONTHS_SQL + " WHERE year_month IN ('202001', '202002')"
    ).fetchall()
    assert picked.count() == len(want)
    assert quality.trips_for_months(spark, tables_dir, []).count() == 0
    assert quality.trips_for_months(spark, tables_dir, ["999912", "000001"]).count() == 0


def test_trips_for_months_pushes_a_time_range_into_the_scan(spark, tables_dir):
    plan = plan_text(quality.trips_for_months(spark, tables_dir, ["202001"]))
    pushed = [line for line in plan.splitlines() if line.startswith("PushedFilters")]
    assert any("GreaterThanOrEqual(request_datetime" in line and "LessThan(request_datetime" in line for line in pushed)


def test_rebuild_touched_months_overwrites_only_those_partitions(spark, tables_dir, tmp_path):
    import os

    out = str(tmp_path)
    got = rows_of_spark(quality.rebuild_touched_months(spark, tables_dir, output_dir=out))
    folders = sorted(os.listdir(os.path.join(out, "trips")))
    assert sorted(f"year_month={r[0]}" for r in got) == [f for f in folders if f.startswith("year_month=")]


def test_file_delivery_history_with_single_deliveries(spark, tmp_path):
    T = dt.datetime
    rows = [
        trip_row("HV0003", T(2021, 5, 1, 8), T(2021, 5, 1, 8, 5), 4, "source/2021/fhvhv_tripdata_2021-05.parquet", T(2022, 1, 1)),
        trip_row("HV0003", T(2021, 5, 1, 8), T(2021, 5, 1, 8, 5), 4, "source/2021/fhvhv_tripdata_2021-05.parquet", T(2022, 1, 1)),
        trip_row("HV0005", T(2021, 6, 1, 8), None, 4, "source/2021/fhvhv_tripdata_2021-06.parquet", T(2022, 2, 1)),
    ]
    folder = write_tables(spark, str(tmp_path), rows)
    got = sorted(tuple(r) for r in quality.file_delivery_history(spark, folder).collect())
    assert got == [
        ("source/2021/fhvhv_tripdata_2021-05.parquet", T(2022, 1, 1), 2, 1, True, None),
        ("source/2021/fhvhv_tripdata_2021-06.parquet", T(2022, 2, 1), 1, 1, True, None),
    ]
