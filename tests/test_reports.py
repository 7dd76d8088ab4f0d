import os

import pytest

from ridelake.plans import reports
from tests.fixtures import EXPECTED_WAITS, GOLDEN_TRIPS, golden_records, write_tables
from tests.oracle import assert_same, duck, rows_of_spark

REPORTS = [
    (reports.normalize_trips, reports.NORMALIZE_TRIPS_SQL),
    (reports.average_wait_report, reports.AVERAGE_WAIT_SQL),
    (reports.eta_training_export, reports.ETA_TRAINING_SQL),
    (reports.market_share_report, reports.MARKET_SHARE_SQL),
    (reports.popular_locations_report, reports.POPULAR_LOCATIONS_SQL),
]


@pytest.mark.parametrize("job,sql", REPORTS, ids=[j.__name__ for j, _ in REPORTS])
def test_reports_match_reference_sql(spark, tables_dir, odd_tables_dir, job, sql):
    for folder in (tables_dir, odd_tables_dir):
        assert_same(job(spark, folder), duck(folder), sql)


@pytest.fixture(scope="module")
def golden_dir(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("golden")), golden_records())


def test_golden_waits(spark, golden_dir):
    rows = reports.eta_training_export(spark, golden_dir).collect()
    got = sorted(r["wait_minutes"] for r in rows)
    want = sorted(w for w in EXPECTED_WAITS if w is not None)
    assert got == want
    assert all(str(w) != "-0.0" for w in got)
    assert len(rows) == len(GOLDEN_TRIPS) - 2


def test_golden_average_wait_and_share(spark, golden_dir):
    waits = {(r["year_month"], r["company"]): r["wait_minutes"] for r in reports.average_wait_report(spark, golden_dir).collect()}
    assert waits == {
        ("201912", "Lyft"): 6.0,
        ("201912", "Uber"): 1.0,
        ("202001", None): 1.0,
        ("202001", "Juno"): 10.0,
        ("202001", "Lyft"): 3.0,
        ("202001", "Uber"): -1.0,
        ("202002", "Lyft"): 4.0,
        ("202002", "Uber"): 1.0,
    }
    share = {(r["year_month"], r["company"]): (r["trips"], r["share"]) for r in reports.market_share_report(spark, golden_dir).collect()}
    assert share == {
        (None, "Uber"): (1, 100.0),
        ("201912", "Lyft"): (2, 40.0),
        ("201912", "Uber"): (2, 40.0),
        ("201912", "Via"): (1, 20.0),
        ("202001", None): (1, 25.0),
        ("202001", "Juno"): (1, 25.0),
        ("202001", "Lyft"): (1, 25.0),
        ("202001", "Uber"): (1, 25.0),
        ("202002", "Lyft"): (1, 33.33),
        ("202002", "Uber"): (2, 66.67),
    }


def test_golden_popular_locations(spark, golden_dir):
    got = rows_of_spark(reports.popular_locations_report(spark, golden_dir))
    want = [
        (None, 1, 1, 100.0, 1, None, None, None, None),
        ("201912", 1, 2, 40.0, 1, None, None, None, None),
        ("201912", 2, 2, 40.0, 1, None, None, None, None),
        ("201912", 3, 1, 20.0, 2, None, None, None, None),
        ("202001", 2, 2, 50.0, 1, 40.0, 1, 10.0, 0),
        ("202001", 1, 1, 25.0, 2, 40.0, 1, -15.0, -1),
        ("202001", None, 1, 25.0, 2, None, None, None, None),
        ("202002", 1, 1, 33.33, 1, 25.0, 2, 8.33, 1),
        ("202002", None, 1, 33.33, 1, None, None, None, None),
        ("202002", 3, 1, 33.33, 1, None, None, None, None),
    ]
    assert got == sorted(want, key=lambda r: tuple((x is None, x if x is not None else 0) for x in r))


def test_report_csv_has_header_one_file_and_order(spark, golden_dir, out_dir):
    reports.popular_locations_report(spark, golden_dir, out_dir)
    folder = os.path.join(out_dir, "popular_location")
    parts = [f for f in os.listdir(folder) if f.endswith(".csv")]
    assert len(parts) == 1
    lines = open(os.path.join(folder, parts[0])).read().splitlines()
    assert lines[0] == "year_month,PULocationID,count,share,rank,prev_month_share,prev_month_rank,share_var(%p),rank_var"
    months = [line.split(",")[0] for line in lines[1:]]
    assert months == sorted(months, key=lambda m: (m != "", m))
    jan = [line.split(",") for line in lines[1:] if line.startswith("202001")]
    assert [row[8] for row in jan] == ["0", "-1", ""]
    reports.popular_locations_report(spark, golden_dir, out_dir)
    assert len([f for f in os.listdir(folder) if f.endswith(".csv")]) == 1


def test_eta_export_is_sharded_with_headers(spark, tables_dir, out_dir):
    reports.eta_training_export(spark, tables_dir, out_dir, shards=3)
    folder = os.path.join(out_dir, "elapsed_for_eta_prediction")
    parts = [f for f in os.listdir(folder) if f.endswith(".csv")]
    assert 1 <= len(parts) <= 3
    for part in parts:
        with open(os.path.join(folder, part)) as fh:
            assert fh.readline().strip() == "Company,Date,PULocationID,DOLocationID,elapsed(m)"


def test_normalised_table_is_month_partitioned_with_text_months(spark, golden_dir, out_dir):
    df = reports.normalize_trips(spark, golden_dir, out_dir)
    folders = sorted(os.listdir(os.path.join(out_dir, "trips")))
    assert "year_month=__HIVE_DEFAULT_PARTITION__" in folders
    assert "year_month=201912" in folders
    assert dict(df.dtypes)["year_month"] == "string"
    assert df.count() == len(GOLDEN_TRIPS)


@pytest.mark.parametrize("zone", ["America/New_York", "Asia/Tokyo", "Pacific/Kiritimati"])
def test_results_do_not_depend_on_session_time_zone(spark, golden_dir, tables_dir, zone):
    before = rows_of_spark(reports.eta_training_export(spark, golden_dir))
    shares = rows_of_spark(reports.market_share_report(spark, tables_dir))
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        after = rows_of_spark(reports.eta_training_export(spark, golden_dir))
        shares_after = rows_of_spark(reports.market_share_report(spark, tables_dir))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after
    assert shares == shares_after


@pytest.mark.parametrize(
    "job,folder,header",
    [
        (reports.average_wait_report, "avg_elapsed_by_month", "Company,year_month,elapsed(m)"),
        (reports.market_share_report, "market_share", "Company,year_month,count,share"),
    ],
)
def test_small_report_csv_headers_and_order(spark, golden_dir, out_dir, job, folder, header):
    job(spark, golden_dir, out_dir)
    path = os.path.join(out_dir, folder)
    parts = [f for f in os.listdir(path) if f.endswith(".csv")]
    assert len(parts) == 1
    lines = open(os.path.join(path, parts[0])).read().splitlines()
    assert lines[0] == header
    keys = [(line.split(",")[1], line.split(",")[0]) for line in lines[1:]]
    assert keys == sorted(keys, key=lambda k: (k[0] != "", k[0], k[1] != "", k[1]))
