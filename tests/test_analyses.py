import pytest

from ridelake.plans import analyses
from tests.fixtures import golden_records, trip_row, write_tables
from tests.oracle import assert_same, duck, rows_of_spark

NAMES = [
    "wait_by_zone_month",
    "wait_by_hour",
    "exact_wait_percentiles",
    "dropoff_popular_locations",
    "od_pair_top10",
    "company_share_by_zone",
    "market_share_change",
    "daily_trips",
    "rising_zones_top10",
    "rolling_wait_3m",
    "year_to_date_trips",
    "weekday_hour_demand",
    "wait_and_fare_by_month",
    "wait_revenue_correlation",
    "company_wait_gap",
    "yearly_summary",
    "vanished_zones",
    "zone_activity_span",
    "zone_wait_change",
    "request_match_rates",
]


@pytest.mark.parametrize("name", NAMES)
def test_analysis_matches_reference_sql(spark, tables_dir, odd_tables_dir, name):
    job = getattr(analyses, name)
    sql = getattr(analyses, f"{name.upper()}_SQL")
    for folder in (tables_dir, odd_tables_dir):
        assert_same(job(spark, folder), duck(folder), sql)


@pytest.fixture(scope="module")
def golden_dir(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("golden-analyses")), golden_records())


def test_nearest_rank_uses_exact_fractions(spark, tmp_path):
    # 70 waits of 1..70 minutes: the 90th percentile is the 63rd value, not the 64th.
    T = __import__("datetime").datetime
    rows = [
        trip_row("HV0003", T(2021, 5, 1, 8), T(2021, 5, 1, 8) + __import__("datetime").timedelta(minutes=m), 4,
                 "source/2021/fhvhv_tripdata_2021-05.parquet", T(2022, 1, 1))
        for m in range(1, 71)
    ]
    folder = write_tables(spark, str(tmp_path), rows)
    got = analyses.exact_wait_percentiles(spark, folder).collect()
    assert [(r["n"], r["p50_wait"], r["p90_wait"]) for r in got] == [(70, 35.0, 63.0)]


def test_previous_month_needs_the_calendar_month(spark, golden_dir):
    changes = {(r["company"], r["year_month"]): r for r in analyses.market_share_change(spark, golden_dir).collect()}
    assert changes[("Lyft", "202001")]["prev_month_share"] == 40.0
    assert changes[("Lyft", "202001")]["share_change"] == -15.0
    assert changes[("Uber", "202002")]["prev_month_share"] == 25.0
    assert changes[(None, "202001")]["prev_month_share"] is None
    assert changes[("Uber", None)]["prev_month_share"] is None


def test_vanished_zones_golden(spark, golden_dir):
    # Zone 3 is quiet in January, zone 2 in February; zone 3 returning in
    # February after a gap is not a vanishing.
    got = rows_of_spark(analyses.vanished_zones(spark, golden_dir))
    assert got == [("202001", 3, 1, 2), ("202002", 2, 2, 1)]


def test_company_wait_gap_golden(spark, golden_dir):
    got = rows_of_spark(analyses.company_wait_gap(spark, golden_dir))
    assert got == [("201912", 1.0, 6.0, -5.0), ("202001", -1.0, 3.0, -4.0), ("202002", 1.0, 4.0, -3.0)]
