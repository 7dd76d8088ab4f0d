"""Physical plans: what Spark runs must stay a scan-and-aggregate plan."""

import re

import pytest

from ridelake.plans import analyses, reports
from ridelake.plans.trips import current_trips, normalised
from tests.oracle import plan_text


def _read_schemas(plan: str) -> list[str]:
    return [line for line in plan.splitlines() if line.startswith("ReadSchema")]


def test_current_trips_are_filtered_without_a_shuffle(spark, tables_dir):
    plan = plan_text(normalised(current_trips(spark, tables_dir)))
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan
    assert "Exchange" not in plan.replace("BroadcastExchange", "")
    assert "GreaterThanOrEqual(landed_at" in plan


def test_market_share_reads_only_needed_columns(spark, tables_dir):
    plan = plan_text(reports.market_share_of(current_trips(spark, tables_dir)))
    schema = _read_schemas(plan)[0]
    assert set(re.findall(r"(\w+):", schema.split("struct<", 1)[1])) == {
        "hvfhs_license_num",
        "request_datetime",
        "source_file",
        "landed_at",
    }


@pytest.mark.parametrize(
    "of",
    [
        reports.average_wait_of,
        reports.market_share_of,
        reports.popular_locations_of,
        analyses.exact_wait_percentiles_of,
        analyses.wait_and_fare_by_month_of,
        analyses.od_pair_top10_of,
    ],
)
def test_no_python_evaluation(spark, tables_dir, of):
    plan = plan_text(of(current_trips(spark, tables_dir)))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_popular_locations_shuffles_only_aggregated_rows(spark, tables_dir):
    plan = plan_text(reports.popular_locations_of(current_trips(spark, tables_dir)))
    exchanges = [line for line in plan.splitlines() if re.match(r"\(\d+\) Exchange", line)]
    # One aggregate by (month, zone), one window by month (share and rank
    # together) and one by zone for the previous month.
    assert len(exchanges) <= 3
    assert "HashAggregate" in plan and "partial_count" in plan
