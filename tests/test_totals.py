import pytest
from pyspark.sql import functions as F

from ridelake.plans import totals
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("folder", ["tables_dir", "odd_tables_dir"])
def test_totals_match_reference_sql(spark, request, folder):
    tables = request.getfixturevalue(folder)
    got = totals.trip_totals_by_level(spark, tables).cache()
    assert_same(got, duck(tables), totals.TRIP_TOTALS_BY_LEVEL_SQL)
    assert got.groupBy("period", "by_company", "by_zone").agg(F.sum("trips").alias("n")).select("n").distinct().count() == 1
