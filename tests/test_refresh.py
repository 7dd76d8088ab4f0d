import os

import pytest
from pyspark.sql import functions as F

from ridelake.plans import ingest, refresh
from ridelake.plans.refresh import publish_from_files
from ridelake.plans.trips import current_trips, normalised
from ridelake.schemas import RAW_TRIP_COLUMNS, TRIP_RECORDS
from ridelake.sources.sinks import read_partitioned_trips, write_partitioned_trips
from tests.fixtures import golden_records
from tests.oracle import assert_same, duck, plan_text, rows_of_spark


def test_yearly_refresh_matches_reference_sql_and_publishes(spark, tables_dir, out_dir):
    df = refresh.yearly_refresh(spark, tables_dir, output_dir=out_dir)
    assert_same(df, duck(tables_dir), refresh.YEARLY_REFRESH_SQL)
    year = df.first()["year"]
    published = sorted(os.listdir(os.path.join(out_dir, "analyze", str(year))))
    assert published == ["avg_elapsed_by_month", "elapsed_for_eta_prediction", "market_share", "popular_location"]
    assert any(f.startswith("year_month=") for f in os.listdir(os.path.join(out_dir, "preprocess")))


def test_yearly_refresh_january_sees_december(spark, tables_dir, out_dir):
    refresh.yearly_refresh(spark, tables_dir, year=2020, output_dir=out_dir)
    folder = os.path.join(out_dir, "analyze", "2020", "popular_location")
    part = [f for f in os.listdir(folder) if f.endswith(".csv")][0]
    lines = open(os.path.join(folder, part)).read().splitlines()[1:]
    january = [line.split(",") for line in lines if line.startswith("202001,")]
    assert january and any(row[5] != "" for row in january)
    assert all(line.startswith("2020") for line in lines)


def test_refresh_of_a_landed_lake_equals_refresh_of_the_tables(spark, small_tables_dir, tmp_path):
    ingest.land_batch(spark, small_tables_dir, lake_dir=f"{tmp_path}/lake")
    landed = refresh.yearly_refresh(spark, small_tables_dir, output_dir=f"{tmp_path}/a", landed_lake=f"{tmp_path}/lake")
    year = landed.first()["year"]
    assert rows_of_spark(landed) == rows_of_spark(refresh.yearly_refresh(spark, small_tables_dir, year, f"{tmp_path}/b"))


def test_ingest_and_publish_matches_reference_sql(spark, tables_dir, tmp_path):
    published = refresh.ingest_and_publish(spark, tables_dir, f"{tmp_path}/out")
    assert_same(published, duck(tables_dir), refresh.INGEST_AND_PUBLISH_SQL)


def test_months_have_few_files_and_are_pruned(spark, tables_dir, tmp_path):
    path = f"{tmp_path}/trips"
    write_partitioned_trips(normalised(current_trips(spark, tables_dir)).repartition(40), path)
    for month in os.listdir(path):
        if month.startswith("year_month="):
            assert len([f for f in os.listdir(f"{path}/{month}") if f.endswith(".parquet")]) <= 2
    trips = read_partitioned_trips(spark, path)
    assert "PartitionFilters: [isnotnull(year_month" in plan_text(trips.where("year_month BETWEEN '202101' AND '202112'"))


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_a_folder_of_raw_files_is_enough_to_publish(spark, out_dir, zone):
    rows = spark.createDataFrame(golden_records(), TRIP_RECORDS).where("landed_at = (TIMESTAMP_NTZ'2022-09-01 12:00:00')")
    raw = rows.select(*RAW_TRIP_COLUMNS).repartition(1).cache()
    old, new = "request_datetime < TIMESTAMP_NTZ'2020-01-01 00:00:00'", "request_datetime >= TIMESTAMP_NTZ'2020-01-01 00:00:00'"
    raw.where(old).write.parquet(f"{out_dir}/files/2019/a.parquet")
    narrow = raw.withColumn("PULocationID", F.col("PULocationID").cast("int"))
    narrow.where(f"{new} OR request_datetime IS NULL").write.parquet(f"{out_dir}/files/deep/er/b.parquet")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        got = {(r.company, r.year_month): (r.trips, r.wait_minutes) for r in publish_from_files(spark, f"{out_dir}/files", f"{out_dir}/out").collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == {
        ("Uber", "201912"): (2, 1.0), ("Via", "201912"): (1, None), ("Lyft", "201912"): (2, 6.0), ("Uber", "202001"): (1, -1.0),
        ("Lyft", "202001"): (1, 3.0), ("Juno", "202001"): (1, 10.0), (None, "202001"): (1, 1.0), ("Uber", "202002"): (2, 1.0),
        ("Lyft", "202002"): (1, 4.0), ("Uber", None): (1, None),
    }
    january = spark.read.option("header", True).csv(f"{out_dir}/out/analyze/2020/popular_location").where("year_month = '202001'")
    # Zone 2 had two of December's five trips and has two of January's four: the change crosses the year.
    assert {r["PULocationID"]: r["share_var(%p)"] for r in january.collect()}["2"] == "10.0"
    reports = {"avg_elapsed_by_month", "market_share", "popular_location", "elapsed_for_eta_prediction"}
    assert all(set(os.listdir(f"{out_dir}/out/analyze/{year}")) == reports for year in (2019, 2020))
