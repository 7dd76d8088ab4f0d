import os

import pytest
from pyspark.sql import functions as F

from ridelake.plans import ingest
from ridelake.sources.lake import read_lake
from ridelake.sources.tables import dataset_meta, trip_records
from tests.oracle import assert_same, duck, plan_text

NAMES = [
    "ingest_cursor",
    "next_batch",
    "completed_datasets",
    "resolve_dataset_ids",
    "parse_dataset_url",
    "latest_year",
    "retry_failed_fetches",
    "fetch_attempt_history",
    "transfer_times",
    "land_batch",
    "daily_ingest",
]


@pytest.mark.parametrize("name", NAMES)
def test_ledger_jobs_match_reference_sql(spark, tables_dir, odd_tables_dir, name):
    job = getattr(ingest, name)
    sql = getattr(ingest, f"{name.upper()}_SQL")
    for folder in (tables_dir, odd_tables_dir):
        assert_same(job(spark, folder), duck(folder), sql)


def _log(spark, rows):
    """A ledger of made-up lines, shaped like the fetch task's."""
    return spark.createDataFrame(rows, "dataset_id bigint, message string")


def test_cursor_ignores_closing_line_and_empty_ledger(spark):
    log = _log(spark, [(5, "Download & S3 upload completed."), (3, "S3 upload completed."), (None, "S3 upload completed."),
                       (9, "s3 upload completed."), (7, "S3 upload completed. ")])
    assert ingest.ingest_cursor_of(log).first()["cursor"] == 3
    assert ingest.ingest_cursor_of(log.where(F.lit(False))).first()["cursor"] == 0


def test_next_batch_does_not_look_past_a_gap(spark):
    meta = spark.createDataFrame([(1, "a"), (2, "b"), (5, "e")], "id bigint, dataset_link string")
    log = _log(spark, [(2, "S3 upload completed.")])
    assert [r["id"] for r in ingest.next_batch_of(meta, log, 2).collect()] == []
    assert [r["id"] for r in ingest.next_batch_of(meta, log, 3).collect()] == [5]
    assert sorted(r["id"] for r in ingest.retry_batch_of(meta, log, 2).collect()) == [1, 5]


def test_latest_year_reads_only_year_folders(spark):
    objects = spark.createDataFrame(
        [("source/999/x",), ("source/year=2023/",), ("source/2023_backup/readme.txt",), ("source/tmp/",),
         ("source/2021/_SUCCESS",), ("source/2030",), ("other/2040/x",)],
        "object_key string",
    )
    assert ingest.latest_year_of(objects).first()["latest_year"] == 2023


def test_land_batch_replaces_and_is_idempotent(spark, tables_dir, tmp_path):
    lake = str(tmp_path / "lake")
    first = ingest.land_batch(spark, tables_dir, ids=[1, 2], lake_dir=lake).collect()
    assert {r["file_name"] for r in first} == {"fhvhv_tripdata_2019-02.parquet", "fhvhv_tripdata_2019-03.parquet"}
    again = ingest.land_batch(spark, tables_dir, ids=[2, 3], lake_dir=lake).collect()
    assert len(again) == 2
    landed = read_lake(spark, lake).groupBy("file_name").count().collect()
    counts = {r["file_name"]: r["count"] for r in landed}
    by_name = {r["file_name"]: r["rows"] for r in first + again}
    assert counts == by_name
    assert sorted(os.listdir(os.path.join(lake, "source"))) == ["year=2019"]


def test_land_batch_uses_latest_delivery(spark, tables_dir, tmp_path):
    con = duck(tables_dir)
    redelivered = con.execute(
        "SELECT source_file FROM trip_records GROUP BY 1 HAVING count(DISTINCT landed_at) > 1 LIMIT 1"
    ).fetchone()[0]
    name = redelivered.split("/")[-1]
    want = con.execute(
        f"SELECT max(landed_at), count(*) FILTER (WHERE landed_at = (SELECT max(landed_at) FROM trip_records WHERE source_file = '{redelivered}')) FROM trip_records WHERE source_file = '{redelivered}'"
    ).fetchone()
    meta_id = con.execute(f"SELECT max(id) FROM dataset_meta WHERE dataset_link LIKE '%/{name}'").fetchone()[0]
    got = ingest.land_batch(spark, tables_dir, ids=[meta_id], lake_dir=str(tmp_path / "lake")).collect()
    assert [(r["landed_at"], r["rows"]) for r in got] == [want]


def test_daily_ingest_appends_success_only_for_landed_files(spark, tables_dir, tmp_path):
    lake, ledger = str(tmp_path / "lake"), str(tmp_path / "ledger")
    meta = spark.read.parquet(os.path.join(tables_dir, "dataset_meta.parquet"))
    trips = spark.read.parquet(os.path.join(tables_dir, "trip_records.parquet"))
    batch = meta.where(F.col("id").isin(1, 2, 59))
    result, events = ingest.ingest_batch(spark, trips, batch, lake, ledger, run_id="manual__test")
    landed = {r["dataset_id"]: (r["landed"], r["rows"]) for r in result.collect()}
    assert landed[1][0] and landed[2][0] and landed[59] == (False, 0)
    log = ingest.read_ledger(spark, ledger)
    successes = {r["dataset_id"] for r in log.where(F.col("message") == ingest.SUCCESS).collect()}
    assert successes == {1, 2}
    assert log.where(F.col("message") == ingest.CLOSED).count() == 3
    seqs = [(r["seq"], r["event"]) for r in events.where(F.col("dataset_id") == 1).orderBy("seq").collect()]
    assert [e for _, e in seqs] == ["link", "started", "completed", "detail", "closed", "elapsed"]
    before = read_lake(spark, lake).count()
    ingest.ingest_batch(spark, trips, batch, lake, ledger, run_id="manual__again")
    assert read_lake(spark, lake).count() == before


def test_ledger_storage_round_trip_over_jdbc_and_parquet(spark, tmp_path):
    from ridelake.sources.ledger import append_ledger_table, read_ledger_table

    rows = spark.createDataFrame([(1, "S3 upload completed."), (2, "Download & S3 upload started.")], "dataset_id bigint, message string")
    url = "jdbc:derby:memory:ridelake_ledger_test;create=true"
    append_ledger_table(rows, url, "LEDGER")
    append_ledger_table(rows, url, "LEDGER")
    assert read_ledger_table(spark, url, "LEDGER").count() == 4
    folder = str(tmp_path / "ledger")
    append_ledger_table(rows, folder)
    append_ledger_table(rows, folder)
    assert ingest.ingest_cursor_of(read_ledger_table(spark, folder)).first()["cursor"] == 1


def test_scan_raw_files_reads_bare_year_folders(spark, tmp_path):
    from ridelake.sources.lake import scan_raw_files
    from tests.fixtures import golden_records

    from ridelake.schemas import RAW_TRIP_COLUMNS, TRIP_RECORDS

    df = spark.createDataFrame(golden_records(), TRIP_RECORDS).select(*RAW_TRIP_COLUMNS)
    root = tmp_path / "source"
    df.limit(4).coalesce(1).write.parquet(str(root / "2019" / "fhvhv_tripdata_2019-12.parquet"))
    df.coalesce(1).write.parquet(str(root / "2020" / "fhvhv_tripdata_2020-01.parquet"))
    scanned = scan_raw_files(spark, str(root))
    assert scanned.count() == 4 + df.count()
    files = {r["source_file"].split("/")[0] for r in scanned.select("source_file").distinct().collect()}
    assert files == {"2019", "2020"}


def test_latest_year_survives_absurd_folder_names(spark):
    objects = spark.createDataFrame(
        [("source/2021/x",), ("source/" + "9" * 45 + "/x",)], "object_key string"
    )
    assert ingest.latest_year_of(objects.where("object_key LIKE 'source/2%'")).first()["latest_year"] == 2021
    ingest.latest_year_of(objects).collect()


def test_listing_a_landed_lake_feeds_reconciliation_and_latest_year(spark, tables_dir, tmp_path):
    from ridelake.plans.quality import lake_reconciliation_of
    from ridelake.sources.lake import list_lake_objects

    lake = str(tmp_path / "lake")
    landed = ingest.land_batch(spark, tables_dir, ids=[1, 12, 13], lake_dir=lake).collect()
    listing = list_lake_objects(spark, lake)
    keys = sorted(r["object_key"] for r in listing.collect())
    assert keys == sorted(f"source/{r['year']}/{r['file_name']}" for r in landed)
    assert all(r["size_bytes"] > 0 for r in listing.collect())
    assert ingest.latest_year_of(listing).first()["latest_year"] == 2020
    meta = spark.read.parquet(f"{tables_dir}/dataset_meta.parquet").where("id IN (1, 12, 13, 14)")
    log = spark.createDataFrame([(1, ingest.SUCCESS), (14, ingest.SUCCESS)], "dataset_id bigint, message string")
    status = {r["id"]: r["status"] for r in lake_reconciliation_of(meta, log, listing).collect()}
    assert status == {1: "ok", 12: "unlogged_file", 13: "unlogged_file", 14: "missing_file"}


def test_reports_from_a_landed_lake_equal_reports_from_current_trips(spark, tables_dir, tmp_path):
    from ridelake.plans import reports
    from ridelake.plans.trips import current_trips, with_trip_columns
    from ridelake.schemas import TRIP_RECORDS
    from tests.oracle import rows_of_spark

    lake = str(tmp_path / "lake")
    ingest.land_batch(spark, tables_dir, lake_dir=lake)
    from_lake = with_trip_columns(read_lake(spark, lake).select(*TRIP_RECORDS.fieldNames()))
    direct = current_trips(spark, tables_dir)
    assert from_lake.count() == direct.count()
    assert rows_of_spark(reports.popular_locations_of(from_lake)) == rows_of_spark(reports.popular_locations_of(direct))
    assert rows_of_spark(reports.average_wait_of(from_lake)) == rows_of_spark(reports.average_wait_of(direct))


def test_landing_reads_only_the_files_of_its_batch(spark, tables_dir, out_dir):
    landed = ingest.land_batch_of(trip_records(spark, tables_dir), dataset_meta(spark, tables_dir).where("id IN (12, 13)"), out_dir)
    filters = [line for line in plan_text(landed).splitlines() if line.startswith("PartitionFilters") and "file_name" in line]
    assert filters and all("fhvhv_tripdata_" in line for line in filters)
