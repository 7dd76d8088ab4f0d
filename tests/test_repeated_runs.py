"""Daily runs on one lake and ledger go forward and report only what they found."""

from pyspark.sql import functions as F

from ridelake.plans import ingest
from ridelake.sources.lake import read_lake
from ridelake.sources.tables import dataset_log, dataset_meta, lake_objects, trip_records
from tests.oracle import assert_same, duck


def _write_tables(spark, tables_dir, folder, trips, last_id=1000):
    trips.write.parquet(f"{folder}/trip_records.parquet")
    dataset_meta(spark, tables_dir).where(F.col("id") <= last_id).write.parquet(f"{folder}/dataset_meta.parquet")
    dataset_log(spark, tables_dir).limit(0).write.parquet(f"{folder}/dataset_log.parquet")
    lake_objects(spark, tables_dir).write.parquet(f"{folder}/lake_objects.parquet")
    return folder


def test_each_run_fetches_the_next_files(spark, small_tables_dir, tmp_path):
    tables = _write_tables(spark, small_tables_dir, f"{tmp_path}/tables", trip_records(spark, small_tables_dir))
    runs = [
        [(r.dataset_id, r.landed) for r in ingest.daily_ingest(spark, tables, f"{tmp_path}/lake", f"{tmp_path}/ledger").collect()]
        for _ in range(3)
    ]
    seen = [i for run in runs for i, _ in run]
    assert all(any(landed for _, landed in run) for run in runs)
    assert seen == sorted(set(seen)) and len(seen) >= 5


def test_catching_up_lands_the_catalogue_once(spark, small_tables_dir, tmp_path):
    tables = _write_tables(spark, small_tables_dir, f"{tmp_path}/tables", trip_records(spark, small_tables_dir), last_id=5)
    folders = f"{tmp_path}/lake", f"{tmp_path}/ledger"
    first = ingest.catch_up_ingest(spark, tables, *folders)
    assert_same(first, duck(tables), ingest.CATCH_UP_INGEST_SQL)
    landed = first.agg(F.sum("rows")).first()[0]
    assert read_lake(spark, folders[0]).count() == landed > 0
    assert ingest.catch_up_ingest(spark, tables, *folders).where("landed").count() == 0
    assert read_lake(spark, folders[0]).count() == landed


def test_an_old_copy_in_the_lake_is_not_a_landing(spark, small_tables_dir, tmp_path):
    trips, batch = trip_records(spark, small_tables_dir), dataset_meta(spark, small_tables_dir).where("id in (1, 2)")
    first, _ = ingest.ingest_batch(spark, trips, batch, f"{tmp_path}/lake", f"{tmp_path}/ledger")
    names = {r.dataset_id: r.file_name for r in first.where("landed").collect()}
    left = trips.where(~F.col("source_file").endswith(names[1]))
    again, events = ingest.ingest_batch(spark, left, batch, f"{tmp_path}/lake", f"{tmp_path}/ledger")
    assert {r.dataset_id: r.landed for r in again.collect()} == {1: False, 2: True}
    got = {i: [r.event for r in events.where(F.col("dataset_id") == i).orderBy("seq").collect()] for i in (1, 2)}
    assert got == {
        1: ["link", "started", "closed", "elapsed"],
        2: ["link", "started", "completed", "detail", "closed", "elapsed"],
    }
