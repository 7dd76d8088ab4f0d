"""Yearly refresh: rebuild the normalised table, then publish the four reports for a year.

All current trips are normalised once into the month-partitioned table; the
reports are computed from that table over all months, so January's movement
sees December, and only then filtered to the published year.  The year
defaults to the newest year folder in the lake listing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from ridelake.config import ensure_checkpoint_dir, new_output_dir
from ridelake.functions.trips import wait_minutes
from ridelake.operators.deliveries import current_rows
from ridelake.plans.ingest import ingest_batch, latest_year_of
from ridelake.plans.reports import (
    average_wait_order,
    eta_training_of,
    market_share_order,
    popular_order,
    reports_from_cells,
    trip_cells_of,
)
from ridelake.plans.trips import current_trips, normalised, round2_sql, with_trip_columns
from ridelake.schemas import TRIP_RECORDS
from ridelake.sources.lake import list_lake_objects, read_lake, scan_raw_files
from ridelake.sources.sinks import read_partitioned_trips, write_partitioned_trips, write_report_csv, write_sharded_csv
from ridelake.sources.tables import dataset_meta, lake_objects, trip_records

REFRESH_SCHEMA = StructType(
    [StructField("report", StringType()), StructField("year", IntegerType()), StructField("rows", LongType())]
)


def with_wait(trips: DataFrame) -> DataFrame:
    """Normalised trips plus the whole-minute wait."""
    return trips.withColumn("wait_minutes", wait_minutes(F.col("request_datetime"), F.col("on_scene_datetime")))


def publish_year(
    spark: SparkSession, trips_path: str, year: int, out: str, shards: int = 10, cells: DataFrame | None = None
) -> DataFrame:
    """Publish the four reports of ``year`` from the normalised table at ``trips_path``.

    One scan of the table builds the (month, company, zone) cells, which are
    checkpointed; the three small reports are sums over them.  The per-trip
    export is a second scan, of the year's month folders only.  ``cells`` are
    the table's cells, if the caller has them.
    """
    trips = with_wait(read_partitioned_trips(spark, trips_path))
    in_year = F.col("year_month").between(f"{year:04d}01", f"{year:04d}12")
    ensure_checkpoint_dir(spark)
    if cells is None:
        cells = trip_cells_of(trips).checkpoint(eager=True)
    small = reports_from_cells(cells)
    counts = []
    for name, folder, order in (
        ("average_wait", "avg_elapsed_by_month", average_wait_order()),
        ("market_share", "market_share", market_share_order()),
        ("popular_locations", "popular_location", popular_order()),
    ):
        published = small[name].where(in_year).checkpoint(eager=True)
        write_report_csv(published, f"{out}/{folder}", order)
        counts.append((name, year, published.count()))
    write_sharded_csv(eta_training_of(trips.where(in_year)), f"{out}/elapsed_for_eta_prediction", shards)
    exported = cells.where(in_year).agg(F.coalesce(F.sum("waits"), F.lit(0))).first()[0]
    counts.append(("eta_training", year, exported))
    return spark.createDataFrame(counts, REFRESH_SCHEMA)


def yearly_refresh(
    spark: SparkSession,
    tables_dir: str,
    year: int | None = None,
    output_dir: str | None = None,
    landed_lake: str | None = None,
    shards: int = 10,
) -> DataFrame:
    """Rebuild the normalised table from all current trips and publish one year's reports.

    With ``landed_lake``, a lake that ingestion filled, trips and the newest
    year come from there; otherwise from the tables.  ``shards`` is the number
    of files of the per-trip export.
    """
    out = output_dir or new_output_dir(spark, "yearly_refresh")
    if landed_lake:
        trips = with_trip_columns(current_rows(read_lake(spark, landed_lake).select(*TRIP_RECORDS.fieldNames())))
    else:
        trips = current_trips(spark, tables_dir)
    if year is None:
        objects = list_lake_objects(spark, landed_lake) if landed_lake else lake_objects(spark, tables_dir)
        year = latest_year_of(objects).first()["latest_year"]
    if year is None:
        raise ValueError("the lake listing has no year folder; pass a year")
    trips_path = f"{out}/preprocess"
    write_partitioned_trips(normalised(trips), trips_path)
    return publish_year(spark, trips_path, int(year), f"{out}/analyze/{year}", shards)


def ingest_and_publish(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Land every available catalogue file in a new lake and publish its newest year from there.

    Returns the published trips, market share and average wait per company and
    month.  All is written under a new folder, or under ``output_dir``, whose
    ``lake`` and ``ledger`` should then be new.
    """
    out = output_dir or new_output_dir(spark, "ingest_and_publish")
    ingest_batch(spark, trip_records(spark, tables_dir), dataset_meta(spark, tables_dir), f"{out}/lake", f"{out}/ledger")
    year = yearly_refresh(spark, tables_dir, output_dir=out, landed_lake=f"{out}/lake").first()["year"]
    cells = trip_cells_of(with_wait(read_partitioned_trips(spark, f"{out}/preprocess")))
    return _share_and_wait(cells).where(F.col("year_month").startswith(f"{year:04d}"))


def publish_from_files(spark: SparkSession, files_dir: str, output_dir: str | None = None, shards: int = 10) -> DataFrame:
    """Publish all reports from a folder of monthly trip files, without a catalogue, ledger or lake.

    Every Parquet file below ``files_dir`` counts, at any depth, and so does
    every repeated row. The normalised table goes to ``preprocess`` and each
    year's four reports to ``analyze/<year>``; changes from month to month are
    computed over all files. Trips without a request time belong to no year, so
    only the returned table has them: trips, market share and average wait per
    company and month.
    """
    out = output_dir or new_output_dir(spark, "publish_from_files")
    trips_path = f"{out}/preprocess"
    write_partitioned_trips(normalised(with_trip_columns(scan_raw_files(spark, files_dir))), trips_path)
    ensure_checkpoint_dir(spark)
    cells = trip_cells_of(with_wait(read_partitioned_trips(spark, trips_path))).checkpoint(eager=True)
    years = cells.where("year_month IS NOT NULL").select(F.left("year_month", F.lit(4)).cast("int").alias("year")).distinct()
    for year in sorted(row.year for row in years.collect()):
        publish_year(spark, trips_path, year, f"{out}/analyze/{year}", shards, cells)
    return _share_and_wait(cells)


def _share_and_wait(cells: DataFrame) -> DataFrame:
    """Trips, market share and average wait per company and month."""
    small = reports_from_cells(cells)
    share, wait = small["market_share"].alias("s"), small["average_wait"].alias("w")
    same = [F.col(f"s.{c}").eqNullSafe(F.col(f"w.{c}")) for c in ("company", "year_month")]
    return share.join(wait, same, "left").select("s.company", "s.year_month", "s.trips", "s.share", "w.wait_minutes")


def _published_rows_sql() -> str:
    from ridelake.plans.ingest import LATEST_YEAR_SQL
    from ridelake.plans.reports import AVERAGE_WAIT_SQL, ETA_TRAINING_SQL, MARKET_SHARE_SQL, POPULAR_LOCATIONS_SQL

    year = f"(SELECT latest_year FROM ({LATEST_YEAR_SQL}))"
    parts = [
        f"SELECT '{name}' AS report, {year} AS year, count(*) AS rows FROM ({sql}) "
        f"WHERE starts_with(year_month, CAST({year} AS VARCHAR))"
        for name, sql in (
            ("average_wait", AVERAGE_WAIT_SQL),
            ("market_share", MARKET_SHARE_SQL),
            ("popular_locations", POPULAR_LOCATIONS_SQL),
        )
    ]
    parts.append(
        f"SELECT 'eta_training' AS report, {year} AS year, count(*) AS rows FROM ({ETA_TRAINING_SQL}) "
        f"WHERE year(trip_date) = {year}"
    )
    return "\nUNION ALL\n".join(parts)


# Reference SQL (DuckDB): published row counts of the newest year's reports.
YEARLY_REFRESH_SQL = _published_rows_sql()

INGEST_AND_PUBLISH_SQL = f"""
WITH f AS (SELECT *, regexp_extract(source_file, '[^/]*$') AS name FROM trip_records),
landed AS (SELECT * FROM f WHERE name IN (SELECT regexp_extract(dataset_link, '[^/]*$') FROM dataset_meta)
           QUALIFY landed_at = max(landed_at) OVER (PARTITION BY name)),
y AS (SELECT max(TRY_CAST(regexp_extract(split_part(name, '-', 1), '[^_]*$') AS INTEGER)) AS year FROM landed),
t AS (SELECT strftime(request_datetime, '%Y%m') AS year_month,
             CASE hvfhs_license_num WHEN 'HV0002' THEN 'Juno' WHEN 'HV0003' THEN 'Uber'
                                    WHEN 'HV0004' THEN 'Via' WHEN 'HV0005' THEN 'Lyft' END AS company,
             round((floor(epoch(on_scene_datetime)) - floor(epoch(request_datetime))) / 60.0) AS wait FROM landed),
g AS (SELECT company, year_month, count(*) AS trips, round(avg(wait)) + 0.0 AS wait_minutes,
             sum(count(*)) OVER (PARTITION BY year_month) AS total FROM t GROUP BY company, year_month)
SELECT company, year_month, trips, {round2_sql("trips / total * 100")} AS share, wait_minutes
FROM g WHERE starts_with(year_month, (SELECT CAST(year AS VARCHAR) FROM y))
"""
