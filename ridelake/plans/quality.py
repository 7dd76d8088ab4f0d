"""Data quality and lineage checks over the catalogue, the lake and the trip files.

Catalogue and lake listings are small fixed tables.  Checks over trip rows
aggregate before any join; the per-row checks (quarantine, duplicates,
delivery differences) group by full rows so that identical rows combine in
the map-side aggregate and no single group is gathered whole.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelake.config import new_output_dir
from ridelake.functions.links import file_name_of, lake_target, year_of_file_name
from ridelake.functions.trips import company, month_index, month_key, month_key_of_index, wait_seconds, wall_clock
from ridelake.operators.bounded import bounded_rows, join_small
from ridelake.operators.deliveries import current_rows
from ridelake.plans.analyses import wait_outlier_counts_of
from ridelake.plans.ingest import SUCCESS
from ridelake.plans.trips import CURRENT_TRIPS_SQL, current_trips, normalised, with_trip_columns
from ridelake.schemas import RAW_TRIP_COLUMNS, TRIP_RECORDS
from ridelake.sources.sinks import overwrite_partitions
from ridelake.sources.tables import dataset_log, dataset_meta, lake_objects, trip_records

# Monthly high-volume trip files are published as fhvhv_tripdata_YYYY-MM.parquet.
TRIP_FILE_PREFIX = "fhvhv_tripdata_"
TRIP_FILE_PATTERN = r"^fhvhv_tripdata_[0-9]{4}-(0[1-9]|1[0-2])\.parquet$"
FILE_MONTH_PATTERN = r"_([0-9]{4})-([0-9]{2})\.parquet$"


def file_month(source_file: Column) -> Column:
    """``yyyyMM`` of the ``YYYY-MM`` in a trip file's name, null if absent."""
    name = file_name_of(source_file)
    y = F.regexp_extract(name, FILE_MONTH_PATTERN, 1)
    m = F.regexp_extract(name, FILE_MONTH_PATTERN, 2)
    return F.when(y != "", F.concat(y, m))


# ---------------------------------------------------------------- catalogue and lake


def catalogue_check_of(meta: DataFrame) -> DataFrame:
    """Catalogue rows with problems and the sorted list of their issue codes."""
    name = F.regexp_replace(file_name_of(F.col("dataset_link")), r"^\s+|\s+\z", "")
    repeated = meta.groupBy("dataset_link").agg(F.count(F.lit(1)).alias("__copies"))
    ids = meta.select((F.col("id") + 1).alias("id")).distinct().withColumn("__has_previous", F.lit(True))
    flagged = meta.join(repeated, "dataset_link", "left").join(ids, "id", "left")
    issues = F.array(
        F.when(F.col("__copies") > 1, F.lit("duplicate_link")),
        F.when(F.col("dataset_link").rlike(r"^\s|\s$"), F.lit("untrimmed")),
        F.when(~name.startswith(TRIP_FILE_PREFIX), F.lit("not_trip_file")),
        F.when(name.startswith(TRIP_FILE_PREFIX) & ~name.rlike(TRIP_FILE_PATTERN), F.lit("bad_month")),
        F.when((F.col("id") > 1) & F.col("__has_previous").isNull(), F.lit("id_gap")),
    )
    return (
        flagged.select("id", "dataset_link", F.array_sort(F.array_compact(issues)).alias("issues"))
        .where(F.size("issues") > 0)
    )


def lake_reconciliation_of(meta: DataFrame, log: DataFrame, objects: DataFrame) -> DataFrame:
    """Per catalogue row: its lake key, whether the ledger says it landed and whether the lake has it."""
    name = file_name_of(F.col("dataset_link"))
    targets = meta.select("id", lake_target(year_of_file_name(name), name).alias("target"))
    done = (
        log.where((F.col("message") == SUCCESS) & F.col("dataset_id").isNotNull())
        .select(F.col("dataset_id").alias("id"))
        .distinct()
        .withColumn("done", F.lit(True))
    )
    keys = objects.select(F.col("object_key").alias("target")).distinct().withColumn("in_lake", F.lit(True))
    joined = targets.join(done, "id", "left").join(keys, "target", "left").select(
        "id", "target", F.coalesce("done", F.lit(False)).alias("done"), F.coalesce("in_lake", F.lit(False)).alias("in_lake")
    )
    status = (
        F.when(F.col("done") & F.col("in_lake"), "ok")
        .when(F.col("done"), "missing_file")
        .when(F.col("in_lake"), "unlogged_file")
        .otherwise("pending")
    )
    return joined.withColumn("status", status)


# ---------------------------------------------------------------- trip rows


def quarantine_reason() -> Column:
    """First failing check of a trip row, or ``ok``."""
    return (
        F.when(company(F.col("hvfhs_license_num")).isNull(), "unknown_company")
        .when(F.col("request_datetime").isNull(), "no_request_time")
        .when(F.col("PULocationID").isNull(), "no_pickup_zone")
        .when(F.col("on_scene_datetime").isNull(), "no_on_scene_time")
        .when(wait_seconds(F.col("request_datetime"), F.col("on_scene_datetime")) < 0, "negative_wait")
        .otherwise("ok")
    )


def duplicate_trip_rows_of(current: DataFrame) -> DataFrame:
    """Per file: rows, distinct rows and repeated rows (equal in every column)."""
    cols = TRIP_RECORDS.fieldNames()
    groups = current.groupBy(*cols).agg(F.count(F.lit(1)).alias("__c"))
    return groups.groupBy("source_file").agg(
        F.sum("__c").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
    ).withColumn("repeated_rows", F.col("rows") - F.col("distinct_rows"))


def late_trip_rows_of(current: DataFrame) -> DataFrame:
    """Trips whose request month differs from the month their file is named for."""
    rows = current.where(F.col("request_datetime").isNotNull()).select(
        "source_file",
        file_month(F.col("source_file")).alias("file_month"),
        month_key(F.col("request_datetime")).alias("request_month"),
    )
    late = rows.where(F.col("request_month") != F.col("file_month"))
    return late.groupBy("source_file", "file_month", "request_month").agg(F.count(F.lit(1)).alias("rows")).select(
        "source_file",
        "file_month",
        "request_month",
        "rows",
        (month_index(F.col("file_month")) - month_index(F.col("request_month"))).cast("int").alias("months_behind"),
    )


def file_delivery_history_of(records: DataFrame) -> DataFrame:
    """Every delivery of every file with its order, currency and rows changed from the one before.

    Rows changed by delivery k are its rows left over after pairing each with
    an equal row of delivery k - 1 (multiset difference), that is
    ``count_k - min(count_k, count_{k-1})`` summed over distinct row contents.
    Rows are first counted per delivery, so a row repeated a million times is one
    count, and each content then gathers its counts, a list as long as its
    file's deliveries.
    """
    deliveries = records.groupBy("source_file", "landed_at").agg(F.count(F.lit(1)).alias("rows"))
    order = Window.partitionBy("source_file").orderBy("landed_at")
    numbered = deliveries.select(
        "source_file",
        "landed_at",
        "rows",
        F.row_number().over(order).cast("int").alias("delivery"),
        (F.col("landed_at") == F.max("landed_at").over(Window.partitionBy("source_file"))).alias("current"),
    )
    content = list(RAW_TRIP_COLUMNS)
    counts = join_small(
        records.groupBy("source_file", "landed_at", *content).agg(F.count(F.lit(1)).alias("__c")),
        numbered.select("source_file", "landed_at", "delivery"),
        ["source_file", "landed_at"],
    )
    per_content = counts.groupBy("source_file", *content).agg(
        F.map_from_entries(F.collect_list(F.struct("delivery", "__c"))).alias("__m")
    )
    exploded = per_content.select("source_file", "__m", F.explode("__m").alias("delivery", "__c"))
    before = F.coalesce(F.element_at(F.col("__m"), F.col("delivery") - 1), F.lit(0))
    changed = exploded.groupBy("source_file", "delivery").agg(
        F.sum(F.col("__c") - F.least(F.col("__c"), before)).alias("__changed")
    )
    out = numbered.join(changed, ["source_file", "delivery"], "left")
    return out.select(
        "source_file",
        "landed_at",
        "rows",
        "delivery",
        "current",
        F.when(F.col("delivery") > 1, F.coalesce(F.col("__changed"), F.lit(0))).alias("changed_rows"),
    )


def license_code_audit_of(trips: DataFrame) -> DataFrame:
    """Raw licence codes per month with the company they decode to."""
    return trips.groupBy("year_month", F.col("hvfhs_license_num").alias("raw_code")).agg(
        F.count(F.lit(1)).alias("trips")
    ).select("year_month", "raw_code", company(F.col("raw_code")).alias("company"), "trips")


def month_coverage_of(trips: DataFrame) -> DataFrame:
    """Per calendar month between the first and last file month: file presence and trip counts."""
    by_file = trips.groupBy(file_month(F.col("source_file")).alias("year_month")).agg(
        F.count(F.lit(1)).alias("file_rows")
    ).where(F.col("year_month").isNotNull())
    by_request = trips.where(F.col("year_month").isNotNull()).groupBy("year_month").agg(
        F.count(F.lit(1)).alias("request_rows")
    )
    idx = month_index(F.col("year_month"))
    span = by_file.agg(F.min(idx).alias("lo"), F.max(idx).alias("hi"))
    months = span.select(F.explode(F.sequence("lo", "hi")).alias("i")).select(
        month_key_of_index(F.col("i")).alias("year_month")
    )
    return months.join(by_file, "year_month", "left").join(by_request, "year_month", "left").select(
        "year_month",
        F.col("file_rows").isNotNull().alias("has_file"),
        F.coalesce("file_rows", F.lit(0)).cast("long").alias("file_rows"),
        F.coalesce("request_rows", F.lit(0)).cast("long").alias("request_rows"),
    )


def touched_months_of(records: DataFrame, since: dt.datetime) -> DataFrame:
    """Non-null request months of current rows that belong to deliveries landed at or after ``since``."""
    current = current_rows(records)
    fresh = current.where(F.col("landed_at") >= wall_clock(since))
    return fresh.where(F.col("request_datetime").isNotNull()).select(
        month_key(F.col("request_datetime")).alias("year_month")
    ).distinct()


def trips_for_months_of(trips: DataFrame, months: Sequence[str] | None) -> DataFrame:
    """Normalised trips whose request month is in ``months`` (no filter when None).

    Each month also becomes a request-time range, which Spark pushes into the
    Parquet scan so row groups of other months are skipped.
    """
    if months is None:
        return normalised(trips)
    months = list(months)
    if not months:
        return normalised(trips).where(F.lit(False))
    ranges = None
    for m in months:
        if len(m) == 6 and m.isdigit() and 1 <= int(m[4:]) <= 12:
            start = F.make_timestamp_ntz(*map(F.lit, (int(m[:4]), int(m[4:]), 1, 0, 0, 0)))
            end = start + F.expr("INTERVAL 1 MONTH")
            cond = (F.col("request_datetime") >= start) & (F.col("request_datetime") < end)
            ranges = cond if ranges is None else ranges | cond
    rows = trips if ranges is None else trips.where(ranges)
    return normalised(rows.where(F.col("year_month").isin(months)))


# ---------------------------------------------------------------- jobs


def catalogue_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue rows with repeated, untrimmed, foreign or misnamed links, or skipped ids."""
    return catalogue_check_of(dataset_meta(spark, tables_dir))


def lake_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which catalogue files landed, which are missing and which sit in the lake unlogged."""
    return lake_reconciliation_of(
        dataset_meta(spark, tables_dir), dataset_log(spark, tables_dir), lake_objects(spark, tables_dir)
    )


def trip_quarantine(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Split current trips into a clean table and a quarantine table, and count both per file.

    Accepted rows go to ``clean`` and the others, with their reason, to
    ``quarantine``.  The counts are then read from what was written.
    """
    out = output_dir or new_output_dir(spark, "trip_quarantine")
    rows = current_rows(trip_records(spark, tables_dir)).withColumn("reason", quarantine_reason())
    accepted = F.col("reason") == "ok"
    rows.where(accepted).drop("reason").write.mode("overwrite").parquet(f"{out}/clean")
    rows.where(~accepted).write.mode("overwrite").parquet(f"{out}/quarantine")
    clean = spark.read.schema(TRIP_RECORDS).parquet(f"{out}/clean").select("source_file", F.lit("ok").alias("reason"))
    quarantined = spark.read.schema(rows.schema).parquet(f"{out}/quarantine").select("source_file", "reason")
    return clean.union(quarantined).groupBy("source_file", "reason").agg(F.count(F.lit(1)).alias("rows"))


def duplicate_trip_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact repeated rows in each current trip file."""
    return duplicate_trip_rows_of(current_rows(trip_records(spark, tables_dir)))


def late_trip_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips requested in another month than their file is named for."""
    return late_trip_rows_of(current_rows(trip_records(spark, tables_dir)))


def file_delivery_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivery of each trip file, its order and how many rows it changed."""
    return file_delivery_history_of(trip_records(spark, tables_dir))


def wait_outliers(spark: SparkSession, tables_dir: str, long_minutes: int = 60) -> DataFrame:
    """Negative and very long waits per company and month."""
    return wait_outlier_counts_of(current_trips(spark, tables_dir), long_minutes).select(
        "company", "year_month", "trips", "negative_waits", "long_waits"
    )


def license_code_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw licence codes per month, exposing codes the company mapping rejects."""
    return license_code_audit_of(current_trips(spark, tables_dir))


def month_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per calendar month: whether its file exists and how many trips it holds."""
    return month_coverage_of(current_trips(spark, tables_dir))


def rebuild_touched_months(
    spark: SparkSession,
    tables_dir: str,
    since: dt.datetime = dt.datetime(2023, 1, 1),
    output_dir: str | None = None,
) -> DataFrame:
    """Rebuild the months that new deliveries touch from all current files.

    Exactly those month partitions of the normalised table are overwritten.
    The touched months are a short list (bounded by the calendar), broadcast
    into a semi-join with the current trips.
    """
    out = output_dir or new_output_dir(spark, "rebuild_touched_months")
    records = trip_records(spark, tables_dir)
    touched = bounded_rows(touched_months_of(records, since))
    trips = with_trip_columns(current_rows(records))
    if touched is None:
        month_rows = trips.join(touched_months_of(records, since), "year_month", "left_semi")
    else:
        month_rows = trips.join(F.broadcast(touched), "year_month", "left_semi")
    overwrite_partitions(normalised(month_rows), f"{out}/trips")
    return month_rows.groupBy("year_month").agg(
        F.count(F.lit(1)).alias("trips"), F.countDistinct("source_file").alias("files")
    )


def trips_for_months(spark: SparkSession, tables_dir: str, months: Sequence[str] | None = None) -> DataFrame:
    """Normalised current trips restricted to a list of request months."""
    return trips_for_months_of(current_trips(spark, tables_dir), months)


# ---------------------------------------------------------------- reference SQL (DuckDB)

CATALOGUE_CHECK_SQL = """
WITH f AS (SELECT *, trim(regexp_extract(dataset_link, '[^/]*$')) AS fname,
                  count(*) OVER (PARTITION BY dataset_link) AS copies FROM dataset_meta),
i AS (SELECT id, dataset_link, list_sort(list_filter([
        CASE WHEN copies > 1 THEN 'duplicate_link' END,
        CASE WHEN regexp_matches(dataset_link, '^\\s|\\s$') THEN 'untrimmed' END,
        CASE WHEN NOT starts_with(fname, 'fhvhv_tripdata_') THEN 'not_trip_file' END,
        CASE WHEN starts_with(fname, 'fhvhv_tripdata_')
              AND NOT regexp_full_match(fname, 'fhvhv_tripdata_[0-9]{4}-(0[1-9]|1[0-2])\\.parquet') THEN 'bad_month' END,
        CASE WHEN id > 1 AND id - 1 NOT IN (SELECT id FROM dataset_meta) THEN 'id_gap' END], lambda x: x IS NOT NULL)) AS issues
      FROM f)
SELECT * FROM i WHERE len(issues) > 0
"""

LAKE_RECONCILIATION_SQL = """
WITH t AS (
  SELECT id, regexp_extract(dataset_link, '[^/]*$') AS fname FROM dataset_meta),
k AS (SELECT id, 'source/' || CASE WHEN strpos(fname, '-') > 0 THEN regexp_extract(split_part(fname, '-', 1), '[^_]*$')
                                    ELSE regexp_extract(fname, '[^_]*$') END || '/' || fname AS target FROM t),
d AS (SELECT id, target,
        id IN (SELECT dataset_id FROM dataset_log WHERE message = 'S3 upload completed.' AND dataset_id IS NOT NULL) AS done,
        target IN (SELECT object_key FROM lake_objects) AS in_lake FROM k)
SELECT *, CASE WHEN done AND in_lake THEN 'ok' WHEN done THEN 'missing_file'
               WHEN in_lake THEN 'unlogged_file' ELSE 'pending' END AS status FROM d
"""

TRIP_QUARANTINE_SQL = CURRENT_TRIPS_SQL + """
SELECT source_file,
  CASE WHEN company IS NULL THEN 'unknown_company'
       WHEN request_datetime IS NULL THEN 'no_request_time'
       WHEN PULocationID IS NULL THEN 'no_pickup_zone'
       WHEN on_scene_datetime IS NULL THEN 'no_on_scene_time'
       WHEN floor(epoch(on_scene_datetime)) < floor(epoch(request_datetime)) THEN 'negative_wait'
       ELSE 'ok' END AS reason,
  count(*) AS rows
FROM trips GROUP BY ALL
"""

DUPLICATE_TRIP_ROWS_SQL = CURRENT_TRIPS_SQL + f"""
, g AS (SELECT source_file, count(*) AS c FROM cur GROUP BY {", ".join(TRIP_RECORDS.fieldNames())})
SELECT source_file, sum(c)::BIGINT AS rows, count(*) AS distinct_rows, (sum(c) - count(*))::BIGINT AS repeated_rows
FROM g GROUP BY source_file
"""

LATE_TRIP_ROWS_SQL = CURRENT_TRIPS_SQL + """
, r AS (SELECT source_file,
               nullif(regexp_extract(source_file, '_([0-9]{4})-([0-9]{2})\\.parquet$', 1)
                      || regexp_extract(source_file, '_([0-9]{4})-([0-9]{2})\\.parquet$', 2), '') AS file_month,
               year_month AS request_month
        FROM trips WHERE request_datetime IS NOT NULL)
SELECT source_file, file_month, request_month, count(*) AS rows,
       CAST((CAST(substr(file_month, 1, 4) AS INTEGER) * 12 + CAST(substr(file_month, 5, 2) AS INTEGER))
          - (CAST(substr(request_month, 1, 4) AS INTEGER) * 12 + CAST(substr(request_month, 5, 2) AS INTEGER)) AS INTEGER)
         AS months_behind
FROM r WHERE request_month <> file_month GROUP BY ALL
"""

WAIT_OUTLIERS_SQL = CURRENT_TRIPS_SQL + """
SELECT company, year_month, count(*) AS trips,
       count(*) FILTER (WHERE wait_minutes < 0) AS negative_waits,
       count(*) FILTER (WHERE wait_minutes > 60) AS long_waits
FROM trips WHERE request_datetime IS NOT NULL AND on_scene_datetime IS NOT NULL GROUP BY ALL
"""

LICENSE_CODE_AUDIT_SQL = CURRENT_TRIPS_SQL + """
SELECT year_month, hvfhs_license_num AS raw_code, company, count(*) AS trips FROM trips GROUP BY ALL
"""

MONTH_COVERAGE_SQL = CURRENT_TRIPS_SQL + """
, f AS (SELECT regexp_extract(source_file, '_([0-9]{4})-([0-9]{2})\\.parquet$', 1)
               || regexp_extract(source_file, '_([0-9]{4})-([0-9]{2})\\.parquet$', 2) AS ym, count(*) AS file_rows
        FROM trips GROUP BY 1 HAVING ym <> ''),
b AS (SELECT min(strptime(ym || '01', '%Y%m%d')) AS lo, max(strptime(ym || '01', '%Y%m%d')) AS hi FROM f),
m AS (SELECT strftime(d, '%Y%m') AS year_month FROM b, generate_series(b.lo, b.hi, INTERVAL 1 MONTH) g(d)),
q AS (SELECT year_month, count(*) AS request_rows FROM trips WHERE year_month IS NOT NULL GROUP BY 1)
SELECT m.year_month, f.file_rows IS NOT NULL AS has_file, coalesce(f.file_rows, 0) AS file_rows,
       coalesce(q.request_rows, 0) AS request_rows
FROM m LEFT JOIN f ON f.ym = m.year_month LEFT JOIN q ON q.year_month = m.year_month
"""

REBUILD_TOUCHED_MONTHS_SQL = CURRENT_TRIPS_SQL + """
, touched AS (SELECT DISTINCT year_month FROM trips
              WHERE landed_at >= TIMESTAMP '2023-01-01 00:00:00' AND year_month IS NOT NULL)
SELECT year_month, count(*) AS trips, count(DISTINCT source_file) AS files
FROM trips WHERE year_month IN (SELECT year_month FROM touched) GROUP BY year_month
"""

TRIPS_FOR_MONTHS_SQL = CURRENT_TRIPS_SQL + """
SELECT company, trip_date, year_month, pickup_zone, dropoff_zone, request_datetime, on_scene_datetime FROM trips
"""

FILE_DELIVERY_HISTORY_SQL = f"""
WITH d AS (SELECT source_file, landed_at, count(*) AS rows,
                  CAST(row_number() OVER (PARTITION BY source_file ORDER BY landed_at) AS INTEGER) AS delivery,
                  landed_at = max(landed_at) OVER (PARTITION BY source_file) AS current
           FROM trip_records GROUP BY source_file, landed_at),
m AS (SELECT t.source_file, d.delivery, {", ".join("t." + c for c in RAW_TRIP_COLUMNS)}, count(*) AS c
      FROM trip_records t JOIN d ON d.source_file = t.source_file AND d.landed_at = t.landed_at
      GROUP BY ALL),
matched AS (SELECT a.source_file, a.delivery, sum(least(a.c, coalesce(b.c, 0))) AS same
            FROM m a LEFT JOIN m b ON b.source_file = a.source_file AND b.delivery = a.delivery - 1
              AND {" AND ".join(f"a.{c} IS NOT DISTINCT FROM b.{c}" for c in RAW_TRIP_COLUMNS)}
            GROUP BY a.source_file, a.delivery)
SELECT d.source_file, d.landed_at, d.rows, d.delivery, d.current,
       CASE WHEN d.delivery > 1 THEN d.rows - matched.same END AS changed_rows
FROM d JOIN matched ON matched.source_file = d.source_file AND matched.delivery = d.delivery
"""
