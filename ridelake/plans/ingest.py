"""Incremental ingestion: the fetch ledger, the catalogue and landing files.

The catalogue (``dataset_meta``) lists the monthly files to fetch.  The ledger
(``dataset_log``) is append-only; a file counts as landed only on the exact
line ``S3 upload completed.`` (the closing ``Download & S3 upload completed.``
line is also written when a download failed).  The cursor is the largest
landed id; a daily run fetches the next ``num`` ids, lands those whose file is
available and appends the run's ledger events after the lake write.

Catalogue, ledger and batch are small metadata tables; the trip rows are only
scanned, filtered by a broadcast list of file names and written.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelake.config import ensure_checkpoint_dir, new_output_dir
from ridelake.functions.links import file_name_of, lake_target, year_num_of, year_of_file_name
from ridelake.functions.trips import wall_clock
from ridelake.operators.bounded import bounded_rows
from ridelake.operators.deliveries import current_rows
from ridelake.operators.similar_texts import nearest_texts
from ridelake.schemas import DATASET_LOG
from ridelake.sources.lake import land_files, read_lake
from ridelake.sources.ledger import append_ledger_table, read_ledger_table
from ridelake.sources.tables import dataset_log, dataset_meta, lake_objects, trip_records

# Ledger messages a fetch writes, exactly as they appear in the ledger (the three
# patterns match the per-chunk and elapsed-time lines).
STARTED = "Download & S3 upload started."
SUCCESS = "S3 upload completed."
CLOSED = "Download & S3 upload completed."
CHUNK_DONE = r"^Uploading Chunk [0-9]+ to S3 completed\.$"
CHUNK_ELAPSED = r"^Upload ([0-9]+)s elapsed\.$"
TOTAL_ELAPSED = r"^total ([0-9]+)s elapsed\.$"

DAG_NAME = "trip_file_fetch"

# Longest list of file names put into a filter; a longer one is matched by the join alone.
MAX_FILTERED_FILES = 1000


# ---------------------------------------------------------------- ledger reads


def completed_datasets_of(log: DataFrame) -> DataFrame:
    """Ledger rows that mark a successful landing, by exact message."""
    return log.where(F.col("message") == SUCCESS)


def ingest_cursor_of(log: DataFrame) -> DataFrame:
    """One row: the largest landed dataset id, 0 when none landed."""
    return completed_datasets_of(log).agg(
        F.coalesce(F.max("dataset_id"), F.lit(0)).cast("long").alias("cursor")
    )


def next_batch_of(meta: DataFrame, log: DataFrame, num: int = 2) -> DataFrame:
    """Catalogue rows with ``cursor + 1 <= id <= cursor + num``; no look-ahead past a gap."""
    cursor = ingest_cursor_of(log).first()["cursor"]
    return meta.where(F.col("id").between(cursor + 1, cursor + num)).select("id", "dataset_link")


def retry_batch_of(meta: DataFrame, log: DataFrame, num: int = 2) -> DataFrame:
    """The ``num`` smallest catalogue ids that never landed, whatever the cursor."""
    done = completed_datasets_of(log).where(F.col("dataset_id").isNotNull()).select(F.col("dataset_id").alias("id"))
    return meta.join(done, "id", "left_anti").orderBy("id").limit(num).select("id", "dataset_link")


def resolve_dataset_ids_of(meta: DataFrame, log: DataFrame) -> DataFrame:
    """Each logged link with the largest catalogue id whose link equals it exactly."""
    links = log.where(F.col("message").startswith("https://")).select(F.col("message").alias("dataset_link")).distinct()
    ids = meta.groupBy("dataset_link").agg(F.max("id").alias("dataset_id"))
    return links.join(ids, "dataset_link", "left").select("dataset_link", "dataset_id")


def nearest_catalogue_links_of(meta: DataFrame, log: DataFrame) -> DataFrame:
    """The most similar catalogue links for logged links that equal none, for a person to check.

    ``distance`` counts the characters to insert, delete or replace. Ties give
    several rows. ``dataset_id`` is the largest id of the catalogue link.
    """
    links = meta.where(F.col("dataset_link").isNotNull()).groupBy("dataset_link").agg(F.max("id").alias("dataset_id"))
    logged = log.where(F.col("message").startswith("https://")).select(F.col("message").alias("dataset_link")).distinct()
    unknown = logged.join(links, "dataset_link", "left_anti")
    nearest = nearest_texts(unknown, links.select("dataset_link"))
    return nearest.join(links, F.col("text") == F.col("dataset_link")).select(
        F.col("asked").alias("logged_link"), "dataset_link", "dataset_id", "distance"
    )


def parse_dataset_url_of(meta: DataFrame) -> DataFrame:
    """File name, year text, numeric year and lake key of every catalogue link."""
    name = file_name_of(F.col("dataset_link"))
    year = year_of_file_name(name)
    return meta.select(
        "id",
        name.alias("file_name"),
        year.alias("year"),
        year_num_of(year).alias("year_num"),
        lake_target(year, name).alias("target"),
    )


def latest_year_of(objects: DataFrame) -> DataFrame:
    """One row: the largest year folder directly under ``source/``, or null."""
    segment = F.regexp_extract("object_key", r"^source/([^/]*)/", 1)
    digits = F.regexp_extract(segment, r"^(?:year=)?([0-9]+)$", 1)
    keyed = objects.where(F.col("object_key").rlike(r"^source/[^/]*/")).select(digits.alias("digits"))
    value = F.when(F.col("digits") != "", F.col("digits").try_cast("decimal(38,0)"))
    return keyed.agg(F.max(value).try_cast("int").alias("latest_year"))


def fetch_attempt_history_of(log: DataFrame) -> DataFrame:
    """Per dataset id: attempts, successes, failures and their times."""
    started = F.col("message") == STARTED
    success = F.col("message") == SUCCESS
    return (
        log.where(F.col("dataset_id").isNotNull())
        .groupBy("dataset_id")
        .agg(
            F.count(F.when(started, 1)).alias("attempts"),
            F.count(F.when(success, 1)).alias("successes"),
            F.min(F.when(started, F.col("logged_at"))).alias("first_attempt_at"),
            F.max(F.when(started, F.col("logged_at"))).alias("last_attempt_at"),
            F.max(F.when(success, F.col("logged_at"))).alias("last_success_at"),
        )
        .select(
            "dataset_id",
            "attempts",
            "successes",
            (F.col("attempts") - F.col("successes")).alias("failures"),
            "first_attempt_at",
            "last_attempt_at",
            "last_success_at",
            (F.col("successes") > 0).alias("done"),
        )
    )


def transfer_times_of(log: DataFrame) -> DataFrame:
    """Per successful fetch (rows sharing run id and task instance): chunks and seconds."""
    msg = F.col("message")
    success = msg == SUCCESS
    chunk_secs = F.when(msg.rlike(CHUNK_ELAPSED), F.regexp_extract(msg, CHUNK_ELAPSED, 1).try_cast("long"))
    total_secs = F.when(msg.rlike(TOTAL_ELAPSED), F.regexp_extract(msg, TOTAL_ELAPSED, 1).try_cast("long"))
    per = log.groupBy("run_id", "ti").agg(
        F.count(F.when(success, 1)).alias("__ok"),
        F.max(F.when(success, F.col("dataset_id"))).alias("dataset_id"),
        F.max(F.when(success, F.col("logged_at"))).alias("completed_at"),
        F.count(F.when(msg.rlike(CHUNK_DONE), 1)).alias("chunks"),
        F.coalesce(F.sum(chunk_secs), F.lit(0)).cast("long").alias("chunk_seconds"),
        F.max(total_secs).alias("total_seconds"),
    )
    return per.where(F.col("__ok") > 0).select(
        "run_id", "ti", "dataset_id", "completed_at", "chunks", "chunk_seconds", "total_seconds"
    )


# ---------------------------------------------------------------- landing


def _batch_files(batch: DataFrame) -> DataFrame:
    """Batch rows with file name, year and lake key; one dataset id per distinct link."""
    name = file_name_of(F.col("dataset_link"))
    year = year_of_file_name(name)
    return batch.select(
        F.col("id").alias("dataset_id"),
        "dataset_link",
        name.alias("file_name"),
        year.alias("year"),
        lake_target(year, name).alias("target"),
    )


def land_batch_of(trips: DataFrame, batch: DataFrame, lake_dir: str, keyed_only: bool = False) -> DataFrame:
    """Land the latest delivery of each batch file into the lake; one row per file that ``trips`` has.

    A batch is a catalogue slice, so its file names are normally few: they are
    checked for size and broadcast, and trip rows are matched on the last
    segment of their ``source_file`` without a shuffle.  A batch past the
    bound is joined by a shuffle instead.  A file that ``trips`` lacks gives no
    row, also when the lake has an earlier copy.  ``keyed_only`` leaves out
    rows whose ``source_file`` has no folder.
    """
    chosen = _batch_files(batch).groupBy("file_name", "year").agg(F.max("dataset_id").alias("dataset_id"))
    named = trips.withColumn("file_name", file_name_of(F.col("source_file")))
    if keyed_only:
        named = named.where(F.col("source_file").contains("/"))
    local = bounded_rows(chosen)
    files = chosen if local is None else F.broadcast(local)
    candidates = named.join(files.select("file_name"), "file_name", "left_semi")
    latest = current_rows(candidates, key="file_name", version="landed_at")
    land_files(latest.join(files.select("file_name", "year"), "file_name"), lake_dir)
    found = candidates.select("file_name").distinct()
    # With their names in the filter, Spark lists and reads the folders of these files only.
    names = [row["file_name"] for row in local.collect()] if local is not None else []
    own = names if 0 < len(names) <= MAX_FILTERED_FILES else None
    written = read_lake(trips.sparkSession, lake_dir, own).join(found, "file_name", "left_semi")
    summary = written.groupBy("file_name", "year").agg(
        F.max("landed_at").alias("landed_at"), F.count(F.lit(1)).alias("rows")
    )
    return summary.join(files.select("file_name", "dataset_id"), "file_name").select(
        "file_name", "year", "dataset_id", "landed_at", "rows"
    )


def _ledger_events(
    files: DataFrame,
    landed: DataFrame,
    run_id: str,
    logical_date: dt.datetime,
    elapsed_seconds: int,
) -> DataFrame:
    """Ledger events of one batch: link, started, (completed, detail), closed, elapsed."""
    joined = files.join(landed.select("file_name", F.col("rows").alias("landed_rows")), "file_name", "left")
    ok = F.col("landed_rows").isNotNull()
    detail = F.to_json(F.struct(F.col("target").alias("Key"), F.col("landed_rows").alias("Rows")))
    events = F.array(
        F.struct(F.lit(1).alias("seq"), F.lit("link").alias("event"), F.col("dataset_link").alias("message")),
        F.struct(F.lit(2).alias("seq"), F.lit("started").alias("event"), F.lit(STARTED).alias("message")),
        F.struct(F.lit(3).alias("seq"), F.lit("completed").alias("event"), F.lit(SUCCESS).alias("message")),
        F.struct(F.lit(4).alias("seq"), F.lit("detail").alias("event"), detail.alias("message")),
        F.struct(F.lit(5).alias("seq"), F.lit("closed").alias("event"), F.lit(CLOSED).alias("message")),
        F.struct(
            F.lit(6).alias("seq"),
            F.lit("elapsed").alias("event"),
            F.lit(f"total {elapsed_seconds}s elapsed.").alias("message"),
        ),
    )
    kept = F.filter(events, lambda e: ok | ~e["event"].isin("completed", "detail"))
    rows = joined.select("dataset_id", F.explode(kept).alias("e"))
    numbered = rows.select(
        "dataset_id",
        F.row_number().over(Window.partitionBy("dataset_id").orderBy(F.col("e.seq"))).cast("int").alias("seq"),
        F.col("e.event").alias("event"),
        F.col("e.message").alias("message"),
    )
    return numbered.withColumn("run_id", F.lit(run_id)).withColumn(
        "logical_date", wall_clock(logical_date)
    )


def append_ledger_rows(events: DataFrame, ledger_dir: str, dag: str = DAG_NAME, table: str | None = None) -> None:
    """Append events to the ledger (Parquet folder or JDBC table) with the run context and write time."""
    ti = F.format_string("<TaskInstance: %s.fetch dataset_id=%s %s [running]>", F.lit(dag), F.col("dataset_id"), F.col("run_id"))
    rows = events.orderBy("dataset_id", "seq").select(
        "dataset_id",
        F.lit(f"<DAG: {dag}>").alias("dag"),
        "run_id",
        ti.alias("ti"),
        "logical_date",
        "message",
        F.localtimestamp().alias("logged_at"),
    )
    append_ledger_table(rows, ledger_dir, table)


def read_ledger(spark: SparkSession, ledger_dir: str, table: str | None = None) -> DataFrame:
    """Ledger rows appended by this library, with the fetch ledger's columns."""
    return read_ledger_table(spark, ledger_dir, table, DATASET_LOG)


def appended_log(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """What runs appended to ``ledger_dir``; no rows before the first."""
    try:
        return read_ledger(spark, ledger_dir)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], DATASET_LOG)


def known_log(spark: SparkSession, tables_dir: str, ledger_dir: str | None) -> DataFrame:
    """The fetch ledger with what earlier runs appended to ``ledger_dir``, so that each run goes on from the last."""
    log = dataset_log(spark, tables_dir)
    return log if ledger_dir is None else log.unionByName(appended_log(spark, ledger_dir))


def ingest_batch(
    spark: SparkSession,
    trips: DataFrame,
    batch: DataFrame,
    lake_dir: str,
    ledger_dir: str,
    run_id: str | None = None,
    logical_date: dt.datetime | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Land a batch, then append its ledger events; returns (per-id result, events).

    The success line of a file is appended only after the lake write returned,
    so a crash between the two leaves the file to be fetched again, never a
    success line without a file.  Landing again is idempotent.
    """
    logical_date = logical_date or dt.datetime.now().replace(microsecond=0)
    run_id = run_id or f"manual__{logical_date.isoformat()}_{uuid.uuid4().hex[:8]}"
    files = bounded_rows(_batch_files(batch))
    if files is None:
        files = _store(_batch_files(batch))
    start = time.monotonic()
    landed = _store(land_batch_of(trips, batch, lake_dir))
    elapsed = int(time.monotonic() - start)
    events = _store(_ledger_events(files, landed, run_id, logical_date, elapsed))
    append_ledger_rows(events, ledger_dir)
    result = files.join(landed.select("file_name", "rows"), "file_name", "left").select(
        "dataset_id",
        "dataset_link",
        "file_name",
        "year",
        "target",
        F.col("rows").isNotNull().alias("landed"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
    )
    return result, events.select("dataset_id", "seq", "event", "message")


def _store(df: DataFrame) -> DataFrame:
    """Materialise a small result once in the shared checkpoint folder."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


# ---------------------------------------------------------------- jobs


def ingest_cursor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The largest catalogue id whose file landed, per the ledger; 0 if none."""
    return ingest_cursor_of(dataset_log(spark, tables_dir))


def next_batch(spark: SparkSession, tables_dir: str, num: int = 2) -> DataFrame:
    """Catalogue rows to fetch next: the ``num`` ids just above the cursor."""
    return next_batch_of(dataset_meta(spark, tables_dir), dataset_log(spark, tables_dir), num)


def completed_datasets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger rows that mark a successful landing."""
    return completed_datasets_of(dataset_log(spark, tables_dir))


def resolve_dataset_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue id of every link the fetch task logged."""
    return resolve_dataset_ids_of(dataset_meta(spark, tables_dir), dataset_log(spark, tables_dir))


def nearest_catalogue_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Similar catalogue links for logged links without an exact match."""
    return nearest_catalogue_links_of(dataset_meta(spark, tables_dir), dataset_log(spark, tables_dir))


def parse_dataset_url(spark: SparkSession, tables_dir: str) -> DataFrame:
    """File name, year and lake key of each catalogue link."""
    return parse_dataset_url_of(dataset_meta(spark, tables_dir))


def latest_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest year folder in the landing area."""
    return latest_year_of(lake_objects(spark, tables_dir))


def fetch_attempt_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per catalogue id: tries, landings and their times."""
    return fetch_attempt_history_of(dataset_log(spark, tables_dir))


def transfer_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per successful fetch: dataset, chunk count and transfer seconds."""
    return transfer_times_of(dataset_log(spark, tables_dir))


def land_batch(
    spark: SparkSession, tables_dir: str, ids: Sequence[int] | None = None, lake_dir: str | None = None
) -> DataFrame:
    """Land the files of catalogue ``ids`` (all by default) into the year-folder lake."""
    meta = dataset_meta(spark, tables_dir)
    if ids is not None:
        meta = meta.where(F.col("id").isin(list(ids)))
    lake = lake_dir or new_output_dir(spark, "lake")
    return _store(land_batch_of(trip_records(spark, tables_dir), meta, lake, keyed_only=True))


def daily_ingest(
    spark: SparkSession,
    tables_dir: str,
    lake_dir: str | None = None,
    ledger_dir: str | None = None,
    num: int = 2,
) -> DataFrame:
    """One daily run: cursor, next ``num`` files, land the available ones, append ledger events."""
    out = new_output_dir(spark, "daily_ingest")
    batch = next_batch_of(dataset_meta(spark, tables_dir), known_log(spark, tables_dir, ledger_dir), num)
    result, _ = ingest_batch(
        spark, trip_records(spark, tables_dir), batch, lake_dir or f"{out}/lake", ledger_dir or f"{out}/ledger"
    )
    return result


def catch_up_ingest(
    spark: SparkSession,
    tables_dir: str,
    lake_dir: str | None = None,
    ledger_dir: str | None = None,
    num: int = 2,
) -> DataFrame:
    """Daily runs one after another, until one lands nothing; one row per run and catalogue id it tried.

    Only the ledger in ``ledger_dir`` counts, so a new one starts with the
    first catalogue id, and a job that was stopped goes on from its cursor.
    Each run reads just the trips of its own files: the delivered files are
    listed once, and the names of a run's few files are pushed into the scan.
    """
    out = new_output_dir(spark, "catch_up_ingest")
    lake, ledger = lake_dir or f"{out}/lake", ledger_dir or f"{out}/ledger"
    meta, trips = dataset_meta(spark, tables_dir), trip_records(spark, tables_dir)
    delivered = _store(trips.select("source_file", file_name_of(F.col("source_file")).alias("file_name")).distinct())
    tried, run, landed = [], 0, True
    while landed:
        run += 1
        log = appended_log(spark, ledger)
        cursor = ingest_cursor_of(log).first()["cursor"]
        batch = meta.where(F.col("id").between(cursor + 1, cursor + num))
        names = _batch_files(batch).select("file_name")
        sources = [r.source_file for r in delivered.join(names, "file_name", "left_semi").collect()]
        result, _ = ingest_batch(spark, trips.where(F.col("source_file").isin(sources)), batch, lake, ledger)
        rows = result.select("dataset_id", "file_name", "landed", "rows").collect()
        tried += [(run, cursor, *row) for row in rows]
        landed = any(row.landed for row in rows)
    return spark.createDataFrame(
        tried, "run int, cursor bigint, dataset_id bigint, file_name string, landed boolean, rows bigint"
    )


def audit_batch(
    spark: SparkSession,
    tables_dir: str,
    lake_dir: str | None = None,
    ledger_dir: str | None = None,
    num: int = 2,
) -> DataFrame:
    """Ledger events of the next batch, appended after its files were landed."""
    out = new_output_dir(spark, "audit_batch")
    batch = next_batch_of(dataset_meta(spark, tables_dir), known_log(spark, tables_dir, ledger_dir), num)
    _, events = ingest_batch(
        spark, trip_records(spark, tables_dir), batch, lake_dir or f"{out}/lake", ledger_dir or f"{out}/ledger"
    )
    return events


def retry_failed_fetches(
    spark: SparkSession,
    tables_dir: str,
    num: int = 2,
    lake_dir: str | None = None,
    ledger_dir: str | None = None,
) -> DataFrame:
    """Fetch again the lowest catalogue files that never landed; returns the chosen rows."""
    out = new_output_dir(spark, "retry_failed_fetches")
    batch = _store(retry_batch_of(dataset_meta(spark, tables_dir), known_log(spark, tables_dir, ledger_dir), num))
    ingest_batch(spark, trip_records(spark, tables_dir), batch, lake_dir or f"{out}/lake", ledger_dir or f"{out}/ledger")
    return batch


# ---------------------------------------------------------------- reference SQL (DuckDB)

INGEST_CURSOR_SQL = """
SELECT CAST(coalesce(max(dataset_id), 0) AS BIGINT) AS cursor FROM dataset_log WHERE message = 'S3 upload completed.'
"""

NEXT_BATCH_SQL = """
WITH c AS (SELECT coalesce(max(dataset_id), 0) AS cursor FROM dataset_log WHERE message = 'S3 upload completed.')
SELECT id, dataset_link FROM dataset_meta, c WHERE id BETWEEN c.cursor + 1 AND c.cursor + 2
"""

COMPLETED_DATASETS_SQL = """
SELECT * FROM dataset_log WHERE message = 'S3 upload completed.'
"""

RESOLVE_DATASET_IDS_SQL = """
SELECT l.dataset_link, max(m.id) AS dataset_id
FROM (SELECT DISTINCT message AS dataset_link FROM dataset_log WHERE starts_with(message, 'https://')) l
LEFT JOIN dataset_meta m ON m.dataset_link = l.dataset_link
GROUP BY l.dataset_link
"""

NEAREST_CATALOGUE_LINKS_SQL = """
WITH links AS (SELECT dataset_link, max(id) AS dataset_id FROM dataset_meta WHERE dataset_link IS NOT NULL GROUP BY 1),
     logged AS (SELECT DISTINCT message AS logged_link FROM dataset_log
                WHERE message LIKE 'https://%' AND message NOT IN (SELECT dataset_link FROM links))
SELECT logged_link, dataset_link, dataset_id, CAST(levenshtein(logged_link, dataset_link) AS INT) AS distance
FROM logged, links QUALIFY rank() OVER (PARTITION BY logged_link ORDER BY distance) = 1
"""

PARSE_DATASET_URL_SQL = """
WITH f AS (SELECT id, regexp_extract(dataset_link, '[^/]*$') AS file_name FROM dataset_meta),
y AS (SELECT *, CASE WHEN strpos(file_name, '-') > 0
                     THEN regexp_extract(split_part(file_name, '-', 1), '[^_]*$')
                     ELSE regexp_extract(file_name, '[^_]*$') END AS year FROM f)
SELECT id, file_name, year,
       CASE WHEN regexp_full_match(year, '[0-9]{1,9}') THEN CAST(year AS INTEGER) END AS year_num,
       'source/' || year || '/' || file_name AS target
FROM y
"""

LATEST_YEAR_SQL = """
SELECT CAST(max(CAST(regexp_extract(seg, '^(year=)?([0-9]+)$', 2) AS DECIMAL(38,0))) AS INTEGER) AS latest_year
FROM (SELECT regexp_extract(object_key, '^source/([^/]*)/', 1) AS seg FROM lake_objects
      WHERE regexp_matches(object_key, '^source/[^/]*/'))
WHERE regexp_full_match(seg, '(year=)?[0-9]+')
"""

RETRY_FAILED_FETCHES_SQL = """
SELECT id, dataset_link FROM dataset_meta
WHERE id NOT IN (SELECT dataset_id FROM dataset_log WHERE message = 'S3 upload completed.' AND dataset_id IS NOT NULL)
ORDER BY id LIMIT 2
"""

FETCH_ATTEMPT_HISTORY_SQL = """
SELECT dataset_id,
  count(*) FILTER (WHERE message = 'Download & S3 upload started.') AS attempts,
  count(*) FILTER (WHERE message = 'S3 upload completed.') AS successes,
  count(*) FILTER (WHERE message = 'Download & S3 upload started.')
    - count(*) FILTER (WHERE message = 'S3 upload completed.') AS failures,
  min(logged_at) FILTER (WHERE message = 'Download & S3 upload started.') AS first_attempt_at,
  max(logged_at) FILTER (WHERE message = 'Download & S3 upload started.') AS last_attempt_at,
  max(logged_at) FILTER (WHERE message = 'S3 upload completed.') AS last_success_at,
  count(*) FILTER (WHERE message = 'S3 upload completed.') > 0 AS done
FROM dataset_log WHERE dataset_id IS NOT NULL GROUP BY dataset_id
"""

TRANSFER_TIMES_SQL = """
SELECT run_id, ti,
  max(dataset_id) FILTER (WHERE message = 'S3 upload completed.') AS dataset_id,
  max(logged_at) FILTER (WHERE message = 'S3 upload completed.') AS completed_at,
  count(*) FILTER (WHERE regexp_full_match(message, 'Uploading Chunk [0-9]+ to S3 completed\\.')) AS chunks,
  CAST(coalesce(sum(TRY_CAST(regexp_extract(message, '^Upload ([0-9]+)s elapsed\\.$', 1) AS BIGINT))
       FILTER (WHERE regexp_full_match(message, 'Upload [0-9]+s elapsed\\.')), 0) AS BIGINT) AS chunk_seconds,
  max(TRY_CAST(regexp_extract(message, '^total ([0-9]+)s elapsed\\.$', 1) AS BIGINT))
       FILTER (WHERE regexp_full_match(message, 'total [0-9]+s elapsed\\.')) AS total_seconds
FROM dataset_log GROUP BY run_id, ti
HAVING count(*) FILTER (WHERE message = 'S3 upload completed.') > 0
"""

# The file name of a link, and the year text parsed from it, as DuckDB expressions.
_FILE_NAME = "regexp_extract(dataset_link, '[^/]*$')"


def _year_sql(name: str) -> str:
    return (
        f"CASE WHEN strpos({name}, '-') > 0 THEN regexp_extract(split_part({name}, '-', 1), '[^_]*$') "
        f"ELSE regexp_extract({name}, '[^_]*$') END"
    )


LAND_BATCH_SQL = f"""
WITH g AS (SELECT {_FILE_NAME} AS file_name, max(id) AS dataset_id FROM dataset_meta GROUP BY 1),
t AS (SELECT regexp_extract(source_file, '[^/]*$') AS file_name, landed_at FROM trip_records WHERE strpos(source_file, '/') > 0),
l AS (SELECT file_name, max(landed_at) AS landed_at FROM t GROUP BY file_name)
SELECT g.file_name, {_year_sql("g.file_name")} AS year, g.dataset_id, l.landed_at,
       (SELECT count(*) FROM t WHERE t.file_name = g.file_name AND t.landed_at = l.landed_at) AS rows
FROM g JOIN l ON l.file_name = g.file_name
"""

DAILY_INGEST_SQL = f"""
WITH c AS (SELECT coalesce(max(dataset_id), 0) AS cursor FROM dataset_log WHERE message = 'S3 upload completed.'),
b AS (SELECT id AS dataset_id, dataset_link, {_FILE_NAME} AS file_name FROM dataset_meta, c
      WHERE id BETWEEN c.cursor + 1 AND c.cursor + 2),
t AS (SELECT regexp_extract(source_file, '[^/]*$') AS file_name, landed_at FROM trip_records WHERE strpos(source_file, '/') > 0),
l AS (SELECT file_name, max(landed_at) AS landed_at FROM t GROUP BY file_name),
n AS (SELECT l.file_name, count(*) AS rows FROM l JOIN t ON t.file_name = l.file_name AND t.landed_at = l.landed_at GROUP BY 1)
SELECT b.dataset_id, b.dataset_link, b.file_name, {_year_sql("b.file_name")} AS year,
       'source/' || {_year_sql("b.file_name")} || '/' || b.file_name AS target,
       n.rows IS NOT NULL AS landed, coalesce(n.rows, 0) AS rows
FROM b LEFT JOIN n ON n.file_name = b.file_name
"""

CATCH_UP_INGEST_SQL = f"""
WITH RECURSIVE t AS (SELECT regexp_extract(source_file, '[^/]*$') AS file_name, landed_at FROM trip_records),
l AS (SELECT file_name, max(landed_at) AS landed_at FROM t GROUP BY file_name),
n AS (SELECT file_name, count(*) AS rows FROM t JOIN l USING (file_name, landed_at) GROUP BY file_name),
m AS (SELECT id, f.file_name, n.rows FROM (SELECT id, {_FILE_NAME} AS file_name FROM dataset_meta) f
      LEFT JOIN n ON n.file_name = f.file_name),
r AS (SELECT 1 AS run, CAST(0 AS BIGINT) AS cursor
      UNION ALL
      SELECT run + 1, max(id) FROM r JOIN m ON id BETWEEN cursor + 1 AND cursor + 2 AND rows IS NOT NULL GROUP BY run)
SELECT run, cursor, id AS dataset_id, file_name, rows IS NOT NULL AS landed, coalesce(rows, 0) AS rows
FROM r JOIN m ON id BETWEEN cursor + 1 AND cursor + 2
"""
