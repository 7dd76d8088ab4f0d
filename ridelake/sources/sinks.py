"""Writing tables and reports.

* The normalised trip table is written month-partitioned after a rebalance by
  month, so a month has few files however many input splits hold its rows.
  Adaptive execution splits large months over several tasks.
* Small reports are written as one CSV file with the published header.
* The per-trip export is written as a bounded number of balanced CSV shards.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from ridelake.schemas import NORMALISED_TRIPS, REPORT_HEADERS

MAX_RECORDS_PER_FILE = 5_000_000


def write_partitioned_trips(df: DataFrame, path: str, partition: str = "year_month") -> None:
    """Overwrite a Parquet table partitioned by ``partition``; null goes to its own folder."""
    (
        df.hint("rebalance", partition)
        .write.mode("overwrite")
        .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
        .partitionBy(partition)
        .parquet(path)
    )


def overwrite_partitions(df: DataFrame, path: str, partition: str = "year_month") -> None:
    """Replace exactly the partitions present in ``df``; other partitions stay."""
    (
        df.hint("rebalance", partition)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
        .partitionBy(partition)
        .parquet(path)
    )


def read_partitioned_trips(spark: SparkSession, path: str) -> DataFrame:
    """Read the normalised table back; ``year_month`` stays text."""
    return spark.read.schema(NORMALISED_TRIPS).parquet(path).select(*NORMALISED_TRIPS.fieldNames())


def _with_headers(df: DataFrame, headers: Mapping[str, str]) -> DataFrame:
    return df.select(*[df[c].alias(headers.get(c, c)) for c in df.columns])


def write_report_csv(
    df: DataFrame,
    path: str,
    order: Sequence[str | Column],
    headers: Mapping[str, str] = REPORT_HEADERS,
) -> None:
    """Overwrite ``path`` with one CSV file, header first, rows in ``order``.

    Reports are small (bounded by months times keys), so one task sorts and
    writes them.
    """
    (
        df.repartition(1)
        .sortWithinPartitions(*order)
        .transform(lambda d: _with_headers(d, headers))
        .write.mode("overwrite")
        .option("header", True)
        .csv(path)
    )


def write_sharded_csv(
    df: DataFrame, path: str, shards: int = 10, headers: Mapping[str, str] = REPORT_HEADERS
) -> None:
    """Overwrite ``path`` with at most ``shards`` CSV files, each with a header.

    A round-robin repartition gives balanced shards and, unlike ``coalesce``,
    keeps the scan and filter upstream running on every input split.
    """
    (
        _with_headers(df.repartition(shards), headers)
        .write.mode("overwrite")
        .option("header", True)
        .csv(path)
    )
