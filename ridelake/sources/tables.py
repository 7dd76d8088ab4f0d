"""Reading the service's tables from a folder of Parquet files.

Each table lives at ``<folder>/<name>.parquet`` (a file or a folder of part
files) and is read with its declared schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridelake.schemas import TABLE_SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    """Path of one table in a folder of tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(tables_dir, name))


def trip_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivery of every trip file."""
    return read_table(spark, tables_dir, "trip_records")


def dataset_meta(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue of source files."""
    return read_table(spark, tables_dir, "dataset_meta")


def dataset_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append-only fetch ledger."""
    return read_table(spark, tables_dir, "dataset_log")


def lake_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listing of the landing area."""
    return read_table(spark, tables_dir, "lake_objects")
