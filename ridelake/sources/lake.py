"""The raw trip lake: landed files under year folders.

A landed file is stored at ``<lake>/source/year=<year>/file_name=<name>/``
with every raw column, so its logical key ``source/<year>/<name>`` maps to one
partition.  Landing uses dynamic partition overwrite: a file landed again
replaces exactly its own partition, other files stay, and a rerun writes the
same content again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyspark.sql.types import StringType, StructField, StructType

from ridelake.schemas import RAW_TRIP_COLUMNS, TRIP_RECORDS


def lake_source(lake_dir: str) -> str:
    """The ``source`` folder of a lake, under which year partitions live."""
    return f"{lake_dir.rstrip('/')}/source"


def land_files(rows: DataFrame, lake_dir: str) -> None:
    """Write ``rows`` (raw columns plus ``year`` and ``file_name``) into their file partitions."""
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("year", "file_name")
        .parquet(lake_source(lake_dir))
    )


def read_lake(spark: SparkSession, lake_dir: str, file_names: Sequence[str] | None = None) -> DataFrame:
    """Landed rows with ``year`` and ``file_name`` recovered from folder names."""
    schema = StructType(
        list(TRIP_RECORDS.fields) + [StructField("year", StringType()), StructField("file_name", StringType())]
    )
    df = spark.read.schema(schema).option("basePath", lake_source(lake_dir)).parquet(lake_source(lake_dir))
    if file_names is not None:
        df = df.where(F.col("file_name").isin(list(file_names)))
    return df


def scan_raw_files(spark: SparkSession, root: str) -> DataFrame:
    """Read delivered monthly files found anywhere under ``root`` (bare year folders too).

    Each row gets ``source_file``, the file's path relative to ``root``, and
    ``landed_at``, the file's modification time in UTC, so files read straight
    from a landing area look like rows of the delivery table. Files may differ
    in the width of their whole numbers.
    """
    raw = StructType([f for f in TRIP_RECORDS.fields if f.name in RAW_TRIP_COLUMNS])
    base = root.rstrip("/") + "/"
    df = spark.read.schema(raw).option("recursiveFileLookup", "true").parquet(root)
    path = F.col("_metadata.file_path")
    relative = F.regexp_replace(path, r"^.*?" + _escape(base.split(":", 1)[-1].lstrip("/")), "")
    modified = "unix_micros(_metadata.file_modification_time) / 1000000.0"
    return df.select(
        *RAW_TRIP_COLUMNS,
        relative.alias("source_file"),
        F.expr(f"TIMESTAMP_NTZ'1970-01-01 00:00:00' + make_dt_interval(0, 0, 0, {modified})").alias("landed_at"),
    )


def _escape(text: str) -> str:
    import re

    return re.escape(text)


def list_lake_objects(spark: SparkSession, lake_dir: str) -> DataFrame:
    """A listing of landed files as logical keys: ``object_key, size_bytes, last_modified``.

    Spark's ``binaryFile`` source lists the lake's part files; only the path,
    length and modification time are selected, so file contents are never
    read.  Parts of one landed file (``year=<y>/file_name=<f>``) are summed
    into its key ``source/<y>/<f>``, which is what a lake listing holds.
    """
    parts = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.parquet")
        .load(lake_source(lake_dir))
        .select("path", "length", "modificationTime")
    )
    year = F.regexp_extract("path", r"/year=([^/]*)/", 1)
    name = F.regexp_extract("path", r"/file_name=([^/]*)/", 1)
    keyed = parts.where((year != "") & (name != "")).select(
        F.concat(F.lit("source/"), F.url_decode(year), F.lit("/"), F.url_decode(name)).alias("object_key"),
        "length",
        "modificationTime",
    )
    return keyed.groupBy("object_key").agg(
        F.sum("length").alias("size_bytes"),
        F.max("modificationTime").cast("timestamp_ntz").alias("last_modified"),
    )
