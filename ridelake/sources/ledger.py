"""Catalogue and ledger storage: a Parquet folder or a JDBC table.

A location that starts with ``jdbc:`` is read and appended through Spark's
JDBC source (``table`` names the table); anything else is a Parquet folder.
Appends never rewrite earlier rows, so the ledger stays append-only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_ledger_table(
    spark: SparkSession, location: str, table: str | None = None, schema: StructType | None = None
) -> DataFrame:
    """Read catalogue or ledger rows from a Parquet folder or a JDBC table."""
    if location.startswith("jdbc:"):
        if not table:
            raise ValueError("a JDBC location needs a table name")
        return spark.read.jdbc(location, table)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(location)


def append_ledger_table(rows: DataFrame, location: str, table: str | None = None) -> None:
    """Append rows to a Parquet folder or a JDBC table."""
    if location.startswith("jdbc:"):
        if not table:
            raise ValueError("a JDBC location needs a table name")
        rows.write.mode("append").jdbc(location, table)
    else:
        rows.write.mode("append").parquet(location)
