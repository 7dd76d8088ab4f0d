"""Streaming alerts on deliveries that arrive out of order.

Every landing file is folded into a small delivery index (one row per landing
file: source file, delivery time, rows, request months), written per file
with dynamic overwrite, so a replayed batch changes nothing.  Of a delivery
that was landed again only the last landing counts.  The alert table
is then recomputed from the index, which holds metadata only: one row per
delivery with its touched months, whether it re-delivers an earlier file and
whether it is late, that is named for a month older than a file delivered
before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType, TimestampNTZType

from ridelake.functions.trips import month_key
from ridelake.operators.deliveries import with_earlier_max
from ridelake.plans.quality import file_month
from ridelake.streaming.incremental import delivery_stream, distinct_files

INDEX_SCHEMA = StructType(
    [
        StructField("source_file", StringType()),
        StructField("landed_at", TimestampNTZType()),
        StructField("landing", StringType()),
        StructField("rows", LongType()),
        StructField("months", ArrayType(StringType())),
        StructField("file_key", StringType()),
    ]
)


def delivery_alerts_of(index: DataFrame) -> DataFrame:
    """One row per delivery: touched months, re-delivery and lateness flags, rows."""
    landings = index.groupBy("source_file", "landed_at", "landing").agg(
        F.sum("rows").alias("rows"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("months")))).alias("touched_months"),
    )
    last = F.max_by(F.struct("rows", "touched_months"), "landing").alias("last")
    deliveries = landings.groupBy("source_file", "landed_at").agg(last).select(
        "source_file", "landed_at", "last.*", file_month(F.col("source_file")).alias("file_month")
    )
    first = Window.partitionBy("source_file")
    return with_earlier_max(deliveries, "file_month", "__newest_before").select(
        "source_file",
        "landed_at",
        "touched_months",
        (F.min("landed_at").over(first) < F.col("landed_at")).alias("redelivery"),
        F.coalesce(F.col("file_month") < F.col("__newest_before"), F.lit(False)).alias("late"),
        "rows",
    )


class DeliveryAlerts:
    """State and output folders of the delivery alert stream."""

    def __init__(self, spark: SparkSession, state_dir: str):
        self.spark = spark
        self.root = state_dir.rstrip("/")

    def index(self) -> DataFrame:
        """One row per landing file: source file, delivery time, rows, months."""
        path = f"{self.root}/index"
        return self.spark.read.schema(INDEX_SCHEMA).option("basePath", path).parquet(path)

    def alerts(self) -> DataFrame:
        """The current alert table, one row per delivery."""
        return self.spark.read.parquet(f"{self.root}/alerts")

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Fold a micro-batch into the index and recompute the alerts."""
        month = month_key(F.col("request_datetime"))
        per_file = distinct_files(batch).groupBy("file_key", "source_file", "landed_at", "landing").agg(
            F.count(F.lit(1)).alias("rows"),
            F.array_sort(F.collect_set(month)).alias("months"),
        )
        (
            per_file.select(*INDEX_SCHEMA.fieldNames())
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("file_key")
            .parquet(f"{self.root}/index")
        )
        delivery_alerts_of(self.index()).coalesce(1).write.mode("overwrite").parquet(f"{self.root}/alerts")


def start_delivery_alerts(
    spark: SparkSession, landing_glob: str, state_dir: str, checkpoint_dir: str, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    """Start the alert stream over what has landed; it stops when caught up."""
    alerts = DeliveryAlerts(spark, state_dir)
    return (
        delivery_stream(spark, landing_glob, max_files_per_trigger)
        .writeStream.foreachBatch(alerts.apply_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def run_delivery_alerts(
    spark: SparkSession, landing_glob: str, state_dir: str, checkpoint_dir: str, max_files_per_trigger: int | None = None
) -> DeliveryAlerts:
    """Process every landed delivery, then stop; returns the alert state."""
    query = start_delivery_alerts(spark, landing_glob, state_dir, checkpoint_dir, max_files_per_trigger)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return DeliveryAlerts(spark, state_dir)
