"""Hourly pickup demand per zone from landed deliveries, with late trips kept apart.

An hour closes once the latest pickup seen lies more than the allowed lateness
after its end.  Lateness is judged delivery by delivery in ``landed_at`` order:
a trip is late if the deliveries that landed earlier had already closed its
hour.  What counts therefore depends on the deliveries alone, not on how many
files a batch takes, where the stream restarts or in which order files arrive.

Each batch adds the hourly counts of its files to one table, ``cells``, under
the file's key with dynamic overwrite, so replayed batches and repeated files
change nothing, and of a delivery that was landed again only the last landing
counts.  The closed, open and late counts are sums over the cells of current
deliveries, and together hold every current trip that has a pickup
time.  A newer delivery of a file replaces the older one, and its trips are
late where it came after their hour closed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

from ridelake.functions.trips import wall_clock
from ridelake.operators.bounded import join_small
from ridelake.operators.deliveries import latest_deliveries, with_earlier_max
from ridelake.streaming.incremental import delivery_stream, distinct_files

CELLS_SCHEMA = StructType(
    [
        StructField("source_file", StringType()),
        StructField("landed_at", TimestampNTZType()),
        StructField("landing", StringType()),
        StructField("hour_start", TimestampNTZType()),
        StructField("pickup_zone", LongType()),
        StructField("trips", LongType()),
        StructField("latest_pickup", TimestampNTZType()),
        StructField("file_key", StringType()),
    ]
)
HOUR = dt.timedelta(hours=1)


def hour_start(ts: Column) -> Column:
    """The wall-clock hour that a wall-clock time falls in."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))


def judged_cells(cells: DataFrame, lateness: dt.timedelta) -> DataFrame:
    """Cells of current deliveries with ``hour_end`` and ``status``: closed, open or late."""
    last = cells.groupBy("source_file", "landed_at").agg(F.max("landing").alias("landing"))
    cells = join_small(cells, last, ["source_file", "landed_at", "landing"])
    deliveries = cells.groupBy("source_file", "landed_at").agg(F.max("latest_pickup").alias("latest_pickup"))
    newest = deliveries.agg(F.max("latest_pickup")).first()[0]
    seen = with_earlier_max(deliveries, "latest_pickup", "seen_before")
    current = seen.join(latest_deliveries(deliveries), ["source_file", "landed_at"], "left_semi").drop("latest_pickup")
    hour_end = F.col("hour_start") + F.lit(HOUR)
    closed = F.lit(False) if newest is None else hour_end + F.lit(lateness) <= wall_clock(newest)
    status = (
        F.when(hour_end + F.lit(lateness) <= F.col("seen_before"), "late").when(closed, "closed").otherwise("open")
    )
    timed = cells.where(F.col("hour_start").isNotNull())
    judged = join_small(timed, current, ["source_file", "landed_at"])
    return judged.select("hour_start", hour_end.alias("hour_end"), "pickup_zone", "trips", status.alias("status"))


class HourlyDemand:
    """Hourly counts kept under one state folder."""

    def __init__(self, spark: SparkSession, state_dir: str, lateness: dt.timedelta = dt.timedelta(hours=2)):
        self.spark = spark
        self.path = f"{state_dir.rstrip('/')}/cells"
        self.lateness = lateness

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Add the hourly counts of a micro-batch's files."""
        cells = distinct_files(batch).groupBy(
            "file_key",
            "source_file",
            "landed_at",
            "landing",
            hour_start(F.col("pickup_datetime")).alias("hour_start"),
            F.col("PULocationID").alias("pickup_zone"),
        ).agg(F.count(F.lit(1)).alias("trips"), F.max("pickup_datetime").alias("latest_pickup"))
        (
            cells.select(*CELLS_SCHEMA.fieldNames())
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("file_key")
            .parquet(self.path)
        )

    def demand(self, status: str) -> DataFrame:
        """Trips per hour and pickup zone with one status: ``closed``, ``open`` or ``late``."""
        cells = self.spark.read.schema(CELLS_SCHEMA).option("basePath", self.path).parquet(self.path)
        chosen = judged_cells(cells, self.lateness).where(F.col("status") == status)
        return chosen.groupBy("hour_start", "hour_end", "pickup_zone").agg(F.sum("trips").alias("trips"))


def start_hourly_demand(
    spark: SparkSession,
    landing_glob: str,
    demand: HourlyDemand,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the hourly demand stream over what has landed; it stops when caught up."""
    return (
        delivery_stream(spark, landing_glob, max_files_per_trigger)
        .writeStream.foreachBatch(demand.apply_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def run_hourly_demand(
    spark: SparkSession,
    landing_glob: str,
    state_dir: str,
    checkpoint_dir: str,
    lateness: dt.timedelta = dt.timedelta(hours=2),
    max_files_per_trigger: int | None = None,
) -> HourlyDemand:
    """Process every landed delivery, then stop; returns the hourly counts so far."""
    demand = HourlyDemand(spark, state_dir, lateness)
    query = start_hourly_demand(spark, landing_glob, demand, checkpoint_dir, max_files_per_trigger)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return demand
