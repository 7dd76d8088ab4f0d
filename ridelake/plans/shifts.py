"""The days on which a company's usual pickup wait moved to a new level."""

from __future__ import annotations

from statistics import median

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.functions.trips import wait_seconds
from ridelake.operators.level_shifts import periods
from ridelake.plans.trips import completed, current_trips

PERIODS = "company string, from_date date, to_date date, days bigint, usual_wait_seconds double"


def wait_level_shifts_of(trips: DataFrame, min_days: int = 14, strictness: float = 3.0) -> DataFrame:
    """Per company the periods between shifts of its daily median wait, one row each.

    Trips are reduced to one median a day first, so a task gets no more than a
    company's days. Days without trips are skipped. Each row after a company's
    first marks a shift.
    """
    wait = wait_seconds(F.col("request_datetime"), F.col("on_scene_datetime"))
    daily = completed(trips).groupBy("company", "trip_date").agg(F.median(wait).alias("wait"))

    def cut(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("trip_date")
        dates, waits = days["trip_date"].tolist(), days["wait"].tolist()
        rows = [
            (days["company"].iloc[0], dates[start], dates[end - 1], end - start, median(waits[start:end]))
            for start, end in periods(waits, min_days, strictness)
        ]
        return pd.DataFrame(rows, columns=["company", "from_date", "to_date", "days", "usual_wait_seconds"])

    return daily.groupBy("company").applyInPandas(cut, PERIODS)


def wait_level_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods of a steady daily wait per company from current trips."""
    return wait_level_shifts_of(current_trips(spark, tables_dir))
