"""Column expressions shared by the jobs; all are built-in Spark functions."""

from ridelake.functions.numbers import round_half_away, round_ratio_half_away, share_percent
from ridelake.functions.trips import (
    COMPANY_BY_LICENSE,
    company,
    hour_of,
    month_index,
    month_key,
    previous_month_key,
    trip_date,
    wait_minutes,
    wait_seconds,
    wall_clock,
    weekday_of,
)

__all__ = [
    "COMPANY_BY_LICENSE",
    "company",
    "hour_of",
    "month_index",
    "month_key",
    "previous_month_key",
    "round_half_away",
    "round_ratio_half_away",
    "share_percent",
    "trip_date",
    "wait_minutes",
    "wait_seconds",
    "wall_clock",
    "weekday_of",
]
