"""Per-trip column expressions.

Trip timestamps are wall-clock values (``timestamp_ntz``).  Every expression
here reads them without a time zone, so results do not depend on the
session's zone and a daylight-saving night does not change a wait.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from ridelake.functions.numbers import round_ratio_half_away

# Licence code of each high-volume company, as issued by the city regulator.
COMPANY_BY_LICENSE = {
    "HV0002": "Juno",
    "HV0003": "Uber",
    "HV0004": "Via",
    "HV0005": "Lyft",
}


def company(code: Column, mapping: Mapping[str, str] = COMPANY_BY_LICENSE) -> Column:
    """Company name for an exact licence code; anything else, or null, gives null."""
    expr = None
    for licence, name in mapping.items():
        expr = F.when(code == licence, name) if expr is None else expr.when(code == licence, name)
    return expr if expr is not None else F.lit(None).cast("string")


def wall_clock(value: dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal of a naive wall-clock value.

    Built from text so that neither the Python process's zone nor the
    session's zone shifts it.
    """
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def trip_date(ts: Column) -> Column:
    """Calendar date of a wall-clock timestamp."""
    return F.to_date(ts)


def month_key(ts: Column) -> Column:
    """``yyyyMM`` text of a wall-clock timestamp; null stays null."""
    return F.lpad((F.year(ts) * 100 + F.month(ts)).cast("string"), 6, "0")


def month_index(year_month: Column) -> Column:
    """Months since year 0 for a ``yyyyMM`` text, so consecutive months differ by one."""
    ym = year_month.cast("int")
    return F.floor(ym / 100) * 12 + (ym % 100) - 1


def month_key_of_index(idx: Column) -> Column:
    """The ``yyyyMM`` text of a month index (the inverse of ``month_index``)."""
    return F.lpad((F.floor(idx / 12) * 100 + idx % 12 + 1).cast("string"), 6, "0")


def previous_month_key(year_month: Column) -> Column:
    """The ``yyyyMM`` text of the calendar month before ``year_month``."""
    return month_key_of_index(month_index(year_month) - 1)


def hour_of(ts: Column) -> Column:
    """Wall-clock hour, 0 to 23."""
    return F.hour(ts)


def weekday_of(ts: Column) -> Column:
    """ISO weekday of the wall-clock date: 1 Monday to 7 Sunday."""
    return F.weekday(F.to_date(ts)) + 1


def wait_seconds(start: Column, end: Column) -> Column:
    """Seconds from ``start`` to ``end`` after cutting both down to whole seconds."""
    return F.unix_timestamp(end) - F.unix_timestamp(start)


def wait_minutes(start: Column, end: Column) -> Column:
    """Wait in whole minutes, halves away from zero, as a double; null if either end is."""
    return round_ratio_half_away(wait_seconds(start, end), F.lit(60))
