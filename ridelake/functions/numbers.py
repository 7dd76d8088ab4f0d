"""Rounding that matches published reports.

Reports round halves away from zero.  Spark's ``round`` on a double rounds the
shortest decimal text of the value half up, which is the rule the reports
state for shares.  Whole-minute waits and their means are ratios of integers,
so they are rounded with exact integer arithmetic instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_away(value: Column, scale: int = 2) -> Column:
    """Round a double to ``scale`` decimals, halves away from zero, never -0.0."""
    return F.round(value, scale) + F.lit(0.0)


def round_ratio_half_away(numerator: Column, denominator: Column) -> Column:
    """Nearest integer to ``numerator / denominator`` as a double.

    Both arguments are integers and the denominator is positive.  Halves go
    away from zero and a zero result is ``0.0``, never ``-0.0``.  Null when the
    denominator is null or zero.
    """
    num = numerator.cast("long")
    den = denominator.cast("long")
    magnitude = F.call_function("div", F.abs(num) * 2 + den, den * 2)
    signed = F.when(num < 0, -magnitude).otherwise(magnitude)
    return F.when(den > 0, signed.cast("double"))


def share_percent(part: Column, total: Column, scale: int = 2) -> Column:
    """``part / total * 100`` in doubles, in that order, rounded to ``scale`` decimals."""
    return round_half_away(part / total * 100, scale)
