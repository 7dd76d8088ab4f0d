"""Column functions against plain-Python definitions over many generated values."""

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ridelake.functions import (
    company,
    month_key,
    previous_month_key,
    round_half_away,
    round_ratio_half_away,
    share_percent,
    wait_minutes,
)


def _nearest_half_away(n: int, d: int) -> float:
    q = (abs(n) * 2 + d) // (d * 2)
    return float(-q if n < 0 else q) + 0.0


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**9, 10**9), st.integers(1, 10**6)), min_size=1, max_size=300))
def test_round_ratio_half_away(spark, pairs):
    df = spark.createDataFrame(pairs, "n long, d long")
    got = [r[0] for r in df.select(round_ratio_half_away(F.col("n"), F.col("d"))).collect()]
    want = [_nearest_half_away(n, d) for n, d in pairs]
    assert got == want
    assert all(str(v) != "-0.0" for v in got)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 10**7), st.integers(1, 10**7)), min_size=1, max_size=300))
def test_share_rounds_shortest_text_half_up(spark, pairs):
    pairs = [(p, t) for p, t in pairs if p <= t]
    if not pairs:
        return
    df = spark.createDataFrame(pairs, "p long, t long")
    got = [r[0] for r in df.select(share_percent(F.col("p"), F.col("t"))).collect()]
    want = [float(Decimal(repr(p / t * 100)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)) for p, t in pairs]
    assert got == want


def test_round_half_away_never_negative_zero(spark):
    got = spark.range(1).select(round_half_away(F.lit(-0.001), 2), round_half_away(F.lit(-0.005), 2)).first()
    assert str(got[0]) == "0.0" and got[1] == -0.01


@settings(max_examples=5, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.datetimes(dt.datetime(1990, 1, 1), dt.datetime(2040, 1, 1)),
            st.integers(-4000, 40000),
            st.integers(0, 999_999),
        ),
        min_size=1,
        max_size=300,
    )
)
def test_wait_minutes_and_month_keys(spark, rows):
    data = [(start, start + dt.timedelta(seconds=secs, microseconds=micro)) for start, secs, micro in rows]
    df = spark.createDataFrame(data, "a timestamp_ntz, b timestamp_ntz")
    got = df.select(
        wait_minutes(F.col("a"), F.col("b")), month_key(F.col("a")), previous_month_key(month_key(F.col("a")))
    ).collect()
    for (a, b), (w, ym, prev) in zip(data, got):
        whole = int((b.replace(microsecond=0) - a.replace(microsecond=0)).total_seconds())
        assert w == _nearest_half_away(whole, 60)
        assert ym == f"{a.year:04d}{a.month:02d}"
        before = (a.replace(day=1) - dt.timedelta(days=1))
        assert prev == f"{before.year:04d}{before.month:02d}"


def test_company_is_exact(spark):
    codes = ["HV0002", "HV0003", "HV0004", "HV0005", "hv0003", "HV0003 ", "", None, "HV0009"]
    df = spark.createDataFrame([(c,) for c in codes], "code string")
    got = [r[0] for r in df.select(company(F.col("code"))).collect()]
    assert got == ["Juno", "Uber", "Via", "Lyft", None, None, None, None, None]
