"""Current deliveries against a brute-force definition."""

import collections
import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from ridelake.operators.deliveries import current_rows

T0 = dt.datetime(2022, 1, 1)


@settings(max_examples=8, deadline=None)
@given(
    st.lists(
        st.tuples(st.sampled_from(["a", "b", "c", "d"]), st.integers(0, 5), st.integers(0, 3)),
        min_size=1,
        max_size=80,
    ),
    st.sampled_from([0, 1, 100]),
)
def test_current_rows_keep_latest_delivery_with_repeats(spark, rows, bound):
    data = [(f, T0 + dt.timedelta(days=d, microseconds=7), v) for f, d, v in rows]
    df = spark.createDataFrame(data, "source_file string, landed_at timestamp_ntz, v int")
    got = collections.Counter(tuple(r) for r in current_rows(df, max_broadcast_rows=bound).collect())
    latest = {}
    for f, at, _ in data:
        latest[f] = max(latest.get(f, at), at)
    want = collections.Counter(r for r in data if r[1] == latest[r[0]])
    assert got == want
