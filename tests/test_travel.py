import math

import pytest

from ridelake.plans.travel import shortest_times, zone_travel_times
from tests.oracle import duck

DIRECT_TIMES_SQL = """
WITH latest AS (SELECT source_file, max(landed_at) AS landed_at FROM trip_records GROUP BY source_file)
SELECT PULocationID, DOLocationID, count(*), avg(epoch_us(dropoff_datetime) - epoch_us(pickup_datetime)) / 1e6
FROM trip_records t SEMI JOIN latest l ON t.source_file = l.source_file AND t.landed_at = l.landed_at
WHERE PULocationID NOT IN (264, 265) AND DOLocationID NOT IN (264, 265) AND PULocationID != DOLocationID
      AND dropoff_datetime > pickup_datetime
GROUP BY 1, 2
"""


def _plain_shortest(direct):
    times = dict(direct)
    zones = {z for pair in direct for z in pair}
    for via in zones:
        into = [(u, t) for (u, v), t in times.items() if v == via]
        out = [(v, t) for (u, v), t in times.items() if u == via]
        for u, first in into:
            for v, rest in out:
                if u != v and first + rest < times.get((u, v), math.inf):
                    times[u, v] = first + rest
    return times


@pytest.mark.parametrize("folder", ["tables_dir", "odd_tables_dir"])
def test_times_match_a_plain_shortest_path_search(spark, request, folder):
    tables = request.getfixturevalue(folder)
    direct = {(u, v): (n, t) for u, v, n, t in duck(tables).execute(DIRECT_TIMES_SQL).fetchall()}
    want = _plain_shortest({pair: t for pair, (n, t) in direct.items() if n >= 2})
    got = {(r.from_zone, r.to_zone): r for r in zone_travel_times(spark, tables, min_trips=2).collect()}
    assert got.keys() == want.keys() and len(want) > 1000
    assert all(math.isclose(got[pair].seconds, t, rel_tol=1e-9) for pair, t in want.items())
    assert all(r.direct_trips == direct.get(pair, (0,))[0] for pair, r in got.items())


def test_long_chains_and_no_links(spark):
    schema = "from_zone long, to_zone long, seconds double"
    chain = shortest_times(spark.createDataFrame([(i, i + 1, 1.5) for i in range(9)], schema)).collect()
    assert sorted(map(tuple, chain)) == [(i, j, 1.5 * (j - i)) for i in range(9) for j in range(i + 1, 10)]
    assert shortest_times(spark.createDataFrame([], schema)).count() == 0
