import datetime as dt
import math
import random
from functools import cache
from statistics import median

import pytest

from ridelake.operators.level_shifts import periods
from ridelake.plans.shifts import wait_level_shifts, wait_level_shifts_of
from tests.oracle import duck

DAILY_WAITS_SQL = """
WITH latest AS (SELECT source_file, max(landed_at) AS landed_at FROM trip_records GROUP BY source_file)
SELECT CASE hvfhs_license_num WHEN 'HV0002' THEN 'Juno' WHEN 'HV0003' THEN 'Uber'
                              WHEN 'HV0004' THEN 'Via' WHEN 'HV0005' THEN 'Lyft' END AS company,
       CAST(request_datetime AS DATE) AS day, median(floor(epoch(on_scene_datetime)) - floor(epoch(request_datetime)))
FROM trip_records t SEMI JOIN latest l ON t.source_file = l.source_file AND t.landed_at = l.landed_at
WHERE request_datetime IS NOT NULL AND on_scene_datetime IS NOT NULL
GROUP BY 1, 2 ORDER BY 1, 2
"""


def _plain_periods(values, min_length, strictness):
    """Tries every cut, by the rule's own words."""
    n = len(values)
    if n < 2 * min_length:
        return [(0, n)]
    step = max(1.0, median(abs(b - a) for a, b in zip(values, values[1:])))

    @cache
    def all_cuts(end):
        if end == 0:
            return [()]
        return [(*rest, (s, end)) for s in range(end - min_length + 1) for rest in all_cuts(s)]

    def rank(cuts):
        distances = sum(abs(v - median(values[s:e])) for s, e in cuts for v in values[s:e])
        return distances + strictness * step * math.log(n) * len(cuts), len(cuts), [s for s, _ in reversed(cuts)]

    return list(min(all_cuts(n), key=rank))


def test_periods_equal_a_search_through_all_cuts():
    draw = random.Random(5)
    for n in range(1, 15):
        for _ in range(12):
            values = [draw.choice((0, 10)) + draw.randrange(3) / 2 for _ in range(n)]
            assert periods(values, 3, 0.4) == _plain_periods(values, 3, 0.4)
    assert periods([], 3, 1.0) == []


def test_planted_shifts_are_found_and_steady_waits_give_one_period(spark):
    draw = random.Random(1)
    rows = []
    for company, levels in (("Uber", (300, 420, 240)), ("Lyft", (300, 300, 300)), (None, (200, 200, 500))):
        for day in range(120):
            date = dt.datetime(2023, 1, 1) + dt.timedelta(days=day)
            for _ in range(5):
                wait = levels[day // 40] + draw.randrange(-20, 21)
                rows.append((company, date.date(), date, date + dt.timedelta(seconds=wait)))
    trips = spark.createDataFrame(
        rows, "company string, trip_date date, request_datetime timestamp, on_scene_datetime timestamp"
    )
    found = {}
    for row in sorted(wait_level_shifts_of(trips).collect(), key=lambda r: r.from_date):
        found.setdefault(row.company, []).append(row.days)
    assert found == {"Uber": [40, 40, 40], "Lyft": [120], None: [80, 40]}
    assert wait_level_shifts_of(trips.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["small_tables_dir", "odd_tables_dir"])
def test_periods_hold_all_days_and_their_median(spark, request, folder):
    tables = request.getfixturevalue(folder)
    days = {}
    for company, day, wait in duck(tables).execute(DAILY_WAITS_SQL).fetchall():
        days.setdefault(company, []).append((day, wait))
    want = [
        (company, series[s][0], series[e - 1][0], e - s, median(w for _, w in series[s:e]))
        for company, series in days.items()
        for s, e in periods([w for _, w in series], 14, 3.0)
    ]
    assert sorted(map(str, map(tuple, wait_level_shifts(spark, tables).collect()))) == sorted(map(str, want))
