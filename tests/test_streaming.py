import collections
import datetime as dt
import glob
import os
import time

import pytest

from ridelake.operators.deliveries import current_rows
from ridelake.schemas import TRIP_RECORDS
from ridelake.streaming.hourly import run_hourly_demand
from tests.fixtures import golden_records, trip_row

T = dt.datetime


def _deliveries():
    """Made-up deliveries for the tests: the golden ones plus a late file, a re-delivery that moves rows to
    another month, and a re-delivery that empties a month."""
    rows = golden_records()
    late = "source/2019/fhvhv_tripdata_2019-11.parquet"
    rows += [trip_row("HV0005", T(2019, 11, 20, 9), T(2019, 11, 20, 9, 6), 2, late, T(2023, 1, 1))]
    moved = "source/2020/fhvhv_tripdata_2020-02.parquet"
    rows += [trip_row("HV0003", T(2020, 2, 3, 9), T(2020, 2, 3, 9, 2), 5, moved, T(2023, 2, 1))]
    lonely = "source/2018/fhvhv_tripdata_2018-06.parquet"
    rows += [trip_row("HV0003", T(2018, 6, 3, 9), T(2018, 6, 3, 9, 2), 6, lonely, T(2022, 5, 1))]
    rows += [trip_row("HV0003", T(2018, 7, 3, 9), T(2018, 7, 3, 9, 2), 6, lonely, T(2023, 3, 1))]
    return rows


def _land(spark, landing, rows, clock):
    index = TRIP_RECORDS.fieldNames().index("landed_at")
    src = TRIP_RECORDS.fieldNames().index("source_file")
    keys = sorted({(r[index], r[src]) for r in rows})
    for i, (at, source) in enumerate(keys):
        part = [r for r in rows if r[index] == at and r[src] == source]
        folder = os.path.join(landing, f"d{int(at.timestamp())}-{abs(hash(source)) % 10**8}")
        spark.createDataFrame(part, TRIP_RECORDS).coalesce(1).write.mode("overwrite").parquet(folder)
        for path in glob.glob(os.path.join(folder, "*.parquet")):
            os.utime(path, (clock + at.timestamp() / 1e6, clock + at.timestamp() / 1e6))


STATUSES = ("closed", "open", "late")


def _expected_demand(rows, lateness=dt.timedelta(hours=2)):
    """Closed, open and late trips per hour and zone, by going through the deliveries in order."""
    names = TRIP_RECORDS.fieldNames()
    rows = [dict(zip(names, r, strict=True)) for r in rows]
    latest = {r["source_file"]: max(x["landed_at"] for x in rows if x["source_file"] == r["source_file"]) for r in rows}
    newest = max(r["pickup_datetime"] for r in rows)
    out = {status: collections.Counter() for status in STATUSES}
    for r in rows:
        if r["landed_at"] < latest[r["source_file"]]:
            continue
        start = r["pickup_datetime"].replace(minute=0, second=0, microsecond=0)
        closes = start + dt.timedelta(hours=1) + lateness
        seen = [x["pickup_datetime"] for x in rows if x["landed_at"] < r["landed_at"]]
        status = "late" if seen and closes <= max(seen) else "closed" if closes <= newest else "open"
        out[status][(start, r["PULocationID"])] += 1
    return out


@pytest.mark.parametrize("files_per_trigger", [1, 20])
def test_hourly_demand_is_the_same_for_any_batch_size(spark, tmp_path, files_per_trigger):
    rows, root = _deliveries(), str(tmp_path)
    march = "source/2023/fhvhv_tripdata_2023-03.parquet"
    for day in (1, 31):
        rows.append(trip_row("HV0003", T(2023, 3, day, 9), T(2023, 3, day, 9, 2), 5, march, T(2023, 5, 1)))
    _land(spark, f"{root}/landing", rows, time.time() - 50_000)
    demand = run_hourly_demand(
        spark, f"{root}/landing/*/*.parquet", f"{root}/state", f"{root}/ck", max_files_per_trigger=files_per_trigger
    )
    got = {s: {(r["hour_start"], r["pickup_zone"]): r["trips"] for r in demand.demand(s).collect()} for s in STATUSES}
    assert got == _expected_demand(rows)
    assert all(got.values())
    current = current_rows(spark.createDataFrame(rows, TRIP_RECORDS)).count()
    assert sum(n for counts in got.values() for n in counts.values()) == current
