import datetime as dt

import pytest

from ridelake.plans import routes
from tests.fixtures import trip_row, write_tables
from tests.oracle import duck

T = dt.datetime


@pytest.mark.parametrize("folder", ["tables_dir", "odd_tables_dir"])
def test_estimates_are_close_to_exact_numbers(spark, request, folder):
    tables = request.getfixturevalue(folder)
    exact = {m: rest for m, *rest in duck(tables).execute(routes.EXACT_ROUTE_TURNOVER_SQL).fetchall()}
    got = {r.year_month: r for r in routes.route_turnover(spark, tables).collect()}
    assert got.keys() == exact.keys()
    before = 0
    for month in sorted(exact):
        n, kept, to_date = exact[month]
        assert abs(got[month].routes - n) <= 0.05 * n
        assert abs(got[month].kept_routes - kept) <= 0.05 * (n + before - kept)
        assert abs(got[month].routes_to_date - to_date) <= 0.05 * to_date
        before = n


def test_a_late_file_renews_only_its_months(spark, out_dir):
    name = lambda month: f"source/2023/f_2023-{month:02d}.parquet"
    trip = lambda month, zone, file, landed: trip_row("HV0003", T(2023, month, 5, 8), None, zone, name(file), landed)
    first = [trip(m, zone, m, T(2023, 8, 1)) for m in (3, 4, 5) for zone in range(m)]
    tables = write_tables(spark, f"{out_dir}/first", first)
    store = f"{out_dir}/summaries"
    assert [tuple(r) for r in sorted(routes.route_turnover(spark, tables, store).collect())] == [
        ("202303", 3, 0, 3), ("202304", 4, 3, 4), ("202305", 5, 4, 5)
    ]
    before = {r.year_month: r.routes for r in routes.read_route_summaries(spark, store).collect()}
    # The April file comes again: its April trips are gone and it has new ones of May.
    later = [trip(5, zone, 4, T(2023, 9, 1)) for zone in range(10, 17)]
    tables = write_tables(spark, f"{out_dir}/later", first + later)
    assert routes.renew_route_summaries(spark, tables, store, [name(4)]) == ["202304", "202305"]
    summaries = routes.read_route_summaries(spark, store)
    after = {r.year_month: r.routes for r in summaries.collect()}
    assert after["202303"] == before["202303"] and after["202305"] != before["202305"]
    assert [tuple(r) for r in sorted(routes.route_turnover_of(summaries).collect())] == [("202303", 3, 0, 3), ("202305", 12, 0, 12)]
    assert routes.distinct_routes_of(summaries, ["202303", "202305"]) == 12
    assert routes.distinct_routes_of(summaries, []) == 0
