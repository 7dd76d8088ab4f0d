import pytest

from ridelake.plans import movements
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("name", ["share_change_by_zone", "report_revisions", "peak_active_rides"])
@pytest.mark.parametrize("folder", ["tables_dir", "odd_tables_dir"])
def test_matches_reference_sql(spark, request, name, folder):
    tables = request.getfixturevalue(folder)
    assert_same(getattr(movements, name)(spark, tables), duck(tables), getattr(movements, f"{name.upper()}_SQL"))
