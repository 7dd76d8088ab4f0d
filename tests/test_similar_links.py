import random

import pytest

from ridelake.operators.similar_texts import nearest_texts
from ridelake.plans.ingest import NEAREST_CATALOGUE_LINKS_SQL, nearest_catalogue_links, nearest_catalogue_links_of
from tests.oracle import differences, duck, rows_of_spark, rows_of_sql


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def _changed(text, changes, draw):
    for _ in range(changes):
        at = draw.randrange(len(text) + 1)
        text = text[:at] + draw.choice(("", "x", "é", "7")) + text[at + draw.randrange(2) :]
    return text


def test_nearest_texts_equal_a_comparison_of_all_pairs(spark):
    draw = random.Random(3)
    texts = [f"https://files.test/trips/kind{k}_{y}-{m:02}.parquet" for k in "ab" for y in (2019, 2020) for m in range(1, 13)]
    texts += ["", "ab", "é", "https://x", "z" * 300]
    asked = {_changed(draw.choice(texts), draw.randrange(9), draw) for _ in range(60)} | {"", "q", "nothing like the others " * 5}
    schema = "text string"
    got = nearest_texts(
        spark.createDataFrame([(a,) for a in asked] + [(None,)], schema), spark.createDataFrame([(t,) for t in texts] + [(None,)], schema)
    )
    want = []
    for a in asked:
        distances = {t: _distance(a, t) for t in texts}
        want += [(a, t, d) for t, d in distances.items() if d == min(distances.values())]
    assert sorted(map(tuple, got.collect())) == sorted(want)


@pytest.mark.parametrize("folder", ["tables_dir", "odd_tables_dir"])
def test_links_match_the_reference_query(spark, request, folder):
    tables = request.getfixturevalue(folder)
    got = rows_of_spark(nearest_catalogue_links(spark, tables))
    want = rows_of_sql(duck(tables), NEAREST_CATALOGUE_LINKS_SQL)
    assert len(got) == len(want) > 0 and not differences(got, want)


def test_exact_links_and_an_empty_catalogue_give_no_rows(spark):
    log = spark.createDataFrame([("https://a/1",), ("https://a/2",), ("started",), (None,)], "message string")
    meta = spark.createDataFrame([(1, "https://a/1"), (4, "https://a/1"), (2, None)], "id long, dataset_link string")
    assert [tuple(r) for r in nearest_catalogue_links_of(meta, log).collect()] == [("https://a/2", "https://a/1", 4, 1)]
    assert nearest_catalogue_links_of(meta.limit(0), log).count() == 0
