import random

import pytest

from ridelake.llm import ngram_join
from ridelake.llm.ngram_join import least_shared, near_duplicates
from ridelake.llm.vector_links import linked_vectors, tables_needed
from tests.oracle import plan_text


def _smallest_reachable(ids, linked):
    parent = {i: i for i in ids}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a in ids:
        for b in ids:
            if a < b and linked(a, b):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    return {i: root(i) for i in ids}


def _shingles(text, length):
    words = (text or "").lower().split()
    if len(words) < length:
        return {tuple(words)} if words else set()
    return {tuple(words[i : i + length]) for i in range(len(words) - length + 1)}


def test_near_duplicates_match_all_pairs(spark):
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(300)]
    texts = {}
    for base in range(12):  # groups of copies with one changed word here and there
        words = rng.choices(vocabulary, k=rng.choice([3, 30, 60, 150]))
        for _ in range(8):
            copy = list(words)
            for _ in range(rng.choice([0, 1, 1, 2, 3])):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts[len(texts) + 1] = " ".join(copy)
    texts |= {900: None, 901: "", 902: " \n", 903: "one", 904: "ONE", 905: "w " * 20_000}
    rows = [(i, text, i) for i, text in texts.items()] + [(1, texts[1], 0), (None, texts[1], 0), (None, "no other", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_shingles long")
    sets = {i: _shingles(text, 4) for i, text in texts.items()}
    linked = lambda a, b: 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) > 0
    component = _smallest_reachable(texts, linked)
    want = [(i, len(sets[i]), component[i]) for i in texts]
    want += [(1, len(sets[1]), component[1]), (None, len(sets[1]), component[1]), (None, 1, None)]
    got = near_duplicates(docs, length=4, percent=85).collect()
    key = lambda row: tuple(-1 if x is None else x for x in row)
    assert sorted(map(tuple, got), key=key) == sorted(want, key=key)


def test_an_empty_table_has_no_duplicates(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_hashes_of_sets_are_shuffled_once_to_find_shared_ones(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "SAMPLE_SIZE", 2)
    join_by = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(join_by)
    spark.conf.set(join_by, "-1")  # as for large tables
    sets = spark.createDataFrame([(1, 1, 2, [5, 6]), (2, 2, 2, [5, 7])], "id long, node long, n long, hashes array<long>")
    plans = []
    for found in (ngram_join._may_have_partners(sets, 50), ngram_join._prefixes(sets, 50)):
        plans.append(plan_text(found))
        assert {r["node"] for r in found.collect()} == {1, 2}
    spark.conf.set(join_by, before)
    assert [plan.count("hashpartitioning(hash") for plan in plans] == [1, 1]


def test_texts_are_not_shuffled_to_find_whole_sets(spark, monkeypatch):
    join_by, plans = "spark.sql.autoBroadcastJoinThreshold", []
    written = ngram_join.written

    def recorded(df, name):
        if name == "shingle_sets":
            plans.append(plan_text(df))
        return written(df, name)

    monkeypatch.setattr(ngram_join, "written", recorded)
    before = spark.conf.get(join_by)
    spark.conf.set(join_by, "-1")  # as for large tables
    rows = [(1, "a b c d e f g h"), (2, "A b c d e f g h"), (3, "nothing like the others here")]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    spark.conf.set(join_by, before)
    assert {r.doc_id: r.component_id for r in found} == {1: 1, 2: 1, 3: 3}
    assert plans and not any("Exchange" in plan for plan in plans)


def test_samples_of_similar_sets_share_enough():
    assert 0 < least_shared(32, 80) <= least_shared(32, 90) < 32
    assert tables_needed(2) < tables_needed(6)


def test_linked_vectors_match_all_pairs(spark):
    rng = random.Random(2)
    rows = {}
    for i in range(60):
        if i % 3 == 0:
            base = [rng.gauss(0, 1) for _ in range(16)]
        rows[i] = ([x + rng.gauss(0, 0.07) for x in base], i % 2)
    rows |= {70: (rows[0][0], 0), 71: (rows[0][0], None), 72: (None, 0), 73: ([0.0] * 16, 0), 74: ([], 0)}
    rows |= {75: ([float("nan")] * 16, 0), 76: ([None] * 16, 0), 77: ([2 * x for x in rows[0][0]], 0), 78: ([1.0, 2.0], 0)}

    def linked(a, b):
        (x, k), (y, m) = rows[a], rows[b]
        if k is None or k != m or not x or not y or len(x) != len(y) or None in x + y or not any(x) or not any(y):
            return False
        dot = lambda u, v: sum(p * q for p, q in zip(u, v, strict=True))
        return dot(x, y) / (dot(x, x) * dot(y, y)) ** 0.5 >= 0.98

    component = _smallest_reachable(rows, linked)
    want = [(i, sum(linked(i, j) for j in rows if j != i), component[i], component[i] == i) for i in rows]
    vectors = spark.createDataFrame([(i, v, k) for i, (v, k) in rows.items()], "vec_id long, embedding array<double>, label int")
    assert sorted(map(tuple, linked_vectors(vectors).collect())) == want
    assert any(links for _, links, _, _ in want)


@pytest.mark.parametrize("schema", ["vec_id long, embedding array<float>, label int"])
def test_no_vectors_give_no_rows(spark, schema):
    assert linked_vectors(spark.createDataFrame([], schema)).count() == 0
