import random

import numpy as np
from pyspark.sql import functions as F

from ridelake.llm import hard_negatives as module
from ridelake.llm.hard_negatives import Rows, hard_negatives, products, spanning_tree


def _expected(rows, anchors):
    """All scores, sorted, by the plain definition; ids are unique here."""
    usable = {
        i: (label, [int(np.floor(256 * x)) for x in vector])
        for i, vector, label in rows
        if None not in (i, vector, label) and None not in vector and np.isfinite(vector).all()
    }
    want = []
    for a, (label, vector) in usable.items():
        if not anchors(a):
            continue
        score = {i: sum(x * y for x, y in zip(vector, v, strict=False)) for i, (_, v) in usable.items()}
        order = sorted(usable, key=lambda i: (-score[i], i))
        for p in [i for i in order if usable[i][0] == label and i != a][:5]:
            fit = [i for i in order if usable[i][0] != label and 50 * score[p] <= 100 * score[i] <= 95 * score[p]]
            want += [(a, p, rank, i, score[p], score[i]) for rank, i in enumerate(fit[:3], 1)]
    return sorted(want)


def test_negatives_match_all_scores(spark, monkeypatch):
    rng = random.Random(3)
    rows = []
    for i in range(400):
        if i % 8 == 0:
            base = [rng.gauss(0.2, 0.4) for _ in range(12)]
        rows.append((i, [x + rng.gauss(0, 0.05) for x in base], rng.randrange(3)))
    rows += [(500, rows[0][1], 1), (501, rows[0][1], 2), (510, None, 1), (520, [0.5] * 12, None), (530, [float("nan")] * 12, 1)]
    rows += [(540, [0.1, None], 1), (550, [], 1), (560, [0.9, 0.4], 2), (570, [-0.9] * 12, 0), (None, [0.3] * 12, 1)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").withColumn("rank", F.lit("x"))
    want = _expected(rows, lambda i: i % 10 == 0)
    assert len(want) > 300
    for components in (1 << 17, 500):  # one block of anchors, and several
        monkeypatch.setattr(module, "BLOCK_COMPONENTS", components)
        got = hard_negatives(vectors.repartition(5), F.col("vec_id") % 10 == 0)
        assert sorted(map(tuple, got.collect())) == want


def test_repeated_rows_and_empty_tables(spark):
    schema = "vec_id long, embedding array<float>, label string"
    anchor, positive, negative = (0, [1.0, 0.0], "a"), (1, [1.0, 0.0], "a"), (2, [0.75, 0.0], "b")
    rows = spark.createDataFrame([anchor, anchor, positive, positive, negative, negative], schema)
    got = hard_negatives(rows, F.col("vec_id") == 0).collect()
    assert sorted(map(tuple, got)) == [(0, 1, rank, 2, 65536, 49152) for rank in (1, 2)]
    assert hard_negatives(spark.createDataFrame([], schema), F.col("vec_id") == 0).count() == 0


def test_scores_beyond_exact_doubles_stay_whole():
    assert products(np.array([[2.0**30, 1.0]]), np.array([2.0**30, 1.0])).tolist() == [2**60 + 1]


def test_parents_come_first_in_the_tree():
    vectors = np.floor(np.random.default_rng(1).normal(size=(50, 4)) * 100)
    tree = spanning_tree(Rows(np.arange(50), np.zeros(50), vectors))
    assert sorted(tree.rows.ids.tolist()) == list(range(50))
    assert all(tree.parents[k] < k for k in range(1, 50))
    steps = np.linalg.norm(tree.rows.vectors - tree.rows.vectors[tree.parents], axis=1)
    assert np.allclose(steps[1:], tree.edges[1:])
