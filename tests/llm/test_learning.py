"""What the classifiers learn from, and scans of long texts."""

import random

import numpy as np
import pytest

from ridelake.llm.personal_data import with_personal_data
from ridelake.llm.positive_unlabelled import class_prior, largest_drawn_hash
from ridelake.llm.secret_scan import best_stretches
from ridelake.llm.toxicity import with_toxicity


@pytest.mark.parametrize("share", [0.1, 0.5, 0.85])
def test_the_prior_is_found_without_negative_labels(share):
    draw = np.random.default_rng(2)
    hidden = draw.random(6000) < share
    truth = np.concatenate([np.ones(3000, bool), hidden])
    features = (draw.random((9000, 12)) < np.where(truth[:, None], 0.7, 0.2)).astype(np.float32)
    assert abs(class_prior(features, np.arange(9000) < 3000) - share) < 0.07


@pytest.mark.parametrize("rows", [20_000, 50_000_000_000])
def test_draws_reach_the_wanted_number_at_any_size(rows):
    drawn = (largest_drawn_hash(rows, 8000) + 2**63 + 1) / 2**64 * rows
    assert abs(drawn - 8000) < 1


def test_small_tables_are_drawn_whole():
    assert largest_drawn_hash(5, 8000) == largest_drawn_hash(0, 8000) == 2**63 - 1


def test_without_toxic_examples_nothing_is_toxic(spark):
    docs = spark.createDataFrame([(1, "some text"), (2, None), (None, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 0), (2, None)], "doc_id long, toxic int")
    assert all(r.score < 0.01 for r in with_toxicity(docs, labels, "score").collect())
    assert with_toxicity(docs.limit(0), labels, "score").count() == 0


def _best_by_search(gains, offset=0):
    """The stretch with the largest sum, found by trying all, then the same on both sides of it."""
    sums = [(sum(gains[a : b + 1]), a, b) for a in range(len(gains)) for b in range(a, len(gains))]
    total, a, b = max(sums, key=lambda s: (s[0], -s[2] + s[1]), default=(0, 0, 0))
    if total <= 0:
        return []
    return [*_best_by_search(gains[:a], offset), (a + offset, b + offset), *_best_by_search(gains[b + 1 :], offset + b + 1)]


def test_stretches_equal_a_search_through_all():
    draw = random.Random(8)
    for _ in range(200):
        gains = [draw.uniform(-5, 5) for _ in range(draw.randrange(14))]
        assert best_stretches(gains) == _best_by_search(gains)


def test_loose_numbers_under_strict_ones_do_not_count(spark):
    text = "call (415) 555-0134 or +1 (415) 555-0199, " * 40  # Numbers made up for the test.
    found = with_personal_data(spark.createDataFrame([(1, "é" + text), (2, None)], "doc_id int, text string"), "found")
    spans = {r.doc_id: r.found for r in found.collect()}
    assert spans[2] == [] and sum(s.kind == "phone" for s in spans[1]) == 40
    assert all(a.end <= b.start for a, b in zip(spans[1], spans[1][1:]))
