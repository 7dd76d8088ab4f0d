import random
import re
from collections import Counter

import pytest

from ridelake.llm.spelling_variants import later_neighbours, near_words, spelling_variants


def _one_edit(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    a, b = sorted((a, b), key=len)
    at = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a))
    return a[at + (len(a) == len(b)) :] == b[at + 1 :]


def _random_words(count, letters, longest, seed):
    rng = random.Random(seed)
    return sorted({"".join(rng.choices(letters, k=rng.randint(1, longest))) for _ in range(count)})


@pytest.mark.parametrize("seed", range(4))
def test_scanning_a_sorted_list_finds_all_near_words(seed):
    words = _random_words(250, "abé", 6, seed)
    for i, word in enumerate(words):
        assert list(later_neighbours(words, i)) == [j for j in range(i + 1, len(words)) if _one_edit(word, words[j])]


@pytest.mark.parametrize("max_group", [5000, 3])
def test_near_words_match_all_pairs(spark, max_group):
    words = _random_words(600, "abcd", 8, 9)
    table = spark.createDataFrame([(w, i) for i, w in enumerate(words)], "word string, n long")
    got = sorted(map(tuple, near_words(table, max_group).collect()))
    assert got == sorted((a, b, j) for a in words for j, b in enumerate(words) if _one_edit(a, b))


def test_variants_match_the_plain_definition(spark):
    rng = random.Random(4)
    words = ["station", "statiom", "staton", "stations", "Écoles", "écoles", "écolés", "abcde", "abcdf", "abcdg", "stationss", "four"]
    texts = [" ".join(rng.choices(words, weights=[40, 9, 4, 19, 5, 5, 3, 8, 4, 4, 5, 30], k=40)) + "-STATION7x" for _ in range(20)]
    texts += [None, "", " 12 ", "rareword", "w" * 100_000, texts[0], texts[0]]
    docs = spark.createDataFrame([(t, "x") for t in texts], "text string, word string")
    counts = Counter()
    for text in texts:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            counts["".join(c.lower() if c.isascii() else c for c in run)] += 1
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    near = {w: [v for v in counts if _one_edit(v, w)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[word] = best if best and counts[best] >= 2 * counts[word] else None

    def root(word):
        return root(form[word]) if form[word] else word

    want = {(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}
    assert any(root(w) != form[w] for w in counts if form[w])
    got = spelling_variants(docs).collect()
    assert len(got) == len(want) and set(map(tuple, got)) == want


def test_an_empty_table_has_no_words(spark):
    assert spelling_variants(spark.createDataFrame([], "text string")).count() == 0
