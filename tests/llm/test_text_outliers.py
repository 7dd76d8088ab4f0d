import random
import re
from collections import Counter

import numpy as np

from ridelake.llm import text_outliers
from ridelake.llm.jobs import document_outliers
from ridelake.llm.text_outliers import chi_square_bound, judged_texts, pieces, text_counts


def _plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = list(zip(words, words[1:], words[2:], strict=False))
    uses = Counter(runs)
    repeated = {i + k for i, run in enumerate(runs) if uses[run] > 1 for k in range(3)}
    lines = Counter(line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line))
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, lines.total() - len(lines), len(repeated)


def test_counts_match_plain_ones(monkeypatch):
    rng = random.Random(1)
    parts = ["a", "b", "é", "x|y", " ", "***", " ", "  ", "\n", "\t", "\r", "\x0b", "\x1f", "A b a b a\n"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 60))) for _ in range(300)] + ["", "a b " * 30_000]
    for size in (1 << 20, 3):
        monkeypatch.setattr(text_outliers, "pieces", lambda text, size=size: pieces(text, size))
        for text in texts if size > 3 else texts[:300]:
            assert text_counts(text.encode())[:5] == _plain_counts(text)


def test_every_document_is_counted_in_full(spark, odd_tables_dir):
    docs = spark.read.parquet(f"{odd_tables_dir}/documents.parquet").select("doc_id", "text").collect()
    want = Counter()
    for row in docs:
        counts = _plain_counts(row.text or "")
        want[(row.doc_id, *counts, counts[0] < 50 or 100 * counts[4] > 50 * counts[0])] += 1
    got = document_outliers(spark, odd_tables_dir).collect()
    assert Counter(tuple(row)[:7] for row in got) == want
    assert not any(row.kept and row.base_failed for row in got)


def test_outliers_go_and_usual_texts_stay(spark):
    rng = random.Random(2)
    text = lambda words, mark="": " ".join(rng.choice(words) + mark for _ in range(rng.randint(60, 300)))
    short, long = [[f"{a}{b}{end}" for a in "bcdfgklm" for b in "aeiouy"] for end in ("", "nderstood")]
    rows = [(i, text(short), "en", "a") for i in range(150)] + [(i, text(long), "de", None) for i in range(200, 350)]
    usual = {row[0] for row in rows}
    rows += [(i, text(short, "***"), "en", "a") for i in range(400, 430)] + [(i, text(short), "de", None) for i in range(500, 520)]
    rows += [(600, None, None, None), (601, "", "en", "a"), (602, text(short), "en", "alone"), (603, text(short), "en", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    kept = {row.doc_id for row in judged_texts(docs).collect() if row.kept}
    assert len(usual - kept) <= 2 and not kept & {*range(400, 430), *range(500, 520), 600, 601}
    assert judged_texts(docs.limit(0)).count() == 0


def test_chi_square_bounds():
    squares = (np.random.default_rng(0).normal(size=(200_000, 6)) ** 2).sum(axis=1)
    assert abs((squares < chi_square_bound(6, 0.9)).mean() - 0.9) < 0.005
