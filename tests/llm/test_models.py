import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ridelake.llm import suffix_tree_model
from ridelake.llm.quality import with_quality
from ridelake.llm.source_mix import mixed_sources
from ridelake.llm.suffix_tree_model import text_scores
from ridelake.llm.tables import DROP_SHUFFLES
from ridelake.llm.toxicity import with_toxicity
from ridelake.llm.url_filter import LEAST_USES, MAX_ORDER, SMOOTHING, context_counts, judged_urls, log_ratios


def test_scores_of_word_frequencies_and_contexts(spark):
    texts = {i: "the cat sat on the mat " * (i % 4 + 1) for i in range(60)} | {90: None, 91: "", 92: "The unseen"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    rows = {r.doc_id: r for r in text_scores(docs, docs.where("doc_id < 60")).collect()}
    tokens = {i: [*(text or "").lower().split(), None] for i, text in texts.items()}
    counts = Counter(token for i in range(60) for token in tokens[i])
    total, distinct = sum(counts.values()), len(counts)
    for i, own in tokens.items():
        base = sum(math.log10((counts[t] + 1) / (total + distinct + 1)) for t in own)
        assert rows[i].base_score == pytest.approx(base)
        assert (rows[i].n_tokens, rows[i].n_known) == (len(own), sum(counts[t] > 0 for t in own))
    assert rows[3].score > rows[3].base_score / 2  # contexts tell the next word here
    unseen = text_scores(docs, docs.limit(0)).agg(F.sum("n_known"), F.count("*")).first()
    assert tuple(unseen) == (0, len(texts))


def test_runs_that_end_with_a_rare_word_are_left_out_before_counting(spark, monkeypatch):
    counted, sizes = suffix_tree_model._counted, {}

    def recorded(texts, length, *filters):
        found = counted(texts, length, *filters)
        sizes[length] = found.count()
        return found

    monkeypatch.setattr(suffix_tree_model, "_counted", recorded)
    texts = spark.createDataFrame([(i, f"often rare{i}") for i in range(50)], "doc_id long, text string")
    text_scores(texts, texts).collect()
    assert sizes[1] == 52 and sizes[2] == 0


def test_shuffled_runs_are_deleted_while_texts_are_scored(spark, monkeypatch):
    """No query of the model leaves its shuffle files to a later clean-up, and the session's own setting stays."""
    seen, write = [], suffix_tree_model.written

    def recorded(df, name):
        seen.append((name, spark.conf.get(DROP_SHUFFLES)))
        return write(df, name)

    monkeypatch.setattr(suffix_tree_model, "written", recorded)
    before = spark.conf.get(DROP_SHUFFLES, None)
    texts = spark.createDataFrame([(i, f"one two w{i % 9}") for i in range(300)], "doc_id long, text string")
    assert text_scores(texts, texts).count() == 300
    assert {setting for _, setting in seen} == {"true"} and spark.conf.get(DROP_SHUFFLES, None) == before
    assert [name for name, _ in seen].count("scores") == suffix_tree_model.TEXT_PARTS > 1


def test_parts_of_pairs_and_texts_do_not_change_scores(spark, monkeypatch):
    rng = random.Random(1)
    rows = [(i % 350, " ".join(rng.choice("abcdefg") for _ in range(rng.randint(0, 40)))) for i in range(400)]
    texts = spark.createDataFrame([*rows, (None, "a b"), (7, None)], "doc_id long, text string")
    results = []
    for parts in (1, 3):
        monkeypatch.setattr(suffix_tree_model, "PAIR_PARTS", parts)
        monkeypatch.setattr(suffix_tree_model, "TEXT_PARTS", parts)
        monkeypatch.setattr(suffix_tree_model, "COMMON_RUNS", 4)  # most values come from the join
        scores = text_scores(texts, texts).collect()
        results.append(sorted((r.doc_id or -1, r.n_tokens, r.n_known, round(r.base_score, 6), round(r.score, 6)) for r in scores))
    assert results[0] == results[1] and len(results[0]) == 402


def test_counted_runs_are_not_shuffled_as_single_rows(spark, capsys):
    texts = spark.createDataFrame([("a b c",)], "text string")
    suffix_tree_model._counted(texts, 2, 2).explain()
    plan = capsys.readouterr().out
    assert "hashpartitioning(group" in plan and "hashpartitioning(context" not in plan


def test_runs_are_counted_exactly_over_many_tasks_and_groups(spark, monkeypatch):
    monkeypatch.setattr(suffix_tree_model, "KEYS_AT_ONCE", 50)
    rng = random.Random(2)
    rows = [[rng.choice("abcdefghij") for _ in range(rng.randint(0, 30))] for _ in range(300)]
    texts = spark.createDataFrame([(" ".join(row),) for row in rows], "text string").repartition(5)
    for length in (1, 2, 3):
        ended = ([*row, None] for row in rows)
        runs = Counter(tuple(row[i : i + length]) for row in ended for i in range(len(row) - length + 1))
        for groups in (2, 64):
            found = suffix_tree_model._counted(texts, length, groups).collect()
            assert len({r.key for r in found}) == len(found)
            assert sorted(r.n for r in found) == sorted(runs.values())
            assert len({r.context for r in found}) == len({run[:-1] for run in runs})


def test_phrases_teach_the_same_in_a_larger_corpus(spark):
    """A phrase that is used 60 times tells its last word by the three before it, whatever else there is to learn."""
    rows = [(i, f"{a} {b} {c} {last}") for i in range(60) for a, last in (("one", "red"), ("two", "blue")) for b, c in [("big", "warm")]]
    phrases = spark.createDataFrame(rows, "doc_id long, text string")
    other = spark.range(40).select("id", F.expr("array_join(transform(sequence(1, 50000), x -> 'w' || (x * (id + 7)) % 9973), ' ')"))
    asked = spark.createDataFrame([(1, "one big warm red"), (2, "one big warm blue")], "doc_id long, text string")
    for training in (phrases, phrases.union(other)):
        right, wrong = (r.score for r in text_scores(asked, training).orderBy("doc_id").collect())
        assert right > wrong + 0.8


@pytest.mark.parametrize(("score", "label"), [(with_quality, "quality"), (with_toxicity, "toxic")])
def test_held_out_texts_are_told_apart(spark, score, label):
    rng = random.Random(3)
    rows, labels = [], []
    for i in range(400):
        marked = i % 4 == 0
        words = [rng.choice("abcdefgh") * rng.randint(2, 7) for _ in range(60)]
        if marked:
            words[5:5] = ["dreadful", "###!!!", "###!!!", "###!!!"]
        rows.append((i, " ".join(words), "x"))
        labels.append((i, int(marked == (label == "toxic"))))
    rows += [(1000, None, "x"), (1001, "", "x"), (None, "abc", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, positive string")
    known = spark.createDataFrame([*labels[:300], (None, 1), (1000, None)], f"doc_id long, {label} int")
    scores = {r.doc_id: r.score for r in score(docs, known, "score").collect()}
    assert len(scores) == 403 and all(0 <= s <= 1 for s in scores.values())
    right = sum((scores[i] >= 0.5) == bool(y) for i, y in labels[300:])
    assert right >= 95
    constant = score(docs, known.limit(0), "score").select("score").distinct().count()
    assert constant == 1


def test_insults_count_in_forms_never_seen_before(spark):
    """Every toxic text has its own forms of a made-up insult; clean texts have one such word at most."""
    rng = random.Random(5)
    ending = lambda: "".join(rng.choice("aeioulnrst") for _ in range(6))
    rows = []
    for i in range(600):
        forms = 4 if i % 5 == 0 else i % 2
        words = [ending() for _ in range(60)] + ["Grumpf" + ending() for _ in range(forms)]
        rows.append((i, " ".join(words), int(i % 5 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    known = docs.where("doc_id < 400").select("doc_id", "toxic")
    scored = with_toxicity(docs.drop("toxic"), known, "score").collect()
    assert {r.doc_id for r in scored if r.score >= 0.3} == {i for i, _, toxic in rows if toxic}


def test_mix_meets_targets_and_limits(spark):
    rows = [(i, "w " * (i % 7 + 1), ["a", "b", "c", None][i % 4]) for i in range(400)]
    rows += [(1000, "w " * 10, "tiny"), (1001, None, "a"), (1002, "", "b"), (5, "w", "a"), (None, "w w", "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixed_sources(docs)
    again = sorted(map(str, mixed_sources(docs.repartition(3)).collect()))
    got = mixed.collect()
    assert sorted(map(str, got)) == again and len(got) == len(rows)
    assert all(0 <= r.taken <= 3 * r.size for r in got)
    sources = {r.source: (r.target, r.source_size) for r in got}
    assert sum(t for t, _ in sources.values()) == pytest.approx(sum(r.size for r in got))
    assert sources["tiny"] == (30, 10)
    for source, (target, _) in sources.items():
        assert sum(r.taken for r in got if r.source == source) == pytest.approx(target, abs=3)
    assert mixed_sources(docs.limit(0)).count() == 0


def test_the_longest_rule_judges_and_models_judge_the_rest(spark):
    urls = {
        1: "http://a.Example.NET/en/1",
        2: "http://example.net/fr/1",
        3: "http://example.net",
        4: "x://b.org/fr/?q=/de/",
        5: None,
        6: "no scheme",
        7: "http://notexample.com/de/",
    }
    pages = spark.createDataFrame([(i, u, "x") for i, u in urls.items()], "page_id long, url string, host string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judged_urls(pages).collect()}
    assert got[1] == ("a.example.net", "/en/1", "example.net/en/", "allow")
    assert got[2] == ("example.net", "/fr/1", "net/", "block")
    assert got[3][:3] == ("example.net", "", None)
    assert got[4] == ("b.org", "/fr/", "org/fr/", "allow")
    assert got[5] == ("", "", None, "allow")
    assert got[6][:3] == ("", "", None)
    assert got[7][2] is None
    assert judged_urls(pages.limit(0)).count() == 0


def test_url_models_count_every_context_apart(spark):
    """Log-likelihoods equal those of plain counts, also with far more contexts than a small table has room for."""
    rng = random.Random(7)
    rows = [("http://a.org/" + "".join(rng.choices("abcdefghij0123456789", k=14)), i % 3 == 0) for i in range(12_000)]
    counts = context_counts(spark.createDataFrame(rows, "url string, rejected boolean"))
    plain = (Counter(), Counter())
    padded = lambda url: "\0" * MAX_ORDER + url + "\1"
    for url, rejected in rows:
        text = padded(url)
        for i in range(MAX_ORDER, len(text)):
            for order in range(MAX_ORDER + 1):
                plain[rejected].update(((text[i - order : i], ""), (text[i - order : i], text[i])))
    uses = lambda key, side: plain[side][key] if plain[0][key] + plain[1][key] >= LEAST_USES else 0
    for url, _ in rows[:20]:
        text, ratio = padded(url), 0.0
        for i in range(MAX_ORDER, len(text)):
            for side in (0, 1):
                chance = 1 / 256
                for order in range(MAX_ORDER + 1):
                    context = text[i - order : i]
                    chance = (uses((context, text[i]), side) + SMOOTHING * chance) / (uses((context, ""), side) + SMOOTHING)
                ratio += math.log(chance) * (1 - 2 * side)
        assert log_ratios([url.encode()], counts)[0] == pytest.approx(ratio / (len(url) + 1))
