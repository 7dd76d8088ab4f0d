"""Scores texts for toxicity with a linear model over telling words.

Confirmed toxic texts and unlabelled ones show which words are far more common
in toxic texts. A logistic model over these words is then fitted by the
non-negative risk for positive and unlabelled examples.

In languages that inflect, an insult takes many forms, each of them rare. So a
stem that several different words of a text share counts as a word too.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.llm.positive_unlabelled import MAX_EXAMPLES, Linear, examples, trained
from ridelake.llm.tables import written
from ridelake.llm.words import NOT_ALPHANUMERIC, Words, hash_words, scrambled, text_slices

#: Words in the model at most, and the evidence each needs: standard deviations beyond the unlabelled rate.
MAX_WORDS = 400
MIN_EVIDENCE = 6.0
#: Bytes of a word that count as its stem, at most 8.
STEM_BYTES = 6
#: A stem counts if two words have it, and one more for every so many different words, as long texts repeat stems by chance.
WORDS_PER_FORM = 200


def _stems(texts: list[bytes], words: Words) -> np.ndarray:
    """A hash of the first bytes of every word, 0 for shorter words; A-Z count as a-z."""
    data = np.frombuffer(b"\n".join(texts).lower() + b"\n", np.uint8)
    long = np.flatnonzero(words.ends - words.starts >= STEM_BYTES)
    packed = np.zeros(len(long), np.uint64)
    for i in range(STEM_BYTES):
        packed = packed << np.uint64(8) | data[words.starts[long] + i]
    stems = np.zeros(len(words.hashes), np.uint64)
    stems[long] = scrambled(packed)
    return stems


def _word_sets(texts: pa.Array):
    """Per text the sorted distinct hashes of its words, and of stems that several different words have."""
    for _, _, part in text_slices(texts):
        words = hash_words(part, NOT_ALPHANUMERIC)
        all_stems = _stems(part, words)
        for start, end in zip(words.first[:-1], words.first[1:], strict=True):
            distinct, at = np.unique(words.hashes[start:end], return_index=True)
            stems, forms = np.unique(all_stems[start:end][at], return_counts=True)
            yield np.union1d(distinct, stems[(forms >= 2 + len(distinct) // WORDS_PER_FORM) & (stems > 0)])


def _telling_words(sets: DataFrame) -> list[int]:
    """Hashes of words that toxic texts have much more often than unlabelled ones."""
    texts = dict(sets.groupBy("positive").count().collect())
    toxic, rest = (F.sum((F.col("positive") == kind).cast("long")) for kind in (True, False))
    uses = sets.select("positive", F.explode("words").alias("word")).groupBy("word").agg(toxic.alias("toxic"), rest.alias("rest"))
    expected = (F.col("rest") + 1) * (texts.get(True, 0) / (texts.get(False, 0) + 1))
    evidence = (F.col("toxic") - expected) / F.sqrt(expected + 1)
    best = uses.where(evidence >= MIN_EVIDENCE).orderBy(evidence.desc(), "word").limit(MAX_WORDS)
    return [row.word for row in best.collect()]


def _has_words(texts: list[np.ndarray], names: np.ndarray) -> np.ndarray:
    """A row per text and a column per word of the model: 1 where the text has the word."""
    table = np.zeros((len(texts), len(names)), np.float32)
    for row, words in zip(table, texts, strict=True):
        if len(names):
            place = np.minimum(np.searchsorted(names, words), len(names) - 1)
            row[place[names[place] == words]] = 1
    return table


def trained_toxicity(
    docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str, max_examples: int = MAX_EXAMPLES
) -> Linear:
    """The model fitted on at most about ``max_examples`` texts of either kind."""

    def word_sets(batches):
        for batch in batches:
            sets = pa.array([x.view(np.int64) for x in _word_sets(batch.column(1))], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch.column(0), sets], ["positive", "words"])

    chosen = examples(docs, labels, id_col, text_col, label_col, max_examples)
    sets = written(chosen.mapInArrow(word_sets, "positive boolean, words array<bigint>"), "word_sets")
    telling = _telling_words(sets)
    names = np.sort(np.array(telling, np.int64).view(np.uint64))
    # Of each text only the model's words come here.
    rows = sets.select("positive", F.filter("words", lambda word: word.isin(telling)).alias("words")).collect()
    positive = np.array([row.positive for row in rows], bool)
    return trained(names, _has_words([np.array(row.words, np.int64).view(np.uint64) for row in rows], names), positive)


def with_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    column: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    max_examples: int = MAX_EXAMPLES,
) -> DataFrame:
    """``docs`` with a double ``column`` from 0 to 1, higher where the text is likelier toxic.

    ``labels`` has ids and labels; 1 marks confirmed toxic texts. Only the text
    decides a score. All rows and other columns stay. A null or empty text has
    no telling words and gets the score of such texts. Only labels of 1 teach
    something; null ids teach nothing. Without toxic examples, or words that
    tell them apart, all texts score near 0.
    """
    model = docs.sparkSession.sparkContext.broadcast(
        trained_toxicity(docs, labels, id_col, text_col, label_col, max_examples)
    )

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        names = model.value.names
        scores = [model.value.score(_has_words([words], names))[0] for words in _word_sets(texts)]
        return pa.array(scores, pa.float64())

    return docs.withColumn(column, score(F.coalesce(F.col(text_col), F.lit(""))))
