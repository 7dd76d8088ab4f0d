"""Scores the quality of texts from their form, learned from trusted texts and unlabelled web text.

A text is described by shares: of characters of each class, of repeated words
and lines, of words with symbols inside, and by its word lengths and size. Each
share is cut into ranges, so that a linear model can prefer a middle range.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.llm.positive_unlabelled import MAX_EXAMPLES, Linear, examples, trained
from ridelake.llm.words import WHITE_SPACE, hash_words, text_slices

#: Upper bounds of the ranges that every share is cut into.
RANGES = np.array([0.0, 0.002, 0.005, 0.01, 0.02, 0.04, 0.07, 0.12, 0.2, 0.3, 0.45, 0.6, 0.75, 0.9])
UPPER = np.isin(np.arange(256), np.arange(ord("A"), ord("Z") + 1))
DIGIT = np.isin(np.arange(256), np.arange(ord("0"), ord("9") + 1))
PLAIN = np.isin(np.arange(256), [*b" \t\r\n.,;:'-", *range(ord("a"), ord("z") + 1), *range(128, 256)])
SYMBOL = ~(UPPER | DIGIT | PLAIN)
SHARES = 9


def _repeated(values: np.ndarray) -> float:
    return 1 - len(np.unique(values)) / len(values) if len(values) else 0.0


def shares(texts: list[bytes]) -> np.ndarray:
    """A row of SHARES numbers from 0 to 1 for each text."""
    words = hash_words(texts, WHITE_SPACE)
    found = np.zeros((len(texts), SHARES))
    for i, text in enumerate(texts):
        data = np.frombuffer(text, np.uint8)
        first, last = words.first[i], words.first[i + 1]
        if first == last:
            continue
        hashes, sizes = words.hashes[first:last], words.ends[first:last] - words.starts[first:last]
        symbols = np.concatenate(([0], np.cumsum(SYMBOL[data])))
        starts, ends = words.starts[first:last] - words.text_starts[i], words.ends[first:last] - words.text_starts[i]
        lines = text.split(b"\n")
        found[i] = (
            UPPER[data].mean(),
            DIGIT[data].mean(),
            SYMBOL[data].mean(),
            (symbols[ends] > symbols[starts]).mean(),
            _repeated(hashes),
            _repeated(hashes[:-1] * np.uint64(3) + hashes[1:]),
            1 - len(set(lines)) / len(lines),
            min(1.0, sizes.mean() / 20),
            min(1.0, np.log10(len(hashes)) / 5),
        )
    return found


def ranges(values: np.ndarray) -> np.ndarray:
    """Shares as columns of 0 and 1, one for each share and range."""
    place = np.searchsorted(RANGES, values, side="left")
    return (place[:, :, None] == np.arange(len(RANGES) + 1)).reshape(len(values), -1).astype(np.float32)


def _all_shares(texts: pa.Array) -> np.ndarray:
    return np.concatenate([np.zeros((0, SHARES)), *(shares(part) for _, _, part in text_slices(texts))])


def trained_quality(
    docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str, max_examples: int = MAX_EXAMPLES
) -> Linear:
    """The model fitted on at most about ``max_examples`` texts of either kind."""

    def described(batches):
        for batch in batches:
            rows = pa.array(list(_all_shares(batch.column(1))), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column(0), rows], ["positive", "shares"])

    chosen = examples(docs, labels, id_col, text_col, label_col, max_examples)
    rows = chosen.mapInArrow(described, "positive boolean, shares array<double>").toArrow()
    positive = np.array(rows.column("positive").to_pylist(), bool)
    names = np.arange(SHARES * (len(RANGES) + 1))
    described_rows = np.array(rows.column("shares").to_pylist()).reshape(-1, SHARES)
    return trained(names, ranges(described_rows), positive)


def with_quality(
    docs: DataFrame,
    labels: DataFrame,
    column: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    max_examples: int = MAX_EXAMPLES,
) -> DataFrame:
    """``docs`` with a double ``column`` from 0 to 1, higher where the text is likelier good.

    ``labels`` has ids and labels; 1 marks trusted texts. Only the text decides
    a score. All rows and other columns stay. Null and empty texts are scored
    like texts without any words. Only labels of 1 teach something; null ids
    teach nothing. Without trusted examples all texts score near 0.
    """
    model = docs.sparkSession.sparkContext.broadcast(
        trained_quality(docs, labels, id_col, text_col, label_col, max_examples)
    )

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.value.score(ranges(_all_shares(pa.array(texts, pa.large_string())))))

    return docs.withColumn(column, score(F.coalesce(F.col(text_col), F.lit(""))))
