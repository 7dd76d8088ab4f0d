"""Finds passages of benchmark items in documents with an FM-index per shard of texts.

Words that no benchmark item has can't be part of a match. They separate runs
of words that all items could hold, and runs shorter than the shortest phrase
are left out. Each shard of runs gets its own index; all phrases are searched
in it at once and their positions merged into spans to remove.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.llm.fm_index import FMIndex
from ridelake.llm.tables import unused_name
from ridelake.llm.words import NOT_ALPHANUMERIC, Words, hash_words, text_slices

#: Benchmark text held in memory at once; a larger benchmark is searched for in several passes.
BLOCK_BYTES = 2 << 20
SHARD_WORDS = 1 << 19
#: Bytes of text that a task searches at a time.
SLICE_BYTES = 1 << 20
FOUND = "n_words bigint, spans array<struct<start:int,end:int>>, hits array<int>, items array<string>"
FOUND_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "spans": pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()})),
        "hits": pa.list_(pa.int32()),
        "items": pa.list_(pa.string()),
    }
)


@dataclass
class Phrases:
    """Distinct windows of benchmark words, and the items that hold each."""

    vocabulary: np.ndarray
    patterns: np.ndarray
    shortest: int
    items: list[str]
    pattern_of: np.ndarray
    item_of: np.ndarray


def phrases_of(items: list[tuple[str | None, str | None]], window: int) -> Phrases | None:
    """Windows of ``window`` words of every item, or the whole item if it has fewer words."""
    words = hash_words([(text or "").encode() for _, text in items], NOT_ALPHANUMERIC)
    vocabulary, ids = np.unique(words.hashes, return_inverse=True)
    names = sorted({name for name, _ in items if name is not None})
    number = {name: i for i, name in enumerate(names)}
    holders: dict[tuple[int, ...], set[int]] = {}
    for (name, _), start, end in zip(items, words.first[:-1], words.first[1:], strict=True):
        symbols = (ids[start:end] + 1).tolist()
        for i in range(max(1, len(symbols) - window + 1) if symbols else 0):
            holders.setdefault(tuple(symbols[i : i + window]), set()).add(number.get(name, -1))
    if not holders:
        return None
    patterns = np.array([[0] * (window - len(p)) + list(p) for p in holders], np.int64)
    pairs = np.array([(i, item) for i, held in enumerate(holders.values()) for item in held if item >= 0], np.int64)
    pairs = pairs.reshape(-1, 2)
    return Phrases(vocabulary, patterns, min(map(len, holders)), names, pairs[:, 0], pairs[:, 1])


def _possible_runs(words: Words, phrases: Phrases) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Benchmark symbols of all words (0: none), and starts and ends of runs that can hold a phrase."""
    place = np.minimum(np.searchsorted(phrases.vocabulary, words.hashes), len(phrases.vocabulary) - 1)
    symbols = np.where(phrases.vocabulary[place] == words.hashes, place + 1, 0)
    breaks = np.zeros(len(symbols) + 1, bool)
    breaks[words.first] = True
    known = symbols > 0
    starts = np.flatnonzero(known & (breaks[:-1] | ~np.concatenate(([False], known[:-1]))))
    ends = np.flatnonzero(known & (breaks[1:] | ~np.concatenate((known[1:], [False])))) + 1
    long = ends - starts >= phrases.shortest
    return symbols, starts[long], ends[long]


def _shards(sizes: np.ndarray) -> np.ndarray:
    """Bounds of consecutive runs that share an index of about SHARD_WORDS words."""
    shard = np.cumsum(sizes) // SHARD_WORDS
    return np.concatenate(([0], np.flatnonzero(np.diff(shard)) + 1, [len(sizes)]))


def matches(words: Words, phrases: Phrases) -> tuple[np.ndarray, np.ndarray]:
    """Pattern numbers and word positions of all phrases in the texts."""
    symbols, starts, ends = _possible_runs(words, phrases)
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    bounds = _shards(ends - starts + 1) if len(starts) else np.zeros(1, np.int64)
    for low, high in zip(bounds[:-1], bounds[1:], strict=True):
        sizes = ends[low:high] - starts[low:high] + 1
        offsets = np.cumsum(sizes) - sizes
        position = np.arange(sizes.sum()) + np.repeat(starts[low:high] - offsets, sizes)
        text = symbols[np.minimum(position, len(symbols) - 1)]
        text[offsets + sizes - 1] = 0
        pattern, at = FMIndex(text).occurrences(phrases.patterns)
        found.append((pattern, position[at]))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _search(texts: pa.Array, earlier: pa.Array | None, phrases: Phrases | None) -> pa.Array:
    """The struct of ``FOUND`` for every text, with what an ``earlier`` search found in it."""
    rows = []
    lengths = (phrases.patterns > 0).sum(axis=1) if phrases else None
    for _, _, part in text_slices(texts, SLICE_BYTES):
        words = hash_words(part, NOT_ALPHANUMERIC)
        pattern, at = matches(words, phrases) if phrases else (np.zeros(0, np.int64),) * 2
        row = np.searchsorted(words.first, at, side="right") - 1
        for i, text in enumerate(part):
            first, end = int(words.first[i]), int(words.first[i + 1])
            before = earlier[len(rows)].as_py() if earlier is not None else None
            hit = np.zeros(end - first + 1, np.int64)
            items: set[str] = set() if before is None else set(before["items"])
            if before is not None:
                hit[:-1][np.asarray(before["hits"], np.int64)] = 1
            hits, items = _hits_of(i, row, at - first, pattern, lengths, hit, items, phrases)
            found = {"n_words": end - first, "spans": _spans(text, words, i, hits), "hits": hits.tolist(), "items": sorted(items)}
            rows.append(found)
    return pa.array(rows, FOUND_TYPE)


def _hits_of(i, row, at, pattern, lengths, hit, items, phrases):
    """Numbers of the words of text ``i`` in any match, and the items matched."""
    own = np.flatnonzero(row == i) if len(row) else row
    if len(own):
        change = np.zeros(len(hit), np.int64)
        np.add.at(change, at[own], 1)
        np.add.at(change, at[own] + lengths[pattern[own]], -1)
        hit = hit | (np.cumsum(change) > 0)
        held = np.isin(phrases.pattern_of, pattern[own])
        items = items | {phrases.items[k] for k in np.unique(phrases.item_of[held])}
    return np.flatnonzero(hit[:-1]), items


def _spans(text: bytes, words: Words, i: int, hits: np.ndarray) -> list[dict[str, int]]:
    """Runs of neighbouring hit words as character offsets."""
    if not len(hits):
        return []
    breaks = np.flatnonzero(np.diff(hits) > 1)
    starts = words.starts[words.first[i] + hits[np.concatenate(([0], breaks + 1))]] - words.text_starts[i]
    ends = words.ends[words.first[i] + hits[np.concatenate((breaks, [len(hits) - 1]))]] - words.text_starts[i]
    count = lambda end: len(text[:end].decode())
    return [{"start": count(s), "end": count(e)} for s, e in zip(starts.tolist(), ends.tolist(), strict=True)]


def _first_search(phrases):
    @F.arrow_udf(FOUND)
    def search(texts: pa.Array) -> pa.Array:
        return _search(texts, None, phrases.value)

    return search


def _next_search(phrases):
    @F.arrow_udf(FOUND)
    def search(texts: pa.Array, found: pa.Array) -> pa.Array:
        return _search(texts, found, phrases.value)

    return search


def with_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    column: str,
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    window: int = 13,
) -> DataFrame:
    """``docs`` with a struct ``column`` on the benchmark passages in each text.

    Words are runs of ASCII letters (A-Z count as a-z), digits and characters
    beyond ASCII. A passage is ``window`` consecutive words of an item, or a
    whole item of fewer words. The struct holds ``n_words``, ``spans`` (merged
    character offsets to remove, end exclusive), ``hits`` (numbers of the words
    matched) and ``items`` (ids as text, sorted).

    All rows and columns of ``docs`` stay. A null or empty text has no words
    and no hits. Items without words match nothing. Words of an item without
    id are hit, but the item isn't listed; items with the same id count as one.
    An empty benchmark hits nothing.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(item_text_col).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()
        phrases = spark.sparkContext.broadcast(phrases_of([tuple(x) for x in own], window))
        if block == 0:
            docs = docs.withColumn(column, _first_search(phrases)(F.col(text_col)))
        else:
            docs = docs.withColumn(column, _next_search(phrases)(F.col(text_col), F.col(column)))
    return docs


def is_contaminated(found):
    """Whether any word is in a match and those words are a twentieth of the text or more."""
    hits = F.size(found["hits"])
    return (hits > 0) & (20 * hits >= found["n_words"])


def without_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` without the documents of which a twentieth or more is benchmark text."""
    name = unused_name(docs, "benchmark_matches")
    found = with_benchmark_matches(docs, benchmark, name, text_col)
    return found.where(~is_contaminated(F.col(name))).drop(name)
