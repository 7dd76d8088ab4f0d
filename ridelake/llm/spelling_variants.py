"""Groups spelling variants: words of a corpus that are one edit away from a more frequent word.

1. All texts' words are counted; rare and short ones leave.
2. Two words one edit apart agree before the edit and after it. Every word is
   dealt out once for each part of its letters that the edit may lie in, under
   all the letters that must then agree. Groups that grow too large are dealt
   out again with parts of a single letter, so no task gets an unbounded group.
3. Each group is a sorted list. For every word the later ones are scanned with
   an edit matrix of three cells a row. Rows of the prefix that neighbours in
   the list share are kept, and where a prefix is more than one edit away, all
   words that start with it are skipped.
4. Variants point to their most frequent neighbour, and roots are found by
   doubling the steps along these pointers.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.llm.tables import written
from ridelake.operators.bounded import join_small

#: Letters that make up words: those of ASCII and Latin-1.
LETTERS = "A-Za-zÀ-ÿ"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Parts of a word that an edit may lie in, and the most words a group may have before it is dealt out again.
PARTS = 3
MAX_GROUP = 5_000
LAST = "\U0010ffff"


def runs_of(text: Column, letters: str = LETTERS) -> Column:
    """All runs of letters in a text, with A-Z in lower case."""
    return F.regexp_extract_all(F.translate(text, UPPER, LOWER), F.lit(f"[{letters}]+"), F.lit(0))


def later_neighbours(words: list[str], i: int) -> Iterator[int]:
    """Places after ``i`` of words that are one edit away from word ``i``; the words are sorted and distinct."""
    query = words[i]
    size = len(query)
    # Row d has the edits from a word's first d letters to the query's first d - 1, d and d + 1; 2 stands for more.
    rows, known, j = [(2, 0, 1)], 0, i + 1
    while j < len(words):
        word = words[j]
        del rows[known + 1 :]
        for d in range(known, len(word)):
            letter, (a, b, c) = word[d], rows[d]
            less = min(a + (letter != query[d - 1]) if 0 < d <= size else 2, b + 1)
            same = min(b + (letter != query[d]) if d < size else 2, c + 1, less + 1)
            more = min(c + (letter != query[d + 1]), same + 1) if d + 1 < size else 2
            rows.append((less, same, more))
            if min(less, same, more) > 1:
                j = bisect_left(words, word[: d + 1] + LAST, j + 1)
                break
        else:
            if abs(size - len(word)) <= 1 and rows[-1][1 + size - len(word)] == 1:
                yield j
            j += 1
        if j < len(words):
            known = len(commonprefix((word, words[j])))


def _dealt(words: DataFrame, start: Column, end: Column) -> DataFrame:
    """Words under the letters that they share with words one edit away, if the edit lies from ``start`` to ``end``.

    ``shorter`` is the length of the shorter word of a pair. The edit comes
    right after the letters that both words start with.
    """
    after = F.greatest(F.col("shorter") - end, F.lit(0))
    shared = F.left("word", start).alias("before"), F.right("word", after).alias("after")
    return words.select("word", "n", F.struct("shorter", start.alias("start"), end.alias("end"), *shared).alias("key"))


def _pairs_of_groups(batches):
    """Both directions of every pair of near words whose edit lies in the group's part."""
    for batch in batches:
        keys, lists = batch.column(0), batch.column(1)
        bounds = zip(*(keys.field(k).to_pylist() for k in ("shorter", "start", "end")), strict=True)
        found = []
        for (shorter, start, end), members in zip(bounds, lists, strict=True):
            words, counts = members.values.field("word").to_pylist(), members.values.field("n").to_pylist()
            for i, word in enumerate(words):
                for j in later_neighbours(words, i):
                    other = words[j]
                    if min(len(word), len(other)) == shorter and start <= len(commonprefix((word, other))) < end:
                        found += [(word, other, counts[j]), (other, word, counts[i])]
        columns = zip(*found, strict=True) if found else ([], [], [])
        types = (pa.string(), pa.string(), pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["word", "near", "near_n"])


def near_words(words: DataFrame, max_group: int = MAX_GROUP) -> DataFrame:
    """Columns ``word, near, near_n``: all pairs of words one edit apart, in both directions.

    ``words`` has distinct words and their counts ``n``.
    """
    lengths = F.explode(F.array(F.length("word"), F.length("word") - 1)).alias("shorter")
    placed = words.select("word", "n", lengths).select("*", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))).alias("part"))
    bound = lambda part: F.floor((F.col("shorter") + 1) * part / PARTS).cast("int")
    entries = _dealt(placed, bound(F.col("part")), bound(F.col("part") + 1)).where("key.start < key.end")
    large = entries.groupBy("key").count().where(F.col("count") > max_group).select("key")
    crowded = join_small(entries, large, "key", "left_semi")
    places = F.explode(F.sequence(F.col("key.start"), F.col("key.end") - 1)).alias("place")
    again = _dealt(crowded.select("word", "n", "key.shorter", places), F.col("place"), F.col("place") + 1)
    groups = join_small(entries, large, "key", "left_anti").select("word", "n", "key").union(again).groupBy("key")
    lists = groups.agg(F.array_sort(F.collect_list(F.struct("word", "n"))).alias("words")).where(F.size("words") > 1)
    return lists.mapInArrow(_pairs_of_groups, "word string, near string, near_n bigint")


def _roots(forms: DataFrame) -> DataFrame:
    """Every word that has a form, with the last word that its chain of forms leads to as ``root``."""
    chains = written(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        ahead = chains.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = chains.join(ahead, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")
        )
        further = written(further, "roots")
        chains = further.select("word", "root")
        if further.where("moved").isEmpty():
            return chains


def spelling_variants(
    docs: DataFrame, text_col: str = "text", letters: str = LETTERS, min_length: int = 5, min_count: int = 3, times: int = 2
) -> DataFrame:
    """Columns ``word, form, root, n, n_near, form_n``: one row per frequent word.

    Words are runs of ``letters``, with A-Z in lower case, of at least
    ``min_length`` letters and ``min_count`` occurrences (``n``) in all texts.
    ``n_near`` counts the words one inserted, deleted or replaced letter away.
    The one of them with the largest count, or the first by code point among
    equals, is a word's ``form`` if it occurs at least ``times`` as often; else
    the form is null. ``root`` is the last word that forms lead to.

    Null and empty texts have no words, repeated rows each count, an empty table
    gives no rows, and other columns play no part. ``times`` must be over 1,
    so that forms lead somewhere.
    """
    found = docs.select(F.explode(runs_of(F.col(text_col).cast("string"), letters)).alias("word"))
    counts = found.where(F.length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n"))
    words = written(counts.where(F.col("n") >= min_count), "vocabulary")
    best = F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best")
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best)
    usual = -F.col("best.order") >= times * F.col("n")
    forms = words.join(near, "word", "left").select(
        "word",
        F.when(usual, F.col("best.near")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        F.when(usual, -F.col("best.order")).alias("form_n"),
    )
    forms = written(forms, "forms")
    roots = _roots(forms.where("form IS NOT NULL"))
    return forms.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
