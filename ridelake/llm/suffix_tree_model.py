"""Scores texts with a probabilistic suffix tree over words.

A state of the tree is a context of one to three words. It must be used often,
and the words after it must differ enough from those after its shorter suffix. A
word's chance comes from the longest suffix state of what stands before it,
smoothed with the chances of shorter ones down to plain word frequencies.

What counts as often is a fixed number of uses, so the tree grows with the
training texts. It stays in tables. The logarithm of a word's chance is a sum of
one value for each run of words that ends there, so a text's score needs only a
join of its runs with the tree. Values of the most used runs are sent to every
task, which gives the same sums with fewer rows to join.

Most of the disk goes to shuffled runs. Tasks add up their runs and send them as
arrays, one row for each group of keys, which takes little disk and time. Texts are
scored in parts, and so are pairs of words counted, the most numerous runs; what a
part shuffled is deleted before the next one starts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.config import new_output_dir
from ridelake.llm.key_filter import key_filter, may_have
from ridelake.llm.tables import shuffles_dropped, written
from ridelake.llm.words import WHITE_SPACE, hash_words, text_slices

LONGEST_CONTEXT = 3
#: Least uses of a context that may become a state, and of a context with its next word.
STATE_USES = 32
PAIR_USES = 4
#: Log-likelihood a state must gain over its suffix, in nats per word recorded in it.
MIN_GAIN = 2.0
SMOOTHING = 5.0
END = np.uint64(0)
#: Bits by which a run's key turns for each further word.
TURN = 13
#: Runs whose values every task has. Like the filters for keys of all others, they bound
#: a task's memory; for larger trees more rows are joined, with the same result.
COMMON_RUNS = 1 << 20
KEYS_AT_ONCE = 1 << 21
#: Bytes of text whose runs one group adds up.
GROUP_BYTES = 1 << 22
#: Groups whose part of the tree is looked up in one task.
GROUPS_IN_SLICE = 16
#: Parts in which pairs of words are counted, and in which texts are scored. Each part of
#: the pairs reads all training texts, and each part of the texts shuffles the tree.
PAIR_PARTS = 2
TEXT_PARTS = 3


class Common(NamedTuple):
    """Values of much used runs; a run's place is its key modulo the size."""

    keys: np.ndarray
    known: np.ndarray
    base: np.ndarray
    score: np.ndarray


def tokens_of(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All words of the texts with an end after each text, and where each text begins."""
    words = hash_words(texts, WHITE_SPACE)
    first = words.first + np.arange(len(texts) + 1)
    tokens = np.full(first[-1], END)
    inside = np.ones(first[-1], bool)
    inside[first[1:] - 1] = False
    tokens[inside] = words.hashes
    return tokens, first


def runs_of(tokens: np.ndarray, first: np.ndarray, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For lengths from 1 to ``longest``: where runs inside one text end, keys of all but their last token, their keys."""
    place = np.arange(len(tokens)) - np.repeat(first[:-1], np.diff(first))
    keys = tokens
    yield np.arange(len(tokens)), np.zeros_like(tokens), keys
    for length in range(2, longest + 1):
        before = np.concatenate((keys[:1], keys[:-1]))
        keys = ((before << np.uint64(TURN)) | (before >> np.uint64(64 - TURN))) ^ tokens
        at = np.flatnonzero(place >= length - 1)
        yield at, before[at], keys[at]


def _without_first(key: Column, first: Column, length: int) -> Column:
    """The key of a run of ``length`` tokens without its ``first`` one."""
    turn = TURN * (length - 1)
    return key.bitwiseXOR(F.shiftleft(first, turn).bitwiseOR(F.shiftrightunsigned(first, 64 - turn)))


def _groups_for(texts: DataFrame) -> int:
    """A power of two of groups, each of which gets the runs of a few megabytes of text."""
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return 2 << (size // GROUP_BYTES).bit_length()


def _gathered(before: np.ndarray, keys: np.ndarray, groups: int) -> np.ndarray:
    """An order of runs by group, in which equal runs and equal contexts mostly follow each other.

    Leading bits of key and context are sorted in one number with the place, much faster than by ``argsort``.
    """
    own = groups.bit_length() - 1
    low = np.uint64(len(keys).bit_length())
    order = keys >> np.uint64(64 - own) << np.uint64(64 - own)
    order |= before >> np.uint64(48) << np.uint64(48 - own)
    order |= keys << np.uint64(own) >> np.uint64(16 + own)
    order = order >> low << low | np.arange(len(keys), dtype=np.uint64)
    order.sort()
    return (order & ((np.uint64(1) << low) - np.uint64(1))).view(np.int64)


def _first_of_equal(keys: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.concatenate((np.ones(min(1, len(keys)), bool), keys[1:] != keys[:-1])))


def _counted(
    texts: DataFrame, length: int, groups: int, filters: Broadcast | None = None, part: int = 0, parts: int = 1
) -> DataFrame:
    """Uses ``n`` of each run of ``length`` tokens by ``context`` and ``key``, where two filters have its context and suffix.

    Of several ``parts``, each has the runs of other keys. A task sends each group of keys
    arrays of runs with their uses in the task, which takes far less time than a row a run.
    """

    def found(batches):
        for batch in batches:
            for _, _, some in text_slices(batch.column(0)):
                *_, shorter, (at, before, keys) = [None, *runs_of(*tokens_of(some), length)]
                if parts > 1:
                    own = np.flatnonzero(keys % np.uint64(parts) == part)
                    at, before, keys = at[own], before[own], keys[own]
                if filters is not None:
                    contexts, suffixes = filters.value
                    wanted = np.flatnonzero(may_have(contexts, before))
                    ends, _, ending = shorter
                    by_end = np.zeros(ends.max(initial=-1) + 1, np.uint64)
                    by_end[ends] = ending
                    wanted = wanted[may_have(suffixes, by_end[at[wanted]])]
                    before, keys = before[wanted], keys[wanted]
                yield before, keys

    def summed(runs):
        before, keys = (np.concatenate(column) for column in zip(*runs, strict=True))
        order = _gathered(before, keys, groups)
        keys = keys[order]
        at = _first_of_equal(keys)  # a run that is met again later is added up in its group
        before, keys, uses = before[order[at]], keys[at], np.diff(at, append=len(keys)).astype(np.int32)
        group = (keys >> np.uint64(65 - groups.bit_length())).view(np.int64)
        first = _first_of_equal(group)
        ends = np.append(first, len(keys))
        arrays = [
            pa.Array.from_buffers(
                pa.binary(), len(first), [None, pa.py_buffer((ends * x.itemsize).astype(np.int32)), pa.py_buffer(x)]
            )
            for x in (before, keys, uses)
        ]
        return pa.RecordBatch.from_arrays([pa.array(group[first]), *arrays], ["group", "contexts", "keys", "uses"])

    def count(batches):
        runs, size = [], 0
        for some in found(batches):
            runs.append(some)
            size += len(some[1])
            if size >= KEYS_AT_ONCE:
                yield summed(runs)
                runs, size = [], 0
        if runs:
            yield summed(runs)

    def added(group):
        before, keys, uses = (
            np.frombuffer(b"".join(group.column(name).to_pylist()), kind)
            for name, kind in (("contexts", np.int64), ("keys", np.int64), ("uses", np.int32))
        )
        order = np.argsort(keys)  # any use of a run tells its context, so this need not be stable
        keys = keys[order]
        at = _first_of_equal(keys)
        n = np.add.reduceat(uses[order], at, dtype=np.int64) if len(at) else at
        counts = pa.RecordBatch.from_arrays([pa.array(x) for x in (before[order[at]], keys[at], n)], ["context", "key", "n"])
        return pa.Table.from_batches(pa.Table.from_batches([counts]).to_batches(1 << 16), counts.schema)

    runs = texts.mapInArrow(count, "group bigint, contexts binary, keys binary, uses binary")
    return runs.groupBy("group").applyInArrow(added, "context bigint, key bigint, n bigint")


def grown_tree(texts: DataFrame, words: DataFrame, unit: int, groups: int) -> DataFrame:
    """What each run of words adds to the ``base`` and ``score`` of a text, by ``key``; ``known`` is 1 for single words."""
    plain = F.log10(F.col("n") + 1.0)
    values = words.select("key", "n", F.lit(1).alias("known"), plain.alias("base"), plain.alias("score"))
    runs = words.select("key", "n", F.col("key").alias("first"), ((F.col("n") + 1) / F.lit(float(unit))).alias("chance"))
    for length in range(2, LONGEST_CONTEXT + 2):
        contexts = runs.where(F.col("n") >= STATE_USES)
        # A run is used no more than the shorter one that it ends with.
        often = runs.where(F.col("n") >= PAIR_USES)
        filters = texts.sparkSession.sparkContext.broadcast((key_filter(contexts), key_filter(often)))
        parts = PAIR_PARTS if length == 2 else 1
        counts = (_counted(texts, length, groups, filters, part, parts) for part in range(parts))
        pairs = reduce(DataFrame.union, [written(c.where(F.col("n") >= PAIR_USES), "counts") for c in counts])
        filters.destroy()  # every machine has a copy on its disk
        contexts = contexts.select(F.col("key").alias("context"), F.col("n").alias("total"), "first")
        # The shorter run is used at least as often, and so is its context: both are counted.
        pairs = pairs.join(contexts, "context").withColumn("suffix", _without_first(F.col("key"), F.col("first"), length))
        shorter = runs.select(F.col("key").alias("suffix"), F.col("chance").alias("before"))
        pairs = written(pairs.join(shorter, "suffix").drop("suffix"), "runs")

        gain = F.sum(F.col("n") * F.log(F.col("n") / F.col("total") / F.col("before")))
        left = (F.first("total") - F.sum("n") + SMOOTHING) / (F.first("total") + SMOOTHING)
        states = pairs.groupBy("context").agg(
            gain.alias("gain"), F.count("*").alias("words"), left.alias("left"), F.first("total").alias("n")
        )
        states = written(states.where(F.col("gain") > MIN_GAIN * (F.col("words") + 1)).drop("gain", "words"), "states")
        own = F.col("n") / (F.col("total") + SMOOTHING) + F.col("left") * F.col("before")
        runs = pairs.join(states.select("context", "left"), "context", "left").withColumn(
            "chance", F.coalesce(own, "before")
        )
        nothing = (F.lit(0).alias("known"), F.lit(0.0).alias("base"))
        more = F.log10(F.col("chance") / F.col("left") / F.col("before")).alias("score")
        values = values.union(runs.where("left is not null").select("key", "n", *nothing, more))
        values = values.union(states.select(F.col("context").alias("key"), "n", *nothing, F.log10("left").alias("score")))
    sums = (F.sum(name).alias(name) for name in ("known", "base", "score"))
    return values.groupBy("key").agg(F.max("n").alias("n"), *sums)


def _common_runs(tree: DataFrame) -> Common:
    """The most used run of each place."""
    bits = COMMON_RUNS.bit_length() - 1
    place = F.col("key").bitwiseAND(F.lit(COMMON_RUNS - 1)).alias("place")
    # Uses stand above the rest of the key in one number, whose maximum is found without sorting.
    uses = F.shiftleft(F.least("n", F.lit((1 << (bits - 1)) - 1)), 64 - bits)
    most = tree.groupBy(place).agg(F.max(uses.bitwiseOR(F.shiftrightunsigned("key", bits))).alias("run")).toArrow()
    common = Common(*(np.zeros(COMMON_RUNS, kind) for kind in (np.uint64, np.int64, np.float64, np.float64)))
    at = most.column("place").to_numpy()
    common.keys[at] = most.column("run").to_numpy().view(np.uint64) << np.uint64(bits) | at.view(np.uint64)
    chosen = tree.sparkSession.sparkContext.broadcast(common.keys)

    def own(batches):
        for batch in batches:
            keys = batch.column(0).to_numpy().view(np.uint64)
            yield batch.filter(pa.array(chosen.value[keys & np.uint64(COMMON_RUNS - 1)] == keys))

    values = tree.select("key", *Common._fields[1:])
    table = values.mapInArrow(own, values.schema).toArrow()
    chosen.destroy()
    at = table.column("key").to_numpy() & (COMMON_RUNS - 1)
    for name in Common._fields[1:]:
        getattr(common, name)[at] = table.column(name).to_numpy()
    return common


def text_scores(docs: DataFrame, training: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document of ``docs``: log10 chances of its text under a model of the ``training`` texts.

    A text is its words between ASCII white space (A-Z count as a-z) and one
    end. ``base_score`` uses word frequencies alone, with one added to every
    count and one more for all unseen words; ``score`` uses the suffix tree.
    ``n_tokens`` counts words and end, ``n_known`` those that the training
    texts have, and ``train_tokens`` all of the training texts.

    A null text is empty. All rows are kept, also repeated ones and those with
    a null id; other columns play no part. Without training texts every token
    is unseen.
    """
    with shuffles_dropped(docs.sparkSession):
        return _text_scores(docs, training, id_col, text_col)


def _text_scores(docs: DataFrame, training: DataFrame, id_col: str, text_col: str) -> DataFrame:
    spark = docs.sparkSession
    texts = training.select(F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    groups = _groups_for(texts)
    words = written(_counted(texts, 1, groups), "words")
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    unit = total + distinct + 1
    tree = written(grown_tree(texts, words, unit, groups), "tree")
    shared = spark.sparkContext.broadcast((_common_runs(tree), key_filter(tree)))

    def score(batches):
        common, others = shared.value
        for batch in batches:
            for start, end, part in text_slices(batch.column(1)):
                tokens, first = tokens_of(part)
                sums = np.zeros((3, len(tokens)))
                places, joined = [], []
                for length, (at, _, keys) in enumerate(runs_of(tokens, first, LONGEST_CONTEXT + 1), 1):
                    slot = (keys & np.uint64(COMMON_RUNS - 1)).view(np.int64)
                    found = common.keys.take(slot) == keys
                    ends, slot = at[found], slot[found]
                    sums[2][ends] += common.score.take(slot)
                    if length == 1:  # longer runs add nothing else
                        sums[0][ends] = common.known.take(slot)
                        sums[1][ends] = common.base.take(slot)
                    rest = np.flatnonzero(~found)
                    rest = rest[may_have(others, keys[rest])]
                    places.append(at[rest])
                    joined.append(keys[rest])
                places, joined = np.concatenate(places), np.concatenate(joined)
                order = np.argsort(places, kind="stable")
                offsets = np.searchsorted(places[order], first)
                known, base, tree_score = np.add.reduceat(sums, first[:-1], axis=1)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0)[start:end],
                        pa.array(np.diff(first)),
                        pa.array(known.astype(np.int64)),
                        pa.array(base),
                        pa.array(tree_score),
                        pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(joined[order].view(np.int64))),
                    ],
                    ["id", "n_tokens", "known", "base", "score", "keys"],
                )

    id_type = docs.schema[id_col].dataType.simpleString()
    kinds = f"id {id_type}, n_tokens bigint, known bigint, base double, score double, keys array<bigint>"
    each = F.col("n_tokens") * F.log10(F.lit(float(unit)))
    names = ("known", "base", "score")
    known, base, score_sum = (F.col(name) + F.coalesce(f"more_{name}", F.lit(0)) for name in names)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    # More partitions for more text keep each one's share of the tree small enough to look up without sorting.
    slices = max(16, groups // GROUPS_IN_SLICE)
    looked_up = tree.drop("n").repartition(slices, "key").hint("shuffle_hash")
    path, parts = new_output_dir(spark, "keys"), []
    for part in range(TEXT_PARTS):
        own = texts.where(F.pmod(F.xxhash64("id", "text"), F.lit(TEXT_PARTS)) == part).mapInArrow(score, kinds)
        own = own.withColumn("row", F.monotonically_increasing_id())
        own.write.mode("overwrite").parquet(path)  # the keys of the part before are no longer needed
        scored = spark.read.schema(own.schema).parquet(path)
        keys = scored.select("row", F.explode("keys").alias("key")).repartition(slices, "key")
        sums = keys.join(looked_up, "key").groupBy("row")
        sums = sums.agg(*(F.sum(name).alias(f"more_{name}") for name in names))
        scores = scored.join(sums, "row", "left").select(
            F.col("id").alias(id_col),
            "n_tokens",
            known.alias("n_known"),
            F.lit(total).cast("bigint").alias("train_tokens"),
            (base - each).alias("base_score"),
            (score_sum - each).alias("score"),
        )
        parts.append(written(scores, "scores"))
    shared.destroy()
    return reduce(DataFrame.union, parts)
