"""Finds near-duplicate texts: a grouped prefix join on sets of word shingles.

1. Every text becomes a set of shingle hashes. Equal sets are one node.
2. Nodes that share too few of their smallest hashes with others can't have a
   partner, and leave. Hashes are random, so the smallest are a random sample:
   a pair at the threshold is missed with a chance below ``MISS_CHANCE``.
3. The others order their shingles from rare to common. Partners must share a
   shingle within a short prefix of that order. Nodes with equal prefixes and
   sizes form one group.
4. Group pairs are checked in two passes. First every group meets one hub per
   prefix shingle, the node with fewest shingles of its own. Most groups of
   copies are then connected. Only pairs between different components meet in
   the second pass, after filters on size and on the shingle's position.
   Members of the groups left are expanded and verified on their whole sets.

A group of n copies so costs about n comparisons, not n * n. Whole sets are
large. They leave the task that made them only for nodes of a pair to verify.
"""

from __future__ import annotations

from math import comb

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelake.llm.components import connected_components
from ridelake.llm.key_filter import bits_for, key_filter, may_have
from ridelake.llm.tables import written
from ridelake.llm.words import WHITE_SPACE, distinct_shingles, hash_words, scrambled, text_slices

SAMPLE_SIZE = 32
#: Bytes of text that a task turns into shingles at a time.
SLICE_BYTES = 1 << 20
MISS_CHANCE = 1e-11


def least_shared(sample: int, percent: int) -> int:
    """How many of ``sample`` random shingles of a union two similar sets share, but for ``MISS_CHANCE``."""
    p, chance = percent / 100, 0.0
    for shared in range(sample + 1):
        chance += comb(sample, shared) * p**shared * (1 - p) ** (sample - shared)
        if chance > MISS_CHANCE:
            return shared
    return sample


def shingle_sets(docs: DataFrame, id_col: str, text_col: str, length: int, wanted: Broadcast | None = None) -> DataFrame:
    """Per row its id, the size and the key of its shingle set, and the set's smallest hashes.

    With a filter of ``wanted`` rows (see ``_row_keys``) only those, each with its whole set.
    """

    def sets(batches):
        for batch in batches:
            if wanted is not None:
                batch = batch.filter(pa.array(may_have(wanted.value, batch.column(2).to_numpy().view(np.uint64))))
            ids = batch.column(2).to_numpy().view(np.uint64)
            for start, end, texts in text_slices(batch.column(1), SLICE_BYTES):
                found = list(distinct_shingles(hash_words(texts, WHITE_SPACE), length))
                keys = np.array([scrambled(x).sum(dtype=np.uint64) for x in found], np.uint64)
                hashes = [(x[:SAMPLE_SIZE] if wanted is None else x).view(np.int64) for x in found]
                offsets = np.cumsum([0, *map(len, hashes)])
                made = pa.RecordBatch.from_arrays(
                    [
                        batch.column(0)[start:end],
                        pa.array(list(map(len, found)), pa.int64()),
                        pa.array(keys.view(np.int64)),
                        pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate(hashes))),
                    ],
                    ["id", "n", "node", "hashes"],
                )
                yield made if wanted is None else made.filter(pa.array(may_have(wanted.value, ids[start:end] ^ keys)))

    id_type = docs.schema[id_col].dataType.simpleString()
    columns = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"), F.xxhash64(id_col))
    return columns.mapInArrow(sets, f"id {id_type}, n bigint, node bigint, hashes array<bigint>")


def _row_keys(chosen: DataFrame) -> DataFrame:
    """Two keys for each ``id`` and ``node``: one tells rows apart before their texts are read, one after."""
    by_id = F.xxhash64("id")
    return chosen.select(F.explode(F.array(by_id, by_id.bitwiseXOR(F.col("node")))).alias("key"))


def _whole_sets(docs: DataFrame, id_col: str, text_col: str, length: int, chosen: DataFrame) -> DataFrame:
    """The whole shingle set of every chosen node, once.

    Tasks pick the rows by a filter, so no text is shuffled. The few other nodes that pass it do no harm.
    """
    keys = _row_keys(chosen)
    wanted = docs.sparkSession.sparkContext.broadcast(key_filter(keys, bits_for(2 * chosen.count())))
    sets = written(shingle_sets(docs, id_col, text_col, length, wanted).drop("id"), "shingle_sets")
    wanted.destroy()
    again = sets.groupBy("node").count().where("count > 1").select("node")
    if again.isEmpty():
        return sets
    again = written(again, "repeated")  # mostly rows that share an id
    once = sets.join(again, "node", "left_anti")
    return written(once.union(sets.join(again, "node", "left_semi").dropDuplicates(["node"])), "shingle_sets")


def _shared_hashes(hashes: DataFrame) -> DataFrame:
    """Rows whose ``hash`` other rows have too, with the number of its ``uses``."""
    return hashes.withColumn("uses", F.count("*").over(Window.partitionBy("hash"))).where("uses > 1")


def _may_have_partners(nodes: DataFrame, percent: int) -> DataFrame:
    """Nodes that share enough of their smallest hashes with other nodes."""
    shared = _shared_hashes(nodes.select("node", F.explode("hashes").alias("hash")))
    counts = shared.groupBy("node").agg(F.count("*").alias("shared"))
    whole = F.col("n") * 100 <= SAMPLE_SIZE * percent  # then all partners' sets are in their samples too
    needed = F.when(whole, F.ceil(F.col("n") * percent / 100)).otherwise(least_shared(SAMPLE_SIZE, percent))
    return nodes.select("id", "node", "n").join(counts, "node").where(F.col("shared") >= needed).select("id", "node", "n")


def _rare_first(uses: Column, hash: Column) -> Column:
    """One number for a shingle, smaller for rare ones: its uses, up to 15 bits, before 48 bits of its hash.

    Shingles with the same number only give more pairs to verify.
    """
    return F.shiftleft(F.least(uses, F.lit((1 << 15) - 1)), 48).bitwiseOR(F.shiftrightunsigned(hash, 16))


def _prefixes(sets: DataFrame, percent: int) -> DataFrame:
    """Nodes with the shared shingles of their prefix, rare ones first, and their group.

    ``left`` is the number of shingles from that one on, which bounds what two
    sets share if it is the first they have in common.
    """
    ordered = (
        _shared_hashes(sets.select("node", F.explode("hashes").alias("hash")))
        .groupBy("node")
        .agg(F.array_sort(F.collect_list(_rare_first(F.col("uses"), F.col("hash")))).alias("shared"))
        .join(sets.select("node", "n"), "node")
        .withColumn("own", F.col("n") - F.size("shared"))
        .withColumn("room", (F.col("n") - F.ceil(F.col("n") * percent / 100) + 1 - F.col("own")).cast("int"))
        .where("room > 0")
    )
    prefix = F.transform(
        F.slice("shared", 1, F.col("room")),
        lambda x, i: F.struct(x.alias("hash"), (F.col("n") - F.col("own") - i).alias("left")),
    )
    # A shingle that no other node has makes the whole prefix the node's own.
    group = F.when(F.col("own") == 0, F.xxhash64("n", "prefix")).otherwise(F.col("node"))
    return ordered.select("node", "n", "own", prefix.alias("prefix")).withColumn("group", group)


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs ``a``, ``b`` whose whole sets are similar enough."""
    pairs = written(pairs, "pairs")
    sets = sets.join(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct(), "node", "left_semi")
    a = sets.select(F.col("node").alias("a"), F.col("hashes").alias("in_a"))
    b = sets.select(F.col("node").alias("b"), F.col("hashes").alias("in_b"))
    both = F.size(F.array_intersect("in_a", "in_b"))
    either = F.size("in_a") + F.size("in_b") - both
    return pairs.join(a, "a").join(b, "b").where(100 * both >= percent * either).select("a", "b")


def _sizes_fit(a: str, b: str, percent: int):
    return 100 * F.least(a, b) >= percent * F.greatest(a, b)


def _hub_pairs(nodes: DataFrame, percent: int) -> DataFrame:
    """Every node with its group's leader, and every leader with the hub of each of its prefix shingles."""
    leaders = nodes.groupBy("group").agg(F.min_by(F.struct("node", "n", "own", "prefix"), "node").alias("leader"))
    within = nodes.join(leaders, "group").select(F.col("node").alias("a"), F.col("leader.node").alias("b"))
    entries = leaders.select("leader.*").select("node", "n", "own", F.explode("prefix.hash").alias("hash"))
    hubs = entries.groupBy("hash").agg(F.min(F.struct("own", "node", "n")).alias("hub"))
    between = (
        entries.join(hubs, "hash")
        .where(_sizes_fit("n", "hub.n", percent))
        .select(F.col("node").alias("a"), F.col("hub.node").alias("b"))
    )
    return within.union(between).where("a != b").distinct()


def _remaining_pairs(nodes: DataFrame, components: DataFrame, percent: int) -> DataFrame:
    """Pairs that may be similar and lie in different components, found between groups and then expanded."""
    nodes = nodes.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    groups = nodes.groupBy("group", "component", "n").agg(F.first("prefix").alias("prefix"))
    entries = groups.select("group", "component", "n", F.inline("prefix"))
    largest = (
        entries.groupBy("hash", "component").count()
        .groupBy("hash").agg(F.max(F.struct("count", "component"))["component"].alias("largest"), F.count("*").alias("k"))
        .where("k > 1")
    )
    outside = entries.join(largest, "hash").where("component != largest").drop("largest", "k")
    x, y = outside.alias("x"), entries.alias("y")
    enough = 100 * F.least("x.left", "y.left") * (100 + percent) >= 100 * percent * (F.col("x.n") + F.col("y.n"))
    met = (
        x.join(y, (F.col("x.hash") == F.col("y.hash")) & (F.col("x.component") != F.col("y.component"))
               & _sizes_fit("x.n", "y.n", percent) & enough)
        .select(*(F.col(f"{s}.{c}").alias(f"{s}_{c}") for s in "xy" for c in ("group", "component")))
        .distinct()
    )
    member = lambda s, name: nodes.select(
        F.col("group").alias(f"{s}_group"), F.col("component").alias(f"{s}_component"), F.col("node").alias(name)
    )
    pairs = met.join(member("x", "p"), ["x_group", "x_component"]).join(member("y", "q"), ["y_group", "y_component"])
    return pairs.select(F.least("p", "q").alias("a"), F.greatest("p", "q").alias("b")).distinct()


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 5, percent: int = 80
) -> DataFrame:
    """One row per document: its id, ``n_shingles`` and ``component_id``.

    Words are separated by ASCII white space and A-Z count as a-z. Two texts
    link when at least ``percent`` of the shingles of ``length`` words in
    either are in both. ``component_id`` is the smallest id reachable by links.

    A text with fewer words is one shingle. Null and empty texts have none and
    link with nothing. Repeated rows link like other copies. Rows with a null
    id are kept and get the smallest id of their component, null if it has none.
    An empty table gives an empty result, and other columns play no part.
    """
    rows = written(shingle_sets(docs, id_col, text_col, length), "shingles")
    nodes = rows.where("n > 0").groupBy("node", "n").agg(F.min("id").alias("id"), F.first("hashes").alias("hashes"))
    chosen = written(_may_have_partners(nodes, percent), "candidates")
    sets = _whole_sets(docs, id_col, text_col, length, chosen)
    grouped = written(_prefixes(sets, percent), "prefixes")
    links = written(_verified(_hub_pairs(grouped, percent), sets, percent), "links")
    more = _verified(_remaining_pairs(grouped, connected_components(links), percent), sets, percent)
    components = connected_components(written(links.union(more), "links"))

    first_ids = rows.where("n > 0").groupBy("node").agg(F.min("id").alias("id"))
    members = components.join(first_ids, "node")
    smallest = members.groupBy("component").agg(F.min("id").alias("component_id"))
    linked = members.join(smallest, "component").select("node", "component_id")
    owners = first_ids.join(linked, "node", "left").select("node", F.coalesce("component_id", "id").alias("component_id"))
    kept = rows.select("id", "n", F.when(F.col("n") > 0, F.col("node")).alias("node"))
    return kept.join(owners, "node", "left").select(
        F.col("id").alias(id_col),
        F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id"),
    )
