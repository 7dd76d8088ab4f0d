"""Mines hard negatives: rows of other labels that score almost as high as an anchor's nearest rows of its own.

Anchors are taken in blocks of bounded size. Every block is sent to all tasks
and compared with all rows where they lie, so rows are never shuffled.

A minimum spanning tree joins the anchors of a block. A row's score at an anchor
differs from its score at the parent by the length of the edge times the row's
norm at most. A row whose range of possible scores misses the wanted window is
passed over there, and its range goes on to the anchors below.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelake.config import new_output_dir

#: Components of the anchors that are compared with all rows at once.
BLOCK_COMPONENTS = 1 << 17
#: Shorter vectors count as so many, which bounds the number of anchors in a block.
LEAST_COMPONENTS = 64
#: Rows whose ranges of scores a task holds at a time.
SLICE_ROWS = 1024
#: Whole numbers up to this size are exact as doubles.
EXACT = 2.0**53


class Rows(NamedTuple):
    """Rows with whole-number vectors; shorter ones are filled up with zeros."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray

    def at(self, places) -> Rows:
        return Rows(*(column[places] for column in self))


class Anchors(NamedTuple):
    """Anchors in an order that has parents first, each with its parent's place and the distance to it."""

    rows: Rows
    parents: np.ndarray
    edges: np.ndarray


class Wanted(NamedTuple):
    """A range of wanted scores at one anchor, with a tag that tells it from the anchor's other windows."""

    low: float
    high: float
    tag: tuple[int, int]


def usable_rows(ids: pa.Array, labels: pa.Array, vectors: pa.Array, scale: int) -> Rows:
    """Rows that have an id, a label and a vector of finite numbers, with components scaled and cut down."""
    lists = vectors.cast(pa.large_list(pa.float64()))
    whole = np.array([ids.is_valid(), labels.is_valid(), lists.is_valid()], bool).reshape(3, -1).all(axis=0)
    lengths = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    values = lists.flatten().to_numpy(zero_copy_only=False)  # nulls become NaN
    row = np.repeat(np.arange(len(lengths)), lengths)
    place = np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    whole[row[~np.isfinite(values)]] = False
    table = np.zeros((len(lengths), int(lengths.max(initial=0))))
    table[row, place] = np.floor(np.where(np.isfinite(values), values, 0) * scale)
    as_numbers = lambda column: column.fill_null(0).to_numpy(zero_copy_only=False)[whole]
    return Rows(as_numbers(ids), as_numbers(labels), table[whole])


def products(vectors: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Inner products of whole-number vectors with another one, exact below 2**63."""
    width = min(vectors.shape[1], len(other))
    vectors, other = vectors[:, :width], other[:width]
    if np.abs(vectors).sum(axis=1).max(initial=0) * np.abs(other).max(initial=0) < EXACT:
        return vectors @ other
    return (vectors.astype(np.int64) @ other.astype(np.int64)).astype(np.int64)


def spanning_tree(rows: Rows) -> Anchors:
    """The rows joined by a tree of the least total length, grown from the first of them."""
    vectors, count = rows.vectors, len(rows.ids)
    squares = (vectors**2).sum(axis=1)
    nearest, parent = np.full(count, np.inf), np.zeros(count, np.int64)
    order, place, current = [], np.zeros(count, np.int64), 0
    outside = np.ones(count, bool)
    for step in range(count):
        order.append(current)
        place[current], outside[current] = step, False
        distance = np.sqrt(np.maximum(squares + squares[current] - 2 * (vectors @ vectors[current]), 0))
        closer = outside & (distance < nearest)
        nearest[closer], parent[closer] = distance[closer], current
        current = int(np.argmin(np.where(outside, nearest, np.inf)))
    return Anchors(rows.at(order), place[parent[order]], nearest[order])


class Search:
    """The best rows found so far for every window of a block of anchors."""

    def __init__(self, anchors: Anchors, windows: list[list[Wanted]], same_label: bool, keep: int):
        self.anchors, self.windows, self.same_label, self.keep = anchors, windows, same_label, keep
        self.best = [[(np.zeros(0), np.zeros(0, np.int64)) for _ in own] for own in windows]
        self.low = [[w.low for w in own] for own in windows]
        self.high = [max((w.high for w in own), default=-np.inf) for own in windows]

    def add(self, rows: Rows) -> None:
        """Compare all rows with all anchors, parents first."""
        ids, labels, vectors = rows
        own, parents, edges = self.anchors
        # The margin covers rounding in distances and norms.
        norms = np.sqrt((vectors**2).sum(axis=1)) * (1 + 1e-9) + 1e-6
        least, most = (np.full((len(own.ids) + 1, len(ids)), x) for x in (-np.inf, np.inf))
        for a in range(len(own.ids)):
            if a:
                reach = edges[a] * (1 + 1e-9) * norms + 1e-6
                np.subtract(least[parents[a]], reach, out=least[a])
                np.add(most[parents[a]], reach, out=most[a])
            if a and not self.windows[a]:
                continue
            wanted = (most[a] >= min(self.low[a], default=np.inf)) & (least[a] <= self.high[a])
            wanted &= ((labels == own.labels[a]) == self.same_label) & (ids != own.ids[a])
            # The root has no parent, so it scores every row.
            near = np.flatnonzero(wanted) if a else np.arange(len(ids))
            scores = products(vectors[near], own.vectors[a])
            least[a, near] = most[a, near] = scores
            self._keep(a, scores[wanted[near]], ids[near[wanted[near]]])

    def _keep(self, a: int, scores: np.ndarray, ids: np.ndarray) -> None:
        for k, window in enumerate(self.windows[a]):
            fit = (scores >= self.low[a][k]) & (scores <= window.high)
            if fit.any():
                before = self.best[a][k]
                found, names = np.append(before[0], scores[fit]), np.append(before[1], ids[fit])
                first = np.lexsort((names, -found))[: self.keep]
                self.best[a][k] = found[first], names[first]
                if len(first) == self.keep:
                    self.low[a][k] = found[first[-1]]

    def found(self) -> pa.RecordBatch:
        """Rows of anchor, tag, score and id."""
        columns = ([], [], [], [], [])
        for anchor, windows, best in zip(self.anchors.rows.ids.tolist(), self.windows, self.best, strict=True):
            for window, (scores, ids) in zip(windows, best, strict=True):
                for row in zip(scores.tolist(), ids.tolist(), strict=True):
                    for column, value in zip(columns, (anchor, *window.tag, int(row[0]), row[1]), strict=True):
                        column.append(value)
        names = ["anchor_id", "positive_id", "positive_score", "score", "id"]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)


def _best(rows: DataFrame, anchors: Anchors, windows: list[list[Wanted]], same_label: bool, keep: int, scale: int):
    """The first ``keep`` rows for every window, by falling score and then by id, with their ``rank``."""
    sent = rows.sparkSession.sparkContext.broadcast((anchors, windows))

    def search(batches):
        found = Search(*sent.value, same_label, keep)
        for batch in batches:
            usable = usable_rows(*batch.columns, scale)
            for start in range(0, len(usable.ids), SLICE_ROWS):
                found.add(usable.at(slice(start, start + SLICE_ROWS)))
        yield found.found()

    schema = "anchor_id bigint, positive_id bigint, positive_score bigint, score bigint, id bigint"
    order = Window.partitionBy("anchor_id", "positive_id", "positive_score").orderBy(F.desc("score"), "id")
    return rows.mapInArrow(search, schema).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= keep)


def hard_negatives(
    rows: DataFrame,
    is_anchor: Column,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    positives: int = 5,
    negatives: int = 3,
    percent: tuple[int, int] = (50, 95),
    scale: int = 256,
) -> DataFrame:
    """Columns ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    A score is the inner product of two vectors whose components were multiplied
    by ``scale`` and cut down to whole numbers. Higher scores come first, then
    smaller ids. Rows that meet ``is_anchor`` are anchors. An anchor's positives
    are its first ``positives`` other rows with its label. Each positive gets
    the first ``negatives`` rows of other labels whose score lies within
    ``percent`` of its own score, both ends included.

    Ids are whole numbers. Rows with a null id, label or vector, or with a null
    or non-finite component, take no part. Vectors of different lengths compare
    as if filled up with zeros. Of repeated anchors one counts, the first by
    label and vector; other repeated rows each count, but a positive is listed once. An anchor without
    positives, or whose positives have no such negatives, gives no rows, and an
    empty table gives none. Other columns play no part. Scores are 64-bit
    numbers.
    """
    spark = rows.sparkSession
    label = F.when(F.col(label_col).isNotNull(), F.xxhash64(label_col)).alias("label")
    columns = [F.col(id_col).cast("bigint").alias("id"), label, F.col(vector_col).cast("array<double>").alias("vector")]
    usable, chosen = rows.select(*columns), rows.where(is_anchor).select(*columns)
    blocks = 1 + int(chosen.agg(F.sum(F.greatest(F.size("vector"), F.lit(LEAST_COMPONENTS)))).first()[0] or 0) // BLOCK_COMPONENTS
    path = new_output_dir(spark, "hard_negatives")
    for block in range(blocks):
        own = chosen.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).orderBy("id", "label", "vector").toArrow()
        found = usable_rows(*(column.combine_chunks() for column in own.columns), scale)
        anchors = spanning_tree(found.at(np.unique(found.ids, return_index=True)[1]))
        near = _best(usable, anchors, [[Wanted(-np.inf, np.inf, (0, 0))] for _ in anchors.rows.ids], True, positives, scale)
        windows = {anchor: [] for anchor in anchors.rows.ids.tolist()}
        for anchor, positive, score in near.select("anchor_id", "id", "score").distinct().collect():
            low, high = -(-percent[0] * score // 100), percent[1] * score // 100
            if low <= high:
                windows[anchor].append(Wanted(low, high, (positive, score)))
        _best(usable, anchors, list(windows.values()), False, negatives, scale).select(
            "anchor_id",
            "positive_id",
            F.col("rank").cast("int").alias("rank"),
            F.col("id").alias("negative_id"),
            "positive_score",
            F.col("score").alias("negative_score"),
        ).write.mode("append").parquet(path)
    return spark.read.parquet(path)
