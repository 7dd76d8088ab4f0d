"""Rejects texts whose statistics are outliers among texts of the same language and source.

Rules on length and repetition come first. The texts that pass them are judged
together: six statistics of each make a vector, and every language and source
gets the mean and covariance of its most central vectors, the ones with the
least determinant. Texts too far from that mean are rejected.

Each concentration step measures all distances, takes the bound that holds the
central share of every group, and sums up the vectors within it. Only these
sums are joined back to the texts, so a group may be of any size.
"""

from __future__ import annotations

import itertools
import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.llm.tables import written
from ridelake.operators.bounded import join_small
from ridelake.operators.percentiles import nearest_rank_percentiles

WHITE_SPACE, SYMBOLS = b" \t\n\r\x0b\x0c", b"#*$%&|<>"
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
MARKS = b"!\"'()+,-./:;=?@[\\]^_`{}~"
BREAK = re.compile(rb"[\x20\x09-\x0d]")
#: Bytes of a text that are split into words at a time.
PIECE_BYTES = 1 << 20
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_marks")

#: Size of the vectors, the share of each group that counts as central, and the number of concentration steps.
SIZE = 6
CENTRAL = 0.75
STEPS = 4
#: The overall estimate counts as so many texts in every group, which steadies small groups.
PRIOR_TEXTS = 20
#: The share of normal texts that may be rejected.
MISS_CHANCE = 1e-6


def pieces(text: bytes, size: int = PIECE_BYTES) -> Iterator[bytes]:
    """A text cut at white space into parts of about ``size`` bytes."""
    at = 0
    while at < len(text):
        found = BREAK.search(text, at + size)
        end = found.start() if found else len(text)
        yield text[at:end]
        at = end


def _repeated_words(words: np.ndarray) -> int:
    """How many words lie in a run of three that the text has more than once."""
    if len(words) < 4:
        return 0
    runs = (words[:-2] * np.uint64(3) + words[1:-1]) * np.uint64(0x9E3779B97F4A7C15) + words[2:]
    _, number, uses = np.unique(runs, return_inverse=True, return_counts=True)
    if len(uses) == len(runs):
        return 0
    again = np.concatenate(([False, False], uses[number] > 1, [False, False]))
    return int((again[2:] | again[1:-1] | again[:-2]).sum())


def text_counts(text: bytes) -> tuple[int, ...]:
    """The values of ``COUNTS`` for one text."""
    count = lambda of: len(text) - len(text.translate(None, of))
    words = [np.fromiter(map(hash, own), np.int64, len(own)) for own in (piece.split() for piece in pieces(text))]
    hashes = np.concatenate(words).view(np.uint64) if words else np.zeros(0, np.uint64)
    lines = Counter(line for line in text.split(b"\n") if line and not line.isspace())
    letters = len(text.decode()) - count(WHITE_SPACE)
    repeats = _repeated_words(hashes)
    return len(hashes), letters, count(SYMBOLS), lines.total() - len(lines), repeats, lines.total(), count(CAPITALS), count(MARKS)


def with_text_counts(docs: DataFrame, id_col: str, text_col: str, group: Column) -> DataFrame:
    """Columns ``id``, ``group`` and the ``COUNTS`` of every row's whole text."""

    def counted(batches):
        for batch in batches:
            texts = batch.column(2)
            rows = np.array([text_counts(t.as_buffer().to_pybytes() if t.is_valid else b"") for t in texts], np.int64)
            columns = [pa.array(column) for column in rows.reshape(-1, len(COUNTS)).T]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *columns], ["id", "group", *COUNTS])

    id_type = docs.schema[id_col].dataType.simpleString()
    columns = docs.select(F.col(id_col).alias("id"), group.alias("group"), F.col(text_col).cast("string").alias("text"))
    return columns.mapInArrow(counted, f"id {id_type}, group bigint, {', '.join(f'{c} bigint' for c in COUNTS)}")


def _vector() -> list[Column]:
    """Statistics that hardly depend on a text's length, each in units of the least standard deviation it may have."""
    share = lambda part, whole: F.least(F.col(part) / F.greatest(F.col(whole), F.lit(1)), F.lit(4.0))
    return [
        F.ln(F.greatest(F.col("word_chars"), F.lit(1)) / F.greatest(F.col("n_words"), F.lit(1))) / 0.05,
        share("n_symbols", "n_words") / 0.05,
        share("n_dup_lines", "n_lines") / 0.1,
        share("n_repeat_words", "n_words") / 0.1,
        share("n_capitals", "word_chars") / 0.03,
        share("n_marks", "n_words") / 0.1,
    ]


def chi_square_share(size: int, value: float) -> float:
    """The chance that a sum of ``size`` squared normal values, an even number of them, is below ``value``."""
    return 1 - math.exp(-value / 2) * sum((value / 2) ** i / math.factorial(i) for i in range(size // 2))


def chi_square_bound(size: int, share: float) -> float:
    """The value that such a sum is below with a chance of ``share``."""
    low, high = 0.0, 1000.0
    for _ in range(100):
        middle = (low + high) / 2
        low, high = (middle, high) if chi_square_share(size, middle) < share else (low, middle)
    return high


def _distance() -> Column:
    """The squared Mahalanobis distance of ``vector`` by the columns ``mean`` and ``inverse``."""
    off = lambda i: f"(vector[{i}] - mean[{i}])"
    cells = itertools.product(range(SIZE), repeat=2)
    return F.expr(" + ".join(f"inverse[{i * SIZE + j}] * {off(i)} * {off(j)}" for i, j in cells))


def _first_estimates(vectors: DataFrame) -> DataFrame:
    """Medians and half the range between quartiles of every statistic, for each group."""
    steps = 100
    single = vectors.select("group", F.posexplode("vector").alias("i", "x"))
    binned = single.select("group", "i", F.floor(F.col("x") * steps).alias("bin"))
    quartiles = nearest_rank_percentiles(binned, ["group", "i"], "bin", {"low": 0.25, "middle": 0.5, "high": 0.75})
    spread = (F.col("high") - F.col("low")) / (2 * steps) + 1
    ordered = F.array_sort(F.collect_list(F.struct("i", (F.col("middle") / steps).alias("middle"), (1 / spread**2).alias("weight"))))
    both = quartiles.groupBy("group").agg(ordered.alias("all"))
    diagonal = [F.col("all")[i]["weight"] if i == j else F.lit(0.0) for i in range(SIZE) for j in range(SIZE)]
    return both.select("group", F.col("all.middle").alias("mean"), F.array(*diagonal).alias("inverse"))


def _concentrated(vectors: DataFrame, estimates: DataFrame) -> DataFrame:
    """New estimates from the central share of every group by the old ones."""
    steps = 1000
    placed = join_small(vectors, estimates, "group").select(
        "group", "vector", F.floor(F.ln(1 + _distance()) * steps).alias("bin")
    )
    bounds = nearest_rank_percentiles(placed, ["group"], "bin", {"bound": CENTRAL}).select("group", "bound")
    central = join_small(placed, bounds, "group").where("bin <= bound")
    cells = list(itertools.product(range(SIZE), repeat=2))
    sums = central.groupBy("group").agg(
        F.count("*").cast("double").alias("n"),
        F.expr(f"array({', '.join(f'sum(vector[{i}])' for i in range(SIZE))}) AS sums"),
        F.expr(f"array({', '.join(f'sum(vector[{i}] * vector[{j}])' for i, j in cells)}) AS squares"),
    )
    sums = written(sums, "central_sums")
    # The overall estimate: all groups' mean, and the covariance within groups.
    within = [f"sum(squares[{k}] - sums[{i}] * sums[{j}] / n)" for k, (i, j) in enumerate(cells)]
    total, *rest = sums.selectExpr("sum(n)", *(f"sum(sums[{i}])" for i in range(SIZE)), *within).first()
    if not total:
        return estimates
    overall_mean, overall = np.array(rest[:SIZE]) / total, np.array(rest[SIZE:]).reshape(SIZE, SIZE) / total
    # Cutting off the outer part makes a normal group look narrower by this factor.
    narrower = chi_square_share(SIZE + 2, chi_square_bound(SIZE, CENTRAL)) / CENTRAL

    def solved(batches):
        for batch in batches:
            n, sums, squares = (np.array(batch.column(k).to_pylist(), float) for k in (1, 2, 3))
            n = n.reshape(-1, 1)
            mean = (sums.reshape(-1, SIZE) + PRIOR_TEXTS * overall_mean) / (n + PRIOR_TEXTS)
            own = squares.reshape(-1, SIZE, SIZE) - np.einsum("gi,gj->gij", sums.reshape(-1, SIZE), sums.reshape(-1, SIZE) / n)
            covariance = (own + PRIOR_TEXTS * overall) / (n[:, :, None] + PRIOR_TEXTS) / narrower
            inverse = np.linalg.inv(covariance + np.eye(SIZE)).reshape(-1, SIZE * SIZE)
            lists = pa.array(mean.tolist(), pa.list_(pa.float64())), pa.array(inverse.tolist(), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column(0), *lists], ["group", "mean", "inverse"])

    return written(sums.mapInArrow(solved, "group bigint, mean array<double>, inverse array<double>"), "estimates")


def judged_texts(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", group_cols: tuple[str, ...] = ("lang", "source")
) -> DataFrame:
    """Per row its id, the counts of its text, ``base_failed``, ``distance`` and ``kept``.

    Words are separated by ASCII white space. ``base_failed`` marks texts of
    fewer than 50 words, and those of which over half the words lie in runs of
    three words that the text repeats. They take no part in the estimates and
    aren't kept. Others are kept unless the squared Mahalanobis ``distance``
    from their group is beyond what all but ``MISS_CHANCE`` of normal texts have.

    Null and empty texts have no words. A null language or source makes groups
    of its own. Repeated rows are judged alike, and each counts. A text alone
    in its group is judged mostly by the overall estimate. An empty table gives
    no rows.
    """
    parts = [x for c in group_cols for x in (F.col(c).isNull(), F.col(c))]
    counts = written(with_text_counts(docs, id_col, text_col, F.xxhash64(*parts)), "text_counts")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    judged = counts.withColumn("base_failed", failed).withColumn("vector", F.array(*_vector()))
    passed = written(judged.where(~F.col("base_failed")).select("group", "vector"), "vectors")
    estimates = written(_first_estimates(passed), "estimates")
    for _ in range(STEPS):
        estimates = _concentrated(passed, estimates)
    bound = chi_square_bound(SIZE, 1 - MISS_CHANCE)
    known = join_small(judged, estimates, "group", "left").withColumn("distance", _distance())
    kept = ~F.col("base_failed") & (F.col("distance") <= bound)
    return known.select(F.col("id").alias(id_col), *COUNTS, "base_failed", "distance", kept.alias("kept"))
