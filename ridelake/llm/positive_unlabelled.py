"""Learns a classifier from positive and unlabelled examples only.

Unlabelled examples hold positives too, at a known share, the class prior. The
risk of taking them all for negatives is corrected by that share of the
positives' risk. The corrected part can't be below zero for true risks, so when
a step would push it there, the step goes the other way.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Examples of each kind that a model is fitted on at most.
MAX_EXAMPLES = 8000
STEPS = 600
RATE = 0.05
#: Standard errors, of half a unit each, that counts may be off by when the class prior is estimated.
CHANCE_ROOM = 1.36


class Linear(NamedTuple):
    """A logistic model; ``names`` says which feature each weight belongs to."""

    names: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, features: np.ndarray) -> np.ndarray:
        return chance(features @ self.weights + self.bias)


def chance(odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def fit(
    features: np.ndarray, positive: np.ndarray, prior: float, hidden: float | None = None, penalty: float = 1e-3
) -> tuple[np.ndarray, float]:
    """Weights and bias with the least non-negative risk, by Adam over all examples at once.

    ``positive`` marks the positive rows of ``features``; the others are
    unlabelled. ``hidden`` is the share of positives among them, by default
    ``prior``; with 0 the model tells labelled from unlabelled rows.
    """
    hidden = prior if hidden is None else hidden
    yes, mixed = features[positive].astype(np.float64), features[~positive].astype(np.float64)
    weights, bias = np.zeros(features.shape[1]), float(np.log(prior / (1 - prior)))
    first, second = np.zeros(len(weights) + 1), np.zeros(len(weights) + 1)
    for step in range(1, STEPS + 1):
        p_yes, p_mixed = chance(yes @ weights + bias), chance(mixed @ weights + bias)
        # Logistic losses; as negatives, examples cost -log(1 - p) with gradient p.
        negative_risk = -np.log1p(-p_mixed + 1e-12).mean() + hidden * np.log1p(-p_yes + 1e-12).mean()
        from_negatives = _gradient(mixed, p_mixed) - hidden * _gradient(yes, p_yes)
        if negative_risk >= 0:
            gradient = prior * _gradient(yes, p_yes - 1) + from_negatives
        else:
            gradient = -from_negatives
        gradient[:-1] += penalty * weights
        first = 0.9 * first + 0.1 * gradient
        second = 0.999 * second + 0.001 * gradient**2
        change = RATE * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
        weights, bias = weights - change[:-1], bias - change[-1]
    return weights, bias


def _gradient(features: np.ndarray, slope: np.ndarray) -> np.ndarray:
    return np.append(features.T @ slope, slope.sum()) / len(slope)


def class_prior(features: np.ndarray, positive: np.ndarray) -> float:
    """The share of positives among the unlabelled rows, estimated without any negative ones.

    A model that tells positive from unlabelled rows is fitted on every other
    row. Among the rest, the unlabelled rows above any score hold at least the
    prior's share of the positives there. So the least ratio of the two counts,
    each with room for chance, gives the prior.
    """
    order = np.lexsort((*features.T, positive))
    seen, rest = order[::2], order[1::2]
    weights, bias = fit(features[seen], positive[seen], 0.5, hidden=0.0)
    scores = features[rest] @ weights + bias
    yes, mixed = np.sort(scores[positive[rest]]), np.sort(scores[~positive[rest]])
    if not len(yes) or not len(mixed):
        return 0.5
    above_yes = 1 - np.searchsorted(yes, yes) / len(yes)
    above_mixed = 1 - np.searchsorted(mixed, yes) / len(mixed)
    room = CHANCE_ROOM * (len(yes) ** -0.5 + len(mixed) ** -0.5)
    best = np.argmin((above_mixed + room) / above_yes)
    return float(np.clip(above_mixed[best] / above_yes[best], 0.001, 0.999))


def trained(names: np.ndarray, features: np.ndarray, positive: np.ndarray) -> Linear:
    """The model for these examples; without any of either kind, or any feature, it scores all texts near 0."""
    if not len(names) or not positive.any() or positive.all():
        return Linear(names, np.zeros(len(names)), -np.inf)
    return Linear(names, *fit(features, positive, class_prior(features, positive)))


def largest_drawn_hash(rows: int, wanted: int) -> int:
    """The bound up to which 64-bit hashes of ``rows`` rows are about ``wanted``."""
    rows = max(rows, 1)
    return 2**64 * min(wanted, rows) // rows - 2**63 - 1


def examples(
    docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str, max_examples: int = MAX_EXAMPLES
) -> DataFrame:
    """Columns ``positive`` and ``text``: up to about ``max_examples`` of either kind, picked by a hash of the id.

    Positive are documents labelled 1; any document may be an unlabelled one.
    """
    order = F.xxhash64(id_col, F.lit("example"))
    trusted = labels.where(F.col(label_col) == 1).select(id_col).distinct().orderBy(order).limit(max_examples)
    trusted = trusted.select(F.col(id_col).alias("trusted"))
    texts = docs.select(id_col, F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    positive = texts.join(F.broadcast(trusted), F.col(id_col) == F.col("trusted"), "left_semi")
    drawn = F.xxhash64(id_col, "text", F.lit("unlabelled")) <= F.lit(largest_drawn_hash(docs.count(), max_examples))
    unlabelled = texts.where(drawn)
    return positive.select(F.lit(True).alias("positive"), "text").union(
        unlabelled.select(F.lit(False).alias("positive"), "text")
    )
