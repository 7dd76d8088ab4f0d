"""Accepts or rejects URLs by rules on their hosts and paths, and by two character language models.

URLs that rules decide are the examples: one variable-order Markov model
learns the accepted and one the rejected URLs. Another URL is judged by the
difference of its log-likelihoods per character. The bound is calibrated on
examples that the models haven't seen.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.llm.words import STEP, scrambled

MAX_ORDER = 5
#: Least uses of a context, and of a context with its next character, that the models count.
LEAST_USES = 2
SMOOTHING = 4.0
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    """``verdict`` for ``host`` and its subdomains where the path starts with ``path``."""

    verdict: str
    host: str
    path: str


RULES = (
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)


def host_of(url: Column) -> Column:
    """The host in lower case, empty without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What stands between the host and the query or fragment."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: tuple[Rule, ...]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; null if none does."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        value = F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))
        found = F.when(fits, value).otherwise(found)
    return found


class Counts(NamedTuple):
    """Sorted keys of contexts and continuations, and their uses in accepted (row 0) and rejected URLs (row 1)."""

    keys: np.ndarray
    uses: np.ndarray

    def of(self, keys: np.ndarray) -> np.ndarray:
        """Uses of each key, 0 for those not counted."""
        if not len(self.keys):
            return np.zeros((2, len(keys)))
        place = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[place] == keys, self.uses[:, place], 0.0)


def _keys(urls: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """64-bit keys of every character's contexts (a row per order) and of the contexts with the character; text bounds."""
    padding = b"\x00" * MAX_ORDER
    data = np.frombuffer(b"".join(padding + url + b"\x01" for url in urls), np.uint8).astype(np.uint64)
    sizes = np.array([len(url) + 1 for url in urls], np.int64)
    ends = np.cumsum(sizes + MAX_ORDER)
    at = np.arange(sizes.sum()) + np.repeat(ends - np.cumsum(sizes), sizes)
    contexts, grams = np.empty((2, MAX_ORDER + 1, len(at)), np.uint64)
    context = np.ones(len(at), np.uint64)
    for order in range(MAX_ORDER + 1):
        if order:
            context = context * np.uint64(STEP) + data[at - order] + np.uint64(1)
        contexts[order] = scrambled(context)
        grams[order] = scrambled(contexts[order] * np.uint64(STEP) + data[at] + np.uint64(1))
    return contexts, grams, np.cumsum(sizes) - sizes


def context_counts(examples: DataFrame) -> Counts:
    """Counts of contexts and continuations in the ``url`` of accepted and ``rejected`` examples."""

    def count(batches):
        for batch in batches:
            rejected = np.array(batch.column(1).to_pylist(), np.int64)
            urls = [url.encode() for url in batch.column(0).to_pylist()]
            for side in (0, 1):
                own = [url for url, r in zip(urls, rejected, strict=True) if r == side]
                if own:
                    contexts, grams, _ = _keys(own)
                    keys, uses = np.unique(np.concatenate((contexts.ravel(), grams.ravel())), return_counts=True)
                    columns = [keys.view(np.int64), uses * (1 - side), uses * side]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["key", "accepted", "rejected"])

    parts = examples.select("url", F.col("rejected").cast("int")).mapInArrow(
        count, "key bigint, accepted bigint, rejected bigint"
    )
    sums = parts.groupBy("key").agg(F.sum("accepted").alias("accepted"), F.sum("rejected").alias("rejected"))
    table = sums.where(F.col("accepted") + F.col("rejected") >= LEAST_USES).toArrow()
    keys = table.column("key").to_numpy().view(np.uint64)
    order = np.argsort(keys)
    uses = np.stack([table.column(side).to_numpy()[order] for side in ("accepted", "rejected")])
    return Counts(keys[order], uses.astype(np.float64))


def log_ratios(urls: list[bytes], counts: Counts) -> np.ndarray:
    """Per URL, how much likelier the accepted model finds it than the rejected one, in nats per character."""
    contexts, grams, starts = _keys(urls)
    chance = np.full((2, contexts.shape[1]), 1 / 256)
    for order in range(MAX_ORDER + 1):
        seen, followed = counts.of(contexts[order]), counts.of(grams[order])
        chance = (followed + SMOOTHING * chance) / (seen + SMOOTHING)
    ratio = np.add.reduceat(np.log(chance[0]) - np.log(chance[1]), starts)
    return ratio / np.diff(np.concatenate((starts, [contexts.shape[1]])))


def _calibrated_bound(scored: DataFrame) -> float:
    """The bound with the best mean of both verdicts' hit rates on unseen examples; 0 without any."""
    counts = scored.groupBy(F.floor(F.greatest(F.least("ratio", F.lit(5.0)), F.lit(-5.0)) * 200).alias("bin")).agg(
        F.sum((~F.col("rejected")).cast("long")), F.sum(F.col("rejected").cast("long"))
    )
    rows = sorted(map(tuple, counts.collect()))
    accepted, rejected = sum(r[1] for r in rows), sum(r[2] for r in rows)
    if not accepted or not rejected:
        return 0.0
    best, bound, below, good = 0.0, 0.0, 0, accepted
    for i, (edge, yes, no) in enumerate(rows):
        quality = good / accepted + below / rejected
        if quality > best:
            previous = rows[i - 1][0] + 1 if i else edge
            best, bound = quality, (previous + edge) / 400
        good, below = good - yes, below + no
    return bound


def judged_urls(pages: DataFrame, url_col: str = "url", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``verdict`` (allow or block) and ``log_ratio``.

    The longest rule that fits decides; otherwise the models do. Equal
    likelihoods, as of a null URL or where no rule fits any URL, allow.

    All rows stay. Columns of ``pages`` with one of these names are replaced.
    """
    names = {"host", "path", "rule", "verdict", "log_ratio"}
    pages = pages.drop(*(c for c in pages.columns if c.lower() in names and c != url_col))
    url = F.coalesce(F.col(url_col), F.lit(""))
    host, path = host_of(F.col(url_col)), path_of(F.col(url_col))
    examples = pages.select(url.alias("url"), matching_rule(host, path, rules)["verdict"].alias("verdict"))
    examples = examples.where("verdict is not null").select("url", (F.col("verdict") == "block").alias("rejected"))
    unseen = F.pmod(F.crc32("url"), F.lit(5)) == 0
    model = pages.sparkSession.sparkContext.broadcast(context_counts(examples.where(~unseen)))

    @F.pandas_udf("double")
    def ratio(urls: pd.Series) -> pd.Series:
        return pd.Series(log_ratios([u.encode() for u in urls], model.value) if len(urls) else np.zeros(0))

    bound = _calibrated_bound(examples.where(unseen).select("rejected", ratio("url").alias("ratio")))
    found = matching_rule(host, path, rules)
    score = F.when(F.length(url) > 0, ratio(url) - F.lit(bound)).otherwise(0.0)
    judged = pages.withColumns({"host": host, "path": path, "rule": found["rule"], "log_ratio": score})
    verdict = F.coalesce(found["verdict"], F.when(score >= 0, "allow").otherwise("block"))
    return judged.withColumn("verdict", verdict)
