"""Finds personal data with weak supervision, in DataFrame functions only.

Strict patterns give spans that always count. Looser patterns give further
candidates. Three labelers vote on every candidate: its form, a gazetteer of
known prefixes and endings, and the words before it. Expectation-maximisation
estimates from all votes how reliable each labeler is. Its posteriors are the
soft labels from which a naive Bayes classifier learns to judge candidates by
votes and by form; it decides which of the looser ones count.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.llm.tables import unused_name, written

#: Patterns of the spans that always count. Possessive parts and the looks
#: behind only keep long runs of one character class from being read again.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
ADDRESS = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9]){13,}+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
#: Candidates for the classifier: digit groups like a local phone number, and mail addresses without a domain ending.
LOCAL_PHONE = r"(?<![0-9+().-])\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9.-])"
MAILBOX = r"(?<![A-Za-z0-9._%+-])[A-Za-z][A-Za-z0-9._%+-]{1,63}+@[A-Za-z][A-Za-z0-9-]{1,62}+(?![.A-Za-z0-9@-])"

KINDS = ("email", "ip", "card", "phone", "local_phone", "mailbox")
BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
#: Starts and ends that real values of a kind have.
GAZETTEER = {
    "email": r"\.(?:com|org|net|edu|de|fr|es|uk)$",
    "ip": r"^(?!0\.|10\.|127\.|192\.168\.|22[4-9]\.|2[3-5][0-9]\.)",
    "card": r"^[3-6]",
    "phone": r"^\+(?:1|33|34|44|49)[^0-9]",
    "local_phone": r"^\(?[2-9][0-9]{2}\)?[ .-][2-9]",
    "mailbox": r"@(?:gmail|yahoo|hotmail|outlook|mail|localhost)$",
}
PERSONAL_CUE = r"(?i)\b(?:phone|tel|call|fax|mobile|e-?mail|mail|contact|card|visa|account|from|address|login)\W*$"
OTHER_CUE = r"(?i)\b(?:version|page|order|isbn|section|figure|invoice|release|build|id|no|number|doi)\W*$"
LABELERS = ("form", "known", "cue")
CONTEXT_CHARS = 24
BLOCK = 64
EM_ROUNDS = 100


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _total(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0), lambda total, x: total + x)


def located(text: Column, pattern: str) -> Column:
    """All matches of ``pattern`` from left to right as structs of ``start``, ``end`` and ``value``.

    A match starts after all that was matched or stood between matches before
    it. Those lengths are summed in blocks, so that texts with very many
    matches don't cost their square.
    """

    def placed(parts: Column) -> Column:
        gaps, found, steps = parts["gaps"], parts["found"], parts["steps"]
        blocks = F.transform(
            F.sequence(F.lit(0), F.floor(F.size(found) / BLOCK).cast("int")), lambda b: _total(F.slice(steps, 1, b * BLOCK))
        )

        def place(sums: Column) -> Column:
            def one(value: Column, i: Column) -> Column:
                block = F.floor(i / BLOCK).cast("int")
                near = _total(F.slice(steps, block * BLOCK + 1, i - block * BLOCK))
                start = F.get(sums, block) + near + F.get(gaps, i)
                return let(
                    start,
                    lambda s: F.struct(s.alias("start"), (s + F.length(value)).alias("end"), value.alias("value")),
                )

            return F.transform(found, one)

        return let(blocks, place)

    def with_gaps(found: Column) -> Column:
        gaps = F.transform(F.split(text, pattern, -1), F.length)
        steps = lambda g: F.struct(
            g.alias("gaps"), found.alias("found"),
            F.transform(found, lambda x, i: F.get(g, i) + F.length(x)).alias("steps"),
        )
        return F.when(F.size(found) > 0, let(let(gaps, steps), placed))

    matches = let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), with_gaps)
    return F.coalesce(matches, F.array().cast("array<struct<start:int,end:int,value:string>>"))


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(value: Column) -> Column:
    """Whether the digits of ``value`` have a valid check digit."""

    def total(number: Column) -> Column:
        def add(total: Column, i: Column) -> Column:
            digit = F.substring(number, i, F.lit(1)).cast("int") * (2 - i % 2)
            return total + F.when(digit > 9, digit - 9).otherwise(digit)

        return F.aggregate(F.sequence(F.lit(1), F.length(number)), F.lit(0), add)

    return let(F.reverse(digits(value)), total) % 10 == 0


def _of_kind(text: Column, kind: str, pattern: str, valid: Callable[[Column], Column] | None) -> Column:
    """Candidates of one kind with the labelers' votes: 1 for personal, 0 against, -1 for none."""
    found = located(text, pattern)
    if valid is not None:
        found = F.filter(found, lambda m: valid(m["value"]))

    def judged(match: Column) -> Column:
        value = match["value"]
        before = F.substring(text, F.greatest(match["start"] - CONTEXT_CHARS, F.lit(0)) + 1,
                             F.least(match["start"], F.lit(CONTEXT_CHARS)))
        cue = let(before, lambda b: F.when(b.rlike(PERSONAL_CUE), 1).when(b.rlike(OTHER_CUE), 0).otherwise(-1))
        return F.struct(
            F.lit(kind).alias("kind"), match["start"].alias("start"), match["end"].alias("end"),
            F.lit(1 if valid is not None or kind == "email" else 0).alias("form"),
            F.when(value.rlike(GAZETTEER[kind]), 1).otherwise(0).alias("known"),
            cue.alias("cue"),
            F.least(F.length(value) / 4, F.lit(8)).cast("int").alias("length"),
            F.least(F.length(digits(value)) / 4, F.lit(4)).cast("int").alias("digits"),
        )

    return F.transform(found, judged)


def candidates(text: Column) -> Column:
    """All candidates in ``text`` as one array; null and empty texts have none."""
    text = F.coalesce(text, F.lit(""))
    count = lambda value: F.length(digits(value))
    found = [
        _of_kind(text, "email", EMAIL, None),
        _of_kind(text, "ip", ADDRESS, lambda v: v.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$")),
        _of_kind(text, "card", CARD, lambda v: count(v).between(14, 19) & passes_luhn(v)),
        _of_kind(text, "phone", PHONE, lambda v: count(v).between(10, 15)),
        _of_kind(text, "local_phone", LOCAL_PHONE, None),
        _of_kind(text, "mailbox", MAILBOX, None),
    ]
    return F.concat(*found)


def labeler_reliabilities(patterns: list[tuple[tuple[int, ...], int]]) -> tuple[float, list[tuple[dict, dict]]]:
    """The share of personal candidates, and per labeler its vote chances for personal and other ones, by EM.

    ``patterns`` pairs each combination of votes with its count; there are at
    most 27. The start takes most votes to be right.
    """
    total = sum(count for _, count in patterns)
    prior = 0.5
    chances = [({1: 0.7, 0: 0.1, -1: 0.2}, {1: 0.2, 0: 0.6, -1: 0.2}) for _ in LABELERS]
    for _ in range(EM_ROUNDS if total else 0):
        weights = [(votes, count, personal_chance(votes, prior, chances)) for votes, count in patterns]
        personal = sum(count * p for _, count, p in weights)
        prior = min(max(personal / total, 0.01), 0.99)
        for i in range(len(LABELERS)):
            for side, mass in ((0, personal), (1, total - personal)):
                share = lambda p: p if side == 0 else 1 - p
                for vote in (1, 0, -1):
                    seen = sum(count * share(p) for votes, count, p in weights if votes[i] == vote)
                    chances[i][side][vote] = (seen + 1) / (mass + 3)
    return prior, chances


def personal_chance(votes: tuple[int, ...], prior: float, chances: list[tuple[dict, dict]]) -> float:
    """Posterior chance that a candidate with these votes is personal."""
    yes = prior * math.prod(c[0][v] for c, v in zip(chances, votes, strict=True))
    no = (1 - prior) * math.prod(c[1][v] for c, v in zip(chances, votes, strict=True))
    return yes / (yes + no)


def _features(span: Column) -> list[Column]:
    """Feature names of a candidate: its votes, length and number of digits."""
    return [F.concat(F.lit(f"{name}="), span[name].cast("string")) for name in (*LABELERS, "length", "digits")]


def _trained_classifier(spans: DataFrame) -> tuple[float, dict[str, float]]:
    """Naive Bayes weights in log odds, from all candidates with their posteriors as soft labels."""
    counts = spans.groupBy(*(f"span.{name}" for name in LABELERS)).count().collect()
    patterns = [((row[0], row[1], row[2]), row[3]) for row in counts]
    prior, chances = labeler_reliabilities(patterns)
    if not patterns:
        return 0.0, {}
    votes = F.concat_ws(",", *(F.col(f"span.{name}").cast("string") for name in LABELERS))
    label = F.lit(0.0)
    for pattern, _ in patterns:
        label = F.when(votes == ",".join(map(str, pattern)), personal_chance(pattern, prior, chances)).otherwise(label)
    named = spans.select(label.alias("label"), F.explode(F.array(*_features(F.col("span")))).alias("feature"))
    rows = named.groupBy("feature").agg(F.sum("label"), F.sum(1 - F.col("label"))).collect()
    total = sum(count for _, count in patterns)
    yes = sum(count * personal_chance(pattern, prior, chances) for pattern, count in patterns)
    no = total - yes
    weights = {f: math.log((a + 1) / (yes + 2)) - math.log((b + 1) / (no + 2)) for f, a, b in rows}
    return math.log((yes + 1) / (no + 1)), weights


def _covered(spans: Column) -> Column:
    """A binary with a 1 for every character that ``spans``, in order and apart, hold, and a 0 between them."""

    def marked(span: Column, i: Column) -> Column:
        last_end = F.when(i > 0, F.get(spans, i - 1)["end"]).otherwise(0)
        return F.concat(F.repeat(F.lit("0"), span["start"] - last_end), F.repeat(F.lit("1"), span["end"] - span["start"]))

    return F.array_join(F.transform(spans, marked), "").cast("binary")


def with_personal_data(docs: DataFrame, column: str, text_col: str = "text") -> DataFrame:
    """``docs`` without the text, with an array ``column`` of its personal data by start and kind.

    Spans have ``kind``, ``start`` and ``end`` (characters, end exclusive).
    Kinds ``email``, ``ip``, ``card`` and ``phone`` follow strict patterns and
    always count; ``local_phone`` and ``mailbox`` count if the classifier finds
    them personal. A looser span that overlaps a strict one is left out.

    All rows and other columns stay. Null and empty texts have no spans.
    """
    name = unused_name(docs, "candidates")
    found = written(docs.withColumn(name, candidates(F.col(text_col))).drop(text_col), "candidates")
    bias, weights = _trained_classifier(found.select(F.explode(name).alias("span")))
    table = F.create_map(*(F.lit(x) for pair in weights.items() for x in pair)) if weights else None

    def counts(covered: Column) -> Callable[[Column], Column]:
        def keep(span: Column) -> Column:
            strict = span["kind"].isin(*KINDS[:4])
            if table is None:
                return strict
            odds = sum((F.coalesce(table[f], F.lit(0.0)) for f in _features(span)), F.lit(bias))
            under = lambda marks: F.substring(marks, span["start"] + 1, span["end"] - span["start"])
            return strict | ((odds > 0) & ~F.exists(covered, lambda marks: F.contains(under(marks), F.lit(b"1"))))

        return keep

    of_kind = lambda kind: F.filter(F.col(name), lambda span: span["kind"] == kind)
    covered = F.array(*(let(of_kind(kind), _covered) for kind in KINDS[:4]))
    kinds = F.array(*map(F.lit, KINDS))
    order = lambda s: F.struct(s["start"].alias("start"), F.array_position(kinds, s["kind"]).alias("k"), s["end"].alias("end"))
    chosen = F.array_sort(F.transform(let(covered, lambda marks: F.filter(F.col(name), counts(marks))), order))
    named = F.transform(
        chosen, lambda s: F.struct(F.element_at(kinds, s["k"].cast("int")).alias("kind"), s["start"].alias("start"), s["end"].alias("end"))
    )
    return found.withColumn(column, named).drop(*({name} - {column}))
