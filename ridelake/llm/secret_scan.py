"""Finds secrets in texts: known shapes, and strings that a tokenizer compresses badly.

A byte-pair vocabulary holds the pieces that real words and identifiers are
made of, so random strings need a token for every one or two characters.
"""

from __future__ import annotations

import base64
import os
import re
from bisect import bisect_right
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: The split pattern of byte-level BPE vocabularies in tiktoken's rank format.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
KINDS = ("assign", "access", "hex", "token")

ASSIGNMENT = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
#: Runs that can hold an access key, a hex string or a random string.
LONG_RUN = re.compile(r"[A-Za-z0-9+/_=-]{20,}+")
#: Strings that look random but name things: UUIDs, and digests of the usual lengths.
KNOWN_IDENTIFIER = re.compile(
    r"[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"
    r"|(?:sha\d+-)?(?:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128})"
    r"|(?:[A-Za-z]{1,12}[_-]?)?[0-9_-]+",
)
#: Parts of a run: words or strings, and what joins them.
PARTS = re.compile(r"[A-Za-z0-9]+|[+/_=-]+")
#: Random strings hold few joining characters: at most one in so many.
CHARS_PER_JOINT = 8
LEAST_LENGTH = 20
SPANS = "array<struct<kind:string,start:int,end:int>>"

_encodings: dict[int, object] = {}


def vocabulary_file(path: str | None = None) -> str:
    """``path``, by default the 50k byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    if not path and "TOKENIZER_DIR" not in os.environ:
        raise ValueError("name a vocabulary file, or set TOKENIZER_DIR to the folder of vocabulary files")
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def _encoding(ranks_file: bytes):
    """The tokenizer of a rank file, built once per process."""
    import tiktoken

    key = hash(ranks_file)
    if key not in _encodings:
        pairs = (line.split() for line in ranks_file.splitlines() if line)
        ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        _encodings[key] = tiktoken.Encoding("secrets", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    return _encodings[key]


def is_random(string: str, encoding, max_chars_per_token: float) -> bool:
    """Whether ``string`` has letters and digits, names nothing known and needs many tokens for its length."""
    if not (re.search("[0-9]", string) and re.search("[A-Za-z]", string)) or KNOWN_IDENTIFIER.fullmatch(string):
        return False
    return len(string) < max_chars_per_token * len(encoding.encode_ordinary(string))


def best_stretches(gains: list[float]) -> list[tuple[int, int]]:
    """First and last index of the stretch with the largest sum, of the best one on either side of it, and so on.

    One pass finds them all: each stretch is held with the sums of all gains
    before and after it, and joins earlier ones when that makes a larger sum.
    """
    found: list[tuple[int, int, float, float, int]] = []  # The last field is the nearest stretch with a lower sum before.
    total = 0.0
    for i, gain in enumerate(gains):
        before, total = total, total + gain
        if gain <= 0:
            continue
        first, lower = i, len(found) - 1
        while True:
            while lower >= 0 and found[lower][2] >= before:
                lower = found[lower][4]
            if lower < 0 or found[lower][3] >= total:
                break
            first, _, before, _, onward = found[lower]
            del found[lower:]
            lower = onward
        found.append((first, i, before, total, lower))
    return [(first, last) for first, last, *_ in found]


def random_parts(run: str, encoding, max_chars_per_token: float) -> Iterator[tuple[int, int]]:
    """Start and end of the random strings in ``run``, also where words are joined to them."""
    parts, found = list(PARTS.finditer(run)), False
    # What a part needs in tokens beyond those of ordinary text.
    gains = [
        max_chars_per_token * len(encoding.encode_ordinary(part.group())) - len(part.group()) if part.group().isalnum() else 0.0
        for part in parts
    ]
    for first, last in best_stretches(gains):
        begin, end = parts[first].start(), parts[last].end()
        string = run[begin:end]
        joints = sum(not c.isalnum() for c in string)
        if len(string) >= max(LEAST_LENGTH, CHARS_PER_JOINT * joints) and is_random(string, encoding, max_chars_per_token):
            found = True
            yield begin, end
    if not found and is_random(run, encoding, max_chars_per_token):
        yield 0, len(run)


def secrets_in(text: str, encoding, max_chars_per_token: float) -> Iterator[tuple[str, int, int]]:
    """Kind, start and end of every secret in ``text``."""
    taken = []
    for match in ASSIGNMENT.finditer(text):
        if match.end(1) - match.start(1) >= 6:
            taken.append(("assign", match.start(), match.end()))
    assigned = taken.copy()
    for run in LONG_RUN.finditer(text):
        base = [
            (kind, match.start(), match.end())
            for kind, pattern, least in (("access", ACCESS_KEY, 20), ("hex", HEX, 24))
            for match in pattern.finditer(text, run.start(), run.end())
            if match.end() - match.start() >= least
        ]
        next_one = bisect_right(assigned, run.start(), key=lambda span: span[2])
        inside = next_one < len(assigned) and assigned[next_one][1] < run.end()
        if not base and not inside:
            parts = random_parts(run.group(), encoding, max_chars_per_token)
            base += [("token", run.start() + start, run.start() + end) for start, end in parts]
        taken += base
    return sorted(taken, key=lambda span: (span[1], KINDS.index(span[0]), span[2]))


def secret_finder(spark: SparkSession, vocabulary: str | None = None, max_chars_per_token: float = 1.9):
    """A function for tasks that lists the secrets of a text; a null text has none."""
    with open(vocabulary_file(vocabulary), "rb") as file:
        ranks = spark.sparkContext.broadcast(file.read())
    return lambda text: list(secrets_in(text or "", _encoding(ranks.value), max_chars_per_token))


def with_secrets(docs: DataFrame, column: str, text_col: str = "text", **options) -> DataFrame:
    """``docs`` with an array ``column`` of the secrets in each whole text, by start and kind.

    Kinds are ``assign`` (a value given to a password-like name), ``access``
    (access key ids), ``hex`` (24 or more lower-case hex digits) and ``token``:
    other strings of 20 or more characters that take more than one token per
    ``max_chars_per_token`` characters, also where '/', '=', '-' or '_' join
    words to them. Digests of the usual lengths, UUIDs and
    numbered names aren't ``token``. Offsets count characters, end exclusive.
    ``options`` are those of ``secret_finder``.

    All rows and columns stay. Null and empty texts have no secrets.
    """
    find = secret_finder(docs.sparkSession, **options)

    def scan(texts: pd.Series) -> pd.Series:
        fields = ("kind", "start", "end")
        return texts.map(lambda text: [dict(zip(fields, s, strict=True)) for s in find(text)])

    return docs.withColumn(column, F.pandas_udf(scan, SPANS)(F.col(text_col)))


def without_spans(text: str, spans: list[tuple[str, int, int]], mark: str) -> str:
    """``text`` with ``mark`` in place of each run of overlapping or touching ``spans``, which are in order."""
    parts, at = [], 0
    for _, start, end in spans:
        if start > at or not parts:
            parts += [text[at:start], mark]
        at = max(at, end)
    return "".join(parts) + text[at:]


def redacted(docs: DataFrame, text_col: str = "text", mark: str = "[SECRET]", **options) -> DataFrame:
    """``docs`` with every secret in the texts replaced by ``mark``; all rows and columns stay."""
    find = secret_finder(docs.sparkSession, **options)

    def clean(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: text and without_spans(text, find(text), mark))

    return docs.withColumn(text_col, F.pandas_udf(clean, "string")(F.col(text_col)))
