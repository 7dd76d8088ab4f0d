"""Splits batches of texts into words and hashes them with numpy.

A word's hash depends on nothing but its bytes (A-Z count as a-z), so hashes
agree between tasks, runs and machines. Texts are cut into pieces at word
breaks, which keeps the working memory small for texts of any length.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Bytes that break words when only white space does.
WHITE_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
#: Bytes that break words made of ASCII letters, digits and all other characters beyond ASCII.
NOT_ALPHANUMERIC = ~np.isin(
    np.arange(256), [*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]
)
#: Pieces are small enough for their arrays to stay in a core's cache.
PIECE_BYTES = 1 << 14
STEP = 0x9E3779B97F4A7C15
STEP_INVERSE = pow(STEP, -1, 1 << 64)


def scrambled(values: np.ndarray) -> np.ndarray:
    """Each 64-bit value through the splitmix64 finaliser, so that all bits look random."""
    values = values.astype(np.uint64)
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _byte_values() -> np.ndarray:
    folded = np.arange(256, dtype=np.uint64)
    folded[ord("A") : ord("Z") + 1] += np.uint64(32)
    return scrambled((folded + np.uint64(1)) * np.uint64(STEP))


BYTE_VALUES = _byte_values()


@lru_cache(maxsize=2)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of STEP and of its inverse modulo 2**64."""
    both = []
    for base in (STEP, STEP_INVERSE):
        factors = np.full(length, base, np.uint64)
        factors[0] = 1
        both.append(np.multiply.accumulate(factors))
    return both[0], both[1]


class Words(NamedTuple):
    """Words of some texts in order; ``first[i]:first[i + 1]`` are those of text i."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    text_starts: np.ndarray


def hash_words(texts: list[bytes], breaks: np.ndarray) -> Words:
    """Hash every word of ``texts``; starts and ends are byte offsets into the texts joined by one byte."""
    text = b"\n".join(texts) + b"\n"
    broken = text.translate(breaks.tobytes())  # 1 where a byte breaks words
    data, broken_at = np.frombuffer(text, np.uint8), np.frombuffer(broken, bool)
    found = [(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))]
    at = 0
    while at < len(data):
        size = PIECE_BYTES
        while (cut := broken.rfind(1, at, at + size)) < 0:
            size *= 2  # one word is longer than the piece
        piece = data[at : cut + 1]
        outside = np.concatenate(([True], broken_at[at : cut + 1]))
        edges = np.flatnonzero(outside[1:] != outside[:-1])
        starts, ends = edges[::2], edges[1::2]
        powers, inverses = _powers(max(PIECE_BYTES, 1 << (len(piece) - 1).bit_length()))
        values = BYTE_VALUES.take(piece, mode="clip")  # faster than an index that is checked
        values *= powers[: len(piece)]
        total = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(values, out=total[1:])
        found.append((scrambled((total[ends] - total[starts]) * inverses[starts]), starts + at, ends + at))
        at += len(piece)
    hashes, starts, ends = (np.concatenate(x) for x in zip(*found, strict=True))
    text_starts = np.cumsum([0, *(len(t) + 1 for t in texts)])
    return Words(hashes, starts, ends, np.searchsorted(starts, text_starts), text_starts)


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash for every run of ``length`` consecutive words."""
    count = len(hashes) - length + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    total = np.full(count, length, np.uint64)
    for i in range(length):
        total = total * np.uint64(STEP) + hashes[i : i + count]
    return scrambled(total)


def distinct_shingles(words: Words, length: int) -> Iterator[np.ndarray]:
    """Per text the sorted distinct hashes of its word shingles; a shorter text is one shingle, an empty one none."""
    windows = window_hashes(words.hashes, length)
    for start, end in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
        if end - start >= length:
            yield np.unique(windows[start : end - length + 1])
        else:
            yield window_hashes(words.hashes[start:end], end - start) if end > start else windows[:0]


def text_slices(column: pa.Array, slice_bytes: int = 1 << 22) -> Iterator[tuple[int, int, list[bytes]]]:
    """Cut an Arrow column of texts into runs of rows of about ``slice_bytes``; a null text is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary())
    sizes = np.fromiter((0 if x is None else x for x in pa.compute.binary_length(column).to_pylist()), np.int64, len(column))
    part = np.cumsum(sizes) // slice_bytes
    bounds = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(column)]
    for start, end in zip(bounds[:-1], bounds[1:], strict=True):
        if end > start:
            yield start, end, [x or b"" for x in column[start:end].to_pylist()]
