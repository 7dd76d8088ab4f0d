"""An FM-index over a sequence of small integers, searched for many patterns at once with numpy.

Symbol 0 separates runs; patterns hold symbols from 1 on, so no match crosses
a separator.
"""

from __future__ import annotations

import numpy as np

SAMPLE_EVERY = 16


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Positions of ``text`` by their suffix up to the next separator, by prefix doubling.

    ``text`` ends with a separator. Separators differ by position, so every
    comparison ends at the next one.
    """
    separators = np.flatnonzero(text == 0)
    rank = text.astype(np.int64) + len(separators)
    rank[separators] = np.arange(len(separators))
    step, size = 1, len(text)
    while True:
        later = np.zeros(size, np.int64)
        later[: size - step] = rank[step:] + 1
        key = rank * (size + len(separators) + int(text.max()) + 2) + later
        order = np.argsort(key, kind="stable")
        ordered = key[order]
        rank = np.empty(size, np.int64)
        rank[order] = np.concatenate(([0], np.cumsum(ordered[1:] != ordered[:-1])))
        if rank[order[-1]] == size - 1:
            return order
        step *= 2


class WaveletRanks:
    """Counts of a symbol before a position, from one bit vector per binary digit of the symbols."""

    def __init__(self, symbols: np.ndarray):
        self.levels = max(1, int(symbols.max(initial=0)).bit_length())
        self.ones, self.zeros = [], []
        for level in reversed(range(self.levels)):
            bits = (symbols >> level) & 1
            self.ones.append(np.concatenate(([0], np.cumsum(bits))).astype(np.int32))
            self.zeros.append(len(bits) - int(self.ones[-1][-1]))
            symbols = np.concatenate((symbols[bits == 0], symbols[bits == 1]))

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """How often each of ``symbols`` stands before each of ``positions``."""
        start, end = np.zeros_like(positions), positions
        for i, (ones, zeros) in enumerate(zip(self.ones, self.zeros, strict=True)):
            bit = ((symbols >> (self.levels - 1 - i)) & 1).astype(bool)
            start = np.where(bit, zeros + ones[start], start - ones[start])
            end = np.where(bit, zeros + ones[end], end - ones[end])
        return end - start


class FMIndex:
    """Backward search over the Burrows-Wheeler transform of ``text``, which ends with a separator."""

    def __init__(self, text: np.ndarray):
        suffixes = suffix_array(text)
        self.before = text[suffixes - 1]
        self.ranks = WaveletRanks(self.before)
        self.first = np.concatenate(([0], np.cumsum(np.bincount(text))))
        # Positions after a separator are always sampled, so no walk meets one.
        self.sampled = (suffixes % SAMPLE_EVERY == 0) | (self.before == 0)
        self.sample_number = np.cumsum(self.sampled) - 1
        self.samples = suffixes[self.sampled]

    def search(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ranges of suffixes that start with each row of ``patterns``; rows are filled up with 0 in front."""
        low = np.zeros(len(patterns), np.int64)
        high = np.full(len(patterns), len(self.before), np.int64)
        for column in range(patterns.shape[1] - 1, -1, -1):
            symbol = patterns[:, column]
            known = symbol < len(self.first) - 1
            live = np.flatnonzero((symbol > 0) & (high > low) & known)
            high[(symbol > 0) & ~known] = 0
            base = self.first[symbol[live]]
            low[live] = base + self.ranks.rank(symbol[live], low[live])
            high[live] = base + self.ranks.rank(symbol[live], high[live])
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffixes, by walking back to the nearest sampled one."""
        rows, steps = rows.copy(), np.zeros(len(rows), np.int64)
        while (walking := np.flatnonzero(~self.sampled[rows])).size:
            symbol = self.before[rows[walking]]
            rows[walking] = self.first[symbol] + self.ranks.rank(symbol, rows[walking])
            steps[walking] += 1
        return self.samples[self.sample_number[rows]] + steps

    def occurrences(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pattern numbers and text positions of all matches."""
        low, high = self.search(patterns)
        counts = high - low
        pattern = np.repeat(np.arange(len(patterns)), counts)
        rows = np.arange(len(pattern)) - np.repeat(np.cumsum(counts) - counts, counts) + low[pattern]
        return pattern, self.locate(rows)
