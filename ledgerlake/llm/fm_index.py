"""A full-text index of a sequence of small integers: find every place where a phrase occurs.

The index keeps the Burrows-Wheeler transform of the sequence in a wavelet matrix, which counts a
symbol in any prefix in one step per bit, and every ``SAMPLING``-th suffix position. All functions
work on arrays, so many phrases are searched at once.
"""

from __future__ import annotations

import numpy as np

SAMPLING = 4


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Start positions of the suffixes in lexicographic order, a suffix before its continuations."""
    n, reach, rank = len(text), 1, np.unique(text, return_inverse=True)[1].astype(np.int64)
    while True:
        later = np.zeros(n, dtype=np.int64)
        later[: n - reach] = rank[reach:] + 1
        key = rank * (n + 1) + later
        order = np.argsort(key)
        rank = np.empty(n, dtype=np.int64)
        rank[order] = np.cumsum(np.diff(key[order], prepend=key[order[:1]]) != 0)
        reach *= 2
        if rank[order[-1]] == n - 1:
            return order
        if reach >= n:
            reach = n


class WaveletMatrix:
    """Counts symbols in prefixes of a sequence."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self.levels = []
        for bit in reversed(range(bits)):
            ones = symbols >> bit & 1 == 1
            self.levels.append((bit, np.concatenate([[0], np.cumsum(ones)]), len(symbols) - int(ones.sum())))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def rank(self, symbol: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """How often each ``symbol`` occurs before position ``stop``."""
        start = np.zeros_like(stop)
        for bit, ones, zeros in self.levels:
            is_one = symbol >> bit & 1 == 1
            start = np.where(is_one, zeros + ones[start], start - ones[start])
            stop = np.where(is_one, zeros + ones[stop], stop - ones[stop])
        return stop - start


class FMIndex:
    """Index of ``text``, whose symbols are integers above 0."""

    def __init__(self, text: np.ndarray):
        text = np.append(text, 0)  # ends the text and occurs nowhere else
        order = suffix_order(text)
        self.last = text[order - 1]
        self.before = np.concatenate([[0], np.cumsum(np.bincount(text))])
        self.ranks = WaveletMatrix(self.last, int(text.max()).bit_length())
        self.sampled = np.where(order % SAMPLING == 0, order, -1)

    def ranges(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each phrase (a row, right-aligned) the range of suffixes that begin with it."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), len(self.last))
        for step in range(phrases.shape[1]):
            alive = np.flatnonzero((step < lengths) & (low < high))
            symbol = phrases[alive, -1 - step]
            known = symbol < len(self.before) - 1
            high[alive[~known]] = low[alive[~known]]
            alive, symbol = alive[known], symbol[known]
            for edge in (low, high):
                edge[alive] = self.before[symbol] + self.ranks.rank(symbol, edge[alive])
        return low, high

    def positions(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffixes, by stepping back to the nearest sampled one."""
        found, steps = self.sampled[rows], np.zeros(len(rows), np.int64)
        while len(open_ := np.flatnonzero(found < 0)):
            symbol = self.last[rows[open_]]
            rows = rows.copy()
            rows[open_] = self.before[symbol] + self.ranks.rank(symbol, rows[open_])
            steps[open_] += 1
            found[open_] = self.sampled[rows[open_]]
        return found + steps
