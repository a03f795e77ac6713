"""Runs of words that repeat at a fixed distance at least four times over, such as a phrase pasted again and again.

The words of many texts are compressed together by Re-Pair: each round turns neighbours that occur
together more often than the pairs beside them into one new symbol, everywhere at once. Once hardly any
pair repeats, what is left of each text is joined two by two until one symbol spans it. A run lies
across the middle of the smallest symbol that holds it. So the runs across a symbol's middle are worked out once,
on its first occurrence, and translated to all others; pieces of longer runs are merged into them.
Words are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.words import BASE, groups, mixed, powers, shingles, split_words

MIN_REPEATS, MIN_WORDS = 4, 6
# Re-Pair stops at the round that shortens the texts by less than this part.
LEAST_GAIN = 1 / 16
# Distances tried at a time; equal windows of so many words make a distance worth measuring.
TRIED, LONG_WINDOW = 1 << 20, 8
FOUND = "runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string"


class Symbols(NamedTuple):
    """Symbols made in one round: ``starts[i]`` up to ``ends[i]`` divide at ``middles[i]``; equal ``rules`` mean equal words."""

    starts: np.ndarray
    middles: np.ndarray
    ends: np.ndarray
    rules: np.ndarray


def _frequent_pairs(symbols: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places whose symbol and the next are joined in this round, and a number for each different pair of them."""
    pairs = (symbols[:-1] << 32) | symbols[1:]
    _, number, counts = np.unique(pairs, return_inverse=True, return_counts=True)
    inside = ~first[1:] & (counts[number] > 1)
    # The more frequent pair wins over those that overlap it; a hash decides between equals.
    order = (counts.astype(np.uint64) << np.uint64(32)) | (mixed(np.arange(len(counts), dtype=np.uint64)) >> np.uint64(32))
    weight = np.where(inside, order[number], np.uint64(0))
    # A symbol repeated many times overlaps with itself: every other pair of such a stretch is joined.
    begins = np.flatnonzero(np.diff(number, prepend=-1) | ~inside | np.append(True, ~inside[:-1]))
    lengths = np.diff(begins, append=len(pairs))
    peak = weight[begins]
    wins = (peak > np.append(np.uint64(0), peak[:-1])) & (peak > np.append(peak[1:], np.uint64(0)))
    offset = np.arange(len(pairs)) - np.repeat(begins, lengths)
    at = np.flatnonzero(np.repeat(wins, lengths) & (offset % 2 == 0))
    return at, number[at]


def _symbols(words: np.ndarray, offsets: np.ndarray) -> Iterator[Symbols]:
    """The symbols of every round over the texts at ``offsets``, up to one symbol for each text."""
    _, symbols = np.unique(words, return_inverse=True)
    starts = np.append(np.arange(len(words)), len(words))
    first = np.zeros(len(words), dtype=bool)
    first[offsets[:-1][np.diff(offsets) > 0]] = True
    repeats = True
    while not first.all():
        if repeats:
            at, rules = _frequent_pairs(symbols, first)
            repeats = len(at) > LEAST_GAIN * len(symbols)
        if not repeats:
            begins = np.flatnonzero(first)
            offset = np.arange(len(first)) - np.repeat(begins, np.diff(begins, append=len(first)))
            at = np.flatnonzero((offset[:-1] % 2 == 0) & ~first[1:])
            rules = np.arange(len(at))
        yield Symbols(starts[at], starts[at + 1], starts[at + 2], rules)
        symbols[at] = symbols.max() + 1 + rules
        left = np.ones(len(starts), dtype=bool)
        left[at + 1] = False
        symbols, first, starts = symbols[left[:-1]], first[left[:-1]], starts[left]
        if repeats:
            _, symbols = np.unique(symbols, return_inverse=True)


class _Repeats:
    """How far equal words reach from two places."""

    def __init__(self, words: np.ndarray):
        self.powers = powers(BASE, len(words) + 1)
        self.sums = np.zeros(len(words) + 1, dtype=np.uint64)
        np.cumsum(words * self.powers[:-1], out=self.sums[1:])

    def reach(self, at: np.ndarray, distance: np.ndarray, most: np.ndarray, step: int) -> np.ndarray:
        """Number of words from ``at`` on (``step`` 1) or before it (-1), ``most`` at most, equal to those ``distance`` later."""
        reached = np.zeros(len(at), dtype=np.int64)
        size = 1 << int(most.max(initial=0)).bit_length()
        while size := size >> 1:
            fits = np.flatnonzero(reached + size <= most)
            low = at[fits] + step * reached[fits] - (size if step < 0 else 0)
            far = low + distance[fits]
            same = (self.sums[low + size] - self.sums[low]) * self.powers[distance[fits]] == self.sums[far + size] - self.sums[far]
            reached[fits[same]] += size
        return reached


def _across_middles(starts: np.ndarray, middles: np.ndarray, ends: np.ndarray, windows: dict, repeats: _Repeats) -> tuple:
    """Symbol, start, end and period of the runs across the middles of symbols.

    A run has two periods or more on one side of the middle, so the words around the middle occur
    again one period away on that side.
    """
    most = (ends - starts) // MIN_REPEATS
    symbol = np.repeat(np.arange(len(most)), most)
    period = np.arange(len(symbol)) - np.repeat(np.cumsum(most) - most, most) + 1
    start, middle, end = starts[symbol], middles[symbol], ends[symbol]
    found = []
    for size, hashes in windows.items():
        wanted = (period < LONG_WINDOW - 1) == (size < LONG_WINDOW)
        after = np.flatnonzero(wanted & (middle + 2 * period <= end))
        low = middle[after] - 1
        equal = hashes[low] == hashes[low + period[after]]
        found.append((after[equal], low[equal]))
        before = np.flatnonzero(wanted & (middle - 2 * period >= start))
        low = middle[before] + 1 - size - period[before]
        equal = hashes[low] == hashes[low + period[before]]
        found.append((before[equal], low[equal]))
    which, low = (np.concatenate(part) for part in zip(*found))
    symbol, period, start, end = symbol[which], period[which], start[which], end[which]
    begin = low - repeats.reach(low, period, low - start, -1)
    stop = low + period + repeats.reach(low, period, end - low - period, 1)
    long = np.flatnonzero(stop - begin >= np.maximum(MIN_WORDS, MIN_REPEATS * period))
    # The same stretch also repeats at multiples of its period: the smallest counts.
    order = long[np.lexsort((period[long], stop[long], begin[long], symbol[long]))]
    same = np.zeros(len(order), dtype=bool)
    same[1:] = (np.diff(symbol[order]) == 0) & (np.diff(begin[order]) == 0) & (np.diff(stop[order]) == 0)
    order = order[~same]
    return symbol[order], begin[order], stop[order], period[order]


def runs(words: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and period of all runs in the texts whose word hashes lie between ``offsets``, by start, then period."""
    repeats = _Repeats(words)
    windows = {size: shingles(words, size) for size in (2, LONG_WINDOW)}
    found = [(np.empty(0, dtype=np.int64),) * 3]
    for made in _symbols(words, offsets):
        large = np.flatnonzero(made.ends - made.starts >= MIN_WORDS)
        rules, once, number = np.unique(made.rules[large], return_index=True, return_inverse=True)
        by_rule = large[np.argsort(number, kind="stable")]
        uses = np.bincount(number, minlength=len(rules))
        begins, once = np.cumsum(uses) - uses, large[once]
        tried = np.cumsum((made.ends[once] - made.starts[once]) // MIN_REPEATS)
        for part in np.split(np.arange(len(once)), np.flatnonzero(np.diff(tried // TRIED)) + 1):
            own = once[part]
            symbol, begin, stop, period = _across_middles(made.starts[own], made.middles[own], made.ends[own], windows, repeats)
            times = uses[part][symbol]
            use = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times) + np.repeat(begins[part][symbol], times)
            shift = made.starts[by_rule[use]] - np.repeat(made.starts[own][symbol], times)
            found.append((np.repeat(begin, times) + shift, np.repeat(stop, times) + shift, np.repeat(period, times)))
    begin, stop, period = (np.concatenate(part) for part in zip(*found))
    order = np.lexsort((-stop, begin, period))
    begin, stop, period = begin[order], stop[order], period[order]
    reached = np.maximum.accumulate(period * (len(words) + 1) + stop)  # furthest end so far of runs with this period
    whole = np.diff(reached, prepend=0) > 0
    begin, stop, period = begin[whole], stop[whole], period[whole]
    order = np.lexsort((period, begin))
    return begin[order], stop[order], period[order]


def _runs_and_rest(texts: list[bytes]) -> Iterator[dict]:
    found = split_words(texts, lower=False)
    begin, stop, period = runs(found.hashes, found.offsets)
    repeated = np.zeros(len(found.hashes) + 1, dtype=np.int64)
    np.add.at(repeated, begin + period, 1)
    np.add.at(repeated, stop, -1)
    kept = np.cumsum(repeated[:-1]) == 0
    own = np.searchsorted(begin, found.offsets)
    for i, text in enumerate(texts):
        low, high = found.offsets[i], found.offsets[i + 1]
        mine = slice(own[i], own[i + 1])
        values = zip((begin[mine] - low).tolist(), (stop[mine] - begin[mine]).tolist(), period[mine].tolist())
        words = text.split()
        yield {
            "runs": [{"start": s, "length": n, "period": p} for s, n, p in values],
            "collapsed": b" ".join(words if kept[low:high].all() else compress(words, kept[low:high])).decode(),
        }


def _periodic_runs(texts: pa.Array) -> pa.Array:
    rows = (row for group in groups(texts) for row in _runs_and_rest(group))
    kind = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
    return pa.array(rows, pa.struct([("runs", pa.list_(kind)), ("collapsed", pa.string())]), size=len(texts))


def periodic_runs(text: Column | str) -> Column:
    """``runs`` of a text and the text without them: a struct with an array and ``collapsed``.

    A run is a stretch of at least six words (maximal runs of anything but ASCII white space, compared
    exactly) whose words equal those ``period`` further on, for the smallest such period, with at least four periods and
    no further equal word on either side. ``start`` counts words from 0. ``collapsed`` has the words, one space
    between them, without those that a run repeats: of each run only the first period stays, unless another run
    repeats that too. Null, empty and blank texts have no runs and an empty ``collapsed``.
    """
    return F.arrow_udf(_periodic_runs, FOUND)(text)


def run_digests(docs: DataFrame, text: str = "text") -> DataFrame:
    """Every row's ``doc_id``, its number of runs, its strongest run and digests of all runs and of the collapsed text.

    The strongest run has the most periods; of equals the earliest counts, then the one with the smaller period.
    """
    found = docs.select("doc_id", periodic_runs(text).alias("found"))
    run = F.array_max(
        F.transform("found.runs", lambda r: F.struct((r.length / r.period).alias("times"), -r.start, -r.period, r.length.alias("length")))
    )
    best = found.select("doc_id", "found", run.alias("best")).select(
        "doc_id", "found", (-F.col("best.col2")).alias("start"), "best.length", (-F.col("best.col3")).alias("period")
    )
    lines = F.transform("found.runs", lambda r: F.format_string("%d,%d,%d\n", r.start, r.length, r.period))
    return best.select(
        "doc_id",
        F.size("found.runs").cast("long").alias("n_runs"),
        "start",
        "length",
        "period",
        F.expr("1000 * length div period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("found.collapsed", 256).alias("collapsed_sha256"),
    )
