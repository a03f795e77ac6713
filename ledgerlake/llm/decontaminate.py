"""Benchmark decontamination: find test items quoted in training documents with an index per shard.

A benchmark item is a set of windows of consecutive words; a shorter item is one window. The texts
that one task holds at a time form a shard. Its words become numbers, those that no window has are left out, and so
are stretches of known words too short for any window. An FM-index of what remains finds all places
of all windows, and their spans are merged.
"""

from __future__ import annotations

from collections import defaultdict
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm import words
from ledgerlake.llm.fm_index import FMIndex
from ledgerlake.llm.tables import stored

WINDOW_WORDS = 13
SHARD_BYTES = 1 << 19
# Characters of benchmark text that are searched in one pass over the documents, and held at a time.
PASS_CHARS = 1 << 22

FOUND = "n_words long, n_hit long, items array<long>, spans array<struct<first: long, last: long>>"


class Phrases(NamedTuple):
    """Distinct windows as rows of word numbers, right-aligned, with the items that have each."""

    vocabulary: np.ndarray  # sorted word hashes; the word at i has number i + 2
    windows: np.ndarray
    lengths: np.ndarray
    items: list[list[int]]


def phrases(items: list[tuple[int, str]], window: int = WINDOW_WORDS) -> Phrases:
    """The windows of ``items`` (item_id, text)."""
    owners, hashes = defaultdict(set), []
    found = words.split_words([text.encode() for _, text in items], words.NON_ALPHANUMERIC)
    vocabulary = np.unique(found.hashes)
    numbers = np.searchsorted(vocabulary, found.hashes) + 2
    for (item, _), start, stop in zip(items, found.offsets[:-1], found.offsets[1:]):
        for at in range(start, max(stop - window, start) + 1 if stop > start else start):
            owners[tuple(numbers[at : min(at + window, stop)].tolist())].add(item)
    rows = np.zeros((len(owners), window), dtype=np.int64)
    for row, own in zip(rows, owners):
        row[window - len(own) :] = own
    return Phrases(vocabulary, rows, np.array([len(w) for w in owners], np.int64), [sorted(o) for o in owners.values()])


def _runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true values."""
    edges = np.flatnonzero(np.diff(flags, prepend=False, append=False))
    return edges[::2], edges[1::2]


def _occurrences(found: words.Words, wanted: Phrases) -> tuple[np.ndarray, np.ndarray]:
    """Word positions at which windows begin, and which windows."""
    none = np.empty(0, np.int64), np.empty(0, np.int64)
    if not len(wanted.items) or not len(found.hashes):
        return none
    number = np.searchsorted(wanted.vocabulary, found.hashes)
    known = wanted.vocabulary[np.minimum(number, len(wanted.vocabulary) - 1)] == found.hashes
    # A gap before each text keeps windows from running over its start.
    gaps = found.offsets[1:-1]
    at = np.insert(np.arange(len(known)), gaps, -1)
    starts, stops = _runs(np.insert(known, gaps, False))
    enough = stops - starts >= wanted.lengths.min()
    starts, stops = starts[enough], stops[enough]
    if not len(starts):
        return none
    sizes = stops - starts + 1  # with a separator, which has number 1
    ends = np.cumsum(sizes)
    places = np.arange(ends[-1]) + np.repeat(starts - (ends - sizes), sizes)
    is_word = np.ones(ends[-1], dtype=bool)
    is_word[ends - 1] = False
    origin = at[np.where(is_word, places, 0)]
    index = FMIndex(np.where(is_word, number[origin] + 2, 1))
    low, high = index.ranges(wanted.windows, wanted.lengths)
    counts = np.maximum(high - low, 0)
    which = np.repeat(np.arange(len(counts)), counts)
    rows = np.arange(len(which)) + np.repeat(low - (np.cumsum(counts) - counts), counts)
    return origin[index.positions(rows)], which


def search(texts: list[bytes], wanted: Phrases) -> list[tuple[int, int, list[int], list[dict]]]:
    """For each text its words, those inside windows, the items found, and the merged spans in words."""
    found = words.split_words(texts, words.NON_ALPHANUMERIC)
    begins, which = _occurrences(found, wanted)
    depth = np.zeros(len(found.hashes) + 1, dtype=np.int64)
    np.add.at(depth, begins, 1)
    np.add.at(depth, begins + wanted.lengths[which], -1)
    hit = np.cumsum(depth[:-1]) > 0
    owner = np.searchsorted(found.offsets, begins, side="right") - 1
    items, spans = defaultdict(set), {}
    for text, window in set(zip(owner.tolist(), which.tolist())):
        items[text].update(wanted.items[window])
    for text in items:
        first, stop = _runs(hit[found.offsets[text] : found.offsets[text + 1]])
        spans[text] = [{"first": int(a), "last": int(b) - 1} for a, b in zip(first, stop)]
    sizes = np.diff(found.offsets).tolist()
    hits = {text: sum(s["last"] - s["first"] + 1 for s in own) for text, own in spans.items()}
    return [(n, hits.get(i, 0), sorted(items.get(i, ())), spans.get(i, [])) for i, n in enumerate(sizes)]


def quoted_items(text: str, wanted: Phrases) -> Column:
    """A struct of ``FOUND`` for the text column ``text``; null counts as a text without words."""
    kinds = (pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())])))

    @F.arrow_udf(FOUND)
    def quoted(texts: pa.Array) -> pa.Array:
        rows = [row for shard in words.groups(texts, SHARD_BYTES) for row in search(shard, wanted)]
        columns = [pa.array(c, k) for c, k in zip(zip(*rows), kinds)]
        return pa.StructArray.from_arrays(columns, ["n_words", "n_hit", "items", "spans"])

    return quoted(text)


def _merged(before: Column, now: Column) -> Column:
    """The findings of two passes as one: items and spans together, overlapping spans joined."""
    spans = F.array_sort(F.concat(before["spans"], now["spans"]))
    span = "struct<first: long, last: long>"

    def add(sofar: Column, new: Column) -> Column:
        last = F.element_at(sofar, -1)
        joined = F.struct(last["first"].alias("first"), F.greatest(last["last"], new["last"]).alias("last")).cast(span)
        apart = (F.size(sofar) == 0) | (new["first"] > F.get(sofar, F.size(sofar) - 1)["last"] + 1)
        return F.when(apart, F.concat(sofar, F.array(new))).otherwise(
            F.concat(F.slice(sofar, 1, F.greatest(F.size(sofar) - 1, F.lit(0))), F.array(joined))
        )

    spans = F.aggregate(spans, F.array().cast(f"array<{span}>"), add)
    hits = F.aggregate(spans, F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"] + 1)
    items = F.array_sort(F.array_union(before["items"], now["items"]))
    return F.struct(now["n_words"].alias("n_words"), hits.alias("n_hit"), items.alias("items"), spans.alias("spans"))


def with_quoted_items(docs: DataFrame, benchmark: DataFrame, name: str = "quoted", window: int = WINDOW_WORDS, pass_chars: int = PASS_CHARS) -> DataFrame:
    """``docs`` with a struct column ``name``: n_words, n_hit, items, and spans (first and last word, from 0).

    ``benchmark`` has item_id and text. Words are runs of ASCII letters and digits and of other non-ASCII
    characters, A-Z lower-cased. A document word is hit if it is inside an occurrence of any
    window. Items without an id or without words are ignored. The benchmark may have any size: it is
    searched in parts of about ``pass_chars`` characters, one pass over the documents for each. Findings are stored
    after each pass, so that no plan and no task holds more than one part. A column ``name`` of ``docs`` is replaced.
    """
    items = benchmark.where("text is not null and item_id is not null").select("item_id", "text")
    parts = int((items.agg(F.sum(F.char_length("text"))).first()[0] or 0) // pass_chars) + 1

    def quoted_part(part: int) -> Column:
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()  # about ``pass_chars``
        return quoted_items("text", phrases([tuple(r) for r in own], window))

    found = docs.withColumn(name, quoted_part(0))
    for part in range(1, parts):
        both = F.struct(F.col(name).alias("before"), quoted_part(part).alias("now"))
        found = stored(found, "quoted").withColumn(name, both).withColumn(name, _merged(F.col(name)["before"], F.col(name)["now"]))
    return found


def is_contaminated(quoted: Column) -> Column:
    """Whether quoted benchmark text makes up at least a twentieth of a document's words."""
    return (quoted["n_hit"] > 0) & (20 * quoted["n_hit"] >= quoted["n_words"])
