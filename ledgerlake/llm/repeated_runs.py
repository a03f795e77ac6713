"""Runs of ``RUN_WORDS`` words or more that occur earlier in the corpus: all of them, to their true ends.

Every window of ``RUN_WORDS`` words has an anchor, the run of ``ANCHOR_WORDS`` in it with the smallest hash, so
equal windows have equal anchors. Neighbouring windows with one anchor form a block, about one every 13 words. A block
whose anchor occurs once repeats nothing, and equal blocks repeat each other as a whole. Only where blocks with one
anchor differ are windows compared one by one, and of equal blocks only those of the first.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm import words
from ledgerlake.llm.tables import FILTER_BITS, bit_map, may_be_in, stored

RUN_WORDS, ANCHOR_WORDS = 50, 25

_BLOCK = {"anchor": "long", "block": "long", "word": "int", "words": "int", "start": "int", "stop": "int"}
_WINDOW = {"block": "long", "run": "long", "word": "int", "start": "int", "after": "int", "begin": "int", "end": "int"}
_KINDS = {"long": pa.int64(), "int": pa.int32()}


def _blocks(found: words.Words) -> tuple[np.ndarray, ...]:
    """For each block its text, first and last window (by their first words), anchor and hash; and where words start and end.

    The hash covers the words and the white space between them, so equal blocks have equal character numbers.
    """
    text = np.repeat(np.arange(len(found.texts)), np.diff(found.offsets))
    characters = np.cumsum(found.data & 0xC0 != 0x80)
    before = (characters[found.texts] - 1)[text]
    begins, ends = characters[found.starts] - 1 - before, characters[found.ends - 1] - before
    windows = np.flatnonzero(text[: max(len(text) - RUN_WORDS + 1, 0)] == text[RUN_WORDS - 1 :])
    if not len(windows):
        return (windows,) * 5 + (begins, ends)
    anchors = words.shingles(found.hashes, ANCHOR_WORDS)
    least = np.lib.stride_tricks.sliding_window_view(anchors, RUN_WORDS - ANCHOR_WORDS + 1).argmin(axis=1)
    at = windows + least[windows]
    edges = np.flatnonzero(np.diff(at, prepend=-1))
    first, last = windows[edges], windows[np.append(edges[1:], len(at)) - 1]
    spaced = words.mixed(found.hashes * words.BASE + np.diff(begins, prepend=0).astype(np.uint64))
    sums = np.concatenate([[np.uint64(0)], np.cumsum(spaced * words.powers(words.BASE, len(spaced)))])
    inner = (sums[last + RUN_WORDS] - sums[first + 1]) * words.powers(words.BASE_INVERSE, len(spaced))[first]
    block = words.mixed(inner + words.mixed(found.hashes[first] + (last - first).astype(np.uint64)))
    return text[first], first, last, anchors[at[edges]].view(np.int64), block.view(np.int64), begins, ends


def _listed(texts: pa.Array, columns: dict[str, str], of: Callable) -> pa.ListArray:
    """One list of structs per text; ``of`` gives the texts' numbers and the columns for the words of a group."""
    sizes, found = [np.zeros(1, dtype=np.int64)], [[np.empty(0, dtype=np.int64)] for _ in columns]
    for group in words.groups(texts):
        text, *values = of(words.split_words(group))
        sizes.append(np.bincount(text, minlength=len(group)))
        for column, own in zip(found, values):
            column.append(own)
    arrays = [pa.array(np.concatenate(own)).cast(_KINDS[kind]) for own, kind in zip(found, columns.values())]
    return pa.ListArray.from_arrays(np.cumsum(np.concatenate(sizes)).astype(np.int32), pa.StructArray.from_arrays(arrays, list(columns)))


def _type(columns: dict[str, str]) -> str:
    return f"array<struct<{', '.join(f'{name}: {kind}' for name, kind in columns.items())}>>"


def blocks(text: str) -> Column:
    """The blocks of a text column: anchor, hash, first word, words, and characters ``start`` (from 0) to ``stop``."""

    def of(found: words.Words) -> tuple[np.ndarray, ...]:
        owner, first, last, anchor, block, begins, ends = _blocks(found)
        stop = last + RUN_WORDS
        return owner, anchor, block, first - found.offsets[owner], stop - first, begins[first], ends[stop - 1]

    @F.arrow_udf(_type(_BLOCK))
    def divided(texts: pa.Array) -> pa.Array:
        return _listed(texts, _BLOCK, of)

    return divided(text)


def windows(text: str, wanted: np.ndarray) -> Column:
    """The windows of the blocks that may be in the map ``wanted``: the block, the window's hash, first word and
    character, and in the block the number of its first word, first character and end."""

    def of(found: words.Words) -> tuple[np.ndarray, ...]:
        owner, first, last, _, block, begins, ends = _blocks(found)
        place = block % FILTER_BITS
        own = np.flatnonzero(wanted[place >> 3] >> (place & 7).astype(np.uint8) & 1)
        sizes = (last - first + 1)[own]
        which = np.repeat(own, sizes)
        after = np.arange(len(which)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        at, base = first[which] + after, begins[first[which]]
        runs = words.shingles(found.hashes, RUN_WORDS)[at].view(np.int64)
        text = owner[which]
        return text, block[which], runs, at - found.offsets[text], begins[at], after, begins[at] - base, ends[at + RUN_WORDS - 1] - base

    @F.arrow_udf(_type(_WINDOW))
    def listed(texts: pa.Array) -> pa.Array:
        return _listed(texts, _WINDOW, of)

    return listed(text)


def repeated_runs(docs: DataFrame) -> DataFrame:
    """The runs of ``docs`` (doc_id long, text, neither null) whose windows all occur earlier.

    One row per run and place that it repeats: doc_id, word, words, start, stop, and ``keep`` (doc_id, word, start), the
    first place. A run that overlaps its own first place, as in one word repeated, is not a repeat.
    """
    found = stored(docs.select("doc_id", F.explode(blocks("text")).alias("b")).select("doc_id", "b.*"), "blocks")
    place = F.struct("doc_id", "word", "start")
    anchors = found.groupBy("anchor").agg(F.count("*").alias("places"), (F.min("block") < F.max("block")).alias("differ"))
    anchors = stored(anchors.where("places > 1").drop("places"), "shared_anchors")
    shared = found.where(may_be_in("anchor", anchors.select("anchor")))
    size = [F.min("words").alias("words"), F.min(F.col("stop") - F.col("start")).alias("end")]
    distinct = shared.groupBy("anchor", "block").agg(F.min(place).alias("keep"), F.count("*").alias("places"), *size)
    distinct = stored(distinct.join(anchors, "anchor").where("differ or places > 1"), "distinct_blocks")
    zero = F.lit(0)
    whole = distinct.where("not differ").select("block", zero.alias("after"), "words", zero.alias("begin"), "end", "keep")

    mixed = distinct.where("differ")
    wanted = bit_map(mixed.select(F.pmod("block", F.lit(FILTER_BITS))))
    listed = docs.where(may_be_in("doc_id", mixed.select("keep.doc_id"))).select("doc_id", F.explode(windows("text", wanted)).alias("w"))
    listed = stored(listed.select("doc_id", "w.*"), "windows")
    first = listed.groupBy("run").agg(F.min(place).alias("keep"))
    aligned = listed.join(first, "run").groupBy("block", F.col("keep.doc_id").alias("from"), (F.col("keep.word") - F.col("after")).alias("shift"))
    pieces = aligned.agg(
        F.min("after").alias("after"), (F.max("after") - F.min("after") + RUN_WORDS).alias("words"),
        F.min("begin").alias("begin"), F.max("end").alias("end"), F.min("keep").alias("keep"),
    ).select(whole.columns)
    pieces = stored(whole.union(pieces).withColumnRenamed("words", "n"), "repeated_blocks")

    copies = found.where(may_be_in("block", pieces.select("block"))).select("doc_id", "block", "word", "start").join(pieces, "block")
    copies = copies.select(
        "doc_id", (F.col("word") + F.col("after")).alias("word"), F.col("n").alias("words"),
        (F.col("start") + F.col("begin")).alias("start"), (F.col("start") + F.col("end")).alias("stop"), "keep",
    ).withColumn("shift", F.col("word") - F.col("keep.word"))
    copies = copies.where((F.col("keep.doc_id") != F.col("doc_id")) | (F.col("shift") >= RUN_WORDS))
    line = Window.partitionBy("doc_id", "keep.doc_id", "shift").orderBy("word", "words")
    end = F.col("word") + F.col("words")
    reached = F.max(end).over(line.rowsBetween(Window.unboundedPreceding, -1))
    runs = copies.withColumn("new", F.coalesce((F.col("word") > reached).cast("int"), F.lit(1))).withColumn("number", F.sum("new").over(line))
    return runs.groupBy("doc_id", F.col("keep.doc_id").alias("from"), "shift", "number").agg(
        F.min("word").alias("word"), (F.max(end) - F.min("word")).alias("words"), F.min("start").alias("start"), F.max("stop").alias("stop"), F.min("keep").alias("keep")
    ).drop("from", "shift", "number")
