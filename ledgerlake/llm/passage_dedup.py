"""Passages that several documents share: MinHash banding on parts of paragraphs, confirmed exactly.

Paragraphs are lines. Long ones are divided, after a sentence where one ends nearby, and short ones joined.
Where depends on the few words around alone, so a passage quoted inside another paragraph is divided in the
same way. One word repeated many times is a part of its own. Similar parts meet if they agree in a band of
MinHash values: of two that share 80 % of their shingles, 1 in 100 pairs is missed. Shared bands form candidate
groups, in which the exact similarity decides.

Runs of ``PASSAGE_WORDS`` equal words are found apart from the parts, all of them and to their true ends (see
``repeated_runs``). Where similar parts end a passage, it is extended word by word as far as it equals the text that
it repeats.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm import words
from ledgerlake.llm.components import connected_components
from ledgerlake.llm.near_dedup import confirmed_links, sharing_groups
from ledgerlake.llm.repeated_runs import RUN_WORDS, repeated_runs
from ledgerlake.llm.tables import may_be_in, small_batches, stored

SHINGLE_WORDS, PERCENT = 5, 80
BANDS, BAND_ROWS = 5, 2
# A part ends after the word that suits best among so many words before and after it.
PART_REACH = 24
# Shorter parts are not looked up, and repeated stretches with fewer words are left in place.
PART_WORDS, PASSAGE_WORDS = 7, RUN_WORDS
# Repeated parts with at most so many words between them belong to one stretch.
GAP_WORDS = 12

_FACTORS = words.mixed(np.arange(1, BANDS * BAND_ROWS + 1, dtype=np.uint64)) | np.uint64(1)
_PART = {"start": pa.int32(), "stop": pa.int32(), "word": pa.int32(), "words": pa.int32(), "part": pa.int64()}
_NO_PARTS = pa.array([], pa.struct([*_PART.items(), ("bands", pa.list_(pa.int64()))]))
_WORD = pa.struct([("hash", pa.int64()), ("at", pa.int32())])
_NEAR = pa.struct([("border", pa.int32()), ("before", pa.list_(_WORD)), ("after", pa.list_(_WORD))])


def _cuts(found: words.Words, reach: int) -> np.ndarray:
    """The word numbers before which a part begins, and the number of words at the end."""
    line = np.searchsorted(np.flatnonzero(found.data == 0x0A), found.starts)
    ends_line = np.diff(line, append=-1) != 0
    ends_sentence = np.isin(found.data[found.ends - 1], list(b".!?"))
    rank = np.where(ends_line, 0, np.where(ends_sentence, 1, 2)).astype(np.uint64)
    order = rank << np.uint64(62) | words.mixed(found.hashes * words.BASE + np.uint64(1)) >> np.uint64(2)
    # Values that never suit stand before, between and after the texts, so that no text depends on its neighbours.
    text = np.repeat(np.arange(len(found.texts)), np.diff(found.offsets))
    at = np.arange(len(order)) + reach * (text + 1)
    spaced = np.full(len(order) + reach * (len(found.texts) + 1), np.iinfo(np.uint64).max)
    spaced[at] = order
    near = np.lib.stride_tricks.sliding_window_view(spaced, reach).min(axis=1)
    chosen = (order < near[at - reach]) & (order <= near[at + 1])
    same = (found.hashes[1:] == found.hashes[:-1]) & (text[1:] == text[:-1])
    in_run = np.concatenate([[False], same]) & np.concatenate([same, [False]])
    runs = np.flatnonzero(np.diff(in_run, prepend=False))
    return np.unique(np.concatenate([[0, len(order)], np.flatnonzero(chosen) + 1, runs, found.offsets]))


def _bands(shingles: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """The band keys of the parts between ``edges``, one row each."""
    least = np.stack([np.minimum.reduceat(shingles * factor, edges)[::2] for factor in _FACTORS], axis=1)
    bands = np.zeros((len(least), BANDS), dtype=np.uint64) + np.arange(1, BANDS + 1, dtype=np.uint64)
    for row in range(BAND_ROWS):
        bands = words.mixed(bands * words.BASE + least[:, row::BAND_ROWS])
    return bands.view(np.int64)


def _parts(texts: list[bytes]) -> list[pa.StructArray]:
    """For each text start, stop (in characters), first word, words, hash and bands of its parts."""
    found = words.split_words(texts)
    if len(found.hashes) < PART_WORDS:
        return [_NO_PARTS] * len(texts)
    shingles = words.shingles(found.hashes, SHINGLE_WORDS)
    characters = np.cumsum(found.data & 0xC0 != 0x80)
    cuts = _cuts(found, PART_REACH)
    first, stop = cuts[:-1], cuts[1:]
    wanted = stop - first >= PART_WORDS
    first, stop = first[wanted], stop[wanted]
    if not len(first):
        return [_NO_PARTS] * len(texts)
    edges = np.stack([first, stop - SHINGLE_WORDS + 1], axis=1).ravel()
    edges = edges[:-1] if edges[-1] == len(shingles) else edges
    part = words.mixed(np.add.reduceat(words.mixed(shingles), edges)[::2]).view(np.int64)
    owner = np.searchsorted(found.offsets, first, side="right") - 1
    before = characters[found.texts[owner]] - 1
    begin, end = characters[found.starts[first]] - 1 - before, characters[found.ends[stop - 1] - 1] - before
    columns = (begin, end, first - found.offsets[owner], stop - first, part)
    bands = _bands(shingles, edges)
    lists = pa.ListArray.from_arrays(np.arange(len(bands) + 1, dtype=np.int32) * BANDS, pa.array(bands.ravel()))
    arrays = [pa.array(column).cast(kind) for column, kind in zip(columns, _PART.values())]
    listed = pa.StructArray.from_arrays([*arrays, lists], [*_PART, "bands"])
    borders = np.searchsorted(owner, np.arange(len(texts) + 1)).tolist()
    return [listed.slice(at, until - at) for at, until in zip(borders, borders[1:])]


def parts(text: str) -> Column:
    """The parts of a text column: characters ``start`` (from 0) to ``stop``, the number of the first word, words,
    a hash, and band keys."""

    @F.arrow_udf("array<struct<start: int, stop: int, word: int, words: int, part: long, bands: array<long>>>")
    def divided(texts: pa.Array) -> pa.Array:
        rows = [own for group in words.groups(texts) for own in _parts(group)]
        return pa.ListArray.from_arrays(np.cumsum([0, *map(len, rows)]).astype(np.int32), pa.concat_arrays([_NO_PARTS, *rows]))

    return divided(text)


def _neighbours(texts: pa.Array, borders: pa.ListArray) -> pa.ListArray:
    """For each text a list with the words around its ``borders``; see ``_around``."""
    sizes, numbers, rows, done = borders.value_lengths().to_numpy(), borders.flatten().to_numpy(), [pa.array([], _NEAR)], 0
    limits = np.concatenate([[0], np.cumsum(sizes)])
    for group in words.groups(texts):
        found = words.split_words(group)
        characters = np.cumsum(found.data & 0xC0 != 0x80, dtype=np.int32)
        before = np.repeat(characters[found.texts] - 1, np.diff(found.offsets))
        starts, ends = characters[found.starts] - 1 - before, characters[found.ends - 1] - before

        def listed(begin: np.ndarray, step: int, count: np.ndarray, at: np.ndarray) -> pa.ListArray:
            offsets = np.concatenate([[0], np.cumsum(count)])
            word = np.repeat(begin - step * offsets[:-1], count) + step * np.arange(offsets[-1])
            values = pa.StructArray.from_arrays([pa.array(found.hashes.view(np.int64)[word]), pa.array(at[word])], fields=list(_WORD))
            return pa.ListArray.from_arrays(offsets.astype(np.int32), values)

        own = numbers[limits[done] : limits[done + len(group)]]
        text = np.repeat(np.arange(len(group)), sizes[done : done + len(group)])
        first, last = found.offsets[text], found.offsets[text + 1]
        stop = np.minimum(first + own, last)  # a border of another text with the same id may lie behind the end
        back = listed(stop - 1, -1, np.maximum(stop - np.maximum(first + own - PASSAGE_WORDS, first), 0), starts)
        on = listed(stop, 1, np.minimum(last - stop, PASSAGE_WORDS), ends)
        rows.append(pa.StructArray.from_arrays([pa.array(own), back, on], fields=list(_NEAR)))
        done += len(group)
    return pa.ListArray.from_arrays(limits.astype(np.int32), pa.concat_arrays(rows))


def _around(text: str, borders: str) -> Column:
    """For each word number in ``borders`` the words ``before`` it, nearest first, and from it on (``after``).

    ``PASSAGE_WORDS`` words each are enough: what goes on longer is a repeated run of its own. Words have a hash and the
    character at which they start, or end if they come after.
    """

    @F.arrow_udf("array<struct<border: int, before: array<struct<hash: long, at: int>>, after: array<struct<hash: long, at: int>>>>")
    def around(texts: pa.Array, numbers: pa.Array) -> pa.Array:
        return _neighbours(texts, numbers)

    return around(text, borders)


def _extended(known: DataFrame, copies: DataFrame) -> DataFrame:
    """``copies`` (doc_id, word, words, start, stop, keep, open_left, open_right) with their open ends moved outwards
    as long as the next word is the same as in the text of ``keep``."""
    end, keep_end = F.col("word") + F.col("words"), F.col("keep.word") + F.col("keep.words")
    left = copies.where("open_left").select("doc_id", F.col("word").alias("border"), F.col("keep.doc_id").alias("keep_id"), F.col("keep.word").alias("keep_border"))
    right = copies.where("open_right").select("doc_id", end, "keep.doc_id", keep_end)
    asked = stored(left.union(right).distinct(), "open_ends")
    borders = asked.select("doc_id", "border").union(asked.select("keep_id", "keep_border")).groupBy("doc_id").agg(F.collect_set("border").alias("borders"))
    texts = known.where(may_be_in("doc_id", borders.select("doc_id"))).join(borders, "doc_id")
    near = texts.select("doc_id", F.explode(_around("text", "borders")).alias("n")).select("doc_id", "n.*")
    near = stored(near.groupBy("doc_id", "border").agg(F.min("before").alias("before"), F.min("after").alias("after")), "borders")

    def common(side: str) -> Column:
        """How many words of ``side`` come before the first that differs."""
        same = F.zip_with(side, f"keep_{side}", lambda a, b: F.coalesce(a["hash"] == b["hash"], F.lit(False)))
        return F.coalesce(F.nullif(F.array_position(same, F.lit(False)), F.lit(0)) - 1, F.size(same)).cast("int")

    kept = near.select(F.col("doc_id").alias("keep_id"), F.col("border").alias("keep_border"), F.col("before").alias("keep_before"), F.col("after").alias("keep_after"))
    same = asked.join(near, ["doc_id", "border"]).join(kept, ["keep_id", "keep_border"]).withColumns({"n_before": common("before"), "n_after": common("after")})
    at = lambda side, n: F.get(side, F.col(n) - 1)["at"]
    same = same.withColumns({"new_start": at("before", "n_before"), "new_keep": at("keep_before", "n_before"), "new_stop": at("after", "n_after")})
    same = stored(same.drop("before", "after", "keep_before", "keep_after"), "common_ends")

    place = ["doc_id", "keep_id", "border", "keep_border"]
    copies = copies.withColumns({"keep_id": F.col("keep.doc_id"), "keep_start": F.col("keep.start")})
    before = same.select(*place, "n_before", "new_start", "new_keep").where("n_before > 0")
    copies = copies.withColumns({"border": F.when(F.col("open_left"), F.col("word")), "keep_border": F.col("keep.word")}).join(before, place, "left")
    after = same.select(*place, "n_after", "new_stop").where("n_after > 0")
    copies = copies.withColumns({"border": F.when(F.col("open_right"), end), "keep_border": keep_end}).join(after, place, "left")
    n_before, n_after = (F.coalesce(n, F.lit(0)) for n in ("n_before", "n_after"))
    return copies.select(
        "doc_id", (F.col("word") - n_before).alias("word"), (F.col("words") + n_before + n_after).alias("words"),
        F.coalesce("new_start", "start").alias("start"), F.coalesce("new_stop", "stop").alias("stop"),
        F.col("keep_id").alias("keep_doc_id"), F.coalesce("new_keep", "keep_start").alias("keep_start"),
    )


def repeated_passages(docs: DataFrame) -> DataFrame:
    """What to remove from ``docs`` (doc_id long, text) so that each passage stays where it comes first.

    One row per repeated run or similar part, which may overlap: doc_id, start and stop (characters, from 0), n_words, keep_doc_id
    and keep_start. The first place is that with the smallest doc_id, then the smallest start. Stretches with fewer than
    ``PASSAGE_WORDS`` repeated words stay. Texts that are null, empty or without such
    passages have no row, nor have rows without a doc_id. Rows with the same doc_id and text count once.
    """
    with small_batches(docs.sparkSession):  # every step that hands texts to Python is stored in here
        return _repeated(docs.where("doc_id is not null and text is not null").select("doc_id", "text"))


def _repeated(known: DataFrame) -> DataFrame:
    """``repeated_passages`` of rows with neither a null doc_id nor a null text."""
    found = stored(known.select("doc_id", F.explode(parts("text")).alias("p")).select("doc_id", "p.*"), "passages")
    place = F.struct("doc_id", "start", "stop", "word", "words")
    distinct = found.groupBy("part").agg(F.min(place).alias("place"), F.count("*").alias("places"), F.max("words").alias("n_shingles"))
    distinct = stored(distinct, "distinct_passages")
    groups = sharing_groups(found.select(F.col("part").alias("node"), F.explode("bands").alias("key")))
    members = stored(groups.join(distinct.select(F.col("part").alias("node"), "n_shingles", "place"), "node"), "candidates")
    text = F.substr("text", F.col("place.start") + 1, F.col("place.stop") - F.col("place.start"))
    wanted = members.select("node", "place", F.col("place.doc_id").alias("doc_id"))
    texts = known.where(may_be_in("doc_id", wanted.select("doc_id"))).join(wanted, "doc_id").select("node", text.alias("text"))
    links = connected_components(confirmed_links(members.drop("place"), texts, SHINGLE_WORDS, PERCENT)).withColumnRenamed("node", "part")
    group = F.coalesce("component", "part").alias("group")
    grouped = distinct.join(links, "part", "left").select("part", group, "place", "places")
    keep = grouped.groupBy("group").agg(F.min("place").alias("keep"), F.sum("places").alias("places")).where("places > 1")
    repeated = stored(grouped.select("part", "group").join(keep.select("group", "keep"), "group").select("part", "keep"), "repeated")
    copies = found.where(may_be_in("part", repeated.select("part"))).join(repeated, "part").where(place != F.col("keep")).select("doc_id", "start", "stop", "word", "words", "keep").distinct()
    runs = stored(repeated_runs(known), "repeated_runs")
    end = F.col("word") + F.col("words")
    in_order = Window.partitionBy("doc_id").orderBy("word", F.desc("words"))
    reached = F.max(end).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    keep_of_run = F.struct("keep.doc_id", "keep.start", F.lit(None).cast("int").alias("stop"), "keep.word", "words")
    both = copies.withColumn("similar", F.lit(True)).unionByName(runs.withColumns({"keep": keep_of_run, "similar": F.lit(False)}))
    # Parts inside what is already covered add nothing. The others may go on where no neighbour touches them.
    runs_first = in_order.orderBy("word", F.desc("words"), "similar")
    reached_before = F.max(end).over(runs_first.rowsBetween(Window.unboundedPreceding, -1))
    both = both.withColumn("reached", F.coalesce(reached_before, F.lit(-1))).where(~F.col("similar") | (end > F.col("reached")))
    following = F.coalesce(F.lead("word").over(in_order) > end, F.lit(True))
    both = both.withColumns({"open_left": F.col("similar") & (F.col("word") > F.col("reached")), "open_right": F.col("similar") & following})
    found = _extended(known, stored(both.drop("reached", "similar"), "copies"))

    reached = F.coalesce(reached, F.lit(-GAP_WORDS - 1))
    stretches = found.withColumn("reached", reached).withColumn("apart", (F.col("word") - F.col("reached") > GAP_WORDS).cast("int"))
    stretches = stretches.withColumn("stretch", F.sum("apart").over(in_order))
    added = F.greatest(end - F.greatest("word", "reached"), F.lit(0))  # runs and parts overlap
    size = F.sum(added).over(Window.partitionBy("doc_id", "stretch"))
    return stretches.withColumn("size", size).where(F.col("size") >= PASSAGE_WORDS).select(
        "doc_id", "start", "stop", F.col("words").alias("n_words"), "keep_doc_id", "keep_start"
    )
