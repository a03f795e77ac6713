"""Repeated lines, also if they differ in one character: a join of deletion neighbourhoods.

Two lines are within one edit of each other exactly if deleting one character from each, at the same place, gives
the same text, or deleting one character from the longer gives the shorter. So lines meet by the hashes of all their variants
with one character deleted. A line's half before or after the edit stays as it is; only lines that
share such a half with another line get variants at all.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm import words
from ledgerlake.llm.tables import may_be_in, stored

# In shorter lines only a punctuation mark or blank may differ: another letter makes another word.
NEAR_CHARS = 20
NO_LETTER = r"[^\p{L}\p{N}]"


def _half_keys(line: Column) -> Column:
    """Hashes of the first and last half that a line within one edit could share, by that line's length."""
    n, keys = F.char_length(line), []
    for change in (-1, 0, 1):
        length = n + change
        half = F.floor(length / 2).cast("int")
        rest = length - half
        keys += [F.xxhash64(F.lit(1), length, F.substr(line, F.lit(1), half)), F.xxhash64(F.lit(2), length, F.substr(line, n - rest + 1, rest))]
    return F.array(*keys)


def variants(line: str) -> np.ndarray:
    """The hash of ``line``, then those of ``line`` without its first, second, ... last character."""
    codes = words.mixed(np.frombuffer(line.encode("utf-32-le"), dtype=np.uint32).astype(np.uint64) + np.uint64(1))
    sums = np.concatenate([[np.uint64(0)], np.cumsum(codes * words.powers(words.BASE, max(len(codes), 1))[: len(codes)])])
    without = sums[:-1] + (sums[-1] - sums[1:]) * words.BASE_INVERSE
    return words.mixed(np.concatenate([sums[-1:], without]))


def _variant_keys(line: str) -> Column:
    """The hashes of ``variants``; null where a letter or digit is missing from a short line."""

    @F.arrow_udf("array<long>")
    def keys(lines: pa.Array) -> pa.Array:
        texts = lines.to_pylist()
        found = [variants(text) for text in texts]
        unused = [c.isalnum() for text in texts for c in " " + text] if texts and min(map(len, texts)) < NEAR_CHARS else None
        if unused:
            unused = np.array(unused) & np.repeat([len(text) < NEAR_CHARS for text in texts], list(map(len, found)))
        values = pa.array(np.concatenate(found).view(np.int64), mask=unused)
        return pa.ListArray.from_arrays(np.cumsum([0, *map(len, found)]).astype(np.int32), values)

    return keys(line)


def _lines(docs: DataFrame) -> DataFrame:
    known = docs.where("doc_id is not null and text is not null")
    lines = known.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    return lines.where(F.col("line").rlike(r"[^\x20\x09-\x0D]"))


def _near_lines(docs: DataFrame, firsts: DataFrame) -> DataFrame:
    """For lines (id) within one edit of an earlier one: ``near``, the place of the earliest such line."""
    halves = firsts.select("id", "place", F.explode("halves").alias("half"))
    shared = halves.groupBy("half").agg(F.min("id.a").alias("a"), F.max("id.a").alias("b")).where("a < b").select("half")
    shared = stored(shared, "shared_halves")
    chosen = halves.where(may_be_in("half", shared)).join(shared, "half").select("id", "place").distinct()
    chosen = stored(chosen, "half_alike")
    texts = _lines(docs.where(may_be_in("doc_id", chosen.select("place.doc_id")))).join(chosen.select("id", "place", "place.*"), ["doc_id", "line_no"]).select("id", "place", "line").distinct()
    texts = stored(texts, "similar_lines")
    keyed = texts.select("id", "place", F.posexplode(_variant_keys("line")).alias("at", "key")).where("key is not null")
    # One character replaced: all lines that are equal without their character number ``at``.
    replaced = keyed.where("at > 0").groupBy("at", "key").agg(F.min("place").alias("first"), F.max("place").alias("last"))
    replaced = stored(replaced.where("first < last").drop("last"), "replaced")
    pairs = keyed.where(may_be_in("key", replaced.select("key"))).join(replaced, ["at", "key"]).select("id", "place", "first")
    # One character more or less: a line that equals another without some character.
    whole = keyed.where("at = 0").select("key", F.col("id").alias("short_id"), F.col("place").alias("short"))
    longer = keyed.where("at > 0").where(may_be_in("key", whole.select("key"))).join(whole, "key")
    pairs = pairs.union(longer.select("id", "place", "short")).union(longer.select("short_id", "short", "place"))
    pairs = pairs.where("first < place").distinct()
    told = texts.select(F.col("place").alias("first"), F.col("line").alias("first_line"))
    near = pairs.join(texts.select("id", "line"), "id").join(told, "first").where(F.levenshtein("line", "first_line", 1).between(0, 1))
    long = F.least(F.char_length("line"), F.char_length("first_line")) >= NEAR_CHARS
    near = near.where(long | (F.regexp_replace("line", NO_LETTER, "") == F.regexp_replace("first_line", NO_LETTER, "")))
    return near.groupBy("id").agg(F.min("first").alias("near"))


def repeated_lines(docs: DataFrame) -> DataFrame:
    """The lines of ``docs`` (doc_id long, text) to drop: doc_id, line_no, keep_doc_id, keep_line_no.

    A line is dropped if an earlier one is equal or differs in one character; if either has less than ``NEAR_CHARS``
    characters, in one that is no letter or digit. Earlier is a smaller doc_id, then a smaller line_no (from 0). ``keep_`` names
    the earliest such line. Blank lines stay, as do all lines of rows without a doc_id. Rows with the same doc_id and
    text count once.
    """
    lines = _lines(docs)
    identity = F.struct(F.xxhash64("line").alias("a"), F.xxhash64(F.lit(1), "line").alias("b")).alias("id")
    halves = _half_keys(F.col("line")).alias("halves")
    places = lines.select(identity, F.struct("doc_id", "line_no").alias("place"), halves)
    firsts = stored(places.groupBy("id").agg(F.min("place").alias("place"), F.max("place").alias("last"), F.min("halves").alias("halves")), "distinct_lines")
    near = _near_lines(docs, firsts)
    keep = firsts.drop("halves").join(near, "id", "left").where("place < last or near is not null")
    keep = stored(keep.select("id", F.coalesce("near", "place").alias("keep")), "repeated_lines")
    dropped = places.select("id", "place").where(may_be_in("id", keep.select("id"))).join(keep, "id").where("place <> keep").select("place", "keep").distinct()
    return dropped.select("place.*", F.col("keep.doc_id").alias("keep_doc_id"), F.col("keep.line_no").alias("keep_line_no"))


def without_lines(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without the lines that ``dropped`` (doc_id, line_no) names; a text may become empty."""
    numbers = dropped.groupBy("doc_id").agg(F.collect_set("line_no").alias("_dropped"))
    left = F.filter(F.split("text", "\n"), lambda line, i: ~F.array_contains("_dropped", i))
    text = F.when(F.col("_dropped").isNull(), F.col("text")).otherwise(F.array_join(left, "\n"))
    return docs.join(numbers, "doc_id", "left").withColumn("text", text).select(docs.columns)
