"""Preference pairs for training: one prompt, and a chosen and a rejected completion with their loss spans."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# What stands before a turn's role, between role and text, and after the text.
OPENING, BODY, CLOSING = "<|im_start|>", "\n", "<|im_end|>\n"
TRAINED_ROLE = "assistant"


def _rendered(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda t: F.concat(F.lit(OPENING), t["role"], F.lit(BODY), t["text"], F.lit(CLOSING))), "")


def _trained_spans(turns: Column) -> Column:
    """Start and stop, in characters of the rendered turns, of what the assistant says, closing mark included."""
    kind = "struct<at: long, spans: array<struct<start: long, stop: long>>>"

    def add(sofar: Column, turn: Column) -> Column:
        start = sofar["at"] + len(OPENING) + F.char_length(turn["role"]) + len(BODY)
        stop = start + F.char_length(turn["text"]) + len(CLOSING)
        own = F.array(F.struct(start.cast("long").alias("start"), stop.cast("long").alias("stop")))
        spans = F.when(turn["role"] == TRAINED_ROLE, F.concat(sofar["spans"], own)).otherwise(sofar["spans"])
        return F.struct(stop.cast("long").alias("at"), spans.alias("spans")).cast(kind)

    return F.aggregate(turns, F.struct(F.lit(0), F.array()).cast(kind), add, lambda end: end["spans"])


def preference_pairs(turns: DataFrame) -> DataFrame:
    """pair_id, prompt, chosen, rejected, chosen_spans, rejected_spans and shared_turns, one row per pair.

    ``turns`` has pair_id, is_chosen, turn, role and text. The turns with which both conversations begin, equal in
    role and text, become the prompt; the rest of each is its completion. Only the characters in
    the spans, the assistant's words, count for the loss. Turns are ordered by number, then role and
    text, and a repeated row is one turn. A null role or text counts as empty. If one side is missing or equal to the start of the
    other, its completion is empty. Rows without a pair_id or a side are left out. A conversation is
    one record of the result and has to fit in a task.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    sides = {name: F.array_sort(F.collect_set(F.when(F.col("is_chosen") == flag, turn))) for name, flag in (("chosen", True), ("rejected", False))}
    pairs = turns.where("pair_id is not null and is_chosen is not null").groupBy("pair_id").agg(*[c.alias(n) for n, c in sides.items()])
    shorter = F.least(F.size("chosen"), F.size("rejected"))
    places = F.when(shorter > 0, F.sequence(F.lit(0), shorter - 1)).otherwise(F.array().cast("array<int>"))

    def differ(i: Column) -> Column:
        a, b = F.get("chosen", i), F.get("rejected", i)
        return (a["role"] != b["role"]) | (a["text"] != b["text"])

    shared = F.coalesce(F.get(F.filter(places, differ), F.lit(0)), shorter)
    pairs = pairs.withColumn("shared_turns", shared)
    rest = {name: F.slice(name, F.col("shared_turns") + 1, F.size(name) + 1) for name in sides}
    return pairs.select(
        "pair_id",
        _rendered(F.slice("chosen", 1, F.col("shared_turns"))).alias("prompt"),
        *[_rendered(own).alias(name) for name, own in rest.items()],
        *[_trained_spans(own).alias(f"{name}_spans") for name, own in rest.items()],
        "shared_turns",
    )
