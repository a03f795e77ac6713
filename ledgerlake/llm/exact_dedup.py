"""Exact duplicates by composable polynomial fingerprints, confirmed by comparing the texts.

The fingerprint of a text without white space is its value as a polynomial in two bases modulo two
primes, with its length. Fingerprints compose: that of ``x + y`` is ``f(x) * base ** len(y) + f(y)``. So the
pieces of a huge document are hashed by different tasks and combined by length-shifted arithmetic.
Texts with equal fingerprints are then compared piece by piece; only if a piece differs are
the texts of that fingerprint grouped by their full content.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.tables import may_be_in, stored

# Characters hashed or compared at once; longer texts are spread over several tasks.
PIECE_CHARS = 1 << 16
# The two largest primes below 2**31, each with the base of its polynomial.
FIELDS = ((2147483647, 1592657821), (2147483629, 1203948571))
WHITE_SPACE = b" \t\n\v\f\r"
_PRINT = ["length", "first", "second"]


def without_white_space(text: Column) -> Column:
    """``text`` without blanks and the characters from tab to carriage return; null as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", "")


def _pieces(text: Column, chars: int) -> Column:
    last = F.floor((F.greatest(F.char_length(text), F.lit(1)) - 1) / chars).cast("int")
    return F.transform(F.sequence(F.lit(0), last), lambda i: F.substr(text, i * chars + 1, F.lit(chars)))


def _powers(base: int, modulus: int, n: int) -> np.ndarray:
    """``base ** 0`` to ``base ** (n - 1)`` by doubling."""
    out = np.ones(1, dtype=np.int64)
    while len(out) < n:
        out = np.concatenate([out, out * pow(base, len(out), modulus) % modulus])
    return out[:n]


def _hashed(text: str, fields: tuple[tuple[int, int], ...], chars: int) -> Column:
    """For a piece of text its length and, in each field, its value and the factor that shifts by its length."""

    @F.arrow_udf("length long, first long, first_shift long, second long, second_shift long")
    def hashed(texts: pa.Array) -> pa.Array:
        weights = [_powers(base, modulus, 4 * chars) for modulus, base in fields]
        rows = []
        for raw in texts.cast(pa.large_binary()):
            data = np.frombuffer((raw.as_py() or b"").translate(None, WHITE_SPACE), dtype=np.uint8)[::-1].astype(np.int64)
            row = [len(data)]
            for (modulus, base), weight in zip(fields, weights):
                row += [int(data @ weight[: len(data)]) % modulus, pow(base, len(data), modulus)]
            rows.append(row)
        names = ["length", "first", "first_shift", "second", "second_shift"]
        return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in np.array(rows, dtype=np.int64).reshape(-1, 5).T], names)

    return hashed(text)


def fingerprints(docs: DataFrame, carry: tuple[str, ...] = (), fields=FIELDS, chars: int = PIECE_CHARS) -> DataFrame:
    """doc_id, n_chars (of the original text), length, first, second and the ``carry`` columns of each row."""
    text = F.coalesce("text", F.lit(""))
    own = ["doc_id", "n_chars", *carry]
    rows = docs.select("doc_id", text.alias("text"), F.char_length(text).cast("long").alias("n_chars"), *carry)
    short = rows.where(F.col("n_chars") <= chars).withColumn("hash", _hashed("text", fields, chars))
    pieces = rows.where(F.col("n_chars") > chars).select(
        *own, F.xxhash64("text").alias("same"), F.posexplode(_pieces(F.col("text"), chars)).alias("no", "piece")
    )
    hashed = pieces.repartition("doc_id", "no").select(*own, "same", "no", _hashed("piece", fields, chars).alias("hash"))
    # Repeated rows give every piece as often as the row occurs.
    joined = hashed.groupBy(*own, "same").agg(F.collect_list(F.struct("no", "hash.*")).alias("all"))
    joined = joined.withColumn("pieces", F.array_sort(F.array_distinct("all")))

    def combined(name: str, modulus: int) -> Column:
        return F.aggregate("pieces", F.lit(0).cast("long"), lambda sofar, p: (sofar * p[f"{name}_shift"] + p[name]) % modulus).alias(name)

    length = F.aggregate("pieces", F.lit(0).cast("long"), lambda sofar, p: sofar + p["length"]).alias("length")
    copies = F.explode(F.sequence(F.lit(1), (F.size("all") / F.size("pieces")).cast("int"))).alias("copy")
    long = joined.select(*own, length, combined("first", fields[0][0]), combined("second", fields[1][0]), copies).drop("copy")
    return short.select(*own, *[F.col(f"hash.{c}") for c in _PRINT]).unionByName(long)


def _told_apart(docs: DataFrame, prints: DataFrame, chars: int) -> DataFrame:
    """``prints`` with ``variant``: null, but set where texts with one fingerprint differ."""
    repeated = prints.groupBy(_PRINT).count().where("count > 1").drop("count")
    suspects = stored(prints.select("doc_id", *_PRINT).join(repeated, _PRINT).distinct(), "suspects")
    texts = docs.select("doc_id", "text").where(may_be_in("doc_id", suspects.select("doc_id"))).join(suspects, "doc_id").withColumn("text", without_white_space(F.col("text")))
    pieces = texts.select(*_PRINT, F.posexplode(_pieces(F.col("text"), chars)).alias("no", "piece")).distinct()
    differing = stored(pieces.groupBy(*_PRINT, "no").count().where("count > 1").select(_PRINT).distinct(), "differing")
    if differing.isEmpty():
        return prints.withColumn("variant", F.lit(None).cast("long"))
    texts = texts.join(differing, _PRINT)
    variants = texts.groupBy(*_PRINT, "text").agg(F.min("doc_id").alias("variant"))
    return prints.join(texts.join(variants, [*_PRINT, "text"]).drop("text").distinct(), ["doc_id", *_PRINT], "left")


def exact_duplicates(docs: DataFrame, carry: tuple[str, ...] = (), fields=FIELDS, chars: int = PIECE_CHARS) -> DataFrame:
    """One row per row of ``docs`` (doc_id long, text): doc_id, keep_id, group_size, kept, ``carry``.

    Texts are equal if they are identical without white space; null and blank texts count as empty and
    so are equal. Of equal texts the one with the most characters stays, then the smallest doc_id. Rows
    without a doc_id are counted, and stay if the text that stays has none. Repeated
    rows share their outcome. ``carry`` names columns of ``docs`` to pass through; others are ignored.
    """
    prints = _told_apart(docs, stored(fingerprints(docs, carry, fields, chars), "fingerprints"), chars)
    key = F.struct(*_PRINT, "variant").alias("key")
    best = F.max(F.struct("n_chars", F.bitwise_not("doc_id").alias("id")))  # ~id falls as the id rises
    groups = prints.groupBy(key).agg(F.count("*").alias("group_size"), F.bitwise_not(best["id"]).alias("keep_id"))
    found = prints.withColumn("key", key).join(stored(groups, "copies"), "key")
    return found.select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), *carry)
