"""Vectors as short codes: each consecutive part is replaced by the number of the nearest entry in that part's codebook.

Codebooks are learned in rounds over whole numbers, so that results do not depend on how rows are
partitioned. A few pivots are fixed for each part, and every part's distances to them are worked out
once and stored. In each round they and the entries' distances to the pivots give a lower bound for every
distance between part and entry. Entries are tried by rising bound; once it exceeds the best distance found, the
rest is skipped. Only codebooks and their sums, of a size that does not depend on the data, reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.tables import stored

PARTS, ENTRIES, ROUNDS, SCALE = 8, 16, 6, 4096
PIVOTS = 4
# Stored distances are rounded to 32 bits; bounds give way by this share of what they are made of.
ROUNDING = 1e-6


def _distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Euclidean distances between each of ``points`` and each of ``others``."""
    return np.sqrt(np.square(points[:, None] - others).sum(axis=2).astype(np.float64))


def _pivots(entries: np.ndarray) -> np.ndarray:
    """``PIVOTS`` of the ``entries`` of a part, each far from those before."""
    chosen = [0]
    while len(chosen) < min(PIVOTS, len(entries)):
        chosen.append(int(_distances(entries, entries[chosen]).min(axis=1).argmax()))
    return entries[chosen]


def nearest(points: np.ndarray, to_pivots: np.ndarray, entries: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of the entry nearest to each point; of equals the lower number."""
    between = _distances(entries, pivots)
    bounds = np.abs(to_pivots[:, None].astype(np.float64) - between).max(axis=2)
    slack = ROUNDING * (to_pivots.max(axis=1, initial=0)[:, None] + between.max(initial=0))
    bounds = np.square(np.maximum(bounds - slack, 0))
    order = np.argsort(bounds, axis=1, kind="stable")
    best = np.full(len(points), np.iinfo(np.int64).max)
    found = np.zeros(len(points), dtype=np.int64)
    rows = np.arange(len(points))
    for tried in order.T:
        rows = rows[bounds[rows, tried[rows]] <= best[rows]]
        if not len(rows):
            break
        entry = tried[rows]
        exact = np.square(points[rows] - entries[entry]).sum(axis=1)
        closer = (exact < best[rows]) | ((exact == best[rows]) & (entry < found[rows]))
        best[rows[closer]], found[rows[closer]] = exact[closer], entry[closer]
    return found, best


class _Coder:
    """Codebooks (part, entry, component) and pivots (part, pivot, component), applied to batches of stored vectors."""

    def __init__(self, codebooks: np.ndarray, pivots: np.ndarray):
        self.codebooks, self.pivots = codebooks, pivots

    def split(self, numbers: pa.Array) -> np.ndarray:
        """Vectors as (part, row, component)."""
        flat = numbers.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
        parts, _, width = self.codebooks.shape
        return flat.reshape(len(numbers), parts, width).swapaxes(0, 1)

    def measure(self, numbers: pa.Array) -> pa.Array:
        """Distances of every part to its pivots."""
        found = [_distances(points, pivots) for points, pivots in zip(self.split(numbers), self.pivots)]
        flat = np.concatenate(found, axis=1).astype(np.float32)
        return pa.array(list(flat), pa.list_(pa.float32()))

    def assign(self, numbers: pa.Array, to_pivots: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Parts, entry numbers and squared distances, by part and row."""
        points = self.split(numbers)
        known = to_pivots.flatten().to_numpy(zero_copy_only=False).reshape(len(numbers), len(points), -1).swapaxes(0, 1)
        found = [nearest(*part) for part in zip(points, known, self.codebooks, self.pivots)]
        return points, np.stack([entry for entry, _ in found]), np.stack([distance for _, distance in found])

    def sums(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For every entry the number of its parts and their sum, a row for each number, by place in a flat list."""
        parts, entries, width = self.codebooks.shape
        totals = np.zeros((parts, entries, width + 1), dtype=np.int64)
        for batch in batches:
            points, chosen, _ = self.assign(batch["numbers"], batch["to_pivots"])
            for part in range(parts):
                np.add.at(totals[part, :, 1:], chosen[part], points[part])
                totals[part, :, 0] += np.bincount(chosen[part], minlength=entries)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(totals.size)), pa.array(totals.ravel())], names=["place", "total"])

    def codes(self, numbers: pa.Array, to_pivots: pa.Array) -> pa.Array:
        _, chosen, distances = self.assign(numbers, to_pivots)
        texts = [bytes(row).hex() for row in chosen.T.astype(np.uint8)]
        return pa.StructArray.from_arrays([pa.array(texts, pa.string()), pa.array(distances.sum(axis=0))], names=["code", "error"])


def compress_vectors(
    vectors: DataFrame, vector: str = "embedding", key: str = "vec_id", carry: tuple[str, ...] = ()
) -> tuple[DataFrame, np.ndarray]:
    """``key``, the ``carry`` columns, ``code`` and ``error`` of every vector, and the codebooks (part, entry, component).

    Vectors that are null or hold null, NaN or infinite components are left out. Components are multiplied by 4096 and
    rounded down; vectors are cut into 8 equal parts. A part's codebook starts as that part of the 16 vectors with the smallest
    keys (null last, ties by the vector), or of all if there are fewer. In each of 6 rounds every entry becomes the mean of the parts nearest to
    it, rounded down; entries without parts stay. ``code`` has two hex digits for each part, ``error`` is the sum of
    the squared distances. Repeated rows all count. Without vectors the codebooks are empty. Vectors of different lengths, of a
    length that 8 does not divide, or too large for exact distances in 64 bits raise ValueError.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    numbers = F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE).cast("long"))
    whole = vectors.where(F.col(vector).isNotNull() & finite).select(key, *carry, numbers.alias("numbers"))
    largest = F.array_max(F.transform("numbers", F.abs))
    shortest, longest, largest = whole.agg(F.min(F.size("numbers")), F.max(F.size("numbers")), F.max(largest)).first()
    if shortest is None:
        return whole.select(key, *carry, F.lit("").alias("code"), F.lit(0).cast("long").alias("error")), np.empty((PARTS, 0, 0), dtype=np.int64)
    if shortest != longest or longest % PARTS or (2 * (largest or 0)) ** 2 * longest >= 1 << 63:
        raise ValueError(f"vectors have {shortest} to {longest} components of up to {(largest or 0) / SCALE}")
    first = whole.orderBy(F.col(key).asc_nulls_last(), "numbers").limit(ENTRIES).collect()
    codebooks = np.array([row.numbers for row in first], dtype=np.int64).reshape(len(first), PARTS, longest // PARTS).swapaxes(0, 1)
    coder = _Coder(codebooks, np.stack([_pivots(entries) for entries in codebooks]))
    measured = whole.withColumn("to_pivots", F.arrow_udf(coder.measure, "array<float>")("numbers"))
    measured = stored(measured.withColumn("numbers", F.col("numbers").cast("array<int>")), "vector_parts")
    for _ in range(ROUNDS):
        sums = measured.select("numbers", "to_pivots").mapInArrow(coder.sums, "place long, total long")
        totals = np.zeros(codebooks[..., 0].size * (codebooks.shape[2] + 1), dtype=object)
        for place, total in sums.groupBy("place").agg(F.sum("total")).collect():
            totals[place] = total
        totals = totals.reshape(*codebooks.shape[:2], -1)
        used = totals[..., 0] > 0
        codebooks = codebooks.copy()
        codebooks[used] = (totals[used][:, 1:] // totals[used][:, :1]).astype(np.int64)
        coder = _Coder(codebooks, coder.pivots)
    coded = measured.withColumn("coded", F.arrow_udf(coder.codes, "code string, error long")("numbers", "to_pivots"))
    return coded.select(key, *carry, "coded.code", "coded.error"), codebooks


def with_group_error(coded: DataFrame, group: str) -> DataFrame:
    """``coded`` with ``group_error``, the sum of ``error`` over rows with an equal ``group``; nulls are one group."""
    totals = coded.groupBy(F.col(group).alias("_group")).agg(F.sum("error").alias("group_error"))
    return coded.join(totals, F.col(group).eqNullSafe(F.col("_group"))).drop("_group")
