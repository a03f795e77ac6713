"""A map of ids of fixed size, by which rows that need no part in a join or an update are told apart without a shuffle."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Size of the map of ids that every task gets, in bits, and the bytes that one group of the aggregation makes of it.
FILTER_BITS, PART_BYTES = 1 << 25, 4096


def bit_map(numbers: DataFrame) -> np.ndarray:
    """A map of ``FILTER_BITS`` bits, eight to a byte, with those set that the one column of ``numbers`` has."""
    place = numbers.select((F.col(numbers.columns[0]) + 1).alias("place"))  # parts and bits count from 1
    parts = place.groupBy(F.bitmap_bucket_number("place").alias("part"))
    bits = np.zeros(FILTER_BITS // 8, dtype=np.uint8)
    for part, own in parts.agg(F.bitmap_construct_agg(F.bitmap_bit_position("place"))).collect():  # FILTER_BITS at most
        bits[(part - 1) * PART_BYTES : part * PART_BYTES] = np.frombuffer(own, dtype=np.uint8)
    return bits


def may_be_in(column: str, ids: DataFrame) -> Column:
    """False for most values of ``column`` that are not in the one column of ``ids``; else true.

    Rows that fail need no part in a join with ``ids``, so their texts are not shuffled. The values of
    ``ids`` are kept as one bit each in a map of fixed size; with very many of them more rows pass.
    """
    bits = bit_map(ids.select(F.pmod(F.xxhash64(ids.columns[0]), F.lit(FILTER_BITS))))

    @F.arrow_udf("boolean")
    def found(places: pa.Array) -> pa.Array:
        at = places.to_numpy(zero_copy_only=False)
        return pa.array(bits[at >> 3] >> (at & 7).astype(np.uint8) & 1 == 1)

    return found(F.pmod(F.xxhash64(column), F.lit(FILTER_BITS)).cast("long"))
