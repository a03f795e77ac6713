"""Join building blocks that stay safe at scale.

* Dimension-like sides (catalogue, rates) carry no broadcast hint. Spark broadcasts a side only
  when its size estimate at planning, or its measured size under adaptive execution, is below
  ``spark.sql.autoBroadcastJoinThreshold``; beyond that the join stays a shuffle join, with
  adaptive skew handling for hot keys.
* Rows whose join key is NULL can never match, yet a shuffle join sends them all to one task.
  ``outer_join_nonnull`` keeps such rows out of the shuffle and adds them back afterwards.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def null_extend(df: DataFrame, other: DataFrame) -> DataFrame:
    """Add ``other``'s columns to ``df`` as typed NULLs."""
    extra = [F.lit(None).cast(f.dataType).alias(f.name) for f in other.schema.fields if f.name not in df.columns]
    return df.select("*", *extra)


def outer_join_nonnull(
    left: DataFrame, right: DataFrame, left_key: str, right_key: str, how: str
) -> DataFrame:
    """Equi-join on one key where rows with a NULL key skip the shuffle.

    ``how`` is 'left', 'right' or 'full'. A NULL key matches nothing, so such rows are passed
    through with the other side's columns NULL, exactly as the outer join would emit them.
    """
    cond = F.col(f"l.{left_key}") == F.col(f"r.{right_key}")
    lk, rk = F.col(left_key), F.col(right_key)
    joined = left.where(lk.isNotNull()).alias("l").join(right.where(rk.isNotNull()).alias("r"), cond, how)
    joined = joined.select([F.col(f"l.{c}") for c in left.columns] + [F.col(f"r.{c}") for c in right.columns])
    parts = [joined]
    if how in ("left", "full"):
        parts.append(null_extend(left.where(lk.isNull()), right).select(joined.columns))
    if how in ("right", "full"):
        extra = null_extend(right.where(rk.isNull()), left)
        parts.append(extra.select(joined.columns))
    return reduce(DataFrame.unionByName, parts)


def key_equal(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    """Plain equality on several keys (NULL matches nothing)."""
    return reduce(lambda a, b: a & b, [left[k] == right[k] for k in keys])
