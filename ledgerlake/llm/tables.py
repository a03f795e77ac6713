"""Intermediate tables of the corpus jobs, written once to shared storage and read back.

A table that several later steps read is stored instead of recomputed: its lineage ends there, a
lost executor costs only the tasks that read from it, and Spark knows its size when it plans joins.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.operators.id_map import FILTER_BITS, bit_map, may_be_in
from ledgerlake.plans.workspace import fresh_dir

__all__ = ["BATCH_BYTES", "BATCH_SETTING", "FILTER_BITS", "bit_map", "may_be_in", "small_batches", "stored", "without"]

# Bytes of text that a task hands to Python at once, about. Spark's own limit of 64 MB is held several times over by each task.
BATCH_BYTES, BATCH_SETTING = 1 << 22, "spark.sql.execution.arrow.maxBytesPerBatch"


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Meanwhile texts go to Python in batches of about ``BATCH_BYTES``, unless the session has a limit of its own."""
    limit = spark.conf.get(BATCH_SETTING, None)
    if limit is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)
    try:
        yield
    finally:
        if limit is None:
            spark.conf.unset(BATCH_SETTING)


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written under the session's checkpoint folder and read back."""
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def without(df: DataFrame, column: str, ids: DataFrame) -> DataFrame:
    """The rows of ``df`` whose ``column`` is not among ``ids``; only rows that may be are shuffled."""
    suspect = may_be_in(column, ids)
    return df.where(~suspect).union(df.where(suspect).join(ids, column, "left_anti").select(df.columns))
