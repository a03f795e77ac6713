"""Published orderings: a distributed sort that also numbers its rows 1..n.

A window ``row_number()`` without a partition would pull every row into one task. Instead the
rows are range-partitioned and sorted within partitions, each partition's rows are counted, and
each row's position is its partition's offset (a running total over a table with one row per
partition) plus its place inside the partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_IN_PARTITION_BITS = 33  # monotonically_increasing_id keeps the in-partition index in 33 bits


def number_rows(df: DataFrame, order: list[Column], partitions: int | None = None) -> DataFrame:
    """``df`` sorted by ``order`` with a ``position`` column 1..n as the first column."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sorted_rows = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    # Pin the partitioning so that counts and positions are taken from the same rows.
    pinned = sorted_rows.checkpoint(eager=True)
    counts = pinned.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_offset"))
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), _IN_PARTITION_BITS)
    numbered = pinned.join(offsets, "_pid").select(
        (F.col("_offset") + local + 1).cast("bigint").alias("position"), *df.columns
    )
    return numbered
