"""Tables kept in folders by a hash of an id, so that an update reads and rewrites only the folders it touches.

A log beside the table says which updates were begun and which were finished. One that was stopped can be finished;
one that was finished is not repeated.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BUCKET = "id_bucket"
BUCKETS = 16  # folders of a table; a large one needs thousands, the same number in every update
LOG = "update_id string, state string"


def bucket_of(key: Column | str, buckets: int = BUCKETS) -> Column:
    """The folder of an id; ids that are NULL share one."""
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int").alias(BUCKET)


def read_buckets(spark: SparkSession, path: str, schema: T.StructType, wanted: list[int] | None = None) -> DataFrame | None:
    """The stored rows, of the ``wanted`` folders only if given; None if nothing was ever stored."""
    try:
        found = spark.read.schema(T.StructType([*schema.fields, T.StructField(BUCKET, T.IntegerType())])).parquet(path)
    except AnalysisException:
        return None
    return (found if wanted is None else found.where(F.col(BUCKET).isin(wanted))).drop(BUCKET)


def replace_buckets(rows: DataFrame, path: str, key: Column | str, buckets: int = BUCKETS, emptied: list[int] | None = None, together: bool = False) -> None:
    """Replace the folders that ``rows`` belong to, and empty those of ``emptied`` that have none.

    Adaptive execution divides a folder with very many rows among tasks. Rows that lie ``together`` by folder already
    are written as they are read.
    """
    placed = rows.withColumn(BUCKET, bucket_of(key, buckets))
    placed = placed if together else placed.hint("rebalance", BUCKET)
    placed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(BUCKET).parquet(path)
    for bucket in set(emptied or []) - set(touched(rows, key, buckets) if emptied else []):
        rows.sparkSession.createDataFrame([], rows.schema).write.mode("overwrite").parquet(f"{path}/{BUCKET}={bucket}")


def touched(rows: DataFrame, key: Column | str, buckets: int = BUCKETS) -> list[int]:
    """The folders that ``rows`` belong to, ``buckets`` at most."""
    return sorted(r[0] for r in rows.select(bucket_of(key, buckets)).distinct().collect())


def run_update(spark: SparkSession, table: str, update_id: str, publish: Callable[[bool], None]) -> str:
    """Run ``publish`` unless this update was finished before. Returns 'skipped', 'resumed' or 'merged'.

    ``publish`` is told whether it was stopped before. Then any folder it was replacing may be old, new or lost.
    """
    log = f"{table}/_updates"
    try:
        states = {r.state for r in spark.read.schema(LOG).json(log).collect() if r.update_id == update_id}  # two rows for each update
    except AnalysisException:
        states = set()
    if "done" in states:
        return "skipped"

    def note(state: str) -> None:
        spark.createDataFrame([(update_id, state)], LOG).coalesce(1).write.mode("append").json(log)

    if not states:
        note("begun")
    publish(bool(states))
    note("done")
    return "resumed" if states else "merged"
