"""Checking sales as they stream in: clean rows and quarantined rows go to separate tables.

A later copy of a sale id also condemns the earlier one, so rows may have to move between the tables. All
tables lie in folders by a hash of the sale id. A micro-batch reads and rewrites only the
folders that its ids belong to, also of the ledger's ids, which are indexed once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.operators import buckets, quality
from ledgerlake.plans.inputs import Inputs
from ledgerlake.sources import schemas

ROWS = schemas.TRANSACTION_INCREMENTS
QUARANTINED = T.StructType([*ROWS.fields, T.StructField("reasons", T.ArrayType(T.StringType()))])
IDS = T.StructType([T.StructField("transaction_id", T.StringType())])


def _place() -> Column:
    """What decides a row's folder: its sale id, or all its values where that is NULL, so that such rows don't pile up."""
    return F.coalesce("transaction_id", F.xxhash64(*ROWS.fieldNames()).cast("string"))


def _checked(rows: DataFrame, ledger_ids: DataFrame, games: DataFrame) -> DataFrame:
    """``rows`` with the reasons against them; an id is repeated if another row or the ledger has it."""
    own = rows.where("transaction_id is not null").groupBy("transaction_id").agg(F.count("*").alias("_rows"))
    known = ledger_ids.withColumn("_known", F.lit(True))
    repeated = own.join(known, "transaction_id", "left").where("_rows > 1 or _known").select("transaction_id", F.lit(True).alias("_dup"))
    flagged = quality.flag_missing_parent(rows.join(repeated, "transaction_id", "left"), "game_id", games.select("game_id"), "_unknown_game")
    return flagged.select(*ROWS.fieldNames(), quality.ledger_reasons(flagged).alias("reasons"))


def quarantine_stream(
    spark: SparkSession, inputs: Inputs, feed: DataFrame, clean: str, quarantined: str, work: str, folders: int = buckets.BUCKETS
) -> None:
    """Check the rows of ``feed`` and keep those without fault under ``clean`` and the others, with reasons, under ``quarantined``.

    ``work`` holds the stream's checkpoint, the received rows by micro-batch and the index of the ledger's ids. A
    micro-batch that Spark repeats after a stop replaces what it wrote before.
    """
    index, received = f"{work}/ledger_ids", f"{work}/received"
    if buckets.read_buckets(spark, index, IDS) is None:
        ids = inputs.raw("raw_transactions").where("transaction_id is not null").select("transaction_id").distinct()
        buckets.replace_buckets(ids, index, "transaction_id", folders)

    def check(batch: DataFrame, epoch: int) -> None:
        placed = batch.withColumn(buckets.BUCKET, buckets.bucket_of(_place(), folders))
        placed.write.mode("overwrite").partitionBy(buckets.BUCKET).parquet(f"{received}/epoch={epoch}")
        touched = buckets.touched(batch, _place(), folders)
        rows = buckets.read_buckets(spark, received, ROWS, touched)
        checked = _checked(rows, buckets.read_buckets(spark, index, IDS, touched), inputs.raw("game_metadata")).persist()
        for path, side in ((clean, checked.where("size(reasons) = 0").drop("reasons")), (quarantined, checked.where("size(reasons) > 0"))):
            buckets.replace_buckets(side, path, _place(), folders, emptied=touched)
        checked.unpersist()

    query = feed.writeStream.foreachBatch(check).option("checkpointLocation", f"{work}/checkpoint").start()
    query.processAllAvailable()
    query.stop()


def read_clean(spark: SparkSession, clean: str) -> DataFrame:
    return buckets.read_buckets(spark, clean, ROWS)


def read_quarantined(spark: SparkSession, quarantined: str) -> DataFrame:
    """The rows with at least one fault, and their faults as ``reasons``."""
    return buckets.read_buckets(spark, quarantined, QUARANTINED)
