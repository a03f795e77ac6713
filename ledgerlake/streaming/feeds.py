"""Structured Streaming jobs fed by folders of Parquet files (one file per arriving load).

Every sink is exactly-once across restarts: micro-batches are written through journaled,
idempotent steps keyed by the batch id that Spark checkpoints, or through Spark's file sink,
which commits each batch once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.functions.money import EXACT_SUM_TYPE
from ledgerlake.operators import incremental, revenue, settlement, staging
from ledgerlake.plans.inputs import Inputs
from ledgerlake.sources import schemas, sinks


def read_feed(spark: SparkSession, folder: str, schema: T.StructType, files_per_batch: int = 1) -> DataFrame:
    """A stream over the Parquet files landing in ``folder``, oldest first."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(folder)


def _run(query) -> None:
    query.processAllAvailable()
    query.stop()


# --- daily revenue kept current --------------------------------------------------------------


def daily_revenue_stream(
    spark: SparkSession, inputs: Inputs, feed: DataFrame, target: str, work: str, ledger_sums: DataFrame | None = None
) -> None:
    """Recompute every day a micro-batch of sales touches and replace those days in ``target``.

    Received rows are kept under ``work``/received (one folder per micro-batch, overwritten if the
    batch is replayed), so each recomputation sees the base ledger plus every row received so far.
    With ``ledger_sums``, the stored sums by game of the base ledger over the same payments and rates, its sales
    need not be joined with their payments again for every micro-batch.
    """
    received = f"{work}/received"

    def per_batch(batch: DataFrame, epoch: int) -> None:
        rows = batch.select(*schemas.LEDGER_COLUMNS)
        rows.write.mode("overwrite").parquet(f"{received}/epoch={epoch}")
        days = [r[0] for r in rows.select("transaction_date").distinct().collect()]
        if not days:
            return
        so_far = spark.read.schema(schemas.RAW_TRANSACTIONS).parquet(received).select(*schemas.LEDGER_COLUMNS)
        valued = inputs.valued(inputs.raw("raw_transactions").unionByName(so_far) if ledger_sums is None else so_far)
        known = [d for d in days if d is not None]
        pick = F.col("transaction_date").isin(known) if known else F.lit(False)
        if None in days:
            pick = pick | F.col("transaction_date").isNull()
        sums = revenue.sums_by_game(valued.where(pick))
        if ledger_sums is not None:
            sums = ledger_sums.where(pick).unionByName(sums)
        incremental.replace_days(spark, target, f"stream-{epoch}", revenue.revenue_of_sums(sums, inputs.games()), days)

    query = feed.writeStream.foreachBatch(per_batch).option("checkpointLocation", f"{work}/checkpoint").start()
    _run(query)


# --- running payment counts ------------------------------------------------------------------

STATUS_COUNTS = T.StructType(
    [
        T.StructField("day", T.DateType()),
        T.StructField("status", T.StringType()),
        T.StructField("payments", T.LongType()),
        T.StructField("amount", T.DoubleType()),
    ]
)


def psp_status_stream(spark: SparkSession, feed: DataFrame, target: str, work: str) -> None:
    """Running payment count and amount per (day, status); changed counts replace old ones."""
    counts = feed.groupBy(F.to_date("psp_timestamp").alias("day"), "status").agg(
        F.count(F.lit(1)).alias("payments"), F.sum(F.col("psp_amount").cast(EXACT_SUM_TYPE)).alias("_amount")
    )

    def per_batch(batch: DataFrame, epoch: int) -> None:
        changed = batch.select("day", "status", "payments", F.col("_amount").cast("double").alias("amount"))
        incremental.replace_keys(spark, target, f"status-{epoch}", changed, ["day", "status"], STATUS_COUNTS, "day")

    query = (
        counts.writeStream.outputMode("update")
        .foreachBatch(per_batch)
        .option("checkpointLocation", f"{work}/checkpoint")
        .start()
    )
    _run(query)


def read_status_counts(spark: SparkSession, target: str) -> DataFrame:
    return sinks.read_by_month(spark, target, STATUS_COUNTS)


# Reference SQL: the running counts after the whole feed equal one grouping of all payments.
PSP_STATUS_COUNTS_SQL = """
select cast(psp_timestamp as date) as day, status, count(*) as payments,
       cast(sum(cast(psp_amount as decimal(28,6))) as double) as amount
from psp_transactions
group by 1, 2
"""


# --- settled sales as payments arrive --------------------------------------------------------


def settled_sales_stream(spark: SparkSession, inputs: Inputs, feed: DataFrame, target: str, work: str) -> None:
    """Stage each arriving payment and join successful ones to the static sales and catalogue."""
    settled = settlement.settled_sales(inputs.sales(), staging.stage_payments(feed), inputs.rates(), inputs.games())
    query = (
        settled.writeStream.format("parquet")
        .option("path", target)
        .option("checkpointLocation", f"{work}/checkpoint")
        .outputMode("append")
        .start()
    )
    _run(query)
