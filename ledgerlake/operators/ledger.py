"""The current sales ledger: later batches merged into earlier ones, one row for each sale.

A sale may arrive again, unchanged or corrected. Its newest row counts as a whole. The rows of every merge are kept, and
only sales that a batch has rows of are merged again, from all their rows. The others are copied as they are, without a
shuffle, and merging a batch again changes nothing. A stopped merge is finished from the kept rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.dates import month_start
from ledgerlake.functions.money import BASE_CURRENCY, convert_currency, exact_total
from ledgerlake.operators import buckets
from ledgerlake.operators.id_map import may_be_in
from ledgerlake.operators.settlement import SUCCESS, base_rates
from ledgerlake.sources.schemas import CURRENT_SALES, LEDGER_COLUMNS, SALE_VERSIONS

KEY = "transaction_id"
_VALUES = [c for c in LEDGER_COLUMNS if c != KEY]


def batch_rows(sales: DataFrame, increments: DataFrame) -> DataFrame:
    """The rows of all batches that have a sale id, the base ledger as batch 0."""
    base = sales.select(*LEDGER_COLUMNS, F.lit(0).cast("bigint").alias("batch_id"), F.lit(None).cast("timestamp_ntz").alias("loaded_at"))
    return base.unionByName(increments.select(*LEDGER_COLUMNS, "batch_id", "loaded_at")).where(F.col(KEY).isNotNull())


def sale_versions(rows: DataFrame) -> DataFrame:
    """Every different row once, with the last batch and time that it was loaded."""
    last = F.max(F.struct("batch_id", "loaded_at")).alias("last")
    return rows.groupBy(*LEDGER_COLUMNS).agg(last).select(*LEDGER_COLUMNS, "last.batch_id", "last.loaded_at")


def current_sales(versions: DataFrame) -> DataFrame:
    """One row for each sale: its newest version, of equally new ones the greatest, and the number of versions.

    NULL is lower than any value and text compares by its bytes.
    """
    newest = F.max(F.struct("batch_id", "loaded_at", *_VALUES)).alias("newest")
    merged = versions.groupBy(KEY).agg(newest, F.count("*").alias("versions"))
    return merged.select(KEY, *(f"newest.{c}" for c in _VALUES), "newest.batch_id", "versions")


def read_current(spark: SparkSession, table: str) -> DataFrame:
    return buckets.read_buckets(spark, f"{table}/current", CURRENT_SALES)


def merge_batch(spark: SparkSession, table: str, batch: int, rows: DataFrame, folders: int = buckets.BUCKETS) -> str:
    """Merge one batch into the stored ledger. Returns 'skipped' for a batch merged before, 'resumed' or 'merged'.

    The ledger lies in ``folders`` folders by a hash of the sale id, the same number in every merge.
    """
    received, current = f"{table}/received", f"{table}/current"

    def publish(stopped: bool) -> None:
        own = f"{received}/merged={batch}"
        buckets.replace_buckets(rows, own, KEY, folders)
        new, merged_before = buckets.read_buckets(spark, own, SALE_VERSIONS), read_current(spark, table) is not None
        wanted = buckets.touched(new, KEY, folders) if merged_before else None
        known = buckets.read_buckets(spark, received, SALE_VERSIONS, wanted).select(SALE_VERSIONS.names)
        if stopped or not merged_before:
            buckets.replace_buckets(current_sales(sale_versions(known)), current, KEY, folders)
            return
        again = may_be_in(KEY, new.select(KEY))
        others = buckets.read_buckets(spark, current, CURRENT_SALES, wanted).where(~again)
        changed = current_sales(sale_versions(known.where(again))).withColumn(buckets.BUCKET, buckets.bucket_of(KEY, folders))
        merged = others.unionByName(changed.hint("rebalance", buckets.BUCKET).drop(buckets.BUCKET))
        # Spark moves new files into a folder only after all rows are written, so the ledger can be read meanwhile.
        buckets.replace_buckets(merged, current, KEY, folders, None, True)

    return buckets.run_update(spark, table, f"batch-{batch}", publish)


def month_end_close(sales: DataFrame, payments: DataFrame, rates: DataFrame, games: DataFrame) -> DataFrame:
    """Sales per month, currency and outcome; each sale has the first outcome that holds.

    ``sales`` has one row for each sale. The other tables are reduced to one row for each key before
    they are joined, so repeated payments, listings or rates multiply nothing.
    """
    known = games.where("game_key is not null").select(F.col("game_key").alias("game_id"), F.lit(True).alias("known")).distinct()
    paid = payments.where("original_transaction_id is not null").groupBy(F.col("original_transaction_id").alias(KEY)).agg(
        F.max(F.coalesce(F.col("status") == SUCCESS, F.lit(False))).alias("successful")
    )
    rate = base_rates(rates).where("rate is not null").groupBy(
        F.col("rate_date").alias("transaction_date"), F.col("currency_from").alias("currency")
    ).agg(F.min("rate").alias("rate"))
    joined = reduce(
        lambda left, right: left.join(right[0], right[1], "left"),
        [(paid, KEY), (known, "game_id"), (rate, ["transaction_date", "currency"])],
        sales.select(KEY, "game_id", "transaction_date", "currency", "amount"),
    )
    valued = convert_currency("amount", "currency", "rate")
    outcome = (
        F.when(F.col("known").isNull(), "unknown_game")
        .when(F.col("successful").isNull(), "no_payment")
        .when(~F.col("successful"), "payment_not_successful")
        .when(~F.col("currency").eqNullSafe(BASE_CURRENCY) & F.col("rate").isNull(), "no_rate")
        .otherwise("recognised")
    )
    return (
        joined.select(month_start("transaction_date").alias("month"), "currency", outcome.alias("outcome"), "amount", valued.alias("pln"))
        .groupBy("month", "currency", "outcome")
        .agg(
            F.count("*").alias("sales"),
            exact_total("amount").alias("amount"),
            exact_total(F.when(F.col("outcome") == "recognised", F.col("pln"))).alias("revenue_pln"),
        )
    )


SALES_LEDGER_SQL = """
with rows as (
  select transaction_id, user_id, game_id, transaction_date, amount, currency, payment_method, product_type,
         0::bigint as batch_id, null::timestamp as loaded_at
  from raw_transactions
  union all
  select transaction_id, user_id, game_id, transaction_date, amount, currency, payment_method, product_type, batch_id, loaded_at
  from transaction_increments
), numbered as (
  select *, row_number() over (
      partition by transaction_id
      order by batch_id desc, loaded_at desc nulls last, user_id desc nulls last, game_id desc nulls last,
        transaction_date desc nulls last, amount desc nulls last, currency desc nulls last,
        payment_method desc nulls last, product_type desc nulls last) as place
  from rows where transaction_id is not null
), different as (
  select transaction_id, count(*) as versions
  from (select distinct transaction_id, user_id, game_id, transaction_date, amount, currency, payment_method, product_type from rows)
  group by transaction_id
)
select n.transaction_id, user_id, game_id, transaction_date, amount, currency, payment_method, product_type, batch_id, versions
from numbered n join different d on n.transaction_id = d.transaction_id
where place = 1
"""

MONTH_END_CLOSE_SQL = f"""
with sales as ({SALES_LEDGER_SQL}),
payments as (
  select original_transaction_id, status from psp_transactions where psp_transaction_id not like 'PSP_NOMATCH%'
), judged as (
  select s.*, case
      when currency = 'PLN' then 1
      else (select min(cast(cast(rate as varchar) as decimal(10,4))) from exchange_rates r
            where r."date" = s.transaction_date and r.currency_from = s.currency and r.currency_to = 'PLN')
    end as rate
  from sales s
), decided as (
  select *, case
      when game_id is null or game_id not in (select game_id from game_metadata where game_id is not null) then 'unknown_game'
      when transaction_id not in (select original_transaction_id from payments where original_transaction_id is not null) then 'no_payment'
      when transaction_id not in (select original_transaction_id from payments where original_transaction_id is not null and status = 'SUCCESS')
        then 'payment_not_successful'
      when rate is null then 'no_rate'
      else 'recognised'
    end as outcome
  from judged
)
select date_trunc('month', transaction_date)::date as month, currency, outcome, count(*) as sales,
  cast(sum(cast(amount as decimal(28,6))) as double) as amount,
  cast(sum(cast(amount * rate as decimal(28,6))) filter (where outcome = 'recognised') as double) as revenue_pln
from decided group by all
"""
