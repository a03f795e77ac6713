"""Payment-side reports: latency, failures, statuses, unsettled sales, ledger differences,
late loads and matching of orphan payments to unpaid sales."""

from __future__ import annotations

import datetime as dt
import heapq
from bisect import bisect_left, bisect_right
from collections import defaultdict, deque
from decimal import Decimal
from functools import reduce
from operator import and_

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.dates import as_date_literal, month_start
from ledgerlake.functions.money import BASE_CURRENCY, convert_currency, exact_sum, exact_total
from ledgerlake.operators.settlement import SUCCESS, attach_games, base_rates
from ledgerlake.operators.staging import STAGE_PAYMENTS_SQL, STAGE_RATES_SQL
from ledgerlake.sources.schemas import LEDGER_COLUMNS
from ledgerlake.sources.sinks import replace_table

# Relative rank error of approximate percentiles: 1 / PERCENTILE_ACCURACY of the group's rows.
PERCENTILE_ACCURACY = 100_000


def _sale_payment_pairs(sales: DataFrame, payments: DataFrame) -> DataFrame:
    return sales.join(payments, sales["transaction_id"] == payments["original_transaction_id"], "inner")


def payment_latency_percentiles(sales: DataFrame, payments: DataFrame, status: str = SUCCESS) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile hours from sale day to successful payment."""
    ok = payments.where((F.col("status") == F.lit(status)) & F.col("psp_timestamp").isNotNull())
    pairs = _sale_payment_pairs(sales.where(F.col("transaction_date").isNotNull()), ok)
    hours = F.timestamp_diff("SECOND", F.col("transaction_date").cast("timestamp_ntz"), F.col("psp_timestamp")) / F.lit(3600.0)
    q = F.percentile_approx(hours, [0.5, 0.9, 0.99], PERCENTILE_ACCURACY)
    return pairs.groupBy("payment_method").agg(F.count(F.lit(1)).alias("pairs"), q.alias("_q")).select(
        "payment_method",
        "pairs",
        F.col("_q")[0].alias("p50_hours"),
        F.col("_q")[1].alias("p90_hours"),
        F.col("_q")[2].alias("p99_hours"),
    )


def payment_method_failure_rates(sales: DataFrame, payments: DataFrame) -> DataFrame:
    """Monthly share of failed payments (any status counted) per store payment method."""
    pairs = _sale_payment_pairs(sales.where(F.col("transaction_date").isNotNull()), payments)
    return (
        pairs.groupBy(month_start("transaction_date").alias("month"), "payment_method")
        .agg(
            F.count(F.lit(1)).alias("payments"),
            F.count_if(F.col("status") == "FAILED").alias("failed"),
            F.count_if(F.col("status") == "CANCELLED").alias("cancelled"),
        )
        .withColumn("failure_rate", F.col("failed") / F.col("payments"))
    )


def payment_status_daily(payments: DataFrame) -> DataFrame:
    """Daily payment count, share of the day and amount per status."""
    per = payments.groupBy(F.to_date("psp_timestamp").alias("day"), "status").agg(
        F.count(F.lit(1)).alias("payments"), F.sum("psp_amount").alias("amount")
    )
    day_total = per.groupBy(F.col("day").alias("_day")).agg(F.sum("payments").alias("_total"))
    joined = per.join(day_total, per["day"].eqNullSafe(day_total["_day"]), "inner")
    return joined.select(
        "day",
        "status",
        "payments",
        (F.col("payments") / F.col("_total")).alias("share"),
        F.col("amount").cast("decimal(20,2)").alias("amount"),
    )


def age_bucket(age_days: F.Column) -> F.Column:
    return (
        F.when(age_days.isNull(), F.lit(None).cast("string"))
        .when(age_days < 0, F.lit("future"))
        .when(age_days <= 7, F.lit("0-7"))
        .when(age_days <= 30, F.lit("8-30"))
        .when(age_days <= 90, F.lit("31-90"))
        .otherwise(F.lit("over_90"))
    )


def unsettled_sales_aging(
    sales: DataFrame, payments: DataFrame, as_of: dt.date | str | None = dt.date(2025, 7, 15), status: str = SUCCESS
) -> DataFrame:
    """Sales without a successful payment, by age bucket and currency."""
    paid = payments.where(F.col("status") == F.lit(status)).select(F.col("original_transaction_id").alias("_tid"))
    unpaid = sales.join(paid, sales["transaction_id"] == paid["_tid"], "left_anti")
    age = F.datediff(as_date_literal(as_of), F.col("transaction_date"))
    return unpaid.groupBy(age_bucket(age).alias("age_bucket"), "currency").agg(
        F.count(F.lit(1)).alias("sales"), exact_total("amount").alias("amount")
    )


def daily_ledger_difference(
    sales: DataFrame, payments: DataFrame, rates: DataFrame, games: DataFrame, base: str = BASE_CURRENCY, status: str = SUCCESS
) -> DataFrame:
    """Per sale day, store revenue in PLN against the PLN value of the provider's charges."""
    ok = payments.where(F.col("status") == F.lit(status)).select(
        F.col("original_transaction_id").alias("transaction_id"), "psp_amount", "psp_currency"
    )
    known = attach_games(sales.join(ok, "transaction_id", "inner"), games, "inner")
    r = base_rates(rates, base)
    sale_side = known.join(
        r, (known["transaction_date"] == r["rate_date"]) & (known["currency"] == r["currency_from"]), "left"
    ).select(*known.columns, convert_currency("amount", "currency", "rate", base).alias("amount_pln"))
    pr = base_rates(rates, base).select(F.col("rate_date").alias("_pd"), F.col("currency_from").alias("_pc"), F.col("rate").alias("_pr"))
    both = sale_side.join(
        pr,
        (sale_side["transaction_date"] == pr["_pd"]) & (sale_side["psp_currency"] == pr["_pc"]) & (sale_side["psp_currency"] != F.lit(base)),
        "left",
    )
    psp_pln = F.when(F.col("psp_currency") == F.lit(base), F.col("psp_amount").cast("double")).otherwise(
        F.col("psp_amount").cast("double") * F.col("_pr")
    )
    rows = both.select("transaction_date", "amount_pln", psp_pln.alias("psp_pln"))
    complete = F.col("amount_pln").isNotNull() & F.col("psp_pln").isNotNull()
    agg = rows.groupBy("transaction_date").agg(
        F.count(F.lit(1)).alias("pairs"),
        exact_sum(F.when(complete, F.col("amount_pln"))).alias("_store"),
        exact_sum(F.when(complete, F.col("psp_pln"))).alias("_psp"),
        F.count_if(~complete).alias("unconverted"),
    )
    return agg.select(
        "transaction_date",
        "pairs",
        F.col("_store").cast("double").alias("store_revenue_pln"),
        F.col("_psp").cast("double").alias("psp_revenue_pln"),
        (F.col("_psp") - F.col("_store")).cast("double").alias("difference_pln"),
        "unconverted",
    )


def late_arrivals_report(increments: DataFrame, raw: DataFrame) -> DataFrame:
    """Per load batch: new, late, undated and re-sent rows against the cursor before it."""
    raw_max = raw.agg(F.max("transaction_date")).scalar()
    per_batch = increments.groupBy("batch_id").agg(F.max("transaction_date").alias("_bmax"))
    w = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1)
    cursors = per_batch.select(
        "batch_id", F.greatest(raw_max, F.max("_bmax").over(w)).alias("cursor")
    )

    def same_row(left: str, right: str) -> Column:
        return reduce(and_, [F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")) for c in LEDGER_COLUMNS])

    # Only ledger rows that some batch repeats are made distinct, not the whole ledger.
    sent = increments.select(*LEDGER_COLUMNS).distinct()
    repeated = raw.select(*LEDGER_COLUMNS).alias("l").join(sent.alias("s"), same_row("l", "s"), "left_semi").distinct()
    resent_keys = repeated.withColumn("_resent", F.lit(True)).alias("r")
    flagged = increments.alias("i").join(resent_keys, same_row("i", "r"), "left").select("i.*", F.coalesce(F.col("r._resent"), F.lit(False)).alias("_resent"))
    with_cursor = flagged.join(cursors, "batch_id")
    d, c = F.col("transaction_date"), F.col("cursor")
    return with_cursor.groupBy("batch_id").agg(
        F.first("cursor").alias("cursor"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(d > c).alias("new_rows"),
        F.count_if(d <= c).alias("late_rows"),
        F.count_if(d.isNull()).alias("undated_rows"),
        F.count_if(F.col("_resent")).alias("resent_rows"),
        F.max(F.when(d <= c, F.datediff(c, d))).cast("int").alias("max_lateness_days"),
    )


# --- matching orphan payments to unpaid sales -------------------------------------------------

AMOUNT_TYPE = "decimal(38,10)"
NEAR = pa.schema([("psp_transaction_id", pa.string()), ("transaction_id", pa.string()), ("amount_difference", pa.float64())])


def matchable_payments(orphans: DataFrame, status: str = SUCCESS) -> DataFrame:
    """Orphan payments that can pay a sale, one per payment id: id, currency, paid_on and paid."""
    complete = orphans.where((F.col("status") == status) & F.col("psp_currency").isNotNull()).dropna(subset=["psp_amount", "psp_timestamp"])
    return complete.dropDuplicates(["psp_transaction_id"]).select(
        "psp_transaction_id",
        F.col("psp_currency").alias("currency"),
        F.to_date("psp_timestamp").alias("paid_on"),
        F.col("psp_amount").cast(AMOUNT_TYPE).alias("paid"),
    )


def unpaid_sales(sales: DataFrame, payments: DataFrame) -> DataFrame:
    """Sales that no payment refers to, one per sale id: id, currency, transaction_date and price."""
    referenced = payments.select(F.col("original_transaction_id").alias("transaction_id"))
    complete = sales.dropna(subset=["amount", "currency", "transaction_date"]).join(referenced, "transaction_id", "left_anti")
    first = F.min(F.struct("transaction_date", "amount", "currency")).alias("sale")
    return complete.groupBy("transaction_id").agg(first).select(
        "transaction_id", "sale.currency", "sale.transaction_date", F.col("sale.amount").cast(AMOUNT_TYPE).alias("price")
    )


def _equal_amounts(paid: DataFrame, unpaid: DataFrame) -> DataFrame:
    """Of equal payments and sales of a day, the first payment with the first sale, and so on by id."""
    kind = ["currency", "transaction_date", "price"]
    place = lambda column: F.row_number().over(Window.partitionBy(*kind).orderBy(column)).alias("place")
    left = paid.withColumnRenamed("paid", "price").select("psp_transaction_id", *kind, place("psp_transaction_id"))
    return left.join(unpaid.select("transaction_id", *kind, place("transaction_id")), [*kind, "place"])


def _walk_prices(group: pa.Table, tolerance: Decimal) -> pa.Table:
    """Match payments with sales whose price differs, by difference and ids; equally priced sales go in the order of their ids.

    Every payment looks at the first free sale of each price around its amount, so pairs are never listed.
    """
    sides: dict[bool, dict[Decimal, list[str]]] = {True: defaultdict(list), False: defaultdict(list)}
    for number, amount, pays in sorted(zip(*(group[c].to_pylist() for c in ("id", "amount", "pays")))):
        sides[pays][amount].append(number)
    paid, unsold = sides[True], {price: deque(sales) for price, sales in sides[False].items()}
    prices, near = sorted(unsold), defaultdict(dict)
    for amount in paid:
        for price in prices[bisect_left(prices, amount - tolerance) : bisect_right(prices, amount + tolerance)]:
            if price != amount:
                near[abs(price - amount)].setdefault(amount, []).append(price)
    found = []
    for difference, partners in sorted(near.items()):
        waiting = heapq.merge(*([(payment, amount) for payment in paid[amount]] for amount in partners))
        paid |= {amount: [] for amount in partners}
        for payment, amount in waiting:
            first = min(((unsold[price][0], price) for price in partners[amount] if unsold[price]), default=None)
            if first:
                found.append((payment, unsold[first[1]].popleft(), float(difference)))
            else:
                paid[amount].append(payment)
    return pa.Table.from_pylist([dict(zip(NEAR.names, match)) for match in found], schema=NEAR)


def _near_amounts(paid: DataFrame, unpaid: DataFrame, tolerance: str, work_dir: str) -> DataFrame:
    """Matches of a day whose amounts differ, by ``tolerance`` at most.

    Only payments and sales with one of the other side near their price take part. Each group is a chain of amounts of one day and
    currency, every one close to the next, so that groups never compete for a payment or a sale.
    """
    day = ["currency", "transaction_date"]

    def side(rows: DataFrame, number: str, amount: str, pays: bool) -> DataFrame:
        bucket = F.floor(F.col(amount) / F.lit(tolerance).cast(AMOUNT_TYPE)).cast("long").alias("bucket")
        return rows.select(*day, bucket, F.col(number).alias("id"), F.col(amount).alias("amount"), F.lit(pays).alias("pays"))

    def near(rows: DataFrame, others: DataFrame) -> DataFrame:
        around = others.select(*day, F.explode(F.sequence(F.col("bucket") - 1, F.col("bucket") + 1)).alias("bucket"))
        return rows.join(around.distinct(), [*day, "bucket"], "left_semi")

    pays = side(paid, "psp_transaction_id", "paid", True)
    sold = replace_table(near(side(unpaid, "transaction_id", "price", False), pays), f"{work_dir}-sales")
    rows = near(pays, sold).union(sold)
    order = Window.partitionBy(*day).orderBy("bucket")
    begins = F.when(F.coalesce(F.col("bucket") - F.lag("bucket").over(order) > 1, F.lit(True)), F.col("bucket"))
    chains = rows.select(*day, "bucket").distinct().withColumn("begins", begins).withColumn("chain", F.max("begins").over(order))
    grouped = rows.join(chains.select(*day, "bucket", "chain"), [*day, "bucket"]).groupBy(*day, "chain")
    return grouped.applyInArrow(
        lambda group: _walk_prices(group, Decimal(tolerance)), "psp_transaction_id string, transaction_id string, amount_difference double"
    )


def match_one_to_one(paid: DataFrame, unpaid: DataFrame, work_dir: str, max_gap_days: int = 3, tolerance: str = "0.01") -> DataFrame:
    """Payments matched with sales of the same currency, up to ``max_gap_days`` before and about as dear.

    The result is that of going through all such pairs by day gap, difference and ids and accepting
    each whose payment and sale are both free. Equal amounts, by far the most, are matched by their number
    within the day and price, so that equal payments and sales are never paired each with each.
    """
    paid, unpaid = (replace_table(df, f"{work_dir}/{name}") for df, name in ((paid, "paid"), (unpaid, "unpaid")))
    nothing = F.lit("").alias("transaction_id"), F.lit(0.0).alias("amount_difference"), F.lit(0).alias("day_gap")
    found = paid.where("false").select("psp_transaction_id", *nothing)
    for gap in range(max_gap_days + 1):
        sold_on = F.date_sub("paid_on", gap).alias("transaction_date")
        for equal in (True, False):
            free = paid.join(found, "psp_transaction_id", "left_anti").select("psp_transaction_id", "currency", sold_on, "paid")
            unsold = unpaid.join(found, "transaction_id", "left_anti")
            if equal:
                pairs = _equal_amounts(free, unsold).select("psp_transaction_id", "transaction_id", F.lit(0.0).alias("amount_difference"))
            else:
                pairs = _near_amounts(free, unsold, tolerance, f"{work_dir}/near-{gap}")
            pairs = replace_table(pairs.withColumn("day_gap", F.lit(gap)), f"{work_dir}/{'equal' if equal else 'near'}-{gap}")
            found = found.unionByName(pairs)
    return found.select("psp_transaction_id", "transaction_id", "day_gap", "amount_difference")


def refund_and_chargeback_report(reversals: DataFrame, payments: DataFrame, ledger: DataFrame) -> DataFrame:
    """Money given back per day, currency and kind, for payments of sales in ``ledger``.

    Repeated rows of a reversal, a payment or a sale count once; the payment's own status does not matter.
    """
    given_back = reversals.where(F.col("status").isin("REFUNDED", "CHARGEBACK")).dropDuplicates(["reversal_id"])
    paid = payments.select("psp_transaction_id", F.col("original_transaction_id").alias("transaction_id")).distinct()
    known = paid.join(ledger.select("transaction_id"), "transaction_id", "left_semi")
    day = F.col("reversal_timestamp").cast("date").alias("day")
    return given_back.join(known, "psp_transaction_id").groupBy(day, F.col("reversal_currency").alias("currency"), "status").agg(
        F.count_distinct("transaction_id").alias("sales"),
        F.count("*").alias("reversals"),
        exact_total("reversal_amount").alias("amount"),
    )


REFUND_AND_CHARGEBACK_REPORT_SQL = """
with back as (select distinct * from psp_reversals where status in ('REFUNDED', 'CHARGEBACK')),
paid as (
  select distinct psp_transaction_id as id, original_transaction_id as sale from psp_transactions
  where psp_transaction_id not like 'PSP_NOMATCH%'
    and original_transaction_id in (
      select transaction_id from raw_transactions where transaction_id is not null
      union select transaction_id from transaction_increments where transaction_id is not null)
)
select cast(reversal_timestamp as date) as day, reversal_currency as currency, status, count(distinct sale) as sales,
       count(*) as reversals, cast(sum(cast(reversal_amount as decimal(28,6))) as double) as amount
from back join paid on back.psp_transaction_id = paid.id group by 1, 2, 3
"""

# Reference SQL of the daily status report, for DuckDB over the raw payments.
PAYMENT_STATUS_DAILY_SQL = f"""
with p as ({STAGE_PAYMENTS_SQL}), d as (
  select cast(psp_timestamp as date) as day, status, count(*) as payments, sum(psp_amount) as amount
  from p group by 1, 2
)
select day, status, payments, payments / sum(payments) over (partition by day) as share, amount from d
"""

PAYMENT_METHOD_FAILURE_RATES_SQL = f"""
with s as (
  select * from raw_transactions where transaction_id is not null and transaction_date is not null
), p as ({STAGE_PAYMENTS_SQL})
select cast(date_trunc('month', s.transaction_date) as date) as month, s.payment_method,
       count(*) as payments, count(*) filter (where p.status = 'FAILED') as failed,
       count(*) filter (where p.status = 'CANCELLED') as cancelled,
       count(*) filter (where p.status = 'FAILED') / count(*) as failure_rate
from s join p on p.original_transaction_id = s.transaction_id group by 1, 2
"""

UNSETTLED_SALES_AGING_SQL = f"""
with s as (select * from raw_transactions where transaction_id is not null),
p as (select original_transaction_id from ({STAGE_PAYMENTS_SQL}) staged where status = 'SUCCESS'),
u as (select * from s where not exists (select 1 from p where p.original_transaction_id = s.transaction_id)),
a as (select currency, amount, date_diff('day', transaction_date, date '2025-07-15') as age from u)
select case when age is null then null when age < 0 then 'future' when age <= 7 then '0-7'
            when age <= 30 then '8-30' when age <= 90 then '31-90' else 'over_90' end as age_bucket,
       currency, count(*) as sales, sum(amount) as amount
from a group by 1, 2
"""

DAILY_LEDGER_DIFFERENCE_SQL = f"""
with s as (select * from raw_transactions where transaction_id is not null),
p as (select original_transaction_id, psp_amount, psp_currency from ({STAGE_PAYMENTS_SQL}) sp where status = 'SUCCESS'),
g as (select game_id as game_key from game_metadata),
r as (select "date" as rate_date, currency_from, rate from ({STAGE_RATES_SQL}) sr where currency_to = 'PLN'),
k as (
  select s.*, p.psp_amount, p.psp_currency from s
  join p on s.transaction_id = p.original_transaction_id join g on s.game_id = g.game_key
),
a as (
  select k.*, k.amount * case when k.currency = 'PLN' then 1 else r.rate end as amount_pln
  from k left join r on k.transaction_date = r.rate_date and k.currency = r.currency_from
),
b as (
  select a.transaction_date, a.amount_pln,
         case when a.psp_currency = 'PLN' then cast(a.psp_amount as double)
              else cast(a.psp_amount as double) * r2.rate end as psp_pln
  from a left join r r2
    on a.transaction_date = r2.rate_date and a.psp_currency = r2.currency_from and a.psp_currency != 'PLN'
),
t as (
  select transaction_date, count(*) as pairs,
         sum(cast(amount_pln as decimal(28,6))) filter (where amount_pln is not null and psp_pln is not null) as store,
         sum(cast(psp_pln as decimal(28,6))) filter (where amount_pln is not null and psp_pln is not null) as psp,
         count(*) filter (where amount_pln is null or psp_pln is null) as unconverted
  from b group by 1
)
select transaction_date, pairs, cast(store as double) as store_revenue_pln, cast(psp as double) as psp_revenue_pln,
       cast(psp - store as double) as difference_pln, unconverted
from t
"""
