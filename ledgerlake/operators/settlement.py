"""Settled sales: store sales the provider confirmed, valued in the base currency.

The one large join is sales against successful payments on the sale id; it is a shuffle join on
both sides. The catalogue and the rate table are joined as small sides when their size check
passes. The rate table is bounded by calendar days times currency pairs, whatever the volume of
sales.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.money import BASE_CURRENCY, convert_currency

SUCCESS = "SUCCESS"

SETTLED_COLUMNS = [
    "transaction_id",
    "user_id",
    "game_id",
    "genre",
    "game_title",
    "transaction_date",
    "amount",
    "currency",
    "payment_method",
    "product_type",
    "amount_pln",
    "release_date",
]


def successful_payment_refs(payments: DataFrame, status: str = SUCCESS) -> DataFrame:
    """One row per successful staged payment, holding only the sale id it references."""
    return payments.where(F.col("status") == F.lit(status)).select(
        F.col("original_transaction_id").alias("transaction_id")
    )


def attach_games(sales: DataFrame, games: DataFrame, how: str = "inner") -> DataFrame:
    """Join catalogue title, genre and release day on ``game_id = game_key``; repeats multiply."""
    dim = games.select("game_key", "game_title", "genre", "release_date")
    return sales.join(dim, sales["game_id"] == dim["game_key"], how).drop("game_key")


def base_rates(rates: DataFrame, base: str = BASE_CURRENCY) -> DataFrame:
    """Staged rates into the base currency as (rate_date, currency_from, rate)."""
    return rates.where(F.col("currency_to") == F.lit(base)).select(
        F.col("date").alias("rate_date"), "currency_from", "rate"
    )


def attach_daily_rate(sales: DataFrame, rates: DataFrame, base: str = BASE_CURRENCY) -> DataFrame:
    """Left join the rate of the sale's own day and currency, then value it in ``base``."""
    r = base_rates(rates, base)
    cond = (sales["transaction_date"] == r["rate_date"]) & (sales["currency"] == r["currency_from"])
    joined = sales.join(r, cond, "left")
    return joined.withColumn("amount_pln", convert_currency("amount", "currency", "rate", base))


def valued_sales(
    sales: DataFrame, payments: DataFrame, rates: DataFrame, base: str = BASE_CURRENCY, status: str = SUCCESS
) -> DataFrame:
    """One row per (sale, successful payment, same-day rate), valued in ``base``, of any game."""
    return attach_daily_rate(sales.join(successful_payment_refs(payments, status), "transaction_id", "inner"), rates, base)


def settled_sales(
    sales: DataFrame,
    payments: DataFrame,
    rates: DataFrame,
    games: DataFrame,
    base: str = BASE_CURRENCY,
    status: str = SUCCESS,
) -> DataFrame:
    """One row per (sale, successful payment, catalogue row, same-day rate) combination."""
    return attach_games(valued_sales(sales, payments, rates, base, status), games).select(*SETTLED_COLUMNS)


def settled_sales_single_payment(
    sales: DataFrame,
    payments: DataFrame,
    rates: DataFrame,
    games: DataFrame,
    base: str = BASE_CURRENCY,
    status: str = SUCCESS,
) -> DataFrame:
    """As ``settled_sales`` but a sale row counts once however many successful payments it has."""
    paid = sales.join(successful_payment_refs(payments, status), "transaction_id", "left_semi")
    known = attach_games(paid, games, "inner")
    return attach_daily_rate(known, rates, base).select(*SETTLED_COLUMNS)


def rate_calendar(rates: DataFrame, base: str = BASE_CURRENCY) -> tuple[DataFrame, DataFrame]:
    """For each currency and day of its rate span, the latest rate day on or before it.

    Returns ``(span, calendar)``: span holds each currency's first and last rate day; calendar
    maps (currency_from, day) to rate_date. Both grow with days times currencies only.
    """
    days = base_rates(rates, base).select("currency_from", "rate_date").distinct()
    span = days.groupBy("currency_from").agg(
        F.min("rate_date").alias("first_rate_date"), F.max("rate_date").alias("last_rate_date")
    )
    every_day = span.select(
        "currency_from", F.explode(F.sequence("first_rate_date", "last_rate_date")).alias("day")
    )
    marked = every_day.join(
        days.withColumnRenamed("rate_date", "day").withColumn("rate_date", F.col("day")),
        ["currency_from", "day"],
        "left",
    )
    w = Window.partitionBy("currency_from").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    calendar = marked.select("currency_from", "day", F.last("rate_date", ignorenulls=True).over(w).alias("rate_date"))
    return span, calendar


def attach_carried_rate(sales: DataFrame, rates: DataFrame, base: str = BASE_CURRENCY) -> DataFrame:
    """Value non-base sales at the latest rate dated on or before the sale day."""
    span, calendar = rate_calendar(rates, base)
    cols = sales.columns
    is_base = F.col("currency") == F.lit(base)
    in_base = sales.where(is_base).select(
        *cols, F.col("amount").alias("amount_pln"), F.lit(None).cast("date").alias("rate_date")
    )
    foreign = sales.where(~is_base | F.col("currency").isNull()).alias("s")
    sp = span.alias("sp")
    looked = foreign.join(sp, F.col("s.currency") == F.col("sp.currency_from"), "left").select(
        *[F.col(f"s.{c}").alias(c) for c in cols],
        # least() skips NULLs, and an undated sale has no rate.
        F.when(F.col("s.transaction_date").isNotNull(), F.least("s.transaction_date", "sp.last_rate_date")).alias("_lookup_day"),
    ).alias("l")
    cal = calendar.alias("c")
    dated = looked.join(
        cal, (F.col("l.currency") == F.col("c.currency_from")) & (F.col("l._lookup_day") == F.col("c.day")), "left"
    ).select(*[F.col(f"l.{c}").alias(c) for c in cols], F.col("c.rate_date").alias("rate_date")).alias("d")
    r = base_rates(rates, base).alias("r")
    valued = dated.join(
        r, (F.col("d.currency") == F.col("r.currency_from")) & (F.col("d.rate_date") == F.col("r.rate_date")), "left"
    ).select(
        *[F.col(f"d.{c}").alias(c) for c in cols],
        (F.col("d.amount") * F.col("r.rate")).alias("amount_pln"),
        F.col("d.rate_date").alias("rate_date"),
    )
    return in_base.unionByName(valued)


def settled_sales_carry_forward_rate(
    sales: DataFrame,
    payments: DataFrame,
    rates: DataFrame,
    games: DataFrame,
    base: str = BASE_CURRENCY,
    status: str = SUCCESS,
) -> DataFrame:
    """Settled sales valued at the last known rate when the sale day has none."""
    paid = sales.join(successful_payment_refs(payments, status), "transaction_id", "inner")
    known = attach_games(paid, games, "inner")
    return attach_carried_rate(known, rates, base).select(*SETTLED_COLUMNS, "rate_date")


def settled_increments(
    increments: DataFrame, payments: DataFrame, rates: DataFrame, games: DataFrame, status: str = SUCCESS
) -> DataFrame:
    """Settled sales of the later batches alone, each with the batch it came in."""
    sales = increments.where(F.col("transaction_id").isNotNull())
    paid = sales.join(successful_payment_refs(payments, status), "transaction_id", "inner")
    return attach_daily_rate(attach_games(paid, games, "inner"), rates).select("batch_id", *SETTLED_COLUMNS)


SETTLED_SALES_SQL = """
with s as (
  select * from raw_transactions where transaction_id is not null
), p as (
  select original_transaction_id from psp_transactions
  where psp_transaction_id not like 'PSP_NOMATCH%' and status = 'SUCCESS'
), g as (
  select game_id as game_key, game_title, genre,
         case when regexp_full_match(release_date, '[0-9]{2}-[0-9]{2}-[0-9]{4}')
              then try_strptime(release_date, '%d-%m-%Y')::date end as release_date
  from game_metadata
), r as (
  select "date" as rate_date, currency_from, cast(cast(rate as varchar) as decimal(10,4)) as rate
  from exchange_rates where "date" is not null and currency_to = 'PLN'
)
select s.transaction_id, s.user_id, s.game_id, g.genre, g.game_title, s.transaction_date,
       s.amount, s.currency, s.payment_method, s.product_type,
       s.amount * case when s.currency = 'PLN' then 1 else r.rate end as amount_pln,
       g.release_date
from s
join p on s.transaction_id = p.original_transaction_id
join g on s.game_id = g.game_key
left join r on s.transaction_date = r.rate_date and s.currency = r.currency_from
"""


def over_settled_sql(body: str) -> str:
    """Reference SQL of a report over settled sales: ``body`` reads the relation ``settled``."""
    return f"with settled as ({SETTLED_SALES_SQL})\n{body}"


SETTLED_INCREMENTS_SQL = SETTLED_SALES_SQL.replace("from raw_transactions", "from transaction_increments").replace(
    "select s.transaction_id", "select s.batch_id, s.transaction_id"
)

# As SETTLED_SALES_SQL, with each referenced sale id taken once however many payments it has.
SETTLED_SALES_SINGLE_PAYMENT_SQL = SETTLED_SALES_SQL.replace(
    "select original_transaction_id from psp_transactions", "select distinct original_transaction_id from psp_transactions"
)
