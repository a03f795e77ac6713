"""Buyer reports over settled sales.

A few heavy buyers carry a visible share of all sales, so every per-buyer step first collapses
rows to one per (buyer, day) or (buyer, month) with a partial aggregation. After that a buyer
contributes at most a calendar's worth of rows to any shuffle, however much they buy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.dates import month_start, months_between_calendar
from ledgerlake.functions.money import EXACT_SUM_TYPE, exact_total
from ledgerlake.operators.settlement import over_settled_sql

# Registers of a distinct-count sketch, as a power of two: the error stays below 2 %.
SKETCH_BITS = 14


def user_lifetime_value(settled: DataFrame) -> DataFrame:
    """Purchases, revenue, first and last day and distinct games per buyer."""
    return settled.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("purchases"),
        exact_total("amount_pln").alias("revenue_pln"),
        F.min("transaction_date").alias("first_date"),
        F.max("transaction_date").alias("last_date"),
        F.count_distinct("game_id").alias("games"),
    )


def _buyer_rows(settled: DataFrame) -> DataFrame:
    return settled.where(F.col("user_id").isNotNull() & F.col("transaction_date").isNotNull())


def user_monthly_cohorts(settled: DataFrame) -> DataFrame:
    """Active buyers and revenue per cohort month and months since the cohort month."""
    monthly = _buyer_rows(settled).groupBy("user_id", month_start("transaction_date").alias("month")).agg(
        F.sum(F.col("amount_pln").cast(EXACT_SUM_TYPE)).alias("_rev")
    )
    # A buyer's rows here are one per active month, so the per-buyer window stays small even for
    # the heaviest buyer, and settled sales are computed once instead of twice for a self-join.
    joined = monthly.withColumn("cohort_month", F.min("month").over(Window.partitionBy("user_id")))
    return joined.groupBy("cohort_month", months_between_calendar("month", "cohort_month").alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_users"), F.sum("_rev").cast("double").alias("revenue_pln")
    )


def first_purchase_mix(settled: DataFrame) -> DataFrame:
    """Product types bought on each buyer's first purchase day."""
    daily = _buyer_rows(settled).groupBy("user_id", "transaction_date", "product_type").agg(
        F.sum(F.col("amount_pln").cast(EXACT_SUM_TYPE)).alias("_rev")
    )
    first = daily.groupBy("user_id").agg(F.min("transaction_date").alias("_first"))
    on_first = daily.join(first, "user_id").where(F.col("transaction_date") == F.col("_first"))
    return on_first.groupBy("product_type").agg(
        F.count(F.lit(1)).alias("users"), F.sum("_rev").cast("double").alias("first_day_revenue_pln")
    )


def repeat_purchase_gaps(settled: DataFrame) -> DataFrame:
    """How often each gap in days between a buyer's consecutive purchase days occurs."""
    days = _buyer_rows(settled).select("user_id", "transaction_date").distinct()
    w = Window.partitionBy("user_id").orderBy("transaction_date")
    gaps = days.select("user_id", F.datediff("transaction_date", F.lag("transaction_date").over(w)).alias("gap_days"))
    return (
        gaps.where(F.col("gap_days").isNotNull())
        .groupBy(F.col("gap_days").cast("int").alias("gap_days"))
        .agg(F.count(F.lit(1)).alias("pairs"), F.count_distinct("user_id").alias("users"))
    )


def genre_cross_purchase(settled: DataFrame) -> DataFrame:
    """Buyers of both genres, for every pair of genres some buyer bought.

    A buyer's genre set is bounded by the genre list, so the pairs built from it are too.
    """
    sets = (
        settled.where(F.col("user_id").isNotNull() & F.col("genre").isNotNull())
        .select("user_id", "genre")
        .distinct()
        .groupBy("user_id")
        .agg(F.array_sort(F.collect_list("genre")).alias("_g"))
    )
    idx = F.sequence(F.lit(0), F.size("_g") - 1)
    pairs = F.flatten(
        F.transform(
            idx,
            lambda i: F.transform(
                F.filter(idx, lambda j: j > i), lambda j: F.struct(F.col("_g")[i].alias("genre_a"), F.col("_g")[j].alias("genre_b"))
            ),
        )
    )
    exploded = sets.where(F.size("_g") >= 2).select(F.explode(pairs).alias("p"))
    return exploded.groupBy(F.col("p.genre_a").alias("genre_a"), F.col("p.genre_b").alias("genre_b")).agg(
        F.count(F.lit(1)).alias("users")
    )


def approx_distinct_buyers(settled: DataFrame, sketch_bits: int = SKETCH_BITS) -> DataFrame:
    """Sales and approximate distinct buyers per genre and month."""
    return (
        settled.where(F.col("transaction_date").isNotNull())
        .groupBy("genre", month_start("transaction_date").alias("month"))
        .agg(F.count(F.lit(1)).alias("sales"), F.hll_sketch_estimate(F.hll_sketch_agg("user_id", sketch_bits)).alias("buyers"))
    )


def game_lifecycle_revenue(settled: DataFrame) -> DataFrame:
    """Sales and revenue per genre by months since the game's release."""
    rows = settled.where(F.col("release_date").isNotNull() & F.col("transaction_date").isNotNull())
    return rows.groupBy("genre", months_between_calendar("transaction_date", "release_date").alias("months_since_release")).agg(
        F.count(F.lit(1)).alias("sales"), exact_total("amount_pln").alias("revenue_pln")
    )


# Reference SQL of the buyer report, for DuckDB over the raw tables.
USER_LIFETIME_VALUE_SQL = over_settled_sql("""
select user_id, count(*) as purchases, cast(sum(cast(amount_pln as decimal(28,6))) as double) as revenue_pln,
       min(transaction_date) as first_date, max(transaction_date) as last_date,
       count(distinct game_id) as games
from settled group by user_id
""")

USER_MONTHLY_COHORTS_SQL = over_settled_sql("""
, b as (
  select user_id, cast(date_trunc('month', transaction_date) as date) as month, amount_pln
  from settled where user_id is not null and transaction_date is not null
), c as (
  select user_id, min(month) as cohort_month from b group by 1
)
select c.cohort_month, cast(date_diff('month', c.cohort_month, b.month) as int) as months_since,
       count(distinct b.user_id) as active_users,
       cast(sum(cast(b.amount_pln as decimal(28,6))) as double) as revenue_pln
from b join c on b.user_id = c.user_id group by 1, 2
""")

FIRST_PURCHASE_MIX_SQL = over_settled_sql("""
, b as (select * from settled where user_id is not null and transaction_date is not null),
f as (select user_id, min(transaction_date) as first_day from b group by 1)
select b.product_type, count(distinct b.user_id) as users,
       cast(sum(cast(b.amount_pln as decimal(28,6))) as double) as first_day_revenue_pln
from b join f on b.user_id = f.user_id and b.transaction_date = f.first_day group by 1
""")

REPEAT_PURCHASE_GAPS_SQL = over_settled_sql("""
, d as (
  select distinct user_id, transaction_date from settled
  where user_id is not null and transaction_date is not null
), g as (
  select user_id,
         date_diff('day', lag(transaction_date) over (partition by user_id order by transaction_date),
                   transaction_date) as gap
  from d
)
select cast(gap as int) as gap_days, count(*) as pairs, count(distinct user_id) as users
from g where gap is not null group by 1
""")

GENRE_CROSS_PURCHASE_SQL = over_settled_sql("""
, g as (select distinct user_id, genre from settled where user_id is not null and genre is not null)
select a.genre as genre_a, b.genre as genre_b, count(*) as users
from g a join g b on a.user_id = b.user_id and a.genre < b.genre group by 1, 2
""")

GAME_LIFECYCLE_REVENUE_SQL = over_settled_sql("""
select genre,
       cast((year(transaction_date) - year(release_date)) * 12 + month(transaction_date) - month(release_date) as int)
         as months_since_release,
       count(*) as sales, cast(sum(cast(amount_pln as decimal(28,6))) as double) as revenue_pln
from settled where release_date is not null and transaction_date is not null group by 1, 2
""")
