"""Revenue facts and reports over settled sales.

All money totals are exact sums (see ``functions.money``). Group-bys on low-cardinality keys
(genre, product type, payment method, month) aggregate partially before the shuffle, so a hot
product or genre only ever sends one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.dates import is_weekend, month_start
from ledgerlake.functions.money import exact_sum, exact_total
from ledgerlake.operators.ordering import number_rows
from ledgerlake.operators.settlement import attach_games, over_settled_sql
from ledgerlake.sources.schemas import DAILY_REVENUE_KEYS

# The store's product groups: which product types each group holds.
PRODUCT_GROUPS = {
    "core_pc_products": ["Game", "Bundle"],
    "core_online_products": ["Subscription"],
    "addon_products": ["In-game Item", "Expansion", "DLC"],
}


def with_dimension_genre(settled: DataFrame, games: DataFrame) -> DataFrame:
    """Settled rows joined again to the dimension (left); genre and title come from it."""
    dim = games.select("game_key", F.col("genre").alias("_genre"), F.col("game_title").alias("_title"))
    joined = settled.join(dim, settled["game_id"] == dim["game_key"], "left")
    return joined.drop("genre", "game_title", "game_key").withColumnsRenamed({"_genre": "genre", "_title": "game_title"})


def per_catalogue_entry(sums: DataFrame, games: DataFrame) -> DataFrame:
    """Sums per game, once for each settled catalogue row of the game, with title and genre from the dimension.

    Summing before these joins leaves a much sold game a few rows instead of all its sales.
    """
    return with_dimension_genre(attach_games(sums, games), games)


def sums_by_game(valued: DataFrame) -> DataFrame:
    """Exact PLN sums of valued sales per day, product type, payment method and game."""
    own = [key for key in DAILY_REVENUE_KEYS if key != "genre"]
    return valued.groupBy(*own, "game_id").agg(exact_sum("amount_pln").alias("_sum"))


def revenue_of_sums(sums: DataFrame, games: DataFrame) -> DataFrame:
    """Daily revenue from ``sums_by_game``, also of several parts of the sales put together."""
    total = F.sum("_sum").cast("double").alias("total_revenue_pln")
    return per_catalogue_entry(sums, games).groupBy(*DAILY_REVENUE_KEYS).agg(total)


def daily_revenue(valued: DataFrame, games: DataFrame) -> DataFrame:
    """PLN revenue of valued sales per day, product type, genre (from the dimension) and payment method."""
    return revenue_of_sums(sums_by_game(valued), games)


def sort_revenue(fact: DataFrame) -> DataFrame:
    """Daily revenue numbered in published order: ascending keys, NULLs last, binary text order."""
    return number_rows(fact, [F.col(k).asc_nulls_last() for k in DAILY_REVENUE_KEYS])


def sort_sales(settled: DataFrame) -> DataFrame:
    """Settled sales numbered by genre descending, NULL genres first; within a genre by sale id."""
    return number_rows(settled, [F.col("genre").desc_nulls_first(), F.col("transaction_id")])


def daily_revenue_by_release_cohort(settled: DataFrame) -> DataFrame:
    """Sales and PLN revenue per day and release year of the game; unreadable years form a group."""
    return settled.groupBy("transaction_date", F.year("release_date").alias("release_year")).agg(
        F.count("*").alias("sales"), exact_total("amount_pln").alias("revenue_pln")
    )


def product_group(product_type: str = "product_type") -> F.Column:
    """The product group of a product type, matched exactly; NULL outside every group."""
    expr = None
    for group, types in PRODUCT_GROUPS.items():
        cond = F.col(product_type).isin(*types)
        expr = F.when(cond, F.lit(group)) if expr is None else expr.when(cond, F.lit(group))
    return expr


def revenue_by_product_group(settled: DataFrame) -> DataFrame:
    """Daily PLN revenue and sale count per product group."""
    return (
        settled.withColumn("product_group", product_group())
        .groupBy("transaction_date", "product_group")
        .agg(exact_total("amount_pln").alias("revenue_pln"), F.count(F.lit(1)).alias("sales"))
    )


def monthly_revenue_by_genre(settled: DataFrame) -> DataFrame:
    """PLN revenue and sale count per genre (as carried) and calendar month."""
    return (
        settled.withColumn("month", month_start("transaction_date"))
        .groupBy("genre", "month")
        .agg(exact_total("amount_pln").alias("revenue_pln"), F.count(F.lit(1)).alias("sales"))
    )


def genre_revenue_yoy_monthly(monthly: DataFrame) -> DataFrame:
    """Each genre-month's revenue beside the same month a year earlier."""
    cur = monthly.where(F.col("month").isNotNull()).select("genre", "month", "revenue_pln")
    prev = cur.select(
        F.col("genre").alias("_g"),
        F.add_months("month", 12).alias("_m"),
        F.col("revenue_pln").alias("prev_year_revenue_pln"),
    )
    joined = cur.join(prev, cur["genre"].eqNullSafe(prev["_g"]) & (cur["month"] == prev["_m"]), "left")
    return joined.select(
        "genre",
        "month",
        "revenue_pln",
        "prev_year_revenue_pln",
        (F.try_divide(F.col("revenue_pln"), F.col("prev_year_revenue_pln")) - 1).alias("yoy_growth"),
    )


def revenue_by_currency_monthly(settled: DataFrame) -> DataFrame:
    """Monthly revenue per sale currency, in that currency and in PLN, with unconverted rows."""
    return (
        settled.where(F.col("transaction_date").isNotNull())
        .withColumn("month", month_start("transaction_date"))
        .groupBy("month", "currency")
        .agg(
            F.count(F.lit(1)).alias("sales"),
            exact_total("amount").alias("amount"),
            exact_total("amount_pln").alias("revenue_pln"),
            F.count_if(F.col("amount_pln").isNull()).alias("unconverted"),
        )
    )


def payment_method_mix_monthly(settled: DataFrame) -> DataFrame:
    """Monthly revenue per payment method and its share of the month."""
    per = (
        settled.where(F.col("transaction_date").isNotNull())
        .withColumn("month", month_start("transaction_date"))
        .groupBy("month", "payment_method")
        .agg(F.count(F.lit(1)).alias("sales"), F.sum(F.col("amount_pln").cast("decimal(28,6)")).alias("_rev"))
    )
    month_total = per.groupBy(F.col("month").alias("_month")).agg(F.sum("_rev").alias("_month_rev"))
    joined = per.join(month_total, per["month"] == month_total["_month"], "left")
    return joined.select(
        "month",
        "payment_method",
        "sales",
        F.col("_rev").cast("double").alias("revenue_pln"),
        F.try_divide(F.col("_rev").cast("double"), F.col("_month_rev").cast("double")).alias("share"),
    )


def unconverted_revenue_exposure(settled: DataFrame) -> DataFrame:
    """Settled sales with no PLN value, per day and currency."""
    return (
        settled.where(F.col("amount_pln").isNull())
        .groupBy("transaction_date", "currency")
        .agg(F.count(F.lit(1)).alias("sales"), exact_total("amount").alias("amount"))
        .withColumn("weekend", is_weekend("transaction_date"))
    )


def revenue_by_game(settled: DataFrame) -> DataFrame:
    """Sales, buyers, revenue and first and last day per game."""
    return settled.groupBy("game_id").agg(
        F.count(F.lit(1)).alias("sales"),
        F.count_distinct("user_id").alias("buyers"),
        exact_total("amount_pln").alias("revenue_pln"),
        F.min("transaction_date").alias("first_date"),
        F.max("transaction_date").alias("last_date"),
    )


def top_games_by_revenue(settled: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest-revenue games of each genre (as carried)."""
    per_game = settled.groupBy("genre", "game_id").agg(exact_total("amount_pln").alias("revenue_pln"))
    w = Window.partitionBy("genre").orderBy(F.col("revenue_pln").desc_nulls_last(), F.col("game_id").asc_nulls_last())
    return (
        per_game.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("genre", "rank", "game_id", "revenue_pln")
    )


def rolling_28d_revenue_by_genre(settled: DataFrame, days: int = 28) -> DataFrame:
    """Trailing ``days``-day revenue per genre for every calendar day of the sales span."""
    daily = (
        settled.where(F.col("transaction_date").isNotNull())
        .groupBy("genre", F.col("transaction_date").alias("day"))
        .agg(F.sum(F.col("amount_pln").cast("decimal(28,6)")).alias("_rev"), F.count(F.lit(1)).alias("_n"))
    )
    first_day = daily.agg(F.min("day")).scalar()
    last_day = daily.agg(F.max("day")).scalar()
    # Each genre gets its own dense calendar, generated in place rather than joined.
    grid = daily.select("genre").distinct().select("genre", F.explode(F.sequence(first_day, last_day)).alias("day"))
    g, d = grid.alias("g"), daily.alias("d")
    filled = g.join(d, F.col("g.genre").eqNullSafe(F.col("d.genre")) & (F.col("g.day") == F.col("d.day")), "left").select(
        F.col("g.genre").alias("genre"), F.col("g.day").alias("day"), F.col("d._rev").alias("_rev"), F.col("d._n").alias("_n")
    )
    w = Window.partitionBy("genre").orderBy("day").rowsBetween(-(days - 1), 0)
    return filled.select(
        "genre",
        "day",
        F.coalesce(F.sum("_rev").over(w).cast("double"), F.lit(0.0)).alias("revenue_28d"),
        F.coalesce(F.sum("_n").over(w), F.lit(0)).cast("bigint").alias("sales_28d"),
    )


def daily_revenue_sql(ledger: str = "raw_transactions", where: str = "true") -> str:
    """Reference SQL of the daily revenue aggregate over a ledger relation and a date filter."""
    return f"""
with s as (
  select transaction_id, user_id, game_id, transaction_date, amount, currency, payment_method,
         product_type
  from {ledger} where transaction_id is not null
), p as (
  select original_transaction_id from psp_transactions
  where psp_transaction_id not like 'PSP_NOMATCH%' and status = 'SUCCESS'
), g as (
  select game_id as game_key, genre from game_metadata
), r as (
  select "date" as rate_date, currency_from, cast(cast(rate as varchar) as decimal(10,4)) as rate
  from exchange_rates where "date" is not null and currency_to = 'PLN'
), settled as (
  select s.transaction_date, s.product_type, s.payment_method, s.game_id,
         s.amount * case when s.currency = 'PLN' then 1 else r.rate end as amount_pln
  from s
  join p on s.transaction_id = p.original_transaction_id
  join g on s.game_id = g.game_key
  left join r on s.transaction_date = r.rate_date and s.currency = r.currency_from
  where {where}
)
select settled.transaction_date, settled.product_type, g.genre, settled.payment_method,
       cast(sum(cast(amount_pln as decimal(28,6))) as double) as total_revenue_pln
from settled left join g on settled.game_id = g.game_key
group by 1, 2, 3, 4
"""


DAILY_REVENUE_SQL = daily_revenue_sql()

# Reference SQL of the reports above, for DuckDB over the raw tables.
MONTHLY_REVENUE_BY_GENRE_SQL = over_settled_sql("""
select genre, cast(date_trunc('month', transaction_date) as date) as month,
       cast(sum(cast(amount_pln as decimal(28,6))) as double) as revenue_pln, count(*) as sales
from settled group by 1, 2
""")

REVENUE_BY_PRODUCT_GROUP_SQL = over_settled_sql("""
select transaction_date,
       case when product_type in ('Game', 'Bundle') then 'core_pc_products'
            when product_type = 'Subscription' then 'core_online_products'
            when product_type in ('In-game Item', 'Expansion', 'DLC') then 'addon_products' end as product_group,
       cast(sum(cast(amount_pln as decimal(28,6))) as double) as revenue_pln, count(*) as sales
from settled group by 1, 2
""")

UNCONVERTED_REVENUE_EXPOSURE_SQL = over_settled_sql("""
select transaction_date, currency, count(*) as sales, sum(amount) as amount,
       dayofweek(transaction_date) in (0, 6) as weekend
from settled where amount_pln is null group by 1, 2
""")

REVENUE_BY_GAME_SQL = over_settled_sql("""
select game_id, count(*) as sales, count(distinct user_id) as buyers,
       cast(sum(cast(amount_pln as decimal(28,6))) as double) as revenue_pln,
       min(transaction_date) as first_date, max(transaction_date) as last_date
from settled group by game_id
""")

PAYMENT_METHOD_MIX_MONTHLY_SQL = over_settled_sql("""
, m as (
  select cast(date_trunc('month', transaction_date) as date) as month, payment_method, count(*) as sales,
         cast(sum(cast(amount_pln as decimal(28,6))) as double) as revenue_pln
  from settled where transaction_date is not null group by 1, 2
)
select month, payment_method, sales, revenue_pln,
       revenue_pln / nullif(sum(revenue_pln) over (partition by month), 0) as share
from m
""")

TOP_GAMES_BY_REVENUE_SQL = over_settled_sql("""
, r as (
  select genre, game_id, cast(sum(cast(amount_pln as decimal(28,6))) as double) as revenue_pln
  from settled group by 1, 2
), k as (
  select genre,
         cast(row_number() over (partition by genre order by revenue_pln desc nulls last, game_id asc nulls last) as int) as rank,
         game_id, revenue_pln
  from r
)
select genre, rank, game_id, revenue_pln from k where rank <= 10
""")

ROLLING_28D_REVENUE_BY_GENRE_SQL = over_settled_sql("""
, b as (select genre, transaction_date, amount_pln from settled where transaction_date is not null),
span as (select min(transaction_date) as lo, max(transaction_date) as hi from b),
days as (
  select cast(unnest(generate_series(cast(lo as timestamp), cast(hi as timestamp), interval 1 day)) as date) as day
  from span
),
grid as (select g.genre, d.day from (select distinct genre from b) g cross join days d)
select grid.genre, grid.day,
       coalesce(cast(sum(cast(b.amount_pln as decimal(28,6))) as double), 0.0) as revenue_28d,
       count(b.transaction_date) as sales_28d
from grid left join b
  on grid.genre is not distinct from b.genre and b.transaction_date between grid.day - 27 and grid.day
group by 1, 2
""")

REVENUE_BY_CURRENCY_MONTHLY_SQL = over_settled_sql("""
select cast(date_trunc('month', transaction_date) as date) as month, currency, count(*) as sales,
       sum(amount) as amount, cast(sum(cast(amount_pln as decimal(28,6))) as double) as revenue_pln,
       count(*) filter (where amount_pln is null) as unconverted
from settled where transaction_date is not null group by 1, 2
""")

GENRE_REVENUE_YOY_MONTHLY_SQL = over_settled_sql("""
, m as (
  select genre, cast(date_trunc('month', transaction_date) as date) as month,
         cast(sum(cast(amount_pln as decimal(28,6))) as double) as revenue_pln
  from settled group by 1, 2
)
select a.genre, a.month, a.revenue_pln, b.revenue_pln as prev_year_revenue_pln,
       a.revenue_pln / nullif(b.revenue_pln, 0) - 1 as yoy_growth
from m a left join m b
  on a.genre is not distinct from b.genre and b.month = cast(a.month - interval 12 month as date)
where a.month is not null
""")

DAILY_REVENUE_BY_RELEASE_COHORT_SQL = over_settled_sql("""
select transaction_date, year(release_date) as release_year, count(*) as sales,
       cast(sum(cast(amount_pln as decimal(28,6))) as double) as revenue_pln
from settled group by all
""")
