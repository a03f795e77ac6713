"""Games that buyers take together on one day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.operators.settlement import over_settled_sql, successful_payment_refs

BASKET = ["user_id", "transaction_date"]
# Games of a basket that are paired by one row; larger baskets are divided.
BLOCK_GAMES = 100


def baskets(sales: DataFrame, payments: DataFrame, games: DataFrame) -> DataFrame:
    """The different known games of confirmed sales by buyer and day."""
    paid = sales.dropna(subset=[*BASKET, "game_id"]).join(successful_payment_refs(payments), "transaction_id", "left_semi")
    known = games.select(F.col("game_key").alias("game_id"))
    return paid.select(*BASKET, "game_id").distinct().join(known, "game_id", "left_semi")


def pair_counts(items: DataFrame) -> DataFrame:
    """``low``, ``high`` and ``baskets``: in how many baskets two games are together, each pair once.

    A basket is divided into blocks of about ``BLOCK_GAMES`` games. Every two blocks of a large one are paired by a row of its own, and
    these rows are dealt to all tasks, so that one huge basket holds up none.
    """
    sizes = items.groupBy(*BASKET).agg(F.ceil(F.count("*") / BLOCK_GAMES).alias("blocks"))
    block = F.pmod(F.xxhash64("game_id"), F.col("blocks")).alias("block")
    blocks = items.join(sizes, BASKET).groupBy(*BASKET, "blocks", block).agg(F.collect_list("game_id").alias("own"))
    small = blocks.where("blocks = 1").select("own", F.col("own").alias("others"))
    large = blocks.where("blocks > 1")
    others = large.select(*BASKET, F.col("block").alias("other_block"), F.col("own").alias("others"))
    crossed = large.join(others, BASKET).where("block <= other_block").repartition(*BASKET, "block", "other_block")
    crossed = crossed.select("own", F.when(F.col("block") == F.col("other_block"), F.col("own")).otherwise(F.col("others")).alias("others"), "block", "other_block")
    within = small.union(crossed.where("block = other_block").select("own", "others"))
    pairs = within.select(F.explode("own").alias("a"), "others").select("a", F.explode("others").alias("b")).where("a < b")
    between = crossed.where("block < other_block").select(F.explode("own").alias("a"), "others").select("a", F.explode("others").alias("b"))
    both = pairs.union(between).select(F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high"))
    return both.groupBy("low", "high").agg(F.count("*").alias("baskets"))


def games_bought_together(items: DataFrame, k: int = 10) -> DataFrame:
    """For every game the ``k`` games in most baskets with it, and their share of all its baskets."""
    pairs = pair_counts(items)
    directed = pairs.select(F.col("low").alias("game_id"), F.col("high").alias("other_game_id"), "baskets").union(pairs.select("high", "low", "baskets"))
    place = F.row_number().over(Window.partitionBy("game_id").orderBy(F.desc("baskets"), "other_game_id"))
    best = directed.withColumn("rank", place).where(F.col("rank") <= k)
    totals = items.groupBy("game_id").agg(F.count("*").alias("total"))
    share = (F.col("baskets") / F.col("total")).alias("share")
    return best.join(totals, "game_id").select("game_id", "rank", "other_game_id", "baskets", share)


GAMES_BOUGHT_TOGETHER_SQL = over_settled_sql("""
, items as (
  select distinct user_id, transaction_date, game_id from settled
  where user_id is not null and transaction_date is not null and game_id is not null
), counted as (
  select a.game_id, b.game_id as other_game_id, count(*) as baskets
  from items a join items b using (user_id, transaction_date)
  where a.game_id <> b.game_id group by all
), ranked as (
  select *, row_number() over (partition by game_id order by baskets desc, other_game_id) as place from counted
)
select game_id, place::int as rank, other_game_id, baskets, baskets / (select count(*) from items i where i.game_id = r.game_id) as share
from ranked r where place <= 10
""")
