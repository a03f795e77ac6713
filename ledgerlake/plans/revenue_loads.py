"""Loads of the daily revenue table: first build, batch increments, look-back, upsert, rebuild.

Each function takes the folder of a store export and the path of the target table. Loads are
journaled (see ``operators.incremental``), so calling one again with the same batch changes
nothing, and a load stopped part-way resumes where it stopped.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators import incremental, revenue
from ledgerlake.plans.inputs import Inputs
from ledgerlake.sources import sinks
from ledgerlake.sources.schemas import DAILY_REVENUE


def batch_ids(i: Inputs) -> list[int]:
    """The later sales batches that have arrived, in load order."""
    return [r[0] for r in i.increments().select("batch_id").distinct().orderBy("batch_id").collect()]


def revenue_after(i: Inputs, ledger: DataFrame | None, after: dt.date | None) -> DataFrame:
    """Daily revenue of the settled sales of ``ledger`` dated strictly after ``after``."""
    valued = i.valued(ledger)
    if after is not None:
        valued = valued.where(F.col("transaction_date") > F.lit(after))
    return revenue.daily_revenue(valued, i.games())


def read_revenue(spark: SparkSession, target: str) -> DataFrame:
    return sinks.read_by_month(spark, target, DAILY_REVENUE)


def store_ledger_sums(i: Inputs, folder: str) -> DataFrame:
    """The base ledger's sums by game, stored in ``folder`` for jobs that need them more than once."""
    return sinks.replace_table(revenue.sums_by_game(i.valued()), folder)


def build(spark: SparkSession, root: str, target: str, sums: DataFrame | None = None) -> str:
    """First load over the base ledger; an absent or empty target loads everything.

    ``sums`` are the base ledger's sums by game, if they are stored already.
    """
    i = Inputs(spark, root)

    def rows_after(cursor: dt.date | None) -> DataFrame:
        if sums is None:
            return revenue_after(i, None, cursor)
        return revenue.revenue_of_sums(sums if cursor is None else sums.where(F.col("transaction_date") > F.lit(cursor)), i.games())

    return incremental.incremental_load(spark, target, "build", rows_after)


def load_batch(spark: SparkSession, root: str, target: str, batch: int) -> str:
    """Add the days after the cursor from the ledger as of ``batch``; late rows are not loaded."""
    i = Inputs(spark, root)
    ledger = i.ledger(max_batch=batch)
    return incremental.incremental_load(
        spark, target, f"batch-{batch}", lambda cursor: revenue_after(i, ledger, cursor)
    )


def load_batch_lookback(spark: SparkSession, root: str, target: str, batch: int, lookback_days: int = 7) -> str:
    """Recompute the days after ``cursor - lookback_days`` from the ledger as of ``batch``."""
    i = Inputs(spark, root)
    ledger = i.ledger(max_batch=batch)
    return incremental.lookback_load(
        spark, target, f"lookback-{lookback_days}-batch-{batch}", lambda bound: revenue_after(i, ledger, bound), lookback_days
    )


def upsert_increments(spark: SparkSession, root: str, target: str) -> str:
    """Merge the aggregate of the increment rows alone (all dates) into the target on its key."""
    i = Inputs(spark, root)
    return incremental.upsert_load(spark, target, "upsert-increments", revenue_after(i, i.increments(), None))


def full_refresh(spark: SparkSession, root: str, target: str) -> None:
    """Replace the whole table with daily revenue over the base ledger and every batch."""
    i = Inputs(spark, root)
    incremental.full_refresh(revenue_after(i, i.ledger(with_increments=True), None), target)


def _ledger_sql(max_batch: int | None, base: bool = True) -> str:
    cols = "transaction_id, user_id, game_id, transaction_date, amount, currency, payment_method, product_type"
    inc = f"select {cols} from transaction_increments" + ("" if max_batch is None else f" where batch_id <= {max_batch}")
    return f"(select {cols} from raw_transactions union all {inc})" if base else f"({inc})"


def incremental_sql(batches: tuple[int, ...]) -> str:
    """Reference SQL: after the first load the batches only add days after the moving cursor, so the
    table is the union of each load's new days. ``batches`` count from 1."""
    parts = [f"b0 as ({revenue.daily_revenue_sql()})", "c0 as (select max(transaction_date) as c from b0)"]
    for b in batches:
        prev = f"c{b - 1}"
        delta = revenue.daily_revenue_sql(_ledger_sql(b), f"s.transaction_date > (select c from {prev})")
        parts.append(f"b{b} as ({delta})")
        parts.append(
            f"c{b} as (select greatest((select c from {prev}), (select max(transaction_date) from b{b})) as c)"
        )
    union = " union all ".join(f"select * from b{b}" for b in (0,) + batches)
    return "with " + ",\n".join(parts) + f"\n{union}"


# For an export with three batches.
DAILY_REVENUE_INCREMENTAL_SQL = incremental_sql((1, 2, 3))

# Reference SQL: the rebuild is the aggregate over the base ledger plus every batch.
DAILY_REVENUE_FULL_REFRESH_SQL = revenue.daily_revenue_sql(_ledger_sql(None))

# Reference SQL: the increments' aggregate replaces target rows of equal (non-NULL) key.
DAILY_REVENUE_KEYED_UPSERT_SQL = f"""
with t as ({revenue.daily_revenue_sql()}),
d as ({revenue.daily_revenue_sql(_ledger_sql(None, base=False))})
select * from d
union all
select * from t where not exists (
  select 1 from d where d.transaction_date = t.transaction_date and d.product_type = t.product_type
    and d.genre = t.genre and d.payment_method = t.payment_method)
"""
