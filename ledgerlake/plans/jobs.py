"""Runnable jobs: each takes a session and the folder of a store export and returns a DataFrame.

These are the entry points a scheduler calls. They read the raw tables, run the models and,
where the job's purpose is to store something, write under a fresh folder in the shared
checkpoint directory and return what they read back.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators import (
    audit,
    baskets,
    catalogue,
    customers,
    forecast,
    incremental,
    ledger,
    payments,
    portfolio,
    quality,
    reconcile,
    revenue,
    reversals,
    settlement,
    staging,
)
from ledgerlake.plans import nightly, revenue_loads
from ledgerlake.plans.inputs import Inputs
from ledgerlake.plans.workspace import fresh_dir
from ledgerlake.sources import scan, sinks
from ledgerlake.sources.schemas import DAILY_REVENUE_KEYS, SOURCES

log = logging.getLogger("ledgerlake.jobs")


# --- staging and dimension -------------------------------------------------------------------


def stage_transactions_job(spark: SparkSession, root: str) -> DataFrame:
    """Staged sales, published as the view ``stage_transactions``."""
    return sinks.publish_view(Inputs(spark, root).sales(), "stage_transactions")


def stage_payments_job(spark: SparkSession, root: str) -> DataFrame:
    """Staged payments, published as the view ``stage_payments``."""
    return sinks.publish_view(Inputs(spark, root).payments(), "stage_payments")


def stage_rates_job(spark: SparkSession, root: str) -> DataFrame:
    """Staged rates, published as the view ``stage_rates``."""
    return sinks.publish_view(Inputs(spark, root).rates(), "stage_rates")


def game_dimension_job(spark: SparkSession, root: str) -> DataFrame:
    """The game dimension, stored as a table that replaces the previous one."""
    return sinks.replace_table(Inputs(spark, root).games(), fresh_dir(spark, "game_dimension"))


def source_scan_job(spark: SparkSession, root: str) -> DataFrame:
    """Row and column counts of the four raw sources read under their declared schemas."""
    return scan.source_scan(spark, root)


# --- settled sales ---------------------------------------------------------------------------


def settled_sales_job(spark: SparkSession, root: str) -> DataFrame:
    """Settled sales, published as the view ``settled_sales``."""
    return sinks.publish_view(Inputs(spark, root).settled(), "settled_sales")


def settled_increments_job(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return settlement.settled_increments(i.increments(), i.payments(), i.rates(), i.games())


def settled_sales_single_payment_job(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return settlement.settled_sales_single_payment(i.sales(), i.payments(), i.rates(), i.games())


def settled_sales_carry_forward_rate_job(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return settlement.settled_sales_carry_forward_rate(i.sales(), i.payments(), i.rates(), i.games())


def sort_sales_job(spark: SparkSession, root: str) -> DataFrame:
    return revenue.sort_sales(Inputs(spark, root).settled())


# --- revenue reports -------------------------------------------------------------------------


def daily_revenue_job(spark: SparkSession, root: str) -> DataFrame:
    """Daily revenue computed without storing it (the fact's defining query)."""
    i = Inputs(spark, root)
    return revenue.daily_revenue(i.valued(), i.games())


def sort_revenue_job(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return revenue.sort_revenue(revenue.daily_revenue(i.valued(), i.games()))


def daily_revenue_by_release_cohort_job(spark: SparkSession, root: str) -> DataFrame:
    return revenue.daily_revenue_by_release_cohort(Inputs(spark, root).settled())


def revenue_by_product_group_job(spark: SparkSession, root: str) -> DataFrame:
    return revenue.revenue_by_product_group(Inputs(spark, root).settled())


def monthly_revenue_by_genre_job(spark: SparkSession, root: str) -> DataFrame:
    return revenue.monthly_revenue_by_genre(Inputs(spark, root).settled())


def genre_revenue_yoy_monthly_job(spark: SparkSession, root: str) -> DataFrame:
    return revenue.genre_revenue_yoy_monthly(revenue.monthly_revenue_by_genre(Inputs(spark, root).settled()))


def revenue_by_currency_monthly_job(spark: SparkSession, root: str) -> DataFrame:
    return revenue.revenue_by_currency_monthly(Inputs(spark, root).settled())


def payment_method_mix_monthly_job(spark: SparkSession, root: str) -> DataFrame:
    return revenue.payment_method_mix_monthly(Inputs(spark, root).settled())


def unconverted_revenue_exposure_job(spark: SparkSession, root: str) -> DataFrame:
    return revenue.unconverted_revenue_exposure(Inputs(spark, root).settled())


def revenue_by_game_job(spark: SparkSession, root: str) -> DataFrame:
    return revenue.revenue_by_game(Inputs(spark, root).settled())


def top_games_by_revenue_job(spark: SparkSession, root: str) -> DataFrame:
    return revenue.top_games_by_revenue(Inputs(spark, root).settled())


def rolling_28d_revenue_by_genre_job(spark: SparkSession, root: str) -> DataFrame:
    return revenue.rolling_28d_revenue_by_genre(Inputs(spark, root).settled())


# --- reconciliation --------------------------------------------------------------------------


def reconcile_payments_job(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return reconcile.reconcile_payments(i.sales(), i.payments(), i.games())


def reconciliation_summary_job(spark: SparkSession, root: str) -> DataFrame:
    """The reconciliation counters by name; each is also logged as 'name: value'."""
    summary = reconcile.reconciliation_summary(reconcile_payments_job(spark, root))
    for line in reconcile.format_summary(summary.collect()):
        log.info(line)
    return summary


def refund_and_chargeback_report_job(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    reversals = spark.read.parquet(f"{root}/psp_reversals.parquet")
    return payments.refund_and_chargeback_report(reversals, i.payments(), i.ledger(with_increments=True))


def reconciliation_outcomes_job(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return reconcile.reconciliation_outcomes(i.sales(), i.payments(), i.games())


def real_orphan_payments_job(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return reconcile.real_orphan_payments(i.sales(), i.payments())


def reconciliation_with_tolerance_job(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return reconcile.reconciliation_with_tolerance(i.sales(), i.payments(), i.games())


def currency_mismatch_report_job(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return reconcile.currency_mismatch_report(i.sales(), i.payments(), i.games())


def amount_mismatch_report_job(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return reconcile.amount_mismatch_report(i.sales(), i.payments(), i.games())


def duplicate_charges_job(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return reconcile.duplicate_charges(i.sales(), i.payments())


# --- growth-share matrices -------------------------------------------------------------------


def growth_share_by_genre_job(spark: SparkSession, root: str) -> DataFrame:
    """The genre matrix, published as a view recomputed on each read."""
    i = Inputs(spark, root)
    return sinks.publish_view(portfolio.growth_share_by_genre(i.valued(), i.games()), "growth_share_by_genre")


def growth_share_by_product_job(spark: SparkSession, root: str) -> DataFrame:
    """The product matrix, published as a view recomputed on each read."""
    i = Inputs(spark, root)
    return sinks.publish_view(portfolio.growth_share_by_product(i.valued(), i.games()), "growth_share_by_product")


def growth_share_quadrants_job(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return portfolio.growth_share_quadrants(portfolio.growth_share_by_genre(i.valued(), i.games()))


# --- data checks -----------------------------------------------------------------------------


def _raw_tables(i: Inputs) -> dict[str, DataFrame]:
    return {name: i.raw(name) for name in ("raw_transactions", "exchange_rates", "game_metadata", "psp_transactions")}


def source_tests_job(spark: SparkSession, root: str) -> DataFrame:
    """The declared tests on the four raw tables, one row per test."""
    tables = _raw_tables(Inputs(spark, root))
    stored = {name: scan.stored_schema(spark, root, name) for name in tables}
    return quality.run_checks(spark, tables, quality.source_checks(), stored)


def model_tests_job(spark: SparkSession, root: str) -> DataFrame:
    """The declared tests on the model outputs, one row per test."""
    i = Inputs(spark, root)
    settled = i.settled()
    tables = {
        "stage_rates": i.rates(),
        "stage_transactions": i.sales(),
        "stage_payments": i.payments(),
        "game_dimension": i.games(),
        "daily_revenue_build": revenue.daily_revenue(i.valued(), i.games()),
        "settled_sales": settled,
        "raw_transactions": i.raw("raw_transactions"),
    }
    return quality.run_checks(spark, tables, quality.model_checks())


def source_freshness_job(spark: SparkSession, root: str) -> DataFrame:
    return quality.source_freshness(_raw_tables(Inputs(spark, root)))


def check_not_null_job(spark: SparkSession, root: str) -> DataFrame:
    raw = Inputs(spark, root).raw("raw_transactions")
    return quality.null_columns(raw, raw.columns)


def check_unique_job(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_unique(Inputs(spark, root).raw("raw_transactions"), "transaction_id")


def check_accepted_values_job(spark: SparkSession, root: str) -> DataFrame:
    lists = {
        "currency": quality.CURRENCIES,
        "payment_method": quality.PAYMENT_METHODS,
        "product_type": quality.PRODUCT_TYPES,
    }
    return quality.check_accepted_values(Inputs(spark, root).raw("raw_transactions"), lists)


def check_relationship_job(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return quality.check_relationship(
        i.raw("psp_transactions"), "original_transaction_id", i.raw("raw_transactions"), "transaction_id"
    )


def check_unique_combination_job(spark: SparkSession, root: str) -> DataFrame:
    keys = ["date", "currency_from", "currency_to"]
    rates = Inputs(spark, root).raw("exchange_rates")
    return rates.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("occurrences"), F.count_distinct("rate").alias("distinct_rates")
    ).where(F.col("occurrences") > 1)


def check_range_job(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_range(Inputs(spark, root).raw("raw_transactions"), "amount", min_value=0)


def check_column_type_job(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return quality.check_column_type(
        spark,
        [
            ("raw_transactions", scan.stored_schema(spark, root, "raw_transactions"), "amount", "numeric", "warn"),
            ("exchange_rates", scan.stored_schema(spark, root, "exchange_rates"), "rate", "numeric", "warn"),
            ("psp_transactions", scan.stored_schema(spark, root, "psp_transactions"), "psp_amount", "numeric", "warn"),
            ("stage_payments", i.payments().schema, "psp_amount", "numeric", "error"),
            ("stage_transactions", i.sales().schema, "amount", "double precision", "error"),
            ("stage_payments", i.payments().schema, "psp_timestamp", "timestamp without time zone", "error"),
        ],
    )


def quarantine_raw_transactions_job(spark: SparkSession, root: str) -> DataFrame:
    """Split the sales ledger into a clean and a quarantine table; return the quarantined rows."""
    i = Inputs(spark, root)
    checked = quality.quarantine_raw_transactions(i.raw("raw_transactions"), i.raw("game_metadata"))
    return _write_quarantine(spark, checked, "quarantine_raw_transactions")


def quarantine_psp_transactions_job(spark: SparkSession, root: str) -> DataFrame:
    """Split the payments into a clean and a quarantine table; return the quarantined rows."""
    i = Inputs(spark, root)
    checked = quality.quarantine_psp_transactions(i.raw("psp_transactions"), i.raw("raw_transactions"))
    return _write_quarantine(spark, checked, "quarantine_psp_transactions")


def _write_quarantine(spark: SparkSession, checked: DataFrame, label: str) -> DataFrame:
    folder = fresh_dir(spark, label)
    # Clean and quarantined rows go to a folder each, in one write.
    table = checked.withColumn("quarantined", F.size("reasons") > 0)
    table.write.partitionBy("quarantined").parquet(folder)
    return spark.read.schema(table.schema).parquet(folder).where("quarantined").drop("quarantined")


# --- daily revenue table ---------------------------------------------------------------------


def daily_revenue_build_job(spark: SparkSession, root: str) -> DataFrame:
    """First load of the daily revenue table into a fresh folder; returns the stored table."""
    target = fresh_dir(spark, "daily_revenue")
    revenue_loads.build(spark, root, target)
    return revenue_loads.read_revenue(spark, target)


def daily_revenue_incremental_job(spark: SparkSession, root: str) -> DataFrame:
    """First load, then the later batches in order; returns the table after the last."""
    target = fresh_dir(spark, "daily_revenue")
    revenue_loads.build(spark, root, target)
    for b in revenue_loads.batch_ids(Inputs(spark, root)):
        revenue_loads.load_batch(spark, root, target, b)
    return revenue_loads.read_revenue(spark, target)


def daily_revenue_lookback_job(spark: SparkSession, root: str) -> DataFrame:
    """First load, then the later batches, each re-computing the last seven days."""
    target = fresh_dir(spark, "daily_revenue")
    revenue_loads.build(spark, root, target)
    for b in revenue_loads.batch_ids(Inputs(spark, root)):
        revenue_loads.load_batch_lookback(spark, root, target, b)
    return revenue_loads.read_revenue(spark, target)


def daily_revenue_keyed_upsert_job(spark: SparkSession, root: str) -> DataFrame:
    """First load, then the increments' aggregate merged on the four-column key."""
    target = fresh_dir(spark, "daily_revenue")
    revenue_loads.build(spark, root, target)
    revenue_loads.upsert_increments(spark, root, target)
    return revenue_loads.read_revenue(spark, target)


def daily_revenue_full_refresh_job(spark: SparkSession, root: str) -> DataFrame:
    """First load, then a rebuild over the base ledger and every batch replacing it."""
    target = fresh_dir(spark, "daily_revenue")
    revenue_loads.build(spark, root, target)
    revenue_loads.full_refresh(spark, root, target)
    return revenue_loads.read_revenue(spark, target)


def revenue_cursor_job(spark: SparkSession, root: str) -> DataFrame:
    """The cursor the next incremental load would start after, read from a first load."""
    return incremental.revenue_cursor(daily_revenue_build_job(spark, root))


# --- payments --------------------------------------------------------------------------------


def payment_latency_percentiles_job(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return payments.payment_latency_percentiles(i.sales(), i.payments())


def payment_method_failure_rates_job(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return payments.payment_method_failure_rates(i.sales(), i.payments())


def payment_status_daily_job(spark: SparkSession, root: str) -> DataFrame:
    return payments.payment_status_daily(Inputs(spark, root).payments())


def unsettled_sales_aging_job(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return payments.unsettled_sales_aging(i.sales(), i.payments())


def daily_ledger_difference_job(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return payments.daily_ledger_difference(i.sales(), i.payments(), i.rates(), i.games())


def late_arrivals_report_job(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return payments.late_arrivals_report(i.increments(), i.raw("raw_transactions"))


def payment_matching_fuzzy_job(spark: SparkSession, root: str) -> DataFrame:
    """Orphan successful payments matched one-to-one to unpaid sales."""
    i = Inputs(spark, root)
    sales, pays = i.sales(), i.payments()
    orphans = reconcile.real_orphan_payments(sales, pays)
    paid, unpaid = payments.matchable_payments(orphans), payments.unpaid_sales(sales, pays)
    return payments.match_one_to_one(paid, unpaid, fresh_dir(spark, "payment_matching"))


# --- buyers ----------------------------------------------------------------------------------


def user_lifetime_value_job(spark: SparkSession, root: str) -> DataFrame:
    return customers.user_lifetime_value(Inputs(spark, root).settled())


def user_monthly_cohorts_job(spark: SparkSession, root: str) -> DataFrame:
    return customers.user_monthly_cohorts(Inputs(spark, root).settled())


def first_purchase_mix_job(spark: SparkSession, root: str) -> DataFrame:
    return customers.first_purchase_mix(Inputs(spark, root).settled())


def repeat_purchase_gaps_job(spark: SparkSession, root: str) -> DataFrame:
    return customers.repeat_purchase_gaps(Inputs(spark, root).settled())


def genre_cross_purchase_job(spark: SparkSession, root: str) -> DataFrame:
    return customers.genre_cross_purchase(Inputs(spark, root).settled())


def approx_distinct_buyers_job(spark: SparkSession, root: str) -> DataFrame:
    return customers.approx_distinct_buyers(Inputs(spark, root).settled())


def game_lifecycle_revenue_job(spark: SparkSession, root: str) -> DataFrame:
    return customers.game_lifecycle_revenue(Inputs(spark, root).settled())


# --- the merged sales ledger -----------------------------------------------------------------


def sales_ledger_merge_job(spark: SparkSession, root: str) -> DataFrame:
    """Merge the base ledger and every later batch, in order, into one stored ledger with a row for each sale."""
    i, table = Inputs(spark, root), fresh_dir(spark, "sales_ledger")
    rows = ledger.batch_rows(i.raw("raw_transactions"), i.increments())
    for batch in [0, *revenue_loads.batch_ids(i)]:
        ledger.merge_batch(spark, table, batch, rows.where(F.col("batch_id") == batch))
    return ledger.read_current(spark, table)


def month_end_close_job(spark: SparkSession, root: str) -> DataFrame:
    """How the current sales ledger becomes revenue, per month and currency, with every sale in one outcome."""
    i = Inputs(spark, root)
    sales = ledger.current_sales(ledger.sale_versions(ledger.batch_rows(i.raw("raw_transactions"), i.increments())))
    return ledger.month_end_close(sales, i.payments(), i.rates(), i.games())


def daily_net_revenue_job(spark: SparkSession, root: str) -> DataFrame:
    """Daily revenue before and after refunds and chargebacks."""
    i = Inputs(spark, root)
    return reversals.daily_net_revenue(i.sales(), i.payments(), i.reversals(), i.rates(), i.games())


def games_bought_together_job(spark: SparkSession, root: str) -> DataFrame:
    """The ten games most often bought with each game on the same day."""
    i = Inputs(spark, root)
    return baskets.games_bought_together(sinks.replace_table(baskets.baskets(i.sales(), i.payments(), i.games()), fresh_dir(spark, "baskets")))


# --- audits ----------------------------------------------------------------------------------


def daily_revenue_drift_job(spark: SparkSession, root: str) -> DataFrame:
    """Where the incrementally loaded daily revenue differs from a full rebuild."""
    return audit.table_drift(
        daily_revenue_incremental_job(spark, root), daily_revenue_full_refresh_job(spark, root), DAILY_REVENUE_KEYS, "total_revenue_pln"
    )


def source_profile_job(spark: SparkSession, root: str) -> DataFrame:
    """A profile of every column that the files of the six raw tables have, declared or not."""
    names = [*SOURCES, "transaction_increments", "psp_reversals"]
    return audit.profile_tables({name: spark.read.parquet(scan.table_path(root, name)) for name in names})


# --- catalogue and rates ---------------------------------------------------------------------


def catalogue_duplicates_job(spark: SparkSession, root: str) -> DataFrame:
    return catalogue.catalogue_duplicates(Inputs(spark, root).raw("game_metadata"))


def unknown_game_sales_job(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return catalogue.unknown_game_sales(i.sales(), i.raw("game_metadata"))


def release_date_parse_failures_job(spark: SparkSession, root: str) -> DataFrame:
    return catalogue.release_date_parse_failures(Inputs(spark, root).raw("game_metadata"))


def rate_gaps_job(spark: SparkSession, root: str) -> DataFrame:
    return catalogue.rate_gaps(Inputs(spark, root).rates())


def rate_volatility_job(spark: SparkSession, root: str) -> DataFrame:
    return catalogue.rate_volatility(Inputs(spark, root).rates())


def approx_amount_quantiles_job(spark: SparkSession, root: str) -> DataFrame:
    return catalogue.approx_amount_quantiles(Inputs(spark, root).sales())


# --- the scheduled build ---------------------------------------------------------------------


def nightly_run_job(spark: SparkSession, root: str) -> DataFrame:
    """Run the whole build into a fresh folder; one row per model with its row count."""
    return nightly.nightly_run(spark, root, fresh_dir(spark, "nightly"))


# --- forecasts and models --------------------------------------------------------------------


def daily_revenue_forecast_job(spark: SparkSession, root: str) -> DataFrame:
    return forecast.daily_revenue_forecast(Inputs(spark, root).settled())


def payment_failure_model_job(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return forecast.payment_failure_model(forecast.failure_examples(i.sales(), i.payments(), i.games()))
