"""Declared schemas of the raw tables.

Every field is nullable: dirty rows must load so that the data checks can report them.
Logical names are what the jobs use; physical names are how the raw schema stores them.
"""

from __future__ import annotations

from pyspark.sql import types as T

RAW_TRANSACTIONS = T.StructType(
    [
        T.StructField("transaction_id", T.StringType(), True),
        T.StructField("user_id", T.LongType(), True),
        T.StructField("game_id", T.LongType(), True),
        T.StructField("transaction_date", T.DateType(), True),
        T.StructField("amount", T.DoubleType(), True),
        T.StructField("currency", T.StringType(), True),
        T.StructField("payment_method", T.StringType(), True),
        T.StructField("product_type", T.StringType(), True),
    ]
)

TRANSACTION_INCREMENTS = T.StructType(
    RAW_TRANSACTIONS.fields
    + [
        T.StructField("batch_id", T.LongType(), True),
        T.StructField("loaded_at", T.TimestampNTZType(), True),
    ]
)

EXCHANGE_RATES = T.StructType(
    [
        T.StructField("date", T.DateType(), True),
        T.StructField("currency_from", T.StringType(), True),
        T.StructField("currency_to", T.StringType(), True),
        T.StructField("rate", T.DoubleType(), True),
    ]
)

GAME_METADATA = T.StructType(
    [
        T.StructField("game_id", T.LongType(), True),
        T.StructField("game_title", T.StringType(), True),
        T.StructField("genre", T.StringType(), True),
        T.StructField("developer", T.StringType(), True),
        T.StructField("release_date", T.StringType(), True),
    ]
)

PSP_TRANSACTIONS = T.StructType(
    [
        T.StructField("psp_transaction_id", T.StringType(), True),
        T.StructField("original_transaction_id", T.StringType(), True),
        T.StructField("psp_amount", T.DoubleType(), True),
        T.StructField("psp_currency", T.StringType(), True),
        T.StructField("psp_timestamp", T.TimestampNTZType(), True),
        T.StructField("status", T.StringType(), True),
    ]
)

PSP_REVERSALS = T.StructType(
    [
        T.StructField("reversal_id", T.LongType(), True),
        T.StructField("psp_transaction_id", T.StringType(), True),
        T.StructField("status", T.StringType(), True),
        T.StructField("reversal_amount", T.DoubleType(), True),
        T.StructField("reversal_currency", T.StringType(), True),
        T.StructField("reversal_timestamp", T.TimestampNTZType(), True),
    ]
)

# Logical source name -> (physical name in the raw schema, declared schema).
SOURCES: dict[str, tuple[str, T.StructType]] = {
    "raw_transactions": ("transaction_data", RAW_TRANSACTIONS),
    "exchange_rates": ("daily_exchange_rates", EXCHANGE_RATES),
    "game_metadata": ("game_metadata", GAME_METADATA),
    "psp_transactions": ("psp_transactions", PSP_TRANSACTIONS),
}

LEDGER_COLUMNS = [f.name for f in RAW_TRANSACTIONS.fields]

# Daily revenue fact: its four-column key and its value.
DAILY_REVENUE_KEYS = ["transaction_date", "product_type", "genre", "payment_method"]
DAILY_REVENUE = T.StructType(
    [
        T.StructField("transaction_date", T.DateType(), True),
        T.StructField("product_type", T.StringType(), True),
        T.StructField("genre", T.StringType(), True),
        T.StructField("payment_method", T.StringType(), True),
        T.StructField("total_revenue_pln", T.DoubleType(), True),
    ]
)

# The merged sales ledger: every different row of a sale, and the newest one with the number of its versions.
SALE_VERSIONS = TRANSACTION_INCREMENTS
CURRENT_SALES = T.StructType(
    RAW_TRANSACTIONS.fields + [T.StructField("batch_id", T.LongType(), True), T.StructField("versions", T.LongType(), True)]
)
