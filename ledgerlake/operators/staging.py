"""Staging: the four raw tables made fit for the models.

Staging removes only rows the models cannot use (no sale id, no-match payment sentinels, undated
rates) and fixes the stored precision of money and rates. It never trims, folds case or
deduplicates: later checks and reports must see the codes as they arrived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.dates import strict_day_month_year
from ledgerlake.functions.money import round_to_decimal
from ledgerlake.sources.schemas import LEDGER_COLUMNS

# Provider ids that mark a payment the provider could not match; '_' is a one-character wildcard.
NO_MATCH_PATTERN = "PSP_NOMATCH%"


def stage_transactions(raw: DataFrame) -> DataFrame:
    """The eight ledger columns of every sale that has an id."""
    return raw.select(*LEDGER_COLUMNS).where(F.col("transaction_id").isNotNull())


def stage_payments(raw: DataFrame, exclude_like: str = NO_MATCH_PATTERN) -> DataFrame:
    """Payments without no-match sentinel ids (or NULL ids), amount rounded to 2 places."""
    return raw.where(~F.col("psp_transaction_id").like(exclude_like)).select(
        "psp_transaction_id",
        "original_transaction_id",
        "psp_currency",
        "psp_timestamp",
        "status",
        round_to_decimal("psp_amount", 10, 2).alias("psp_amount"),
    )


def stage_rates(raw: DataFrame) -> DataFrame:
    """Dated rates, each rounded to 4 places."""
    return raw.where(F.col("date").isNotNull()).select(
        "date", "currency_from", "currency_to", round_to_decimal("rate", 10, 4).alias("rate")
    )


def game_dimension(metadata: DataFrame) -> DataFrame:
    """One row per catalogue row keyed by ``game_key``, release day parsed strictly."""
    return metadata.select(
        F.col("game_id").alias("game_key"),
        "game_title",
        "genre",
        "developer",
        strict_day_month_year("release_date").alias("release_date"),
    )


STAGE_TRANSACTIONS_SQL = """
select transaction_id, user_id, game_id, transaction_date, amount, currency, payment_method,
       product_type
from raw_transactions
where transaction_id is not null
"""

STAGE_PAYMENTS_SQL = """
select psp_transaction_id, original_transaction_id, psp_currency, psp_timestamp, status,
       cast(cast(psp_amount as varchar) as decimal(10,2)) as psp_amount
from psp_transactions
where psp_transaction_id not like 'PSP_NOMATCH%'
"""

STAGE_RATES_SQL = """
select "date", currency_from, currency_to,
       cast(cast(rate as varchar) as decimal(10,4)) as rate
from exchange_rates
where "date" is not null
"""

GAME_DIMENSION_SQL = """
select game_id as game_key, game_title, genre, developer,
       case when regexp_full_match(release_date, '[0-9]{2}-[0-9]{2}-[0-9]{4}')
            then try_strptime(release_date, '%d-%m-%Y')::date end as release_date
from game_metadata
"""
