"""A hand-checkable store export: eleven sales, thirteen payments, three games, four rates.

Every row is made up for the tests. Each sale shows one rule (see the comments).
"""

from __future__ import annotations

import datetime as dt
import os

from ledgerlake.sources import schemas

D = dt.date
TS = dt.datetime

GAMES = [
    (1, "Alpha", "RPG", "Studio A", "01-02-2020"),
    (2, "Beta", "Racing", "Studio B", "15-06-2021"),
    (3, "Gamma", "Puzzle", None, "30-11-2019"),
]

RATES = [
    (D(2025, 7, 1), "USD", "PLN", 4.00004),
    (D(2025, 7, 1), "EUR", "PLN", 4.3),
    (D(2025, 7, 2), "EUR", "USD", 1.1),
    (None, "USD", "PLN", 4.0),
]


def _sale(tid, game, day, amount, currency):
    return (tid, 1, game, day, amount, currency, "PayPal", "Game")


SALES = [
    _sale("S1", 1, D(2025, 7, 1), 100.0, "PLN"),  # base currency needs no rate
    _sale("S2", 1, D(2025, 7, 1), 10.0, "USD"),  # rate rounds to 4.0000
    _sale("S3", 1, D(2024, 7, 20), 50.0, "PLN"),  # boundary month counts as previous
    _sale("S4", 2, D(2025, 7, 2), 20.0, "EUR"),  # no EUR rate that day
    _sale("S5", 3, D(2025, 6, 1), 30.0, "PLN"),  # two successful payments
    _sale("S6", 1, D(2025, 7, 1), 15.0, "PLN"),  # only a failed payment
    _sale("S7", 99, D(2025, 7, 1), 25.0, "PLN"),  # unknown game
    _sale("S8", 1, D(2025, 7, 1), 5.0, "PLN"),  # paid under a no-match sentinel id
    _sale("S9", 1, D(2023, 7, 14), 70.0, "PLN"),  # one day before the 24-month window
    _sale("S10", 1, D(2023, 7, 15), 20.0, "PLN"),  # first day inside the window
    _sale(None, 1, D(2025, 7, 1), 1.0, "PLN"),  # no id: dropped in staging
]


def _pay(pid, tid, amount, currency, status="SUCCESS"):
    return (pid, tid, amount, currency, TS(2025, 7, 3, 12, 0), status)


PAYMENTS = [
    _pay("PSP_1", "S1", 100.0, "PLN"),
    _pay("PSP_2", "S2", 40.0, "PLN"),
    _pay("PSP_3", "S3", 49.0, "PLN"),
    _pay("PSP_4", "S4", 20.0, "USD"),
    _pay("PSP_5", "S5", 30.0, "PLN"),
    _pay("PSP_5R", "S5", 30.0, "PLN"),
    _pay("PSP_6", "S6", 15.0, "PLN", "FAILED"),
    _pay("PSP_7", "S7", 25.0, "PLN"),
    _pay("PSP-NOMATCH-1", "S8", 5.0, "PLN"),
    _pay("PSP_9", "S9", 70.0, "PLN"),
    _pay("PSP_10", "S10", 20.004, "PLN"),
    _pay("PSP_X", "S404", 9.0, "PLN"),  # refers to no sale
    _pay("PSP_NOMATCH_2", None, 9.0, "PLN"),  # sentinel with no reference
]

# Later loads: one sale dated on the cursor day (never loaded incrementally), one after it.
INCREMENTS = [
    ("S11", 1, 1, D(2025, 7, 2), 8.0, "PLN", "PayPal", "Game", 1, TS(2025, 7, 5, 3, 0)),
    ("S12", 1, 1, D(2025, 7, 3), 9.0, "PLN", "PayPal", "Game", 1, TS(2025, 7, 5, 3, 0)),
]
INCREMENT_PAYMENTS = [_pay("PSP_11", "S11", 8.0, "PLN"), _pay("PSP_12", "S12", 9.0, "PLN")]


def write_export(spark, folder: str, with_increment_payments: bool = True) -> str:
    """Store the golden tables as Parquet under ``folder`` and return it."""
    payments = PAYMENTS + (INCREMENT_PAYMENTS if with_increment_payments else [])
    tables = {
        "raw_transactions": (SALES, schemas.RAW_TRANSACTIONS),
        "psp_transactions": (payments, schemas.PSP_TRANSACTIONS),
        "exchange_rates": (RATES, schemas.EXCHANGE_RATES),
        "game_metadata": (GAMES, schemas.GAME_METADATA),
        "transaction_increments": (INCREMENTS, schemas.TRANSACTION_INCREMENTS),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, f"{name}.parquet")
        )
    return folder
