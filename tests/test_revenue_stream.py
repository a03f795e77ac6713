"""Daily revenue kept current by a stream, with stored sums of the base ledger and without. All sales and payments are made up for these tests."""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerlake.operators import revenue
from ledgerlake.plans import revenue_loads
from ledgerlake.plans.inputs import Inputs
from ledgerlake.plans.workspace import fresh_dir
from ledgerlake.sources import schemas
from ledgerlake.streaming import feeds

D1, D2, D3 = (dt.date(2025, 6, d) for d in (1, 2, 30))


def sale(tid, day, amount, game=7, currency="PLN", method="PayPal"):
    return (tid, 1, game, day, amount, currency, method, "Game")


# B comes twice, E is undated, G has no rate, H's game is listed twice, I's is unknown and J has no id.
LEDGER = [sale("A", D1, 10.0), sale("B", D1, 5.5), sale("B", D1, 5.5), sale("C", D2, None), sale("D", D3, 0.1), sale("E", None, 3.0)]
LEDGER += [sale("G", D1, 2.0, currency="EUR"), sale("H", D1, 4.0, game=8), sale("I", D1, 9.0, game=9), sale(None, D1, 7.0), sale("K", D2, 1.0, method=None)]
BATCHES = [[sale("L", D1, 1.25), sale("A", D1, 10.0)], [sale("M", None, 2.0), sale("N", D2, 6.0), sale("O", D1, 0.5, game=None)]]


@pytest.fixture(scope="module")
def root(spark):
    folder = fresh_dir(spark, "stream_test")
    ids = [r[0] for r in [*LEDGER, *BATCHES[0], *BATCHES[1]]]
    paid = [(f"P{n}", tid, 1.0, "PLN", None, "SUCCESS") for n, tid in enumerate(dict.fromkeys(ids))] + [("P", "K", 1.0, "PLN", None, "SUCCESS")]
    tables = {
        "raw_transactions": LEDGER,
        "psp_transactions": paid,
        "exchange_rates": [(D2, "EUR", "PLN", 4.2)],
        "game_metadata": [(7, "Seven", "RPG", None, None), (8, "Eight", "RPG", None, None), (8, "Eight", None, None, None)],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, schemas.SOURCES[name][1]).write.parquet(f"{folder}/{name}.parquet")
    for n, rows in enumerate(BATCHES):
        spark.createDataFrame(rows, schemas.RAW_TRANSACTIONS).coalesce(1).write.parquet(f"{folder}/feed/{n}")
    return folder


def streamed(spark, root, i, sums):
    work = fresh_dir(spark, "stream_test")
    revenue_loads.build(spark, root, f"{work}/revenue", sums)
    feeds.daily_revenue_stream(spark, i, feeds.read_feed(spark, f"{root}/feed/*", schemas.RAW_TRANSACTIONS), f"{work}/revenue", work, sums)
    return sorted(revenue_loads.read_revenue(spark, f"{work}/revenue").collect(), key=str)


def test_stored_sums_give_the_revenue_of_a_rebuild(spark, root):
    i = Inputs(spark, root)
    everything = spark.createDataFrame([*LEDGER, *BATCHES[0], *BATCHES[1]], schemas.RAW_TRANSACTIONS)
    want = sorted(revenue.daily_revenue(i.valued(everything), i.games()).collect(), key=str)
    assert streamed(spark, root, i, None) == want
    assert streamed(spark, root, i, revenue_loads.store_ledger_sums(i, fresh_dir(spark, "stream_test"))) == want


def test_with_stored_sums_a_batch_does_not_read_the_ledger(spark, root, monkeypatch):
    i, opened = Inputs(spark, root), []
    sums = revenue_loads.store_ledger_sums(i, fresh_dir(spark, "stream_test"))
    raw = Inputs.raw
    monkeypatch.setattr(Inputs, "raw", lambda self, name: opened.append(name) or raw(self, name))
    streamed(spark, root, i, sums)
    assert "psp_transactions" in opened and "raw_transactions" not in opened
