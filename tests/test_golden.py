"""The hand-checkable export: every expected value here was worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from golden import write_export
from ledgerlake.operators import incremental, revenue
from ledgerlake.plans import jobs, revenue_loads
from ledgerlake.plans.inputs import Inputs

D = dt.date


@pytest.fixture(scope="module")
def export(spark, tmp_path_factory):
    return write_export(spark, str(tmp_path_factory.mktemp("golden")), with_increment_payments=False)


@pytest.fixture(scope="module")
def export_with_batches(spark, tmp_path_factory):
    return write_export(spark, str(tmp_path_factory.mktemp("golden_batches")))


def test_settled_sales(spark, export):
    rows = jobs.settled_sales_job(spark, export).collect()
    got = sorted((r["transaction_id"], r["amount_pln"]) for r in rows)
    assert got == sorted(
        [("S1", 100.0), ("S2", 40.0), ("S3", 50.0), ("S4", None), ("S5", 30.0), ("S5", 30.0), ("S9", 70.0), ("S10", 20.0)],
        key=lambda t: (t[0], t[1] is None, t[1]),
    )


def test_real_orphans_and_outcomes(spark, export):
    orphans = jobs.real_orphan_payments_job(spark, export).collect()
    assert [r["psp_transaction_id"] for r in orphans] == ["PSP_X"]
    outcomes = {r["transaction_id"]: r["outcome"] for r in jobs.reconciliation_outcomes_job(spark, export).collect() if r["transaction_id"]}
    assert outcomes["S1"] == "matched"
    assert outcomes["S2"] == "both_mismatch"
    assert outcomes["S3"] == "amount_mismatch"
    assert outcomes["S4"] == "currency_mismatch"
    assert outcomes["S8"] == "sale_without_payment"


def test_daily_revenue(spark, export):
    rows = {(r["transaction_date"], r["genre"]): r["total_revenue_pln"] for r in jobs.daily_revenue_job(spark, export).collect()}
    assert rows == {
        (D(2023, 7, 14), "RPG"): 70.0,
        (D(2023, 7, 15), "RPG"): 20.0,
        (D(2024, 7, 20), "RPG"): 50.0,
        (D(2025, 6, 1), "Puzzle"): 60.0,
        (D(2025, 7, 1), "RPG"): 140.0,
        (D(2025, 7, 2), "Racing"): None,
    }


def test_incremental_load_skips_cursor_day(spark, export_with_batches, tmp_path):
    target = str(tmp_path / "daily_revenue")
    assert revenue_loads.build(spark, export_with_batches, target) == "loaded"
    assert revenue_loads.read_revenue(spark, target).count() == 6
    assert revenue_loads.load_batch(spark, export_with_batches, target, 1) == "loaded"
    after = revenue_loads.read_revenue(spark, target)
    assert after.count() == 7
    assert incremental.current_cursor(spark, target) == D(2025, 7, 3)
    assert revenue_loads.load_batch(spark, export_with_batches, target, 1) == "skipped"
    assert revenue_loads.read_revenue(spark, target).count() == 7
    revenue_loads.full_refresh(spark, export_with_batches, target)
    assert revenue_loads.read_revenue(spark, target).count() == 8


def test_lookback_load_keeps_late_sale(spark, export_with_batches, tmp_path):
    target = str(tmp_path / "daily_revenue")
    revenue_loads.build(spark, export_with_batches, target)
    revenue_loads.load_batch_lookback(spark, export_with_batches, target, 1, lookback_days=7)
    rows = {(r["transaction_date"], r["genre"]): r["total_revenue_pln"] for r in revenue_loads.read_revenue(spark, target).collect()}
    assert rows[(D(2025, 7, 2), "RPG")] == 8.0
    assert rows[(D(2025, 7, 3), "RPG")] == 9.0
    assert len(rows) == 8


def test_sort_revenue_positions(spark, export):
    rows = jobs.sort_revenue_job(spark, export).orderBy("position").collect()
    assert [r["position"] for r in rows] == list(range(1, 7))
    assert [r["transaction_date"] for r in rows] == sorted(r["transaction_date"] for r in rows)


def test_sort_sales_nulls_first_then_descending(spark, export):
    rows = revenue.sort_sales(Inputs(spark, export).settled()).orderBy("position").collect()
    genres = [r["genre"] for r in rows]
    assert genres == sorted(genres, reverse=True)
