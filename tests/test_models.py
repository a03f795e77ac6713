"""The payment-failure model on held-out rows, and the revenue forecast against a direct count."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from conftest import data_dir
from ledgerlake.plans import jobs
from ledgerlake.plans.inputs import Inputs

EXAMPLE_SCHEMA = (
    "psp_transaction_id string, payment_method string, currency string, product_type string, genre string, "
    "log_amount double, weekday double, label double"
)


def test_failure_model_on_export_is_no_worse_than_majority(spark):
    rows = {r["metric"]: r["value"] for r in jobs.payment_failure_model_job(spark, data_dir("sf0.001")).collect()}
    assert 0.0 <= rows["test_auc"] <= 1.0
    majority = max(rows["test_failure_rate"], 1 - rows["test_failure_rate"])
    assert rows["test_accuracy"] >= majority - 0.02


def test_forecast_matches_direct_computation(spark):
    root = data_dir("sf0.001")
    settled = Inputs(spark, root).settled()
    got = {(r["genre"], r["forecast_date"]): r["forecast_revenue_pln"] for r in jobs.daily_revenue_forecast_job(spark, root).collect()}
    # Direct computation: per genre, average revenue of the same weekday over the last 8 weeks
    # (days without sales count as 0), scaled by the last 4 weeks over the 4 weeks before.
    daily: dict = {}
    days = set()
    for r in settled.collect():
        if r["transaction_date"] is None:
            continue
        days.add(r["transaction_date"])
        key = (r["genre"], r["transaction_date"])
        daily[key] = daily.get(key, 0.0) + (r["amount_pln"] or 0.0)
    first, last = min(days), max(days)
    genres = {g for g, _ in daily}
    want = {}
    for g in genres:
        hist = {}
        d = first
        while d <= last:
            hist[d] = daily.get((g, d), 0.0)
            d += dt.timedelta(days=1)
        recent = {d: v for d, v in hist.items() if d > last - dt.timedelta(days=56)}
        l4 = sum(v for d, v in recent.items() if d > last - dt.timedelta(days=28))
        p4 = sum(v for d, v in recent.items() if d <= last - dt.timedelta(days=28))
        trend = l4 / p4 if p4 else 1.0
        for h in range(1, 15):
            day = last + dt.timedelta(days=h)
            same = [v for d, v in recent.items() if d.weekday() == day.weekday()]
            want[(g, day)] = (sum(same) / len(same) if same else 0.0) * trend
    assert set(got) == set(want)
    for k, v in want.items():
        assert got[k] == pytest.approx(v, rel=1e-6, abs=1e-6), k
