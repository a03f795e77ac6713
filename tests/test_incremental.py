"""Journaled loads: emptied months, stops between months, and loads that are repeated. All revenue is made up for these tests."""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerlake.operators import incremental
from ledgerlake.plans.workspace import fresh_dir
from ledgerlake.sources import sinks
from ledgerlake.sources.schemas import DAILY_REVENUE

D = dt.date


def revenue(spark, *days):
    return spark.createDataFrame([(day, "Game", "RPG", "PayPal", value) for day, value in days], DAILY_REVENUE)


def stored(spark, target):
    return {(r.transaction_date, r.total_revenue_pln) for r in sinks.read_by_month(spark, target, DAILY_REVENUE).collect()}


@pytest.fixture
def target(spark):
    path = fresh_dir(spark, "incremental_test")
    first = revenue(spark, (D(2025, 5, 1), 1.0), (D(2025, 6, 29), 2.0), (D(2025, 7, 2), 3.0), (None, 4.0))
    assert incremental.incremental_load(spark, path, "first", lambda cursor: first) == "loaded"
    return path


def test_a_look_back_clears_a_month_that_lost_its_last_row(spark, target):
    def rows_for(bound):
        assert bound == D(2025, 6, 25)
        return revenue(spark, (D(2025, 6, 30), 5.0))

    assert incremental.lookback_load(spark, target, "again", rows_for, lookback_days=7) == "loaded"
    assert stored(spark, target) == {(D(2025, 5, 1), 1.0), (D(2025, 6, 30), 5.0), (None, 4.0)}
    assert incremental.current_cursor(spark, target) == D(2025, 6, 30)


def test_replaced_days_without_new_rows_are_cleared(spark, target):
    incremental.replace_days(spark, target, "days", revenue(spark), [D(2025, 5, 1), None])
    assert stored(spark, target) == {(D(2025, 6, 29), 2.0), (D(2025, 7, 2), 3.0)}


def test_a_load_stopped_between_months_is_finished(spark, target, monkeypatch):
    def rows_after(cursor):
        return revenue(spark, (D(2025, 7, 3), 6.0), (D(2025, 8, 1), 7.0), (D(2025, 9, 1), 8.0))

    publish = incremental.publish_staged

    def stop_after_one_month(spark_, target_, load, months=None, **options):
        assert len(load.months) == 3
        publish(spark_, target_, load, months=load.months[:1], **options)
        raise RuntimeError("stopped")

    monkeypatch.setattr(incremental, "publish_staged", stop_after_one_month)
    with pytest.raises(RuntimeError):
        incremental.incremental_load(spark, target, "batch", rows_after)
    assert (D(2025, 7, 3), 6.0) in stored(spark, target) and (D(2025, 8, 1), 7.0) not in stored(spark, target)
    monkeypatch.undo()
    assert incremental.incremental_load(spark, target, "batch", rows_after) == "resumed"
    assert incremental.incremental_load(spark, target, "batch", rows_after) == "skipped"
    old = {(D(2025, 5, 1), 1.0), (D(2025, 6, 29), 2.0), (D(2025, 7, 2), 3.0), (None, 4.0)}
    assert stored(spark, target) == old | {(D(2025, 7, 3), 6.0), (D(2025, 8, 1), 7.0), (D(2025, 9, 1), 8.0)}


def test_an_upsert_replaces_equal_keys_only(spark, target):
    incremental.upsert_load(spark, target, "upsert", revenue(spark, (D(2025, 5, 1), 9.0), (D(2025, 5, 2), 1.0), (None, 5.0)))
    want = {(D(2025, 5, 1), 9.0), (D(2025, 5, 2), 1.0), (D(2025, 6, 29), 2.0), (D(2025, 7, 2), 3.0), (None, 4.0), (None, 5.0)}
    assert stored(spark, target) == want
