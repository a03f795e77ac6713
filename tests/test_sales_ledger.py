"""Merging batches into the sales ledger: repeats, corrections and stopped merges. All sales are made up for these tests."""

from __future__ import annotations

import datetime as dt

import pytest

from conftest import data_dir
from ledgerlake.operators import buckets, ledger
from ledgerlake.plans import jobs
from ledgerlake.plans.workspace import fresh_dir
from ledgerlake.sources.schemas import CURRENT_SALES, TRANSACTION_INCREMENTS

DAY, LOADED = dt.date(2025, 7, 1), dt.datetime(2025, 7, 5, 2)


def sale(tid, amount, batch, user=1, loaded=LOADED):
    return (tid, user, 7, DAY, amount, "PLN", "PayPal", "Game", batch, loaded if batch else None)


BATCHES = {
    0: [sale("A", 10.0, 0), sale("A", 10.0, 0), sale("B", 5.0, 0), sale("B", 6.0, 0), sale("C", None, 0), sale("C", -1.0, 0)],
    1: [sale("A", 12.0, 1), sale("B", 5.0, 1), sale("D", 1.0, 1), sale("E", 3.0, 1), sale("E", 2.0, 1, loaded=LOADED + dt.timedelta(hours=1))],
    2: [sale("A", None, 2), sale("F", 9.0, 2, user=None), sale("F", 8.0, 2)],
}
MERGED = {"A": (None, 2, 3), "B": (5.0, 1, 2), "C": (-1.0, 0, 2), "D": (1.0, 1, 1), "E": (2.0, 1, 2), "F": (8.0, 2, 2)}


def merge(spark, table, batch):
    return ledger.merge_batch(spark, table, batch, spark.createDataFrame(BATCHES[batch], TRANSACTION_INCREMENTS), folders=3)


def merged(spark, table):
    return {r.transaction_id: (r.amount, r.batch_id, r.versions) for r in ledger.read_current(spark, table).collect()}


def test_newest_rows_count_whole(spark):
    table = fresh_dir(spark, "ledger_test")
    assert [merge(spark, table, batch) for batch in BATCHES] == ["merged"] * 3
    assert merged(spark, table) == MERGED
    assert merge(spark, table, 1) == "skipped" and merged(spark, table) == MERGED


def test_the_same_rows_under_a_new_name_change_nothing(spark):
    table = fresh_dir(spark, "ledger_test")
    for batch in BATCHES:
        merge(spark, table, batch)
    again = spark.createDataFrame(BATCHES[1], TRANSACTION_INCREMENTS)
    assert ledger.merge_batch(spark, table, 99, again, folders=3) == "merged"
    assert merged(spark, table) == MERGED


def test_a_stopped_merge_is_finished(spark, monkeypatch):
    table, calls = fresh_dir(spark, "ledger_test"), []
    replace = buckets.replace_buckets

    def stop_after_versions(*args):
        calls.append(args)
        if len(calls) == 2:
            raise RuntimeError("stopped")
        replace(*args)

    merge(spark, table, 0)
    monkeypatch.setattr(buckets, "replace_buckets", stop_after_versions)
    with pytest.raises(RuntimeError):
        merge(spark, table, 1)
    monkeypatch.undo()
    assert merge(spark, table, 1) == "resumed"
    merge(spark, table, 2)
    assert merged(spark, table) == MERGED


def test_folders_lost_in_a_stopped_merge_come_back(spark, monkeypatch):
    table, replace = fresh_dir(spark, "ledger_test"), buckets.replace_buckets

    def lose_folders(rows, path, *args):
        if not path.endswith("/current"):
            return replace(rows, path, *args)
        for folder in buckets.touched(rows, "transaction_id", 3):
            spark.createDataFrame([], CURRENT_SALES).write.mode("overwrite").parquet(f"{path}/{buckets.BUCKET}={folder}")
        raise RuntimeError("stopped")

    merge(spark, table, 0)
    monkeypatch.setattr(buckets, "replace_buckets", lose_folders)
    with pytest.raises(RuntimeError):
        merge(spark, table, 1)
    monkeypatch.undo()
    assert [merge(spark, table, batch) for batch in (1, 2)] == ["resumed", "merged"]
    assert merged(spark, table) == MERGED


def test_the_rows_of_a_batch_are_computed_once(spark):
    table, computed = fresh_dir(spark, "ledger_test"), spark.sparkContext.accumulator(0)

    def counted(parts):
        for part in parts:
            computed.add(part.num_rows)
            yield part

    for batch, sales in BATCHES.items():
        rows = spark.createDataFrame(sales, TRANSACTION_INCREMENTS).mapInArrow(counted, TRANSACTION_INCREMENTS)
        ledger.merge_batch(spark, table, batch, rows, folders=3)
    assert computed.value == sum(map(len, BATCHES.values()))
    assert merged(spark, table) == MERGED


def test_odd_and_empty_batches(spark):
    table, none = fresh_dir(spark, "ledger_test"), spark.createDataFrame([], TRANSACTION_INCREMENTS)
    assert [ledger.merge_batch(spark, table, batch, none, folders=3) for batch in (0, 1)] == ["merged"] * 2
    assert merged(spark, table) == {}
    odd = spark.createDataFrame([("", *[None] * 7, 2, None), ("", *[None] * 7, 2, None), ("a", *[None] * 7, 2, None)], TRANSACTION_INCREMENTS)
    ledger.merge_batch(spark, table, 2, odd, folders=3)
    ledger.merge_batch(spark, table, 3, none, folders=3)
    assert merged(spark, table) == {"": (None, 2, 1), "a": (None, 2, 1)}


def test_only_touched_folders_are_rewritten(spark):
    table = fresh_dir(spark, "ledger_test")
    merge(spark, table, 0)
    before = set(spark.read.parquet(f"{table}/current").inputFiles())
    one = spark.createDataFrame([sale("A", 1.0, 1)], TRANSACTION_INCREMENTS)
    ledger.merge_batch(spark, table, 1, one, folders=3)
    touched = buckets.touched(one, "transaction_id", 3)
    after = set(spark.read.parquet(f"{table}/current").inputFiles())
    assert len(touched) == 1 and before - after == {f for f in before if f"{buckets.BUCKET}={touched[0]}/" in f}


def test_every_sale_has_one_outcome(spark):
    root = data_dir("sf0.001")
    sales = sum(r.sales for r in jobs.month_end_close_job(spark, root).collect())
    assert sales == jobs.sales_ledger_merge_job(spark, root).count()


def test_sales_without_new_rows_are_not_merged_again(spark, monkeypatch):
    table, merged_again = fresh_dir(spark, "ledger_test"), []
    ledger.merge_batch(spark, table, 0, spark.createDataFrame(BATCHES[0], TRANSACTION_INCREMENTS), folders=1)
    plain = ledger.current_sales
    monkeypatch.setattr(ledger, "current_sales", lambda versions: merged_again.extend(versions.collect()) or plain(versions))
    ledger.merge_batch(spark, table, 1, spark.createDataFrame([sale("A", 1.0, 1)], TRANSACTION_INCREMENTS), folders=1)
    assert {r.transaction_id for r in merged_again} == {"A"}
    assert merged(spark, table) == {"A": (1.0, 1, 2), "B": (6.0, 0, 2), "C": (-1.0, 0, 2)}
