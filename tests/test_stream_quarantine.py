"""Sales checked as they stream in. All sales are made up for these tests."""

from __future__ import annotations

import datetime as dt

from conftest import data_dir
from ledgerlake.operators import quality
from ledgerlake.plans.inputs import Inputs
from ledgerlake.plans.workspace import fresh_dir
from ledgerlake.sources import schemas
from ledgerlake.streaming import feeds, quarantine

ROWS = schemas.TRANSACTION_INCREMENTS


def sale(tid, batch, amount=1.0, game=1):
    return (tid, 1, game, dt.date(2025, 7, 1), amount, "PLN", "PayPal", "Game", batch, dt.datetime(2025, 7, 5, 2))


def inputs(spark):
    i = Inputs(spark, "unused")
    i._opened["raw_transactions"] = spark.createDataFrame([sale("OLD", 0)[:8], sale(None, 0)[:8]], schemas.RAW_TRANSACTIONS)
    i._opened["game_metadata"] = spark.createDataFrame([(1, "Alpha", "RPG", None, None)], schemas.GAME_METADATA)
    return i


def test_a_later_copy_moves_the_earlier_row(spark):
    work = fresh_dir(spark, "quarantine_test")
    feed, clean, bad = f"{work}/feed", f"{work}/clean", f"{work}/bad"
    batches = [
        [sale("A", 1), sale("B", 1), sale("OLD", 1), sale("N", 1, amount=-1.0), sale(None, 1), sale(None, 1)],
        [sale("A", 2), sale("C", 2, game=5)],
        [sale("D", 3)],
    ]
    for n, rows in enumerate(batches):  # the stream stops after each file and goes on with the next
        spark.createDataFrame(rows, ROWS).coalesce(1).write.parquet(f"{feed}/{n}")
        quarantine.quarantine_stream(spark, inputs(spark), feeds.read_feed(spark, f"{feed}/*", ROWS), clean, bad, work, folders=4)
    assert sorted(r.transaction_id for r in quarantine.read_clean(spark, clean).collect()) == ["B", "D"]
    found = [(r.transaction_id, r.batch_id, r.reasons) for r in quarantine.read_quarantined(spark, bad).collect()]
    assert sorted(found, key=str) == sorted(
        [
            ("A", 1, ["duplicate_id"]),
            ("A", 2, ["duplicate_id"]),
            ("OLD", 1, ["duplicate_id"]),
            ("N", 1, ["negative_amount"]),
            ("C", 2, ["unknown_game"]),
            (None, 1, ["null_transaction_id"]),
            (None, 1, ["null_transaction_id"]),
        ],
        key=str,
    )


def test_the_stream_agrees_with_one_check_of_all_rows(spark):
    i, work = Inputs(spark, data_dir("sf0.001")), fresh_dir(spark, "quarantine_test")
    for batch in (1, 2, 3):
        i.increments().where(f"batch_id = {batch}").coalesce(1).write.parquet(f"{work}/feed/{batch}")
    feed = feeds.read_feed(spark, f"{work}/feed/*", ROWS)
    quarantine.quarantine_stream(spark, i, feed, f"{work}/clean", f"{work}/bad", work)
    arrived = i.increments().select(*schemas.LEDGER_COLUMNS).selectExpr("*", "true as later")
    everything = i.raw("raw_transactions").selectExpr("*", "false as later").union(arrived)
    want = quality.quarantine_raw_transactions(everything, i.raw("game_metadata")).where("later").drop("later")
    clean = quarantine.read_clean(spark, f"{work}/clean").select(*schemas.LEDGER_COLUMNS)
    bad = quarantine.read_quarantined(spark, f"{work}/bad").select(*schemas.LEDGER_COLUMNS, "reasons")
    assert clean.exceptAll(want.where("size(reasons) = 0").drop("reasons")).count() == 0
    assert bad.exceptAll(want.where("size(reasons) > 0")).count() == 0
    assert clean.count() + bad.count() == want.count()
