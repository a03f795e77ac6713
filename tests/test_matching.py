"""One-to-one matching of orphan payments to unpaid sales, against a brute-force greedy pass.

The brute force compares every payment with every sale and accepts candidates one by one in
ascending (day_gap, difference, payment id, sale id), skipping any whose payment or sale is
already taken. The Spark version must give exactly the same pairs.
"""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest

from conftest import data_dir
from ledgerlake.operators import payments
from ledgerlake.plans import jobs
from ledgerlake.plans.workspace import fresh_dir

SALE_SCHEMA = (
    "transaction_id string, user_id bigint, game_id bigint, transaction_date date, amount double, "
    "currency string, payment_method string, product_type string"
)
PAYMENT_SCHEMA = (
    "psp_transaction_id string, original_transaction_id string, psp_currency string, "
    "psp_timestamp timestamp_ntz, status string, psp_amount decimal(10,2)"
)


def brute_force(orphans, sales, pays, max_gap_days=3, tolerance="0.01", status="SUCCESS"):
    tol = Decimal(tolerance)
    seen, pay = set(), []
    for p in orphans:
        if p["status"] != status or p["psp_amount"] is None or p["psp_currency"] is None or p["psp_timestamp"] is None:
            continue
        if p["psp_transaction_id"] in seen:
            continue
        seen.add(p["psp_transaction_id"])
        pay.append(p)
    referenced = {p["original_transaction_id"] for p in pays if p["original_transaction_id"] is not None}
    first = {}
    for s in sales:
        if s["amount"] is None or s["currency"] is None or s["transaction_date"] is None:
            continue
        if s["transaction_id"] in referenced:
            continue
        k = (s["transaction_date"], s["amount"], s["currency"])
        if s["transaction_id"] not in first or k < first[s["transaction_id"]][0]:
            first[s["transaction_id"]] = (k, s)
    cands = []
    for p in pay:
        pamt = Decimal(str(p["psp_amount"]))
        for tid, (_, s) in first.items():
            gap = (p["psp_timestamp"].date() - s["transaction_date"]).days
            diff = abs(pamt - Decimal(repr(s["amount"])))
            if s["currency"] == p["psp_currency"] and 0 <= gap <= max_gap_days and diff <= tol:
                cands.append((gap, diff, p["psp_transaction_id"], tid))
    taken_p, taken_s, out = set(), set(), set()
    for gap, diff, pid, tid in sorted(cands):
        if pid in taken_p or tid in taken_s:
            continue
        taken_p.add(pid)
        taken_s.add(tid)
        out.add((pid, tid, gap, float(diff)))
    return out


def run(orphans_df, sales_df, pays_df, **kw):
    paid, unpaid = payments.matchable_payments(orphans_df), payments.unpaid_sales(sales_df, pays_df)
    rows = payments.match_one_to_one(paid, unpaid, fresh_dir(orphans_df.sparkSession, "matching-test"), **kw).collect()
    return {(r["psp_transaction_id"], r["transaction_id"], r["day_gap"], r["amount_difference"]) for r in rows}


D = dt.date
T = dt.datetime


def hand_rows():
    # Made-up sales and payments for the test: ties, chains of near amounts, NULLs and repeats.
    sales = [
        ("S1", 1, 1, D(2024, 1, 10), 10.00, "EUR", "PayPal", "Game"),
        ("S2", 2, 1, D(2024, 1, 10), 10.01, "EUR", "PayPal", "Game"),
        ("S3", 3, 1, D(2024, 1, 9), 10.00, "EUR", "PayPal", "Game"),
        ("S4", 4, 2, D(2024, 1, 10), 10.00, "USD", "PayPal", "Game"),
        ("S5", 5, 2, D(2024, 1, 6), 10.00, "EUR", "PayPal", "Game"),
        ("S6", 6, 2, None, 10.00, "EUR", "PayPal", "Game"),
        ("S7", 7, 2, D(2024, 1, 10), None, "EUR", "PayPal", "Game"),
        ("S8", 8, 3, D(2024, 1, 10), 10.00, "EUR", "PayPal", "Game"),
        ("S8", 8, 3, D(2024, 1, 10), 10.00, "EUR", "PayPal", "Game"),
        ("S9", 9, 3, D(2024, 1, 10), 25.50, "EUR", "PayPal", "Game"),
        ("S10", 10, 3, D(2024, 1, 11), 25.52, "EUR", "PayPal", "Game"),
        ("S11", 11, 3, D(2024, 1, 12), 99.99, "pln", "PayPal", "Game"),
    ]
    pays = [
        ("P1", None, "EUR", T(2024, 1, 10, 12), "SUCCESS", Decimal("10.00")),
        ("P2", "GONE", "EUR", T(2024, 1, 11, 1), "SUCCESS", Decimal("10.01")),
        ("P3", None, "EUR", T(2024, 1, 10, 23), "SUCCESS", Decimal("9.99")),
        ("P4", None, "USD", T(2024, 1, 12, 0), "SUCCESS", Decimal("10.00")),
        ("P5", None, "EUR", T(2024, 1, 10, 5), "FAILED", Decimal("10.00")),
        ("P6", None, "EUR", None, "SUCCESS", Decimal("10.00")),
        ("P7", None, "EUR", T(2024, 1, 12, 8), "SUCCESS", Decimal("25.51")),
        ("P7", None, "EUR", T(2024, 1, 12, 8), "SUCCESS", Decimal("25.51")),
        ("P8", None, "EUR", T(2024, 1, 12, 9), "SUCCESS", Decimal("25.51")),
        ("P9", None, "PLN", T(2024, 1, 12, 9), "SUCCESS", Decimal("99.99")),
        ("P10", "S8", "EUR", T(2024, 1, 10, 9), "FAILED", Decimal("10.00")),
        ("P11", None, None, T(2024, 1, 10, 9), "SUCCESS", Decimal("10.00")),
    ]
    return sales, pays


@pytest.mark.parametrize("tolerance", ["0.01", "0.02", "0.05"])
def test_hand_rows_match_brute_force(spark, tolerance):
    sales, pays = hand_rows()
    sales_df = spark.createDataFrame(sales, SALE_SCHEMA)
    pays_df = spark.createDataFrame(pays, PAYMENT_SCHEMA)
    want = brute_force([r.asDict() for r in pays_df.collect()], [r.asDict() for r in sales_df.collect()],
                       [r.asDict() for r in pays_df.collect()], tolerance=tolerance)
    got = run(pays_df, sales_df, pays_df, tolerance=tolerance)
    assert got == want
    assert want, "the hand rows should produce some matches"


@pytest.mark.parametrize("price,difference", [("10.00", 0.0), ("9.99", 0.01)])
def test_many_alike_are_matched_in_order(spark, price, difference):
    sales = spark.range(20_000).selectExpr(
        "concat('S', lpad(id, 5, '0')) transaction_id", "date'2024-01-10' transaction_date", "10.0D amount", "'EUR' currency"
    )
    pays = spark.range(20_000).selectExpr(
        "concat('P', lpad(id, 5, '0')) psp_transaction_id", "cast(null as string) original_transaction_id", "'EUR' psp_currency",
        "timestamp_ntz'2024-01-10 12:00:00' psp_timestamp", "'SUCCESS' status", f"cast({price} as decimal(10,2)) psp_amount",
    )
    assert run(pays, sales, pays) == {(f"P{i:05}", f"S{i:05}", 0, difference) for i in range(20_000)}


@pytest.mark.parametrize("tolerance", ["0.01", "0.03"])
def test_chains_of_prices_match_brute_force(spark, tolerance):
    rng = random.Random(8)  # made-up sales and payments, a few cents around ten
    sales = [(f"S{i:03}", 1, 1, D(2024, 1, rng.randint(8, 10)), rng.randint(995, 1005) / 100, "EUR", "PayPal", "Game") for i in range(120)]
    pays = [(f"P{rng.randrange(10**6)}", None, "EUR", T(2024, 1, 10, 5), "SUCCESS", Decimal(rng.randint(995, 1005)) / 100) for _ in range(90)]
    sales_df, pays_df = spark.createDataFrame(sales, SALE_SCHEMA), spark.createDataFrame(pays, PAYMENT_SCHEMA)
    rows = [r.asDict() for r in pays_df.collect()]
    assert run(pays_df, sales_df, pays_df, tolerance=tolerance) == brute_force(rows, [r.asDict() for r in sales_df.collect()], rows, tolerance=tolerance)


def test_each_payment_and_sale_used_once(spark):
    rows = jobs.payment_matching_fuzzy_job(spark, data_dir("sf0.01")).collect()
    assert len({r["psp_transaction_id"] for r in rows}) == len(rows)
    assert len({r["transaction_id"] for r in rows}) == len(rows)
