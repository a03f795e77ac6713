"""Reports and declared checks on small made-up rows with results worked out by hand."""

from __future__ import annotations

import datetime as dt
import statistics

import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from compare import duck
from ledgerlake.operators import payments, quality
from ledgerlake.operators.quality import Check
from ledgerlake.plans import jobs
from ledgerlake.sources.schemas import RAW_TRANSACTIONS


def rows(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_latency_counts_successful_payments_of_dated_sales(spark):
    day = dt.date(2024, 1, 1)
    sales = spark.createDataFrame([(f"t{i}", day, "PayPal") for i in range(10)] + [("u", None, "PayPal"), ("v", day, None)], "transaction_id string, transaction_date date, payment_method string")
    midnight = dt.datetime(2024, 1, 1)
    paid = [(f"t{i}", "SUCCESS", midnight + dt.timedelta(hours=i + 1)) for i in range(10)]
    paid += [("t0", "FAILED", midnight + dt.timedelta(days=9)), ("t1", "SUCCESS", None), ("u", "SUCCESS", midnight), ("v", "SUCCESS", midnight), (None, "SUCCESS", midnight)]
    found = payments.payment_latency_percentiles(sales, spark.createDataFrame(paid, "original_transaction_id string, status string, psp_timestamp timestamp_ntz"))
    assert rows(found) == [("PayPal", 10, 5.0, 9.0, 10.0), (None, 1, 0.0, 0.0, 0.0)]


def test_late_rows_are_dated_against_the_load_before(spark):
    names = [f.name for f in RAW_TRANSACTIONS.fields]

    def ledger(*sales):
        known = spark.createDataFrame(list(sales), "batch_id int, transaction_id string, transaction_date date")
        return known.select("batch_id", *[(F.col(f.name) if f.name in known.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in RAW_TRANSACTIONS.fields])

    on = lambda day: dt.date(2024, 1, day)
    raw = ledger((0, "a", on(10)), (0, "a", on(10)), (0, "b", on(5)), (0, None, on(1))).select(names)
    batches = ledger((1, "a", on(10)), (1, "c", on(12)), (1, None, on(1)), (1, "d", None), (2, "e", on(11)), (2, "b", on(6)), (2, "f", on(13)))
    found = payments.late_arrivals_report(batches, raw)
    assert rows(found) == [(1, on(10), 4, 1, 2, 1, 2, 9), (2, on(12), 3, 1, 2, 0, 0, 6)]


def test_each_kind_of_check_passes_and_fails(spark):
    good = spark.createDataFrame([(1, "x", 1.0), (2, "y", 2.0)], "id long, kind string, price double")
    bad = spark.createDataFrame([(1, "x", 1.0), (1, "x", -2.0), (9, "z", None), (None, None, 5.0)], "id long, kind string, price double")
    failures = {"not_null": 1, "unique": 1, "accepted_values": 1, "range": 1, "relationships": 1, "unique_combination": 1, "type": 1}

    def checks(table, expected):
        return [
            Check(table, "price", "not_null"),
            Check(table, "id", "unique"),
            Check(table, "kind", "accepted_values", values=("x", "y")),
            Check(table, "price", "range", min_value=0),
            Check(table, "id", "relationships", "warn", parent="good", parent_column="id"),
            Check(table, "id", "unique_combination", "warn", columns=("id", "kind")),
            Check(table, "price", "type", expected_type=expected),
        ]

    found = quality.run_checks(spark, {"good": good, "bad": bad}, checks("good", "double precision") + checks("bad", "date")).collect()
    assert {r["check_name"]: r["failures"] for r in found if r["table_name"] == "bad"} == failures
    assert {r["status"] for r in found if r["table_name"] == "good"} == {"pass"}
    assert {r["check_name"] for r in found if r["status"] == "warn"} == {"relationships", "unique_combination"}
    assert len(found) == 14


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_declared_source_checks_count_nulls_and_repeats(spark, scale):
    found = {(r["table_name"], r["column_name"], r["check_name"]): r["failures"] for r in jobs.source_tests_job(spark, data_dir(scale)).collect()}
    con = duck(data_dir(scale))
    for (table, column, check), failures in found.items():
        if check == "not_null":
            assert failures == con.execute(f"select count(*) from {table} where {column} is null").fetchone()[0], (table, column)
        if check == "unique":
            repeated = f"select count(*) from (select 1 from {table} where {column} is not null group by {column} having count(*) > 1)"
            assert failures == con.execute(repeated).fetchone()[0], (table, column)
    assert len(found) == 40


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_sources_and_cursor_agree_with_counting(spark, scale):
    con = duck(data_dir(scale))
    for r in jobs.source_scan_job(spark, data_dir(scale)).collect():
        assert r["rows"] == con.execute(f"select count(*) from {r['logical_name']}").fetchone()[0]
    daily = jobs.daily_revenue_job(spark, data_dir(scale)).agg(F.max("transaction_date"), F.count("*")).first()
    assert tuple(jobs.revenue_cursor_job(spark, data_dir(scale)).first()) == tuple(daily)


def test_the_nightly_run_builds_every_model(spark, small_dir):
    found = {r["model"]: r["rows"] for r in jobs.nightly_run_job(spark, small_dir).collect()}
    assert None not in found.values()
    assert found["settled_sales"] == jobs.settled_sales_job(spark, small_dir).count()
    assert found["growth_share_by_genre"] == jobs.growth_share_by_genre_job(spark, small_dir).count()
