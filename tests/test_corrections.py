"""Undated sales, seed values, time zones, buyer estimates and newly arrived batches."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from ledgerlake.operators import quality
from ledgerlake.plans import jobs, revenue_loads
from ledgerlake.plans.inputs import Inputs
from ledgerlake.plans.workspace import fresh_dir
from ledgerlake.sources import schemas, seeds

SCALES = [s for s in ("sf0.001", "odd") if os.path.isdir(data_dir(s))]


@pytest.mark.parametrize("scale", SCALES)
def test_undated_foreign_sales_have_no_value(spark, scale):
    settled = jobs.settled_sales_carry_forward_rate_job(spark, data_dir(scale))
    assert settled.where("transaction_date is null and currency <> 'PLN' and amount_pln is not null").count() == 0


@pytest.mark.parametrize("scale", SCALES)
def test_seeds_keep_every_value(spark, scale):
    i, work = Inputs(spark, data_dir(scale)), fresh_dir(spark, "seed_test")
    originals = {name: i.raw(name) for name in schemas.SOURCES}
    for name, df in originals.items():
        seeds.write_seed(df, f"{work}/seeds/{name}")
    report = seeds.seed_load_report(seeds.load_seeds(spark, f"{work}/seeds", f"{work}/raw"), originals)
    assert all(r["rows"] == r["matches"] for r in report.collect())


def test_freshness_does_not_depend_on_the_session_zone(spark):
    sales = spark.sql("select date'2025-07-14' as transaction_date")
    zone = spark.conf.get("spark.sql.session.timeZone")
    ages = []
    for name in ("UTC", "America/New_York"):
        spark.conf.set("spark.sql.session.timeZone", name)
        ages.append(quality.check_freshness(sales, quality.SOURCE_FRESHNESS[0]).first()["age_seconds"])
    spark.conf.set("spark.sql.session.timeZone", zone)
    assert ages == [129_600, 129_600]


@pytest.mark.parametrize("scale", SCALES)
def test_buyer_estimates_are_close(spark, scale):
    settled = Inputs(spark, data_dir(scale)).settled().where("transaction_date is not null")
    month = F.trunc("transaction_date", "month").alias("month")
    exact = {(r[0], r[1]): r[2] for r in settled.groupBy("genre", month).agg(F.count_distinct("user_id")).collect()}
    found = {(r["genre"], r["month"]): r["buyers"] for r in jobs.approx_distinct_buyers_job(spark, data_dir(scale)).collect()}
    assert found.keys() == exact.keys()
    assert all(abs(found[k] - n) <= 0.05 * n for k, n in exact.items())


def test_a_fourth_batch_is_found(spark):
    i = Inputs(spark, data_dir("sf0.001"))
    later = i.increments().where("batch_id = 3").withColumn("batch_id", F.lit(4).cast("long"))
    i._opened["transaction_increments"] = i.increments().union(later)
    assert revenue_loads.batch_ids(i) == [1, 2, 3, 4]
