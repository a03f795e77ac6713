"""What keeps plans and table writes safe: sums below the catalogue joins, full refreshes, stored types, quarantine flags."""

from __future__ import annotations

import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from ledgerlake.operators import incremental, quality, revenue
from ledgerlake.plans import jobs, revenue_loads
from ledgerlake.plans.inputs import Inputs
from ledgerlake.plans.workspace import fresh_dir
from ledgerlake.sources.schemas import DAILY_REVENUE


def test_daily_revenue_sums_before_the_catalogue_joins(spark, small_dir):
    i = Inputs(spark, small_dir)
    plan = revenue.daily_revenue(i.valued(), i.games())._jdf.queryExecution().optimizedPlan().toString()
    above_the_first_sum = plan[: plan.rindex("Aggregate")]
    assert above_the_first_sum.count("Join") == 2
    assert "Aggregate" in above_the_first_sum


def test_full_refresh_replaces_every_month_and_survives_a_failure(spark):
    # Made-up revenue rows.
    def fact(day):
        return spark.createDataFrame([(day, "Game", "RPG", "PayPal", 1.0)], "d string, product_type string, genre string, payment_method string, total double").select(
            *[c.cast(f.dataType).alias(f.name) for c, f in zip([F.col("d"), F.col("product_type"), F.col("genre"), F.col("payment_method"), F.col("total")], DAILY_REVENUE.fields)]
        )

    target = fresh_dir(spark, "refresh_test")
    before = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        incremental.full_refresh(fact("2024-01-05"), target)
        incremental.full_refresh(fact("2024-03-05"), target)
        days = [str(r[0]) for r in revenue_loads.read_revenue(spark, target).select("transaction_date").collect()]
        assert days == ["2024-03-05"]
        broken = fact("2024-04-05").withColumn("genre", F.raise_error(F.lit("made up for the test")).cast("string"))
        with pytest.raises(Exception, match="made up for the test"):
            incremental.full_refresh(broken, target)
        assert revenue_loads.read_revenue(spark, target).count() == 1
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", before)


def test_column_types_are_those_of_the_files(spark):
    root = fresh_dir(spark, "types_test")
    for name in ("raw_transactions", "exchange_rates", "psp_transactions", "game_metadata"):
        table = spark.read.parquet(f"{data_dir('sf0.001')}/{name}.parquet")
        if name == "exchange_rates":
            table = table.withColumn("rate", F.col("rate").cast("string"))
        table.write.parquet(f"{root}/{name}.parquet")
    found = {(r["relation"], r["column_name"]): r for r in jobs.check_column_type_job(spark, root).collect()}
    assert found["exchange_rates", "rate"]["actual_type"] == "string"
    assert not found["exchange_rates", "rate"]["passed"]


def test_quarantine_flags_with_null_and_repeated_keys(spark):
    # Made-up keys; row 5 repeats row 4 wholly.
    rows = spark.createDataFrame([(1, "a", 7), (2, "a", 8), (3, None, None), (4, None, 9), (5, "b", 7), (5, "b", 7)], "n int, id string, game long")
    games = spark.createDataFrame([(7,), (7,), (None,)], "game_id long")
    flagged = quality.flag_missing_parent(quality.flag_repeated(rows, "id", "twice"), "game", games, "unknown")
    found = sorted((r["n"], r["twice"], r["unknown"]) for r in flagged.collect())
    assert found == [(1, True, False), (2, True, True), (3, False, False), (4, False, True), (5, True, False), (5, True, False)]
