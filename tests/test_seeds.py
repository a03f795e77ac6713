"""Comparing loaded seed tables with the original ones. All rows are made up for these tests."""

from __future__ import annotations

from ledgerlake.sources import seeds


def test_matches_count_repeats_and_nulls_without_a_join(spark):
    kinds = "id string, amount double"
    loaded = spark.createDataFrame([("a", 1.0), ("a", 1.0), ("a", 1.0), (None, None), ("b", 2.0)], kinds)
    original = spark.createDataFrame([("a", 1.0), ("a", 1.0), (None, None), ("b", None), ("c", 3.0)], kinds)
    found = seeds.multiset_matches(loaded, original)
    assert found.first() == (5, 3)
    assert "Join" not in found._jdf.queryExecution().optimizedPlan().toString()
