"""Column profiles and table differences on rows made up for these tests."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from conftest import data_dir
from ledgerlake.operators.audit import profile_columns, table_drift
from ledgerlake.plans import jobs
from ledgerlake.sources.schemas import DAILY_REVENUE, DAILY_REVENUE_KEYS

NOON = dt.datetime(2025, 1, 1, 12)


def test_profile_matches_counting(spark):
    rows = [(i % 7 or None, "hot", 0.0 if i % 2 else -0.0, NOON + dt.timedelta(microseconds=i % 3), None) for i in range(1000)]
    rows += [(10**17, "", 1.5, None, None), (10**17 + 1, " hot", None, None, None), (None, "Hot", float("nan"), None, None), (2, None, -7.25, None, None)]
    table = spark.createDataFrame(rows, "id long, `a text` string, amount double, at timestamp_ntz, nothing string").repartition(4)
    found = {r.column_name: r for r in profile_columns(table, "t").collect()}
    assert list(found) and set(found) == set(table.columns)
    for place, name in enumerate(table.columns):
        values = Counter(str(row[place] + 0.0 if name == "amount" else row[place]) for row in rows if row[place] is not None)
        row = found[name]
        assert (row.table_name, row.rows, row.nulls) == ("t", len(rows), len(rows) - values.total())
        assert (row.distinct_values, row.top_rows) == (len(values), max(values.values(), default=0))
    assert (found["id"].smallest, found["id"].largest) == ("1", str(10**17 + 1))
    assert (found["a text"].smallest, found["a text"].largest) == ("", "hot")
    assert found["nothing"].smallest is None


def test_profile_of_no_rows(spark):
    (row,) = profile_columns(spark.createDataFrame([], "x int"), "t").collect()
    assert tuple(row) == ("t", "x", 0, 0, 0, 0, None, None)


def test_drift_names_every_wrong_key(spark):
    day = dt.date(2025, 7, 1)

    def rows(*values):
        return spark.createDataFrame([(d, "Game", g, None, v) for d, g, v in values], DAILY_REVENUE)

    stored = rows((day, "RPG", 1.0), (None, None, 2.0), (day, None, None), (day, "FPS", 4.0), (day, "Indie", None), (day, "Racing", 0.1 + 0.2))
    true = rows((day, "RPG", 1.0), (None, None, 2.5), (day, None, None), (day, "Indie", 5.0), (day, "Puzzle", 6.0), (day, "Racing", 0.3))
    found = table_drift(stored, true, DAILY_REVENUE_KEYS, "total_revenue_pln").collect()
    assert {(r.transaction_date, r.genre, r.problem, r.stored_pln, r.true_pln, r.difference_pln) for r in found} == {
        (None, None, "changed", 2.0, 2.5, 0.5),
        (day, "FPS", "surplus", 4.0, None, -4.0),
        (day, "Indie", "changed", None, 5.0, 5.0),
        (day, "Puzzle", "missing", None, 6.0, 6.0),
    }


@pytest.mark.parametrize("scale", ["sf0.001"])
def test_drift_adds_up_to_the_difference_of_the_totals(spark, scale):
    root = data_dir(scale)
    drift = sum(r.difference_pln for r in jobs.daily_revenue_drift_job(spark, root).collect())
    totals = [sum(r.total_revenue_pln or 0 for r in job(spark, root).collect()) for job in (jobs.daily_revenue_full_refresh_job, jobs.daily_revenue_incremental_job)]
    assert drift == pytest.approx(totals[0] - totals[1], abs=1e-4)
