"""Each model against an independently written DuckDB query over the same exported tables."""

from __future__ import annotations

import os

import pytest

from compare import assert_same_rows, rows_of_spark, rows_of_sql
from conftest import data_dir
from ledgerlake.operators import  revenue
from ledgerlake.plans import jobs, revenue_loads

LOAD_CASES = [
    (jobs.daily_revenue_build_job, revenue.DAILY_REVENUE_SQL),
    (jobs.daily_revenue_incremental_job, revenue_loads.DAILY_REVENUE_INCREMENTAL_SQL),
    (jobs.daily_revenue_full_refresh_job, revenue_loads.DAILY_REVENUE_FULL_REFRESH_SQL),
    (jobs.daily_revenue_keyed_upsert_job, revenue_loads.DAILY_REVENUE_KEYED_UPSERT_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", LOAD_CASES, ids=[c[0].__name__ for c in LOAD_CASES])
def test_load_matches_sql(spark, scale, job, sql):
    root = data_dir(scale)
    if not os.path.isdir(root):
        pytest.skip(f"no {scale} export")
    assert_same_rows(rows_of_spark(job(spark, root)), rows_of_sql(root, sql))
