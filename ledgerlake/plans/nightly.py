"""The scheduled build: every model in dependency order, then the reconciliation summary.

Views are published, tables and the incremental target are written under the run's folder,
and each model's row count is read back after the run. A model that fails stops only the
models that depend on it; the others still run.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.operators import portfolio, reconcile
from ledgerlake.operators.settlement import settled_sales, valued_sales
from ledgerlake.plans import revenue_loads
from ledgerlake.plans.inputs import Inputs
from ledgerlake.sources import sinks

log = logging.getLogger("ledgerlake.nightly")


@dataclass
class Model:
    name: str
    materialization: str
    depends_on: tuple[str, ...]
    build: Callable[[], DataFrame]


def nightly_models(spark: SparkSession, root: str, folder: str, as_of: dt.date = portfolio.DEFAULT_AS_OF) -> list[Model]:
    """The models of one run, in dependency order."""
    i = Inputs(spark, root)

    def daily_revenue() -> DataFrame:
        target = f"{folder}/daily_revenue_build"
        revenue_loads.build(spark, root, target)
        return revenue_loads.read_revenue(spark, target)

    def matrix(fn, name):
        return lambda: sinks.publish_view(fn(_value(spark), spark.table("game_dimension"), as_of), name)

    return [
        Model("stage_transactions", "view", (), lambda: sinks.publish_view(i.sales(), "stage_transactions")),
        Model("stage_payments", "view", (), lambda: sinks.publish_view(i.payments(), "stage_payments")),
        Model("stage_rates", "view", (), lambda: sinks.publish_view(i.rates(), "stage_rates")),
        Model(
            "game_dimension",
            "table",
            (),
            lambda: sinks.publish_view(sinks.replace_table(i.games(), f"{folder}/game_dimension"), "game_dimension"),
        ),
        Model(
            "settled_sales",
            "view",
            ("stage_transactions", "stage_payments", "stage_rates", "game_dimension"),
            lambda: sinks.publish_view(_settle(spark), "settled_sales"),
        ),
        Model("daily_revenue_build", "incremental", ("settled_sales", "game_dimension"), daily_revenue),
        Model(
            "reconcile_payments",
            "table",
            ("stage_transactions", "stage_payments", "game_dimension"),
            lambda: sinks.replace_table(
                reconcile.reconcile_payments(
                    spark.table("stage_transactions"), spark.table("stage_payments"), spark.table("game_dimension")
                ),
                f"{folder}/reconcile_payments",
            ),
        ),
        Model("growth_share_by_genre", "view", ("settled_sales", "game_dimension"), matrix(portfolio.growth_share_by_genre, "growth_share_by_genre")),
        Model(
            "growth_share_by_product", "view", ("settled_sales", "game_dimension"), matrix(portfolio.growth_share_by_product, "growth_share_by_product")
        ),
    ]


def _value(spark: SparkSession) -> DataFrame:
    return valued_sales(spark.table("stage_transactions"), spark.table("stage_payments"), spark.table("stage_rates"))


def _settle(spark: SparkSession) -> DataFrame:
    return settled_sales(
        spark.table("stage_transactions"), spark.table("stage_payments"), spark.table("stage_rates"), spark.table("game_dimension")
    )


def nightly_run(spark: SparkSession, root: str, folder: str, as_of: dt.date = portfolio.DEFAULT_AS_OF) -> DataFrame:
    """Run every model, log the reconciliation summary, and report each model's rows."""
    outputs: dict[str, DataFrame] = {}
    rows: dict[str, int] = {}
    failed: set[str] = set()
    report = []
    for m in nightly_models(spark, root, folder, as_of):
        if any(d in failed for d in m.depends_on):
            failed.add(m.name)
            log.warning("skipped %s: an input failed", m.name)
            continue
        try:
            built = m.build()
            rows[m.name] = built.count()  # a view may fail only when it is read
            outputs[m.name] = built
        except Exception:
            log.exception("model %s failed", m.name)
            failed.add(m.name)
    if "reconcile_payments" in outputs:
        summary = reconcile.reconciliation_summary(outputs["reconcile_payments"]).collect()
        for line in reconcile.format_summary(summary):
            log.info(line)
    for m in nightly_models(spark, root, folder, as_of):
        report.append((m.name, m.materialization, rows.get(m.name)))
    return spark.createDataFrame(report, "model string, materialization string, rows bigint")
