"""The staged inputs every model starts from, read from one folder of raw tables."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.operators import settlement, staging
from ledgerlake.sources import scan, schemas


@dataclass
class Inputs:
    """Raw and staged tables of one store export. Frames are lazy; nothing is read eagerly."""

    spark: SparkSession
    root: str
    fmt: str = "parquet"
    # Each table is opened (and its stored columns checked) once per set of inputs.
    _opened: dict[str, DataFrame] = field(default_factory=dict, repr=False, compare=False)

    def raw(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = scan.read_source(self.spark, self.root, name, self.fmt)
        return self._opened[name]

    def increments(self) -> DataFrame:
        if "transaction_increments" not in self._opened:
            self._opened["transaction_increments"] = scan.read_increments(self.spark, self.root, self.fmt)
        return self._opened["transaction_increments"]

    def reversals(self) -> DataFrame:
        """The provider's refunds and chargebacks."""
        path = scan.table_path(self.root, "psp_reversals", self.fmt)
        return scan.read_declared(self.spark, path, schemas.PSP_REVERSALS, self.fmt)

    def ledger(self, max_batch: int | None = None, with_increments: bool = False) -> DataFrame:
        """The sales ledger: base rows, plus increments up to ``max_batch`` when asked."""
        raw = self.raw("raw_transactions")
        if not with_increments and max_batch is None:
            return raw
        return scan.ledger_with_increments(raw, self.increments(), max_batch)

    def sales(self) -> DataFrame:
        return staging.stage_transactions(self.raw("raw_transactions"))

    def payments(self) -> DataFrame:
        return staging.stage_payments(self.raw("psp_transactions"))

    def rates(self) -> DataFrame:
        return staging.stage_rates(self.raw("exchange_rates"))

    def games(self) -> DataFrame:
        return staging.game_dimension(self.raw("game_metadata"))

    def valued(self, ledger: DataFrame | None = None) -> DataFrame:
        """Confirmed sales of ``ledger`` (default: the base sales ledger) in PLN, before the catalogue is joined."""
        sales = self.sales() if ledger is None else staging.stage_transactions(ledger)
        return settlement.valued_sales(sales, self.payments(), self.rates())

    def settled(self, ledger: DataFrame | None = None) -> DataFrame:
        """Settled sales of ``ledger`` (default: the base sales ledger)."""
        sales = self.sales() if ledger is None else staging.stage_transactions(ledger)
        return settlement.settled_sales(sales, self.payments(), self.rates(), self.games())
