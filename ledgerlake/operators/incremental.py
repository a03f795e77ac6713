"""Incremental maintenance of the month-partitioned daily revenue table.

Parquet has no MERGE, and Spark refuses to overwrite a path it is reading. A load therefore
runs in three steps, each safe to repeat:

1. **Stage.** Compute the new rows once, together with the target's rows of the months they touch, and write
   the merged months to a folder of the load's own.
2. **Journal.** Record the load id, the cursor it used, that folder and the months it replaces.
3. **Publish.** Replace exactly those month partitions from the folder (dynamic partition
   overwrite), empty those that have no rows left, then mark the load done.

A load id already marked done is skipped, so re-running a batch changes nothing. A load that
was staged but not finished (a stop part-way through publishing) is resumed from its staged
months, with the cursor the interrupted attempt used; the partially written months are simply
written again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.functions.dates import month_start
from ledgerlake.operators.joins import key_equal
from ledgerlake.plans.workspace import fresh_dir
from ledgerlake.sources import sinks
from ledgerlake.sources.schemas import DAILY_REVENUE, DAILY_REVENUE_KEYS

JOURNAL_SCHEMA = T.StructType(
    [
        T.StructField("load_id", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("cursor", T.DateType()),
        T.StructField("months", T.ArrayType(T.DateType())),
        T.StructField("null_month", T.BooleanType()),
        T.StructField("staged", T.StringType()),
    ]
)


def _journal_path(target: str) -> str:
    return f"{target}/_loads"


def read_target(spark: SparkSession, target: str, schema: T.StructType = DAILY_REVENUE) -> DataFrame | None:
    """The stored table, or None when nothing was ever written there."""
    try:
        return sinks.read_by_month(spark, target, schema)
    except AnalysisException:
        return None


def current_cursor(spark: SparkSession, target: str, date_col: str = "transaction_date") -> dt.date | None:
    """Newest non-NULL day in the target; None for an absent or empty target (a first load)."""
    df = read_target(spark, target)
    if df is None:
        return None
    return df.agg(F.max(date_col)).first()[0]


def revenue_cursor(fact: DataFrame) -> DataFrame:
    """One row: the newest loaded day (NULL if none) and the table's row count."""
    return fact.agg(F.max("transaction_date").alias("cursor"), F.count(F.lit(1)).cast("bigint").alias("target_rows"))


def read_journal(spark: SparkSession, target: str) -> list:
    try:
        return spark.read.schema(JOURNAL_SCHEMA).json(_journal_path(target)).collect()
    except AnalysisException:
        return []


def _append_journal(spark: SparkSession, target: str, load: Row) -> None:
    spark.createDataFrame([load], JOURNAL_SCHEMA).coalesce(1).write.mode("append").json(_journal_path(target))


def load_state(spark: SparkSession, target: str, load_id: str):
    """The journal's latest entry for ``load_id`` ('done' wins over 'staged'), or None."""
    entries = [r for r in read_journal(spark, target) if r["load_id"] == load_id]
    if not entries:
        return None
    done = [r for r in entries if r["state"] == "done"]
    return done[0] if done else entries[0]


def upsert_rows(current: DataFrame | None, delta: DataFrame, keys: list[str] = DAILY_REVENUE_KEYS) -> DataFrame:
    """Delta rows plus current rows whose key no delta row equals (NULL matches nothing)."""
    if current is None:
        return delta
    kept = current.join(delta.select(*keys), key_equal(current, delta, keys), "left_anti")
    return kept.unionByName(delta)


def replace_after(current: DataFrame | None, delta: DataFrame, bound: dt.date, date_col: str = "transaction_date") -> DataFrame:
    """Current rows dated on or before ``bound`` (or undated) plus the delta."""
    if current is None:
        return delta
    kept = current.where(~(F.col(date_col) > F.lit(bound)) | F.col(date_col).isNull())
    return kept.unionByName(delta)


def _computed(df: DataFrame) -> DataFrame:
    """``df`` written once and read back, for rows that a load needs more than once."""
    return sinks.replace_table(df, fresh_dir(df.sparkSession, "delta"))


def _months_of(df: DataFrame, date_col: str = "transaction_date") -> tuple[list[dt.date], bool]:
    """Distinct months of ``df`` (a bounded, calendar-sized list) and whether any date is NULL."""
    rows = df.select(month_start(date_col).alias("m")).distinct().collect()
    months = sorted(r["m"] for r in rows if r["m"] is not None)
    return months, any(r["m"] is None for r in rows)


def publish_staged(
    spark: SparkSession,
    target: str,
    load: Row,
    months: list | None = None,
    schema: T.StructType = DAILY_REVENUE,
    date_col: str = "transaction_date",
) -> None:
    """Replace the months of a staged load in the target (all, or ``months``); those without staged rows become empty."""
    wanted = [*load.months, *([None] if load.null_month else [])] if months is None else months
    sinks.overwrite_months(sinks.read_months(spark, load.staged, schema, wanted), target, date_col)
    staged, null_staged = sinks.listed_months(spark, load.staged, schema)
    emptied = set(wanted) - set(staged) - ({None} if null_staged else set())
    if emptied:
        stored, null_stored = sinks.listed_months(spark, target, schema)
        for month in emptied & {*stored, *([None] if null_stored else [])}:
            sinks.empty_month(spark, target, schema, month)


def run_load(
    spark: SparkSession,
    target: str,
    load_id: str,
    build: Callable[[dt.date | None, DataFrame | None], tuple[DataFrame, list]],
    schema: T.StructType = DAILY_REVENUE,
    date_col: str = "transaction_date",
) -> str:
    """Run one journaled load. Returns 'skipped', 'resumed' or 'loaded'.

    ``build(cursor, current)`` returns the merged rows of every touched month, and the months (None for undated
    rows) that are replaced even if no row is left in them.
    """
    load = load_state(spark, target, load_id)
    if load is not None and load.state == "done":
        return "skipped"
    resumed = load is not None
    if not resumed:
        current = read_target(spark, target, schema)
        cursor = None if current is None else current.agg(F.max(date_col)).first()[0]
        merged, replaced = build(cursor, current)
        staged = fresh_dir(spark, "staged_months")
        sinks.write_by_month(merged, staged, date_col=date_col)
        months, null_month = sinks.listed_months(spark, staged, schema)
        months = sorted({*months, *replaced} - {None})
        load = Row(load_id=load_id, state="staged", cursor=cursor, months=months, null_month=null_month or None in replaced, staged=staged)
        _append_journal(spark, target, load)
    publish_staged(spark, target, load, schema=schema, date_col=date_col)
    _append_journal(spark, target, Row(**{**load.asDict(), "state": "done"}))
    return "resumed" if resumed else "loaded"


def incremental_load(spark: SparkSession, target: str, load_id: str, rows_after: Callable[[dt.date | None], DataFrame]) -> str:
    """Add the rows dated after the newest stored day; everything on a first load.

    ``rows_after(cursor)`` returns the aggregate over sales dated strictly after ``cursor``. Of the stored
    months only the cursor's can receive rows, and none of its rows can have the key of a new one.
    """

    def build(cursor, current):
        if cursor is None:
            return rows_after(None), []
        return sinks.read_months(spark, target, DAILY_REVENUE, [cursor.replace(day=1)]).unionByName(rows_after(cursor)), []

    return run_load(spark, target, load_id, build)


def upsert_load(spark: SparkSession, target: str, load_id: str, delta: DataFrame, keys: list[str] = DAILY_REVENUE_KEYS) -> str:
    """Replace the stored rows whose ``keys`` recur in ``delta`` and insert the rest of it."""

    def build(cursor, current):
        if current is None:
            return delta, []
        rows = _computed(delta)
        return upsert_rows(_months_read(spark, target, rows, DAILY_REVENUE), rows, keys), []

    return run_load(spark, target, load_id, build)


def _months_read(spark: SparkSession, target: str, rows: DataFrame, schema: T.StructType, date_col: str = "transaction_date") -> DataFrame:
    """The stored rows of the months that ``rows`` have."""
    months, null_month = _months_of(rows, date_col)
    return sinks.read_months(spark, target, schema, months + ([None] if null_month else []))


def lookback_load(
    spark: SparkSession,
    target: str,
    load_id: str,
    rows_for: Callable[[dt.date | None], DataFrame],
    lookback_days: int = 7,
) -> str:
    """Recompute every day after ``cursor - lookback_days`` and replace those whole days.

    ``rows_for(bound)`` returns the aggregate over sales dated strictly after ``bound``.
    """

    def build(cursor, current):
        if cursor is None:
            return rows_for(None), []
        bound = cursor - dt.timedelta(days=lookback_days)
        window = _month_range(bound + dt.timedelta(days=1), cursor)
        return replace_after(sinks.read_months(spark, target, DAILY_REVENUE, window), rows_for(bound), bound), window

    return run_load(spark, target, load_id, build)


def _month_range(first: dt.date, last: dt.date) -> list[dt.date]:
    out, m = [], first.replace(day=1)
    while m <= last:
        out.append(m)
        m = (m.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    return out


def full_refresh(fact: DataFrame, target: str) -> None:
    """Replace the whole table with ``fact``.

    ``fact`` is computed and stored elsewhere first, so that the old table stays if that fails.
    """
    stored = sinks.replace_table(fact, fresh_dir(fact.sparkSession, "full_refresh"))
    sinks.write_by_month(stored, target, mode="overwrite")


def replace_keys(
    spark: SparkSession,
    target: str,
    load_id: str,
    rows: DataFrame,
    keys: list[str],
    schema: T.StructType,
    date_col: str,
) -> str:
    """Journaled replacement of the target rows whose keys (NULL equal to NULL) ``rows`` carries."""

    def build(cursor, current):
        if current is None:
            return rows, []
        new = _computed(rows)
        touched = _months_read(spark, target, new, schema, date_col)
        same = reduce(lambda a, b: a & b, [touched[k].eqNullSafe(new[k]) for k in keys])
        return touched.join(new.select(*keys), same, "left_anti").unionByName(new), []

    return run_load(spark, target, load_id, build, schema, date_col)


def replace_days(
    spark: SparkSession, target: str, load_id: str, rows: DataFrame, days: list, date_col: str = "transaction_date"
) -> str:
    """Journaled replacement of whole days: target rows of ``days`` give way to ``rows``."""
    known = [d for d in days if d is not None]

    def build(cursor, current):
        if current is None:
            return rows, []
        months = sorted({d.replace(day=1) for d in known}) + ([None] if None in days else [])
        touched = sinks.read_months(spark, target, DAILY_REVENUE, months)
        in_days = F.col(date_col).isin(known) if known else F.lit(False)
        if None in days:
            in_days = in_days | F.col(date_col).isNull()
        kept = touched.where(~F.coalesce(in_days, F.lit(False)))
        return kept.unionByName(rows), months

    return run_load(spark, target, load_id, build)
