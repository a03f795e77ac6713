"""Audits of tables: profiles of all their columns, and differences between two versions of a table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.functions.money import EXACT_SUM_TYPE


def _as_text(field: T.StructField) -> Column:
    """A text that two values share exactly if they are equal; NULL stays NULL."""
    column = F.col(f"`{field.name}`")
    fractional = isinstance(field.dataType, (T.DoubleType, T.FloatType))
    return (column + F.lit(0.0).cast(field.dataType) if fractional else column).cast("string")  # -0.0 becomes 0.0


def profile_columns(table: DataFrame, name: str) -> DataFrame:
    """One row for each column of ``table``: rows, NULLs, distinct values, rows of the most frequent value, and extremes.

    All columns are turned into counts of (column, value) at once. Values are counted within each task before they
    are shuffled, so one that most rows have costs no more than others. Columns must be of simple types.
    """
    fields = table.schema.fields
    values = F.array(*(F.struct(F.lit(f.name).alias("column_name"), _as_text(f).alias("value")) for f in fields))
    counts = table.select(F.inline(values)).where("value is not null").groupBy("column_name", "value").count()
    found = counts.groupBy("column_name").agg(F.count("*").alias("distinct_values"), F.max("count").alias("top_rows"))
    measures = [(F.count(f"`{f.name}`"), F.min(f"`{f.name}`").cast("string"), F.max(f"`{f.name}`").cast("string")) for f in fields]
    columns = [F.struct(F.lit(f.name).alias("column_name"), n.alias("known"), low.alias("smallest"), high.alias("largest")) for f, (n, low, high) in zip(fields, measures)]
    extremes = table.agg(F.count("*").alias("rows"), F.array(*columns).alias("columns")).select("rows", F.inline("columns"))
    return extremes.join(found, "column_name", "left").select(
        F.lit(name).alias("table_name"),
        "column_name",
        "rows",
        (F.col("rows") - F.col("known")).alias("nulls"),
        F.coalesce("distinct_values", F.lit(0).cast("long")).alias("distinct_values"),
        F.coalesce("top_rows", F.lit(0).cast("long")).alias("top_rows"),
        "smallest",
        "largest",
    )


def profile_tables(tables: dict[str, DataFrame]) -> DataFrame:
    return reduce(DataFrame.union, [profile_columns(table, name) for name, table in tables.items()])


def table_drift(stored: DataFrame, true: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Keys for which two tables disagree, with ``problem``, ``stored_pln``, ``true_pln`` and their difference.

    Each table has at most one row for a key; NULL keys are equal. Values are equal if they are at six decimals.
    Both tables are grouped together, so no join piles up rows with NULL keys.
    """
    sides = stored.select(*keys, F.lit(True).alias("is_stored"), value).unionByName(true.select(*keys, F.lit(False).alias("is_stored"), value))

    def side(is_stored: bool) -> tuple[Column, Column]:
        own = F.col("is_stored") == is_stored
        return F.max(own), F.max(F.when(own, F.col(value)))

    (has_stored, stored_value), (has_true, true_value) = side(True), side(False)
    both = sides.groupBy(*keys).agg(
        has_stored.alias("has_stored"), has_true.alias("has_true"), stored_value.alias("stored_pln"), true_value.alias("true_pln")
    )
    old, new = (F.col(c).cast(EXACT_SUM_TYPE) for c in ("stored_pln", "true_pln"))
    problem = F.when(~F.col("has_stored"), "missing").when(~F.col("has_true"), "surplus").when(~old.eqNullSafe(new), "changed")
    difference = F.coalesce(new, F.lit(0)) - F.coalesce(old, F.lit(0))
    return both.select(*keys, problem.alias("problem"), "stored_pln", "true_pln", difference.cast("double").alias("difference_pln")).where(
        "problem is not null"
    )
