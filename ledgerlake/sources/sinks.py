"""Materialisations: named views, replaced tables and month-partitioned tables."""

from __future__ import annotations

import datetime as dt
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.functions.dates import month_start

MONTH_COLUMN = "revenue_month"
# Folder value Spark writes for a NULL partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Name a query; every read of the view recomputes it from its inputs."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def replace_table(df: DataFrame, path: str, fmt: str = "parquet") -> DataFrame:
    """Store ``df`` at ``path``, replacing what was there, and return the stored table."""
    df.write.mode("overwrite").format(fmt).save(path)
    return df.sparkSession.read.format(fmt).schema(df.schema).load(path)


def with_month(df: DataFrame, date_col: str = "transaction_date") -> DataFrame:
    """Add the month partition column derived from ``date_col``."""
    return df.withColumn(MONTH_COLUMN, month_start(date_col))


def write_by_month(df: DataFrame, path: str, mode: str = "overwrite", date_col: str = "transaction_date") -> None:
    """Write ``df`` partitioned by month of ``date_col``; to overwrite replaces every month.

    Rows are clustered by month before the write so that each task writes few files per month.
    """
    (
        with_month(df, date_col)
        .repartition(MONTH_COLUMN)
        .write.mode(mode)
        .option("partitionOverwriteMode", "static")
        .partitionBy(MONTH_COLUMN)
        .parquet(path)
    )


def overwrite_months(df: DataFrame, path: str, date_col: str = "transaction_date") -> None:
    """Replace exactly the month partitions that ``df`` holds rows for; others stay untouched.

    ``df`` should come from a table that ``write_by_month`` wrote, whose files hold one month each.
    """
    (
        with_month(df, date_col)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(MONTH_COLUMN)
        .parquet(path)
    )


def empty_month(spark: SparkSession, path: str, schema: T.StructType, month: dt.date | None) -> None:
    """Leave one month partition without rows; an overwrite from rows can't, as it only replaces months that have some."""
    value = NULL_PARTITION if month is None else month.isoformat()
    spark.createDataFrame([], schema).write.mode("overwrite").parquet(f"{path}/{MONTH_COLUMN}={value}")


def read_by_month(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a month-partitioned table under its declared schema (the month column dropped)."""
    full = T.StructType(schema.fields + [T.StructField(MONTH_COLUMN, T.DateType(), True)])
    return spark.read.schema(full).parquet(path).drop(MONTH_COLUMN)


def read_months(spark: SparkSession, path: str, schema: T.StructType, months: list) -> DataFrame:
    """Rows of the listed month partitions only; the filter prunes the other partitions."""
    full = T.StructType(schema.fields + [T.StructField(MONTH_COLUMN, T.DateType(), True)])
    df = spark.read.schema(full).parquet(path)
    known = [m for m in months if m is not None]
    cond = F.col(MONTH_COLUMN).isin(known) if known else F.lit(False)
    if any(m is None for m in months):
        cond = cond | F.col(MONTH_COLUMN).isNull()
    return df.where(cond).drop(MONTH_COLUMN)


def listed_months(spark: SparkSession, path: str, schema: T.StructType) -> tuple[list[dt.date], bool]:
    """Months a month-partitioned table holds, and whether it has a NULL month.

    Read from the table's file listing (partition folder names), so no data is scanned; the list
    is bounded by the calendar.
    """
    full = T.StructType(schema.fields + [T.StructField(MONTH_COLUMN, T.DateType(), True)])
    values = set()
    for f in spark.read.schema(full).parquet(path).inputFiles():
        for part in f.split("/"):
            if part.startswith(f"{MONTH_COLUMN}="):
                values.add(unquote(part.split("=", 1)[1]))
    months = sorted(dt.date.fromisoformat(v) for v in values if v != NULL_PARTITION)
    return months, NULL_PARTITION in values
