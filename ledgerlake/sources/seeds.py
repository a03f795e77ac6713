"""Seed loading: raw tables delivered as header CSV files, parsed under the declared schemas."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.sources import schemas

# How seed files write dates, timestamps and NULLs.
CSV_OPTIONS = {
    "header": "true",
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
}
# What a quoted empty field is read as, so that it isn't taken for a NULL.
EMPTY_TEXT = "\u0001"


def read_seed(spark: SparkSession, folder: str, logical_name: str) -> DataFrame:
    """One seed table: a folder of header CSV files read with the declared schema."""
    _, schema = schemas.SOURCES[logical_name]
    reader = spark.read.schema(schema)
    for k, v in CSV_OPTIONS.items():
        reader = reader.option(k, v)
    df = reader.option("emptyValue", EMPTY_TEXT).csv(folder)
    texts = [f.name for f in schema.fields if f.dataType.typeName() == "string"]
    return df.withColumns({c: F.when(F.col(c) == EMPTY_TEXT, F.lit("")).otherwise(F.col(c)) for c in texts})


def write_seed(df: DataFrame, folder: str) -> None:
    """Write a table as header CSV files the way ``read_seed`` expects them."""
    writer = df.write.mode("overwrite")
    for k, v in CSV_OPTIONS.items():
        if k != "mode":
            writer = writer.option(k, v)
    writer.csv(folder)


def load_seeds(spark: SparkSession, seed_root: str, raw_schema_root: str) -> dict[str, DataFrame]:
    """Load every seed folder ``<seed_root>/<logical name>`` into ``<raw_schema_root>/<physical name>``.

    Previously loaded seed tables are replaced. Returns the loaded tables by physical name.
    """
    loaded = {}
    for logical, (physical, schema) in schemas.SOURCES.items():
        path = f"{raw_schema_root}/{physical}"
        read_seed(spark, f"{seed_root}/{logical}", logical).write.mode("overwrite").parquet(path)
        loaded[physical] = spark.read.schema(schema).parquet(path)
    return loaded


def multiset_matches(loaded: DataFrame, original: DataFrame) -> DataFrame:
    """One row: loaded rows, and how many of them equal a row of ``original`` (NULL equal NULL),
    multiplicities counted.

    Both tables are grouped together, so each row is shuffled once.
    """
    cols = original.columns
    both = loaded.select(*cols, F.lit(1).alias("_a"), F.lit(0).alias("_b")).union(original.select(*cols, F.lit(0), F.lit(1)))
    counts = both.groupBy(*cols).agg(F.sum("_a").alias("_na"), F.sum("_b").alias("_nb"))
    return counts.agg(
        F.coalesce(F.sum("_na"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.least("_na", "_nb")), F.lit(0)).cast("bigint").alias("matches"),
    )


def seed_load_report(loaded: dict[str, DataFrame], originals: dict[str, DataFrame]) -> DataFrame:
    """Per loaded table: its physical name, row count and rows matching the original table."""
    parts = []
    for logical, (physical, _) in schemas.SOURCES.items():
        parts.append(multiset_matches(loaded[physical], originals[logical]).select(F.lit(physical).alias("physical_name"), "rows", "matches"))
    return reduce(DataFrame.unionByName, parts)
