"""Reading the raw tables by logical name under their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.sources import schemas


class MissingColumnError(ValueError):
    """A stored table lacks a column its declaration requires."""


def table_path(root: str, name: str, fmt: str = "parquet") -> str:
    """Location of a table stored as ``<root>/<name>.<fmt>``."""
    return f"{root.rstrip('/')}/{name}.{fmt}"


def read_declared(
    spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet", **options: str
) -> DataFrame:
    """Read ``path`` as ``schema``; fail when a declared column is not stored.

    Spark fills a missing column with NULLs when a schema is given, which would hide a broken
    export. A columnar file is therefore opened under its stored schema (read from the footers,
    no scan) and the declared columns are selected from it, cast where the stored type differs;
    the projection does not stop column pruning or filter pushdown into the scan.
    """
    if fmt in ("parquet", "orc"):
        stored = spark.read.format(fmt).load(path)
        names = set(stored.columns)
        missing = [f.name for f in schema.fields if f.name not in names]
        if missing:
            raise MissingColumnError(f"{path} lacks declared columns {missing}")
        types = {f.name: f.dataType for f in stored.schema.fields}
        return stored.select(
            [F.col(f.name) if types[f.name] == f.dataType else F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]
        )
    reader = spark.read.format(fmt).schema(schema)
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load(path)


def stored_schema(spark: SparkSession, root: str, logical_name: str, fmt: str = "parquet") -> T.StructType:
    """The schema of a raw source's own files, whatever was declared."""
    return spark.read.format(fmt).load(table_path(root, logical_name, fmt)).schema


def read_source(spark: SparkSession, root: str, logical_name: str, fmt: str = "parquet") -> DataFrame:
    """Read one of the four raw sources stored under ``root`` by its logical name."""
    _, schema = schemas.SOURCES[logical_name]
    return read_declared(spark, table_path(root, logical_name, fmt), schema, fmt)


def read_increments(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """Read the later sales loads (the ledger's columns plus batch_id and loaded_at)."""
    return read_declared(
        spark, table_path(root, "transaction_increments", fmt), schemas.TRANSACTION_INCREMENTS, fmt
    )


def register_sources(spark: SparkSession, root: str, fmt: str = "parquet") -> dict[str, DataFrame]:
    """Read all four sources and register each as a temp view under its logical name."""
    frames = {}
    for name in schemas.SOURCES:
        df = read_source(spark, root, name, fmt)
        df.createOrReplaceTempView(name)
        frames[name] = df
    return frames


def source_scan(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """One row per logical source: its physical name, row count and declared column count."""
    frames = register_sources(spark, root, fmt)
    parts = []
    for name, (physical, schema) in schemas.SOURCES.items():
        parts.append(
            frames[name]
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(
                F.lit(name).alias("logical_name"),
                F.lit(physical).alias("physical_name"),
                F.col("rows").cast("bigint").alias("rows"),
                F.lit(len(schema.fields)).cast("int").alias("columns"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def ledger_with_increments(raw: DataFrame, increments: DataFrame, max_batch: int | None = None) -> DataFrame:
    """The sales ledger: base rows plus increment rows (first eight columns), all rows kept."""
    inc = increments if max_batch is None else increments.where(F.col("batch_id") <= F.lit(max_batch))
    return raw.select(*schemas.LEDGER_COLUMNS).unionByName(inc.select(*schemas.LEDGER_COLUMNS))
