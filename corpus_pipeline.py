"""From raw documents to a training mix: each stage works on all documents that the one before kept.

``run`` applies the stages to the documents table of a folder. Each result is written to the session's
checkpoint folder and read back, so that a stage starts from stored rows.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm import decontaminate, exact_dedup, mixing, near_dedup, quality
from ledgerlake.llm.queries import MIX_SHARE, MOST_COPIES, SOURCE_WEIGHTS
from ledgerlake.llm.tables import BATCH_BYTES, BATCH_SETTING, may_be_in, stored, without

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def in_small_batches(stage: Stage) -> Stage:
    """``stage`` with texts handed to Python in batches of about ``BATCH_BYTES``.

    The result of a stage is computed later, so the session keeps this limit. A limit that it has already stays.
    """

    @wraps(stage)
    def bounded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        if spark.conf.get(BATCH_SETTING, None) is None:
            spark.conf.set(BATCH_SETTING, BATCH_BYTES)
        return stage(spark, docs, sf_dir)

    return bounded


@in_small_batches
def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a classifier trained on the folder's labels takes for good text; unsure ones stay.

    Null and empty texts are judged as what the labels are like on the whole.
    """
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    return docs.where(quality.quality_score("text", quality.train(docs, labels)) >= 0.5)


@in_small_batches
def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group with the same text but for white space; all empty texts are one group.

    Documents without a doc_id can't be told apart and stay; fully repeated rows become one.
    """
    row = F.struct("doc_id", "_text").alias("_row")  # other texts with the same doc_id stay
    keyed = docs.withColumn("_text", F.xxhash64("text"))
    dropped = exact_dedup.exact_duplicates(keyed, carry=("_text",)).where("not kept and doc_id is not null").select(row).distinct()
    left = without(keyed.select("*", row), "_row", stored(dropped, "exact_copies")).select(docs.columns)
    repeated = docs.groupBy("doc_id").agg(F.count("*").alias("rows")).where("rows > 1")
    twice = may_be_in("doc_id", stored(repeated.select("doc_id"), "repeated_ids"))
    return left.where(~twice).union(left.where(twice).dropDuplicates(["doc_id", "text"]))


@in_small_batches
def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates by five-word shingles; texts without words stay."""
    dropped = near_dedup.near_duplicates(docs).where("not kept").select("doc_id").distinct()
    return without(docs, "doc_id", stored(dropped, "near_copies"))


@in_small_batches
def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which less than a twentieth is text of the folder's benchmark."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    quoted = decontaminate.with_quoted_items(docs, benchmark, "_quoted")
    return quoted.where(~decontaminate.is_contaminated(F.col("_quoted"))).select(docs.columns)


@in_small_batches
def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training mix: each document as often as the targets of its source ask for, up to twice.

    Documents without words are left out.
    """
    size = mixing.word_count(F.col("text"))
    rates = mixing.source_rates(docs.select("source", size.alias("size")), SOURCE_WEIGHTS, MIX_SHARE, MOST_COPIES)
    mixed = mixing.with_copies(docs, rates, size, "_copies", MOST_COPIES).where("_copies > 0")
    return mixed.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), "_copies"))).select(docs.columns)


STAGES = [
    ("quality classifier", drop_low_quality),
    ("exact dedup", drop_exact_copies),
    ("MinHash near-dedup", drop_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    limit = spark.conf.get(BATCH_SETTING, None)
    try:
        for name, stage in STAGES:
            docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    finally:
        if limit is None:
            spark.conf.unset(BATCH_SETTING)
    return docs
