"""Corpus jobs: each applies one operation to the whole tables in a folder and returns its full result."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm import (
    decontaminate,
    exact_dedup,
    language_id,
    line_dedup,
    mixing,
    near_dedup,
    passage_dedup,
    personal_data,
    quality,
    url_rules,
    vector_codes,
)
from ledgerlake.llm.tables import stored

# Verdicts on hosts and paths; the longest rule that fits a url decides.
URL_RULES = [
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
]
# Sources weigh 3, 1, 2, 3, ... and together give one and a half times the corpus, none more than twice its own size.
SOURCE_WEIGHTS, MIX_SHARE, MOST_COPIES = (3, 1, 2), 1.5, 2


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def _in_fold(folds: int, fold: int) -> Column:
    """A fixed part of the documents, by a checksum of their ids."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the copy that stays of it, and the SHA-256 of its text without white space."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    digest = F.sha2(exact_dedup.without_white_space(F.col("text")), 256)
    return exact_dedup.exact_duplicates(docs.withColumn("text_sha256", digest), carry=("text_sha256",))


def languages(spark: SparkSession, root: str) -> DataFrame:
    """Every document's predicted language, learned from three quarters of the documents."""
    docs = _table(spark, root, "documents").select("doc_id", "text", "lang")
    held_out = _in_fold(4, 2)
    model = language_id.train(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language_id.language("text", model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Passages to cut from documents because an earlier one has them."""
    return passage_dedup.repeated_passages(_table(spark, root, "documents"))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Which pages the url rules allow and block."""
    pages = _table(spark, root, "pages").select("page_id", "url")
    return url_rules.judge_urls(pages, URL_RULES).drop("url")


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its group of near-duplicates, by four-word shingles."""
    return near_dedup.near_duplicates(_table(spark, root, "documents"), shingle_words=4)


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's quality score, learned from two thirds of the labels."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    held_out = _in_fold(3, 1)
    labels = _table(spark, root, "labels").where(~held_out).select("doc_id", F.col("quality").alias("label"))
    score = quality.quality_score("text", quality.train(docs, labels))
    scored = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words a mix by source takes of every document."""
    docs = _table(spark, root, "documents").select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    docs = stored(docs, "document_sizes")
    rates = mixing.source_rates(docs, SOURCE_WEIGHTS, MIX_SHARE, MOST_COPIES)
    copies = mixing.with_copies(docs, rates, F.col("size"), most=MOST_COPIES)
    totals = rates.select(F.struct("source").alias("key"), F.col("words").alias("source_size"), "target")
    taken = (F.col("copies") * F.col("size")).alias("taken")
    return copies.withColumn("key", F.struct("source")).join(totals, "key").select("doc_id", "size", "source_size", "target", taken)


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's share of quoted benchmark text, and a digest of the items it quotes."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    quoted = decontaminate.with_quoted_items(docs, _table(spark, root, "benchmark"))
    items = F.array_join(F.array_sort(F.col("quoted.items").cast("array<string>")), ",")
    return quoted.select(
        "doc_id",
        "quoted.n_words",
        "quoted.n_hit",
        F.size("quoted.items").cast("long").alias("n_items"),
        F.sha2(items, 256).alias("items_sha256"),
        decontaminate.is_contaminated(F.col("quoted")).alias("contaminated"),
    )


def repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines to drop from documents because an earlier one is equal or differs in one character."""
    return line_dedup.repeated_lines(_table(spark, root, "documents"))


def vector_codes_by_label(spark: SparkSession, root: str) -> DataFrame:
    """Every vector's code and error, its label's summed error, and a digest of the codebooks."""
    vectors = _table(spark, root, "embeddings").select("vec_id", "embedding", "label")
    coded, codebooks = vector_codes.compress_vectors(vectors, carry=("label",))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    summed = vector_codes.with_group_error(stored(coded, "vector_codes"), "label")
    return summed.select("vec_id", "code", "error", F.col("group_error").alias("label_error"), F.lit(digest).alias("codebooks_sha256"))


def personal_data_places(spark: SparkSession, root: str) -> DataFrame:
    """Where every document has personal data: the number of places by kind, a digest of what patterns find, and all places."""
    found = personal_data.personal_data(_table(spark, root, "documents"))

    def count(kind: int) -> Column:
        return F.size(F.filter("base", lambda span: span.kind == kind)).cast("long").alias(f"n_{personal_data.KINDS[kind]}")

    base, spans = (personal_data.as_text(F.col(c)) for c in ("base", "spans"))
    return found.select("doc_id", *map(count, range(4)), F.sha2(base, 256).alias("base_sha256"), spans.alias("spans"))
