"""Mix a corpus to token targets: entropy balancing finds document rates, which become whole copies.

Among all rates that meet the targets, those are sought that change the corpus least, in relative entropy over
its words. They have the form ``exp(sum of the tilts of a document's groups)``. Newton steps on the
convex dual find the tilts from one small table with the words of each combination of groups.

Rates are rounded on the words of each document size, longest first, carrying the error on to
shorter documents: what remains in the end is about the length of the shortest ones.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.tables import stored

NEWTON_STEPS = 60
TOLERANCE = 1e-9
# Documents of one source and size are ranked in parts of about so many.
PART_DOCS = 100_000


def word_count(text: Column) -> Column:
    """Words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def capped_shares(groups: DataFrame, total: float) -> DataFrame:
    """``groups`` (weight, most, ...) with ``target``: ``total`` shared by weight, but none above its ``most``.

    What a group can't take is shared among the others by weight. If all are full, the rest is left.
    """
    level, before = 0.0, None
    while level != before:
        is_full = F.lit(level) * F.col("weight") >= F.col("most")
        full, open_ = groups.agg(F.sum(F.when(is_full, F.col("most"))), F.sum(F.when(~is_full, F.col("weight")))).first()
        if not open_:
            break
        level, before = max(level, (total - float(full or 0)) / float(open_)), level
    return groups.withColumn("target", F.least(F.lit(level) * F.col("weight"), F.col("most")).cast("double"))


def balanced_rates(cells: DataFrame, targets: dict[str, str]) -> DataFrame:
    """``cells`` with ``rate``, such that the words of each group meet its target.

    A cell is a combination of groups with its ``words``. ``targets`` maps each grouping column to the column with
    the target of the cell's group in it. Cells without words get rate 0, as do groups with target 0.
    """
    now = F.col("words") * F.exp("tilt")
    cells = cells.withColumn("tilt", F.lit(0.0))
    for _ in range(NEWTON_STEPS):
        gaps = []
        for column, target in targets.items():
            taken = F.sum(now).over(Window.partitionBy(column))
            step = F.when(taken > 0, F.least(F.col(target) / taken - 1, F.lit(1.0))).otherwise(0.0)
            cells = cells.withColumn("step", step).withColumn("tilt", F.col("tilt") + F.col("step"))
            gaps.append(F.abs("step"))
            cells = cells.withColumn("gap", F.greatest("gap", F.abs("step")) if len(gaps) > 1 else F.abs("step"))
        cells = stored(cells.drop("step"), "tilts")
        if (cells.where("words > 0 and tilt > -40").agg(F.max("gap")).first()[0] or 0) < TOLERANCE:
            break
    return cells.withColumn("rate", F.when(F.col("words") > 0, F.exp("tilt")).otherwise(0.0)).drop("tilt", "gap")


def _extra_copies(most: int):
    """Turns one source's counts by size into whole copies for all, and one more for some, of each size."""

    def rounded(table: pa.Table) -> pa.Table:
        table = table.sort_by([("_size", "descending")])
        rate = min(table["rate"][0].as_py(), float(most))
        whole = min(int(rate + 1e-9), most)
        wanted, extra = 0.0, []
        for size, docs in zip(table["_size"].to_pylist(), table["_docs"].to_pylist()):
            wanted += max(rate - whole, 0.0) * size * docs
            extra.append(min(max(round(wanted / size), 0), docs) if whole < most else 0)
            wanted -= extra[-1] * size
        return table.drop_columns(["rate"]).append_column("_whole", pa.array([whole] * len(table), pa.int64())).append_column("_extra", pa.array(extra, pa.int64()))

    return rounded


def with_copies(docs: DataFrame, rates: DataFrame, size: Column, name: str = "copies", most: int = 2) -> DataFrame:
    """``docs`` (doc_id, source, ...) with the number of copies of each row, 0 to ``most``.

    ``rates`` has source and rate. Which documents of equal source and size get one copy more depends on a hash of their
    doc_id alone, so that reruns agree; rows with the same doc_id, source and size get the same. Documents without words are left out
    of the mix. Only ids are ranked: each source and size gets the hashes up to which documents have one copy more, and
    the rows of ``docs`` are compared with those.
    """
    cell, order = ["_source", "_size"], F.xxhash64("doc_id")
    keys = {"_source": F.struct("source"), "_size": size}
    ids = stored(docs.select(*[c.alias(k) for k, c in keys.items()], order.alias("_order")).where("_size > 0"), "sized_ids")
    rated = ids.groupBy(cell).agg(F.count("*").alias("_docs")).join(rates.select(F.struct("source").alias("_source"), "rate"), "_source")
    schema = "_source struct<source: string>, _size long, _docs long, _whole long, _extra long"
    copies = stored(rated.groupBy("_source").applyInArrow(_extra_copies(most), schema), "copies")
    copies = copies.withColumn("_parts", F.ceil(F.col("_docs") / PART_DOCS))

    # Each part takes its share of the extra copies; the shares add up to all of them.
    some = copies.where("_extra between 1 and _docs - 1").drop("_whole")
    part = F.pmod(F.xxhash64("_order"), "_parts")
    placed = ids.join(some, cell).withColumn("_part", part)
    share = F.floor((F.col("_part") + 1) * F.col("_extra") / F.col("_parts")) - F.floor(F.col("_part") * F.col("_extra") / F.col("_parts"))
    rank = F.row_number().over(Window.partitionBy(*cell, "_part").orderBy("_order"))
    last = placed.withColumn("_rank", rank).where(F.col("_rank") <= share).groupBy(*cell, "_part").agg(F.max("_order").alias("_last"))
    last = last.groupBy(cell).agg(F.map_from_entries(F.collect_list(F.struct("_part", "_last"))).alias("_last"))
    copies = stored(copies.join(last, cell, "left").drop("_docs"), "copies_by_size")

    found = docs.withColumns(keys).join(copies, cell, "left")
    among = F.coalesce(order <= F.try_element_at("_last", F.pmod(F.xxhash64(order), "_parts")), F.lit(False))
    extra = F.when(F.col("_last").isNull(), F.col("_extra") > 0).otherwise(among)
    number = F.coalesce(F.col("_whole") + extra.cast("long"), F.lit(0))
    return found.select(*[F.col(c) for c in docs.columns if c != name], number.alias(name))


def source_rates(sizes: DataFrame, weights: tuple[int, ...], share: float, most: int) -> DataFrame:
    """source, words, target and rate of each source in ``sizes`` (source, size).

    In order of their names, null last, sources weigh ``weights``, repeated. Together they get ``share`` times all words, and none
    more than ``most`` times its own.
    """
    words = stored(sizes.groupBy("source").agg(F.sum("size").alias("words")), "source_words")
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1  # one short row per source
    weight = F.element_at(F.array(*[F.lit(w) for w in weights]), (place % len(weights) + 1).cast("int"))
    groups = stored(words.select("source", "words", weight.alias("weight"), (F.col("words") * most).alias("most")), "source_weights")
    total = share * (groups.agg(F.sum("words")).first()[0] or 0)
    return balanced_rates(capped_shares(groups, total).drop("weight", "most"), {"source": "target"})
