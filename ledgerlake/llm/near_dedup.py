"""Near-duplicate documents: MinHash signatures joined by Hamming distance, links confirmed exactly.

Each text becomes the set of its word shingles and a signature of ``POSITIONS`` minima, each cut to
16 bits. Two sets with Jaccard similarity s agree in a position with probability s. Signatures are
split into ``CHUNKS`` chunks: if two differ in fewer than ``CHUNKS * (CHUNK_ERRORS + 1)`` positions,
some chunk differs in at most ``CHUNK_ERRORS``. So each chunk emits one key for every choice of
positions to leave out, and all pairs under that distance share a key. A pair at similarity 0.8 is missed with
a probability of about 0.00002.

Texts that share keys, directly or through others, form small candidate groups. Within a group the
full shingle sets are compared in blocks of bounded size, first with a few texts of the group, then only where
nothing connects them yet. Only links that join two parts are put out, never all pairs. Documents with equal sets are one candidate from the start.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm import words
from ledgerlake.llm.components import connected_components
from ledgerlake.llm.tables import may_be_in, stored

CHUNKS, CHUNK_POSITIONS, CHUNK_ERRORS = 10, 6, 1
POSITIONS = CHUNKS * CHUNK_POSITIONS
# Most shingles that one side of a comparison holds, unless a single document has more.
BLOCK_SHINGLES = 1_000_000
# Shingles of the small groups that one task compares together, about.
CRATE_SHINGLES = 100_000
# Texts of a large group that are compared with all others of it.
HUBS = 8

_FACTORS = words.mixed(np.arange(1, POSITIONS + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    for group in words.groups(texts):
        found = words.split_words(group)
        for start, stop in zip(found.offsets[:-1], found.offsets[1:]):
            yield np.unique(words.shingles(found.hashes[start:stop], size))


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each permutation of a non-empty set, cut to 16 bits."""
    least = np.full(POSITIONS, np.iinfo(np.uint64).max)
    for at in range(0, len(shingles), 4096):
        least = np.minimum(least, (shingles[at : at + 4096] * _FACTORS[:, None]).min(axis=1))
    return words.mixed(least).astype(np.uint16)


def chunk_keys(signatures: np.ndarray) -> np.ndarray:
    """Per signature one key for each chunk and each choice of positions left out of it."""
    keys = []
    for chunk in range(CHUNKS):
        own = signatures[:, chunk * CHUNK_POSITIONS : (chunk + 1) * CHUNK_POSITIONS].astype(np.uint64)
        for used in combinations(range(CHUNK_POSITIONS), CHUNK_POSITIONS - CHUNK_ERRORS):
            key = np.full(len(own), len(keys) + 1, dtype=np.uint64)
            for position in used:
                key = words.mixed(key * words.BASE + own[:, position])
            keys.append(key)
    return np.stack(keys, axis=1).view(np.int64)


def _signatures(docs: DataFrame, size: int) -> DataFrame:
    @F.arrow_udf("n_shingles long, sum long, mix long, signature binary")
    def signed(texts: pa.Array) -> pa.Array:
        rows = [
            (len(s), s.sum().view(np.int64), words.mixed(s).sum().view(np.int64), signature(s).tobytes() if len(s) else None)
            for s in shingle_sets(texts, size)
        ]
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
        names = ("n_shingles", "sum", "mix", "signature")
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    return docs.select("doc_id", signed("text").alias("set")).select("doc_id", "set.*")


def _candidate_groups(sets: DataFrame) -> DataFrame:
    """``node`` and ``component`` for the sets that share a key with another set."""

    @F.arrow_udf("array<long>")
    def keys(signatures: pa.Array) -> pa.Array:
        found = chunk_keys(np.frombuffer(b"".join(signatures.to_pylist()), dtype=np.uint16).reshape(-1, POSITIONS))
        return pa.ListArray.from_arrays(np.arange(len(found) + 1, dtype=np.int32) * found.shape[1], pa.array(found.ravel()))

    return sharing_groups(sets.select(F.col("doc_id").alias("node"), F.explode(keys("signature")).alias("key")))


def sharing_groups(keyed: DataFrame) -> DataFrame:
    """``node`` and ``component`` for the nodes of ``keyed`` (node, key) that share keys, directly or through others."""
    shared = keyed.groupBy("key").agg(F.min("node").alias("first"), F.max("node").alias("last")).where("first < last")
    shared = stored(shared.select("key", "first"), "shared_keys")
    edges = keyed.where(may_be_in("key", shared)).join(shared, "key").where("node <> first")
    return connected_components(edges.select("first", "node"))


def links_within(ids: list[int], sets: list[np.ndarray], sides: list[bool] | None, percent: int, parts: list[int] | None = None) -> list[tuple[int, int]]:
    """Pairs of ids whose sets have at least ``percent`` % in common, enough of them to connect all that do.

    Sets that are connected already are not compared, so among similar sets the work grows with their number. ``parts`` names
    what is connected from the start. With ``sides`` only pairs from different sides are compared.
    """
    order = sorted(range(len(sets)), key=lambda i: len(sets[i]))
    sizes = np.array([len(sets[i]) for i in order])
    _, codes = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True)
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    marked = np.zeros(codes.max() + 1, dtype=np.int32)
    side = None if sides is None else np.array([sides[i] for i in order])
    part, links = np.arange(len(order)) if parts is None else np.array([parts[i] for i in order]), []
    for a in range(len(order) - 1):
        stop = int(np.searchsorted(sizes, sizes[a] * 100 // percent, side="right"))  # larger sets can't be similar enough
        apart = part[a + 1 : stop] != part[a]
        if side is not None:
            apart &= side[a + 1 : stop] != side[a]
        others = np.flatnonzero(apart) + a + 1
        if not len(others):
            continue
        lengths = sizes[others]
        begins = np.cumsum(lengths) - lengths
        own = codes[bounds[a] : bounds[a + 1]]
        marked[own] = 1
        common = np.add.reduceat(marked[codes[np.arange(lengths.sum()) + np.repeat(bounds[others] - begins, lengths)]], begins)
        marked[own] = 0
        similar = others[100 * common >= percent * (sizes[a] + lengths - common)]
        met, first = np.unique(part[similar], return_index=True)
        links += [(ids[order[a]], ids[order[b]]) for b in similar[first]]
        part[np.isin(part, met)] = part[a]
    return links


def _compared(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Links (a, b, several) between texts of ``pairs`` (task, component, node, part, side, several) with the same task and component."""

    def compare(group: pa.Table) -> pa.Table:
        sets = list(shingle_sets(group["text"].combine_chunks(), size))
        nodes, components = group["node"].to_pylist(), group["component"].to_numpy()
        sides, parts = (group[c].to_pylist() if group[c].null_count == 0 else None for c in ("side", "part"))
        order, links = np.argsort(components, kind="stable"), []
        for own in np.split(order, np.flatnonzero(np.diff(components[order])) + 1):
            pick = lambda values: None if values is None else [values[i] for i in own.tolist()]
            links += links_within(pick(nodes), pick(sets), pick(sides), percent, pick(parts))
        a, b = (pa.array([link[end] for link in links], pa.int64()) for end in (0, 1))
        return pa.table({"a": a, "b": b, "several": pa.array([group["several"][0].as_py()] * len(links), pa.bool_())})

    return pairs.join(texts, "node").groupBy("task").applyInArrow(compare, "a long, b long, several boolean")


def confirmed_links(members: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Links (a, b) that connect all texts of one candidate group that share enough of their shingles.

    ``members`` has component, node and n_shingles, ``texts`` node and text. A large group is divided into blocks, each
    compared by one task together with the same few texts of the group, its hubs. Copies are nearly always connected through
    these. Only texts outside the group's largest connected part are then compared with the other blocks. Of the small groups,
    one task compares many, each for itself.
    """
    number = F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES)
    blocks = members.groupBy("component").agg(number.alias("blocks"))
    crates = members.agg(F.ceil(F.sum("n_shingles") / CRATE_SHINGLES)).first()[0] or 1
    placed = members.join(blocks, "component").withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
    several, unknown = (F.col("blocks") > 1).alias("several"), [F.lit(None).cast("long").alias("part"), F.lit(None).cast("boolean").alias("side")]
    every_block = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    hubs = placed.where(several).groupBy("component", "blocks", F.pmod(F.xxhash64("node", F.lit(1)), F.lit(HUBS))).agg(F.min("node").alias("node"))
    hubs = hubs.withColumn("block", every_block).where(F.col("block") != F.pmod(F.xxhash64("node"), "blocks"))
    columns = ["component", "blocks", "block", "node"]
    crate = F.struct(F.pmod(F.xxhash64("component"), F.lit(crates)).alias("component"), F.lit(-1).cast("long").alias("block"))
    task = F.when(several, F.struct("component", "block")).otherwise(crate).alias("task")
    first = placed.select(columns).union(hubs.select(columns)).select(task, "component", "node", *unknown, several)
    links = stored(_compared(first, texts, size, percent), "links")

    large = stored(placed.where(several), "large_groups")
    if large.isEmpty():
        return links.select("a", "b")
    known = connected_components(links.where("several").select("a", "b")).withColumnRenamed("component", "part")
    parted = stored(large.join(known, "node", "left").withColumn("part", F.coalesce("part", "node")), "connected_parts")
    sizes = parted.groupBy("component", "part").agg(F.sum("n_shingles").alias("n"))
    largest = sizes.groupBy("component").agg(F.max_by("part", F.struct("n", "part")).alias("largest"))
    rest = stored(parted.join(largest, "component").where("part <> largest").drop("largest"), "unconnected")
    rests = rest.groupBy("component").agg(number.alias("rests"))
    one = rest.join(rests, "component").withColumns({"rest": F.pmod(F.xxhash64("node"), "rests"), "block": every_block})
    other = parted.join(rests, "component").withColumn("rest", F.explode(F.sequence(F.lit(0).cast("long"), F.col("rests") - 1)))
    task = F.struct("component", "rest", "block").alias("task")
    both = [df.select(task, "component", "node", "part", F.lit(side).alias("side"), several) for df, side in ((one, True), (other, False))]
    return links.union(_compared(both[0].union(both[1]), texts, size, percent)).select("a", "b")


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of ``docs`` (doc_id long, text): doc_id, n_shingles, component_id, kept.

    ``component_id`` is the smallest doc_id reachable over links between texts that share at least
    ``percent`` % of their combined ``shingle_words``-word shingles; that document is kept. A text
    with fewer words is one shingle. Texts that are null or have no words are linked with nothing
    and kept, as are rows without a doc_id. Rows with the same doc_id count as one document that
    has the links of all its texts. Other columns of ``docs`` are ignored.
    """
    signed = stored(_signatures(docs, shingle_words), "signatures")
    alike = ["n_shingles", "sum", "mix"]
    linkable = signed.where("n_shingles > 0 and doc_id is not null")
    sets = stored(linkable.groupBy(alike).agg(F.min("doc_id").alias("first"), F.min("signature").alias("signature")), "shingle_sets")
    firsts = sets.select(F.col("first").alias("doc_id"), "n_shingles", "signature")
    sizes = firsts.select(F.col("doc_id").alias("node"), "n_shingles")
    members = stored(_candidate_groups(firsts).join(sizes, "node"), "candidates")
    texts = docs.where(may_be_in("doc_id", members.select("node"))).select(F.col("doc_id").alias("node"), "text")
    links = confirmed_links(members, texts, shingle_words, percent)
    copies = linkable.join(sets.select(*alike, "first"), alike).where("doc_id <> first").select("first", "doc_id")
    found = connected_components(links.union(copies)).withColumnRenamed("node", "doc_id")
    component = F.coalesce("component", "doc_id")
    return signed.join(found, "doc_id", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept")
    )
