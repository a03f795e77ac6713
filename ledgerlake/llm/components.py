"""Connected components of a graph held as a table of edges.

Alternates two steps until nothing changes. The first links every larger neighbour of a node to the
node's smallest neighbour, the second every smaller one and the node itself. The edges then form one
star per component around its smallest node. Each step is a partial minimum and a join, so a
node with very many neighbours is neither collected into one task nor sent to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.tables import stored


def _to_smallest(edges: DataFrame, pairs: DataFrame) -> DataFrame:
    """``pairs`` (node, other) with ``least``: the smallest of ``node`` and its neighbours in ``edges``."""
    least = edges.groupBy("node").agg(F.min("other").alias("least"))
    return pairs.join(least.select("node", F.least("node", "least").alias("least")), "node")


def _distinct_edges(pairs: DataFrame) -> DataFrame:
    return pairs.where("node > other").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, its component's smallest node, for every node that has an edge.

    ``edges`` has two columns of ids. Loops, repeated edges and edges with a null end are ignored.
    """
    a, b = edges.columns
    edges = edges.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other")).where(f"{a} is not null and {b} is not null")
    edges, before = stored(_distinct_edges(edges), "edges"), None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select("node", F.col("other").alias("component")).union(edges.select("other", "other").distinct())
        before = now
        both = edges.union(edges.select("other", "node"))
        larger = _to_smallest(both, both.where("other > node"))
        edges = stored(_distinct_edges(larger.select(F.col("other").alias("node"), F.col("least").alias("other"))), "edges")
        smaller = _to_smallest(edges, edges)
        to_least = smaller.select(F.explode(F.array("node", "other")).alias("node"), F.col("least").alias("other"))
        edges = stored(_distinct_edges(to_least), "edges")
