"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.staging import staged


def _smallest_neighbour(links: DataFrame) -> DataFrame:
    return links.groupBy("high").agg(F.min("low").alias("root"))


def _points_to_smallest(links: DataFrame, include_root: bool) -> DataFrame:
    """Link every neighbour of a node to the smallest node next to it (or itself)."""
    roots = _smallest_neighbour(links).withColumn("root", F.least("root", "high"))
    moved = links.join(roots, "high").select(F.col("low").alias("node"), "root")
    if include_root:
        moved = moved.unionByName(roots.select(F.col("high").alias("node"), "root"))
    return moved.where("node > root").select(F.col("node").alias("high"), F.col("root").alias("low")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b), component being its smallest node.

    Alternates the large-star and small-star steps, each a few shuffles of one
    row per link; links shrink to one per node, and a component's chain length
    falls exponentially. Null ends and self links are ignored; an empty table
    gives an empty result.
    """
    high, low = F.greatest("a", "b"), F.least("a", "b")
    links = links.where("a != b").select(high.alias("high"), low.alias("low")).distinct()
    links = staged(links, "links")
    seen = None
    while True:
        state = links.agg(F.count("*"), F.expr("bit_xor(xxhash64(high, low))")).first()
        if state == seen or not state[0]:
            return links.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
                links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
            )
        seen = state
        both = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
        large = _points_to_smallest(both, include_root=True)
        links = staged(_points_to_smallest(large, include_root=True), "links")
