"""Connected components of a graph held in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballast.llm.storage import Scratch


def _distinct_links(df: DataFrame) -> DataFrame:
    """Links as (node, other) with node > other, each once."""
    return df.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")).distinct()


def connected_components(links: DataFrame, scratch: Scratch, name: str) -> DataFrame:
    """(node, component) for every linked node that isn't the smallest of its component.

    ``links`` has two long columns, a and b. Each round links the larger
    neighbours of every node, then its smaller ones, to the smallest node
    around it. The links turn into one star per component within a number of
    rounds that grows with the logarithm of its size; no node's neighbours are
    ever gathered in one place.
    """
    current, state, step = scratch.write(_distinct_links(links), f"{name}-0"), None, 0
    while True:
        checks = current.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if tuple(checks) == state:
            return current.select("node", F.col("other").alias("component"))
        state, step = tuple(checks), step + 1
        both = current.unionByName(current.select(F.col("other").alias("node"), F.col("node").alias("other")))
        least = scratch.write(both.groupBy("node").agg(F.least("node", F.min("other")).alias("least")),
                              f"{name}-{step}-around")
        larger = scratch.write(_distinct_links(
            both.join(least, "node").where("other > node")
            .select(F.col("other").alias("a"), F.col("least").alias("b"))), f"{name}-{step}-larger")
        least = scratch.write(larger.groupBy("node").agg(F.min("other").alias("least")), f"{name}-{step}-below")
        smaller = larger.join(least, "node").select(F.col("other").alias("a"), F.col("least").alias("b"))
        stars = least.select(F.col("node").alias("a"), F.col("least").alias("b"))
        current = scratch.write(_distinct_links(smaller.unionByName(stars)), f"{name}-{step}")
