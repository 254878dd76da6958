"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casetide.llm.scratch import Scratch


def _nearer(links: DataFrame, both_ways: bool) -> DataFrame:
    """One step that links nodes to smaller ones: each node's larger neighbours, or all of them, to its smallest."""
    sides = links.union(links.select("b", "a")) if both_ways else links
    least = sides.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    joined = sides.join(least, "a")
    if both_ways:
        moved = joined.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = (joined.where(F.col("b") > F.col("least")).select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .union(least.select("a", F.col("least").alias("b"))))
    return moved.where("a > b").distinct()


def connected_components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """The component of every linked node.

    ``links(a, b)`` joins two nodes per row, in any direction and any number of
    times; rows that join a node with itself, or have a null, say nothing. Links
    move step by step to the smallest node that either end knows, until each
    node has one link, to the smallest of its component. The number of steps
    grows with the logarithm of the largest component's extent. Each node sends
    one row per task before a shuffle, and the joins have plain keys whose large
    partitions Spark splits.

    Returns ``node`` and ``component`` (its smallest node), one row per node that
    has a link to another.
    """
    links = scratch.store(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        found = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.hash("a", "b").cast("long"))).first()
        if found == state or found[0] == 0:
            break
        state = found
        nearer = scratch.store(_nearer(_nearer(links, True), False), "links")
        scratch.drop(links)
        links = nearer
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b").distinct())
