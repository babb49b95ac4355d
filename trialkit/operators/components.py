"""Connected components of an undirected graph by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialkit.operators.lineage import checkpoint


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node next to it (itself included)."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.join(least, "a").where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    lower = edges.join(least, "a").where(F.col("b") != F.col("m")).select(F.col("b").alias("a"), F.col("m").alias("b"))
    return lower.unionByName(least.select("a", F.col("m").alias("b"))).distinct()


def connected_components(edges: DataFrame, nodes: DataFrame | None = None) -> DataFrame:
    """Label every node with the smallest node id of its connected component.

    ``edges`` has columns ``src`` and ``dst``; ``nodes`` (column ``node``) adds
    isolated nodes.  The two steps alternate until the edges no longer change;
    they then form one star per component.  The number of rounds grows with the
    logarithm of the longest chain, and there is no limit on it.  Every round is
    checkpointed, so lineage stays flat and a lost executor only repeats one
    round.  Returns columns ``node`` and ``component``.
    """
    pairs = edges.select(F.greatest("src", "dst").alias("a"), F.least("src", "dst").alias("b"))
    stars = checkpoint(pairs.where(F.col("src").isNotNull() & F.col("dst").isNotNull() & (F.col("a") != F.col("b"))).distinct())
    summary = [F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))]
    before, now = None, stars.agg(*summary).first()
    while now != before:
        stars = checkpoint(_small_star(_large_star(stars)))
        before, now = now, stars.agg(*summary).first()
    labels = stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
    centres = stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    labels = labels.unionByName(centres)
    if nodes is None:
        return labels
    known = labels.unionByName(nodes.select("node", F.col("node").alias("component")))
    return known.where(F.col("node").isNotNull()).groupBy("node").agg(F.min("component").alias("component"))
