"""Connected components of a graph given as links, by repeated shuffles that flatten it to stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.texts import stored


def _hook(links: DataFrame, larger: bool) -> DataFrame:
    """Link each node's larger neighbours, or its smaller ones and itself, to the least of all."""
    turned = links.select(F.col("b").alias("a"), F.col("a").alias("b"))
    beside = links.unionByName(turned) if larger else links
    least = beside.groupBy("a").agg(F.min("b").alias("m")).select(
        F.col("a").alias("node"), F.least("a", "m").alias("m"))
    joined = beside.join(least, beside.a == least.node).where("b > a" if larger else "b != m")
    hooked = joined.select(F.col("b").alias("a"), F.col("m").alias("b"))
    return hooked if larger else hooked.unionByName(
        least.select(F.col("node").alias("a"), F.col("m").alias("b")))


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (columns ``a`` and ``b``) but the smallest
    of each component, which names it.

    Each round links every node's larger neighbours, then its smaller ones, to the least node it
    sees, and stores the links. A long chain needs a number of rounds that grows with the
    logarithm of its length. Self-links and repeated links don't matter; no links give no rows.
    """
    def state(rows: DataFrame) -> tuple:
        return tuple(rows.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")))
                     .first())

    links = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"),
                                                F.least("a", "b").alias("b")).distinct(), "links")
    before = state(links)
    while before[0]:
        links = stored(_hook(_hook(links, True), False).distinct(), "links")
        after = state(links)
        if after == before:
            break
        before = after
    return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
