"""Connected components of a graph that is held only as a distributed table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderwell.llm.lineage import cut


def _large_stars(links: DataFrame) -> DataFrame:
    """Each node's larger neighbours, linked to the smallest node next to it (or itself)."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()


def _small_stars(links: DataFrame) -> DataFrame:
    """Each node and its smaller neighbours, linked to the smallest of them."""
    low = links.groupBy("a").agg(F.min("b").alias("low"))
    moved = links.join(low, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.unionByName(low.select("a", F.col("low").alias("b"))).distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for each node that has a link and isn't the smallest.

    ``links`` has two numeric columns ``a`` and ``b``, in either order, with or
    without repeats; links to itself or to NULL are ignored. Alternating star
    contractions keep at most as many links as were given and end after about
    as many rounds as the logarithm of the longest chain.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, state = cut(links), None
    while True:
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state or not now[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        links, state = cut(_small_stars(_large_stars(links))), now
