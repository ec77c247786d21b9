"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareway.llm.storage import stored


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for every node with a link.

    A distributed union-find: each round hangs the larger neighbours of every node on its
    smallest neighbour, then does the same among the smaller ones, until every component
    is a star around its smallest node. This takes a number of rounds that grows with the
    logarithm of the longest path. Each round is stored, so a lost executor costs one
    round at most, and only a row count and a checksum reach the Spark driver. Links with
    a null end and links from a node to itself join nothing and are left out.
    """
    a, b = F.col("a"), F.col("b")
    pairs = links.select(F.greatest(left, right).alias("a"), F.least(left, right).alias("b"))
    pairs = pairs.where(F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col(left) != F.col(right)))
    edges, before = stored(pairs.distinct(), "components"), None
    while (now := _checksum(edges)) != before:
        before = now
        both = edges.union(edges.select(b, a))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        up = both.join(least, "a").where(b > a).select(b.alias("a"), F.col("m").alias("b"))
        edges = up.union(least.where("a > m").select("a", F.col("m").alias("b"))).distinct()
        lowest = edges.groupBy("a").agg(F.min("b").alias("m"))
        down = edges.join(lowest, "a").where("b > m").select(b.alias("a"), F.col("m").alias("b"))
        edges = stored(down.union(lowest.select("a", F.col("m").alias("b"))).distinct(), "components")
    roots = edges.select(b.alias("node"), b.alias("component")).distinct()
    return edges.select(a.alias("node"), b.alias("component")).union(roots)


def _checksum(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first())
