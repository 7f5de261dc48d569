"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach.

    ``links`` has two BIGINT columns ``a`` and ``b``; repeated links, links in both directions and links
    of a node to itself do no harm.  Returns ``node`` and ``root`` for every node that has a link to a
    smaller one; a root itself has no row.

    Each round links every node's larger neighbours to its smallest one (large star), then its smaller
    neighbours and itself to the smallest (small star), until nothing changes.  The number of rounds
    grows with the logarithm of a component's size.  Rounds are cut by ``checkpoint``.
    """
    larger, smaller = F.greatest("a", "b"), F.least("a", "b")
    pairs = links.where("a <> b").select(larger.alias("a"), smaller.alias("b")).distinct().checkpoint()
    state = _state(pairs)
    while True:
        both = pairs.union(pairs.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        stars = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = stars.groupBy("a").agg(F.min("b").alias("m"))
        linked = stars.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        pairs = linked.union(least.select("a", "m")).distinct().checkpoint()
        before, state = state, _state(pairs)
        if state == before:
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _state(pairs: DataFrame) -> tuple:
    """A count and a checksum that change when the pairs do."""
    return tuple(pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
