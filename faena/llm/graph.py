"""Connected components of an edge table, by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faena.session import materialize


def components(edges: DataFrame) -> DataFrame:
    """Root of every node that has an edge: the smallest node it is connected to.

    ``edges`` has long columns ``a`` and ``b``; the result has ``node`` and
    ``root``, with a row for each node except the roots themselves.  Each pass
    points a node's larger neighbours, then its smaller ones, at the smallest
    node around it.  The number of passes grows with the logarithm of the
    largest component.  Minima are pre-aggregated before the shuffle and joined
    back, so a node with very many edges is never gathered in one task.
    """
    stars = materialize(edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
                        .where("node != root").distinct())
    before = None
    while (now := _state(stars)) != before:
        before = now
        both = stars.union(stars.select("root", "node"))
        lowest = both.groupBy("node").agg(F.least("node", F.min("root")).alias("low"))
        large = (both.join(lowest, "node").where("root > node")
                 .select(F.col("root").alias("node"), F.col("low").alias("root")).distinct())
        lowest = large.groupBy("node").agg(F.min("root").alias("low"))
        small = (large.join(lowest, "node").where("root != low")
                 .select(F.col("root").alias("node"), F.col("low").alias("root")))
        stars = materialize(small.union(lowest.select("node", "low")).distinct())
    return stars


def _state(stars: DataFrame) -> tuple:
    """Row count and an order-free checksum, which stay the same once all is done."""
    return tuple(stars.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root")),
                           F.sum(F.xxhash64("root", "node") % 1_000_003)).first())
