"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ripplewatch.session import checkpoint_root


def _smallest(edges: DataFrame) -> DataFrame:
    """Each node's smallest neighbour; counted before the shuffle, so a hub is no hot key."""
    return edges.groupBy("a").agg(F.min("b").alias("low"))


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node it reaches) for every node of
    ``edges`` (``a``, ``b`` longs).

    Alternating star operations: each node hangs its larger neighbours on its
    smallest one, then itself and its smaller ones too, until only stars are
    left. The number of rounds grows with the logarithm of the component size.
    Each round is written to the checkpoint folder, so a lost executor costs
    one round at most.
    """
    checkpoint_root(edges.sparkSession)
    ordered = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    stars = ordered.distinct().checkpoint()
    before = None
    while True:
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = _smallest(both).select("a", F.least("a", "low").alias("low"))
        stars = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        stars = stars.where("a <> b").distinct()
        low = _smallest(stars)
        hung = stars.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        stars = hung.where("a <> b").unionByName(low.select("a", F.col("low").alias("b"))).distinct().checkpoint()
    roots = stars.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return stars.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)
