"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.llm.common import Scratch


def connected_components(edges: DataFrame, scratch: Scratch, name: str) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected with, for every node that has an edge.

    ``edges`` has two bigint columns ``a`` and ``b``.  Alternating star steps hook each node's neighbours to the
    smallest of them, until nothing changes.  Minima are taken before the shuffle, so a node with very many
    neighbours is no hot spot, and each step's result is stored.
    """
    pairs = lambda df: df.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    state, before, step = scratch.store(pairs(edges), f"{name}-0"), None, 0
    while True:
        mark = state.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == before or not mark[0]:
            return state.select(F.col("a").alias("node"), F.col("b").alias("root")).union(state.select("b", "b")).distinct()
        before = mark
        both = state.union(state.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        large = pairs(both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")))
        large = scratch.store(large, f"{name}-{step}-large")
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        joined = large.join(least, "a")
        small = pairs(joined.select(F.col("b").alias("a"), F.col("least").alias("b")).union(joined.select("a", "least")))
        state = scratch.store(small, f"{name}-{step + 1}")
        scratch.drop(f"{name}-{step}")
        scratch.drop(f"{name}-{step}-large")
        step += 1
