"""Connected components of a link table by alternating star contraction."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockpulse.llm.batches import stored

#: Steps after which the links must have settled; the number needed grows with the logarithm of the longest chain.
MOST_STEPS = 60


def forest(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The lowest member of each of ``n`` items' groups, for links between item numbers."""
    low = np.arange(n)
    while len(left):
        least = np.minimum(low[left], low[right])
        np.minimum.at(low, low[left], least)
        np.minimum.at(low, low[right], least)
        while (low[low] != low).any():
            low = low[low]
        open_ = low[left] != low[right]
        left, right = left[open_], right[open_]
    return low


def _step(edges: DataFrame, both_ways: bool) -> DataFrame:
    """Point each node's neighbours at the lowest node among them and itself.

    The large step links the higher neighbours, the small one the lower ones and
    the node itself. Minima are combined within tasks before the shuffle, and
    the join back may split a hot node's rows, so no task gathers a group.
    """
    if both_ways:
        near = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        near = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    low = near.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    joined = near.join(low, "a")
    if both_ways:
        out = joined.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        out = joined.select(F.col("b").alias("a"), F.col("m").alias("b")).union(low.select("a", F.col("m").alias("b")))
    return out.where("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """The lowest node that each linked node can reach: columns ``node`` and ``component``.

    ``edges`` has the columns ``a`` and ``b``; order, repeats and self-links
    don't matter, and rows with nulls are left out. Large and small star steps
    alternate until nothing changes, which takes about the logarithm of the
    longest chain. Each step is stored, so losing an executor costs one step.
    """
    current = stored(edges.select("a", "b").where("a <> b").distinct(), "links")
    seen = None
    for _ in range(MOST_STEPS):
        current = stored(_step(_step(current, True), False), "links")
        # All links are stars once no node is both a child and a parent; sums tell whether a step changed anything.
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return current.select(F.col("a").alias("node"), F.col("b").alias("component"))
        seen = state
    raise RuntimeError(f"links did not settle in {MOST_STEPS} steps")
