"""Connected components, within one task and over a whole cluster."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.common import join_groups, stored


def local_components(n: int, links: Iterable[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """The smallest index that each of ``n`` nodes reaches; links come in pieces."""
    root = np.arange(n)
    for left, right in links:
        while True:
            a, b = root[left], root[right]
            apart = a != b
            if not apart.any():
                break
            left, right, a, b = left[apart], right[apart], a[apart], b[apart]
            np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
            while (up := root[root]).tobytes() != root.tobytes():
                root = up
    return root


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, its smallest reachable node, for every linked node.

    ``links`` has two number columns, ``u`` and ``v``. Each round joins every
    node's neighbours to its smallest neighbour, first the larger ones and then
    the smaller ones, until only stars are left. That takes a number of
    rounds that grows with the logarithm of the longest chain, and the number of
    links never grows. Each round is stored in the shared folder.
    """
    def directed(pairs: DataFrame) -> DataFrame:
        return (pairs.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
                .where("u != v").distinct())

    def mark(pairs: DataFrame) -> tuple:
        return tuple(pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())

    pairs = stored(directed(links), "components")
    before, now = None, mark(pairs)
    while now != before:
        both = pairs.union(pairs.select("v", "u"))
        lowest = both.groupBy("u").agg(F.min("v").alias("low"), F.count(F.lit(1)).alias("n")).withColumn("low", F.least("low", "u"))
        # The centre of a large component has links to a good part of all nodes.
        larger = (join_groups(both.where("v > u"), lowest, ["u"], now[0]).select(F.col("v").alias("u"), F.col("low").alias("v"))
                  .distinct())
        lowest = larger.groupBy("u").agg(F.min("v").alias("low"))
        smaller = larger.join(lowest, "u").select(F.col("v").alias("u"), F.col("low").alias("v"))
        pairs = stored(directed(smaller.union(lowest.select("u", "low"))), "components")
        before, now = now, mark(pairs)
    centres = pairs.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
    return pairs.select(F.col("u").alias("node"), F.col("v").alias("root")).union(centres)
