"""Connected components of links, on the cluster and within one task."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.session import shared_dir


def local_components(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For nodes 0 to n-1 and links a-b, the least node that each can reach."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        for end in (a, b):
            np.minimum.at(new, end, low)
            np.minimum.at(new, label[end], low)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def components(links: DataFrame) -> DataFrame:
    """For links ``a, b`` (long), one row ``node, root`` for each node that isn't the least of its component.

    Large-star and small-star steps by turns: each node's larger neighbours,
    then its smaller ones, are tied to the least node around it. The links only
    get fewer and shorter, until every component is a star around its least
    node. Each step is one grouping and one join, which Spark can split if one
    node has many links; each round is written to the shared checkpoint folder.
    """
    shared_dir(links.sparkSession)

    def star(directed: DataFrame) -> DataFrame:
        """Ties the far ends of each node's links to the least of its neighbours and itself."""
        least = directed.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        return directed.join(least, "a")

    def state(pairs: DataFrame) -> tuple:
        return tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    pairs = (links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .where("a <> b").distinct().checkpoint())
    before, now = None, state(pairs)
    while now != before:
        both = pairs.unionAll(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = star(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        small = star(large)
        pairs = (small.select("a", F.col("least").alias("b"))
                 .unionAll(small.where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b")))
                 .distinct().checkpoint())
        before, now = now, state(pairs)
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("root"))
