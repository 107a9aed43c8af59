"""Connected components, within a task's arrays and across the cluster."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.session import checkpoint_dir


def local_components(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For nodes 0..n-1 linked by the pairs (a, b): the smallest node each one reaches."""
    label = np.arange(n)
    while True:
        la, lb = label[a], label[b]
        apart = la != lb
        if not apart.any():
            return label
        a, b, la, lb = a[apart], b[apart], la[apart], lb[apart]
        np.minimum.at(label, np.maximum(la, lb), np.minimum(la, lb))
        while (label[label] != label).any():
            label = label[label]


def components(links: DataFrame) -> DataFrame:
    """The smallest node each linked node reaches.

    ``links`` has two long columns ``a`` and ``b``; returns ``node`` and
    ``root``, without the roots themselves.  Alternates large-star and
    small-star steps, which take logarithmically many rounds on any graph.
    Each step is a minimum per node, aggregated before the shuffle, joined back
    to the links; adaptive execution splits a node that holds many of them.
    Every round is checkpointed, so a lost executor costs one round at most.
    """
    checkpoint_dir(links.sparkSession)
    links = (links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .distinct().checkpoint())
    before = None
    while True:
        links = _small_star(_large_star(links)).checkpoint()
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state


def _large_star(links: DataFrame) -> DataFrame:
    """Hang every larger neighbour of a node on the smallest node around it."""
    both = links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m")).withColumnRenamed("a", "node")
    return (both.join(least, both["a"] == least["node"]).where("b > a")
            .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    """Hang a node and its smaller neighbours on the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("node"), "m")
    hung = links.join(least, links["a"] == least["node"])
    return (hung.select(F.col("b").alias("a"), F.col("m").alias("b"))
            .union(least.select("node", "m")).where("a != b").distinct())
