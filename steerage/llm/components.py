"""Connected components of a link table, as repeated joins."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from steerage.llm.tables import written


def local_minima(left: np.ndarray, right: np.ndarray, size: int) -> np.ndarray:
    """For nodes ``0..size-1`` with the given links, the smallest node that each
    one reaches."""
    label = np.arange(size)
    while True:
        low = np.minimum(label[left], label[right])
        new = label.copy()
        np.minimum.at(new, left, low)
        np.minimum.at(new, right, low)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def components(links: DataFrame, job: str) -> DataFrame:
    """For every node in ``links`` (columns a and b, long), the smallest node
    that it reaches, as (node, root).

    Each pass takes the smallest root among a node's neighbours and then jumps
    to that root's own root, so the passes grow with the logarithm of the
    longest chain. Minima are combined before they are shuffled."""
    both = written(links.select("a", "b").union(links.select("b", "a")).distinct(), f"{job}-links")
    roots = written(both.groupBy("a").agg(F.least("a", F.min("b")).alias("root")).withColumnRenamed("a", "node"), f"{job}-roots")
    while True:
        near = both.join(roots, both.b == roots.node).groupBy("a").agg(F.min("root").alias("near"))
        better = roots.join(near, roots.node == near.a).select("node", F.col("root").alias("old"), F.least("root", "near").alias("root"))
        jump = roots.select(F.col("node").alias("root"), F.col("root").alias("next"))
        new = written(better.join(jump, "root").select("node", "old", F.least("root", "next").alias("root")), f"{job}-roots")
        roots = new.select("node", "root")
        if new.where("old <> root").isEmpty():
            return roots
