"""Connected components of a graph given as links, by alternating star contractions."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventfold.sources.store import cut_lineage


def _toward_minimum(links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What ``u`` links to, and ``u`` itself, each linked to the smallest of them all."""
    least = links.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
    joined = links.join(least, "u")
    return joined.select(F.col("v").alias("u"), F.col("m").alias("v")), least.select("u", F.col("m").alias("v"))


def components(links: DataFrame, left: str, right: str) -> DataFrame:
    """Rows (``node``, ``root``) for every node that is linked to a smaller one, directly or through others.

    ``root`` is the smallest node of the component; roots and nodes without a
    link have no row.  Every round replaces the links by ones toward smaller
    nodes, so the graph becomes a set of stars after about as many rounds as the
    logarithm of its longest path.  Links never leave the executors: each round
    is checkpointed in the shared folder and only a count and a checksum reach
    the driver.
    """
    links = links.select(F.col(left).alias("u"), F.col(right).alias("v")).filter("u <> v").distinct()
    links = cut_lineage(links)
    seen = None
    while True:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        moved, _ = _toward_minimum(both)
        large = moved.filter("u > v").distinct()
        moved, own = _toward_minimum(large)
        links = cut_lineage(moved.unionByName(own).filter("u > v").distinct())
        state = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return links.select(F.col("u").alias("node"), F.col("v").alias("root"))
        seen = state


def merge_groups(parent: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Join the groups of ``left`` and ``right`` elementwise; ``parent`` names each group by its smallest member."""
    while True:
        a, b = parent[left], parent[right]
        apart = a != b
        if not apart.any():
            return parent
        left, right, a, b = left[apart], right[apart], a[apart], b[apart]
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while (shorter := parent[parent]).tobytes() != parent.tobytes():
            parent = shorter
