"""Connected components of a graph held as an edge table."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorehouse.session import shared_dir


def smallest_reachable(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For nodes 0 to n - 1 with links ``a[i] - b[i]``: the smallest node that each one reaches."""
    root = np.arange(n)
    while len(a):
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        open_ = low != high
        if not open_.any():
            break
        a, b, low, high = a[open_], b[open_], low[open_], high[open_]
        np.minimum.at(root, high, low)
        while (root[root] != root).any():
            root = root[root]
    return root


def connected_components(edges: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id it reaches) for every id in ``edges`` (``a``, ``b``).

    Every round hooks each node's larger neighbours, then its smaller ones, onto the smallest node it
    sees, so paths shrink geometrically and each component ends as a star. A round only takes minima
    and joins, so a node with very many links needs no list of them. Edges with a null end are ignored.
    """
    shared_dir(edges.sparkSession)
    links = edges.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct().checkpoint()
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            break
        before = state
        both = links.union(links.select("v", "u").toDF("u", "v"))
        lowest = both.groupBy("u").agg(F.least(F.min("v"), "u").alias("low"))
        large = both.join(lowest, "u").where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        lowest = large.groupBy("u").agg(F.min("v").alias("low"))
        small = large.join(lowest, "u").where("v != low").select(F.col("v").alias("u"), F.col("low").alias("v"))
        links = small.union(lowest.select("u", F.col("low").alias("v"))).distinct().checkpoint()
    stars = links.select(F.col("u").alias("id"), F.col("v").alias("component"))
    return stars.union(links.select("v", "v")).distinct()
