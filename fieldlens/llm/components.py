"""Connected components of a graph too large for one machine."""

from __future__ import annotations

import uuid

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldlens.llm.steps import written


def roots(left: np.ndarray, right: np.ndarray, count: int) -> np.ndarray:
    """Smallest node reachable from each of ``count`` nodes over the given links.

    Every node takes the smallest root among its neighbours, then follows roots to their ends,
    until nothing changes.
    """
    root = np.arange(count)
    while len(left):
        lowest = np.minimum(root[left], root[right])
        new = root.copy()
        np.minimum.at(new, root[left], lowest)
        np.minimum.at(new, root[right], lowest)
        while (new[new] != new).any():
            new = new[new]
        if (new == root).all():
            break
        root = new
        apart = root[left] != root[right]
        left, right = left[apart], right[apart]
    return root


def components(links: DataFrame, work_dir: str) -> DataFrame:
    """Smallest node reachable from every linked node: (node, component).

    ``links`` has columns ``a`` and ``b`` of type long. Rounds alternate between hanging every
    node's larger neighbours, then its smaller ones, under the smallest (large-star and
    small-star), which ends with every node hanging directly under its component's smallest.
    Each round is written to a new folder under ``work_dir``, so a lost executor costs one round.
    """
    folder = f"{work_dir}/components-{uuid.uuid4().hex}"

    # A link runs from its larger node to its smaller one.
    link = F.struct(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    current = written(links.where("a <> b").select(link.alias("link")).select("link.*").distinct(), f"{folder}/start")
    state, step = None, 0
    while True:
        both = current.union(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        larger = current.select(F.col("b").alias("a"), F.col("a").alias("node"))
        hung = larger.join(lowest, "a").select(F.col("node").alias("a"), F.col("low").alias("b")).distinct()
        lowest = hung.groupBy("a").agg(F.min("b").alias("low"))
        moved = hung.join(lowest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        current = written(moved.union(lowest.select("a", F.col("low").alias("b"))).distinct(), f"{folder}/round-{step}")
        # Two rounds with the same links are the end; equal sums and counts stand for that.
        now = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return current.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                current.select("b", "b").distinct()
            )
        state, step = now, step + 1
