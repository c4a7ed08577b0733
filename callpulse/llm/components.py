"""Connected components of a graph held as a DataFrame of links."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import saved

# Links that one task joins at once.
TASK_LINKS = 500_000


def _join(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Union-find over the links of one task: each node with the smallest of its component."""
    above: dict = {}

    def find(node):
        top = node
        while (up := above.get(top, top)) != top:
            top = up
        while node != top:
            above[node], node = top, above.get(node, node)
        return top

    for batch in batches:
        for a, b in zip(batch["a"].tolist(), batch["b"].tolist()):
            a, b = sorted((find(a), find(b)))
            above[b] = a
    nodes = [node for node in above if find(node) != node]
    yield pd.DataFrame({"a": nodes, "b": [find(node) for node in nodes]}, dtype="int64")


def connected_components(links: DataFrame) -> DataFrame:
    """Label linked nodes with the smallest node reachable from them.

    ``links`` has two columns of whole numbers, ``a`` and ``b``.  Returns
    ``node`` and ``root``, one row per node that is not the smallest of its
    component; self-links and nulls are left out.

    Distributed union-find: every task first joins the links it holds.  As long
    as more are left than one task takes, each round hangs the neighbours of a
    node below their smallest member, first the larger ones, then the smaller
    ones, until every tree is a star; the number of rounds grows with the
    logarithm of the longest path.  Each round is saved in the shared folder.
    """
    # Saved first, so that no task needs the Python workers of two steps at once.
    links = saved(links.select("a", "b").where("a != b"), "found")
    links = saved(links.mapInPandas(_join, "a long, b long"), "links")
    before = None
    while True:
        now = links.agg(F.count("*").alias("links"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now.links <= TASK_LINKS:
            links = saved(links.coalesce(1).mapInPandas(_join, "a long, b long"), "links")
        if now.links <= TASK_LINKS or now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now
        links = saved(star_round(links), "links")


def star_round(links: DataFrame) -> DataFrame:
    """One round on links whose ``a`` is larger than ``b``."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
    larger = (both.where("b > a").join(lowest, "a")
              .select(F.col("b").alias("a"), F.col("root").alias("b")).distinct())
    lowest = larger.groupBy("a").agg(F.min("b").alias("root"))
    return (larger.join(lowest, "a")
            .select(F.explode(F.array(F.struct("a", F.col("root").alias("b")),
                                      F.struct(F.col("b").alias("a"), F.col("root").alias("b")))).alias("link"))
            .select("link.*").where("a != b").distinct())
