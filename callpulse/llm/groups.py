"""Items that may be similar, gathered in groups and compared exactly within them."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .storage import saved

SMALL_BUCKET = 64


def candidate_groups(keys: DataFrame, info: DataFrame, similar: Callable[[Column, Column], Column]) -> DataFrame:
    """Pairs (``leader``, ``node``): nodes that may be similar have a leader in common.

    ``keys`` holds ``key`` and ``node``; similar nodes share a key.  ``info`` has
    one row per node, from which ``similar`` tells of two nodes whether a
    comparison is worth it.  It thins out the keys of few nodes; those of many
    nodes are kept whole.
    """
    shared = keys.selectExpr(
        "key", "node", "min(node) over (partition by key) as leader", "max(node) over (partition by key) as last",
        "count(*) over (partition by key) as members").where("leader != last")
    shared = saved(shared.select("key", "node", "leader", "members"), "shared")
    small = (shared.where(F.col("members") <= SMALL_BUCKET).join(info, "node")
             .groupBy("key").agg(F.min("leader").alias("leader"), F.collect_set(F.struct(*info.columns)).alias("bucket")))
    small = small.select("leader", F.explode(F.filter("bucket", lambda x: F.exists(
        "bucket", lambda y: (x.node != y.node) & similar(x, y)))).alias("member")).select("leader", "member.node")
    large = shared.where(F.col("members") > SMALL_BUCKET).select("leader", "node")
    return saved(small.union(large).distinct(), "groups")


def dealt_blocks(groups: DataFrame, size: int) -> DataFrame:
    """Groups cut into blocks of about ``size`` nodes, and each node dealt to every pair of blocks it belongs to.

    Adds ``block``, the node's own, and ``low`` and ``high``, the pair.
    """
    blocks = groups.groupBy("leader").agg(F.ceil(F.count("*") / size).cast("int").alias("blocks"))
    dealt = groups.join(blocks, "leader").withColumn("block", F.expr("pmod(hash(node), blocks)"))
    return dealt.withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)"))).select(
        "leader", "node", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))


def similar_links(nodes: np.ndarray, sets: list[np.ndarray], half: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that join the similar sets of one group; ``half`` tells which block a set is from."""
    if len(sets) == 2:
        both = len(np.intersect1d(*sets, assume_unique=True))
        union = len(sets[0]) + len(sets[1]) - both
        return [(int(nodes[0]), int(nodes[1]))] if 100 * both >= percent * union else []
    sizes = np.array([len(s) for s in sets])
    _, columns = np.unique(np.concatenate(sets), return_inverse=True)
    often = np.bincount(columns) > 1
    numbers = np.cumsum(often) - 1
    rows = np.repeat(np.arange(len(sets)), sizes)
    keep = often[columns]
    rows, columns = rows[keep], numbers[columns[keep]]
    overlap = np.zeros((len(sets), len(sets)), np.float32)
    width = int(often.sum())
    step = min(width, max(1, (1 << 22) // len(sets))) or 1
    for low in range(0, width, step):
        table = np.zeros((len(sets), step), np.float32)
        part = (columns >= low) & (columns < low + step)
        table[rows[part], columns[part] - low] = 1
        overlap += table @ table.T
    union = sizes[:, None] + sizes[None, :] - overlap
    linked = 100 * overlap.astype(np.int64) >= percent * union.astype(np.int64)
    if half.any() and not half.all():
        linked &= half[:, None] != half[None, :]
    left = np.ones(len(sets), bool)
    links = []
    for start in range(len(sets)):
        if not left[start]:
            continue
        left[start] = False
        edge = [start]
        while edge:
            at = edge.pop()
            found = np.flatnonzero(linked[at] & left)
            left[found] = False
            edge.extend(found)
            links.extend((int(nodes[at]), int(nodes[other])) for other in found)
    return links
