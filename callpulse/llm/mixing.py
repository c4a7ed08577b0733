"""Mixing sources to target weights by Sainte-Laguë apportionment.

1. The weights turn into a target of words for every source, none above what its
   texts give when each is repeated as often as allowed.
2. The words of the mix are dealt out in equal blocks: each goes to the source
   with the highest quotient, target / (2 x blocks it has + 1).
3. A source is cut into shards, and its blocks go to them in the same way.
4. In a shard the texts stand in an order drawn by seed.  Its blocks are taken as
   often as they all can be, and those taken once more are drawn by seed.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import saved

BLOCK_WORDS = 32
SHARD_WORDS = 1 << 20

_WORD = r"[^\x20\x09-\x0D]+"


def reshared(sizes: np.ndarray, weights: np.ndarray, repeats: int) -> np.ndarray:
    """Share the sum of ``sizes`` by weight; what a source can't give with ``repeats`` goes to the others."""
    most = sizes * float(repeats)
    targets = np.zeros(len(sizes))
    full = np.zeros(len(sizes), bool)
    while not full.all():
        rest = max(0.0, sizes.sum() - most[full].sum())
        targets[~full] = rest * weights[~full] / weights[~full].sum()
        above = ~full & (targets > most)
        if not above.any():
            break
        targets[above] = most[above]
        full |= above
    return targets


def apportion(votes: np.ndarray, seats: int, most: np.ndarray) -> np.ndarray:
    """Sainte-Laguë: give each seat to the highest quotient votes / (2 x seats so far + 1), up to ``most`` seats.

    Ties go to the first.  Seats stay free when nobody can take them.
    """
    most = np.where(votes > 0, most, 0).astype(np.int64)
    seats = int(min(seats, most.sum()))

    def above(quotient: float) -> np.ndarray:
        """Seats of each whose quotients are higher."""
        return np.minimum(most, np.maximum(0, np.ceil((votes / quotient - 1) / 2)).astype(np.int64))

    if seats == 0:
        return np.zeros(len(votes), np.int64)
    # The quotient of the last seat lies between these; halving the span leaves few seats to deal one by one.
    low, high = votes[votes > 0].min() / (2.0 * most.max() + 3), votes.max() * 2.0
    for _ in range(100):
        middle = (low * high) ** 0.5
        if above(middle).sum() > seats:
            low = middle
        else:
            high = middle
    given = above(high)
    while (left := seats - int(given.sum())) > 0:
        quotients = np.where(given < most, votes / (2 * given + 1), -1.0)
        given[np.argsort(-quotients, kind="stable")[: min(left, int((quotients > 0).sum()))]] += 1
    return given


def block_counts(words: np.ndarray) -> np.ndarray:
    """Number of equal blocks that so many words are cut into."""
    return np.where(words > 0, np.maximum(1, np.round(words / BLOCK_WORDS)), 0).astype(np.int64)


def taken_words(sizes: np.ndarray, blocks: int, quota: int, seed: Sequence[int]) -> np.ndarray:
    """Words taken of texts in a row when ``quota`` of its equal blocks are, drawn by seed."""
    times = np.full(blocks, quota // blocks)
    times[np.random.default_rng(seed).permutation(blocks)[: quota % blocks]] += 1
    ends = np.concatenate(([0], np.cumsum(sizes)))
    edges = np.arange(blocks + 1) * ends[-1] // blocks
    up_to = np.concatenate(([0], np.cumsum(np.diff(edges) * times)))
    at = np.clip(np.searchsorted(edges, ends, "right") - 1, 0, blocks - 1)
    return np.diff(up_to[at] + (ends - edges[at]) * times[at])


def mix_sources(docs: DataFrame, weights: Sequence[float], repeats: int = 3, seed: int = 0) -> DataFrame:
    """How much of every document a mix of sources takes that is as large as all of them.

    ``docs`` needs ``doc_id``, ``source`` and ``text``.  Sources in order of code
    points, a null one last, have the weights in turn, over and over.  A source
    gives at most ``repeats`` times its words; the excess is shared again by weight.

    Returns one row for each row of ``docs``: ``doc_id``, ``source``, ``size`` (words,
    0 for null and empty texts), ``source_size``, ``target`` of the source and
    ``taken``, the words the mix takes of this document, repeats counted: at most
    ``repeats`` times its size.  Blocks cut through documents.  The same rows and
    seed give the same mix.  Repeated rows are documents of their own; a null
    ``doc_id`` stays null; other columns are ignored.

    Sources are held by one task, one short row each, and so are the shards of one source.
    """
    if not len(weights) or min(weights) <= 0 or repeats < 1:
        raise ValueError("weights must be positive, and texts be taken at least once")
    # A copy under another id has another place.
    sizes = saved(docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(_WORD)), F.lit(0)).cast("long")
                              .alias("size"), F.xxhash64(F.lit(seed), "doc_id", "text").alias("place")), "sizes")

    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))

    def share(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("source", na_position="last", ignore_index=True)
        words = rows["source_size"].to_numpy()
        rows["target"] = reshared(words, np.resize(np.asarray(weights, float), len(rows)), repeats)
        rows["quota"] = apportion(rows["target"].to_numpy(), round(words.sum() / BLOCK_WORDS), repeats * block_counts(words))
        return rows

    sources = saved(totals.groupBy().applyInPandas(
        share, "source string, source_size long, target double, quota long"), "sources")

    shard = F.expr(f"pmod(place, source_size div {SHARD_WORDS} + 1)").alias("shard")
    same_source = F.col("source").eqNullSafe(F.col("of"))
    placed = sizes.join(sources.withColumnRenamed("source", "of"), same_source).select(
        "doc_id", "source", "size", "place", "source_size", "target", "quota", shard)

    def deal(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("shard", ignore_index=True)
        rows["blocks"] = block_counts(rows["words"].to_numpy())
        rows["quota"] = apportion(rows["words"].to_numpy(float), rows["quota"][0], repeats * rows["blocks"].to_numpy())
        return rows[["source", "shard", "blocks", "quota"]]

    shards = (placed.where("size > 0").groupBy("source", "shard").agg(
        F.sum("size").alias("words"), F.first("quota").alias("quota"))
        .groupBy("source").applyInPandas(deal, "source string, shard long, blocks long, quota long"))

    def take(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["place", "size"], ignore_index=True)
        one = rows.iloc[0]
        rows["taken"] = taken_words(rows["size"].to_numpy(), int(one["blocks"]), int(one["quota"]),
                                    [seed, int(one["shard"]), int(one["salt"])])
        return rows[["doc_id", "source", "size", "source_size", "target", "taken"]]

    columns = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, source string, size long, source_size long, target double, taken long"
    full = placed.where("size > 0").drop("quota").join(
        shards.withColumnsRenamed({"source": "of", "shard": "part"}), same_source & (F.col("shard") == F.col("part")))
    taken = (full.withColumn("salt", F.crc32(F.coalesce("source", F.lit("")).cast("binary")))
             .groupBy("source", "shard").applyInPandas(take, columns))
    empty = placed.where("size = 0").select("doc_id", "source", "size", "source_size", "target", F.lit(0).cast("long"))
    return taken.union(empty)
