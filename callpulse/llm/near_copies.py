"""Groups of documents whose word n-gram sets are nearly equal.

An n-gram Jaccard join with prefixes.  With all n-grams in one order, from rare
to common, two sets that overlap enough must share one of their first
``p = n - need + 1`` n-grams, so these alone are enough to find every partner.

1. A count sketch of fixed size estimates how common each n-gram is.
2. Every document is looked up under its ``p`` rarest n-grams.
3. Documents that meet under an n-gram and may be similar form a group; sets of
   one group are compared exactly, large groups in blocks.  A group returns
   links that join its similar members, never all of its pairs.
4. Distributed union-find merges the links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import connected_components
from .groups import candidate_groups, dealt_blocks, similar_links
from .storage import saved
from .text import (LOWER_ASCII, as_bytes, byte_column, list_batches, mix, shingle_set, signed, word_hashes)

SKETCH_CELLS = 1 << 20
SKETCH_BLOCK = 1 << 14
GROUP_BLOCK = 1500

# Of the 64 sign bits of two sets, those that differ are at most about a
# thirteenth at similarity 0.85 and a tenth at 0.8; a third is out of reach.
MAX_SIGN_BITS = 22


def text_shingles(text: bytes | None, words: int) -> np.ndarray:
    """Distinct n-grams of a text with A-Z in lower case, as sorted hashes."""
    return shingle_set(word_hashes(LOWER_ASCII[as_bytes(text)]), words)


def ngram_costs(docs: DataFrame, words: int) -> np.ndarray:
    """Count sketch of all n-grams: how many documents have an n-gram of each cell.

    The result has SKETCH_CELLS numbers whatever the size of the corpus.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.zeros(SKETCH_CELLS, np.int64)
        waiting: list[np.ndarray] = []
        size = 0
        for batch in batches:
            for text in byte_column(batch, "text"):
                waiting.append(text_shingles(text, words) & np.uint64(SKETCH_CELLS - 1))
                size += len(waiting[-1])
                if size > SKETCH_CELLS:
                    cells += np.bincount(np.concatenate(waiting).view(np.int64), minlength=SKETCH_CELLS)
                    waiting, size = [], 0
        if waiting:
            cells += np.bincount(np.concatenate(waiting).view(np.int64), minlength=SKETCH_CELLS)
        yield from blocks(cells)

    def blocks(cells: np.ndarray) -> Iterator[pa.RecordBatch]:
        parts = cells.reshape(-1, SKETCH_BLOCK)
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(len(parts)), pa.int32()), pa.array([part.tobytes() for part in parts], pa.binary())],
            names=["block", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                sums[block] = sums.get(block, 0) + np.frombuffer(counts, np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(sums), pa.int32()), pa.array([v.tobytes() for v in sums.values()], pa.binary())],
            names=["block", "counts"])

    schema = "block int, counts binary"
    rows = docs.select("text").mapInArrow(count, schema).repartition("block").mapInArrow(add, schema).collect()
    costs = np.zeros((SKETCH_CELLS // SKETCH_BLOCK, SKETCH_BLOCK), np.int64)
    for row in rows:
        costs[row.block] = np.frombuffer(row.counts, np.int64)
    return costs.reshape(-1)


def needed(size: int | np.ndarray, percent: int) -> int | np.ndarray:
    """Least overlap of a set of this size with any set similar to it."""
    return -(-percent * size // 100)


def sign_bits(shingles: np.ndarray) -> int:
    """One bit for each of 64 parts of the hash space: the parity of the least hash in it."""
    mixed = mix(shingles)
    mixed.sort()
    parts = mixed >> np.uint64(58)
    first = np.flatnonzero(np.concatenate(([True], parts[1:] != parts[:-1])))
    return int(np.bitwise_or.reduce((mixed[first] & np.uint64(1)) << parts[first]).view(np.int64))


def _profiles(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Per document: set size, set hash (``node``), sign bits and look-up n-grams."""
    costs = docs.sparkSession.sparkContext.broadcast(ngram_costs(docs, words).astype(np.uint32))
    schema = pa.schema([("doc_id", pa.int64()), ("size", pa.int64()), ("node", pa.int64()), ("sign", pa.int64()),
                        ("keys", pa.list_(pa.int64()))])

    def profile(doc_id, text):
        found = text_shingles(text, words)
        size = len(found)
        if not size:
            return doc_id, 0, None, None, None
        both = np.array([np.bitwise_xor.reduce(mix(found + np.uint64(size)))]) + np.sum(found)
        node = int(signed(mix(both))[0])
        cheapest = np.argsort(costs.value[found & np.uint64(SKETCH_CELLS - 1)], kind="stable")
        keys = found[cheapest[: size - needed(size, percent) + 1]]
        return doc_id, size, node, sign_bits(found), signed(keys)

    def run(batches):
        for batch in batches:
            ids = batch.column(0).to_pylist()
            yield from list_batches(map(profile, ids, byte_column(batch, "text")), schema)

    return saved(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, size long, node long, sign long, keys array<long>"), "profiles")


def _groups(profiles: DataFrame, percent: int) -> DataFrame:
    """Pairs (leader, node): sets that may be similar have a leader in common."""
    known = profiles.where("node is not null")
    info = known.groupBy("node").agg(F.first("size").alias("size"), F.first("sign").alias("sign"))
    return candidate_groups(known.select(F.explode("keys").alias("key"), "node"), info, lambda x, y: (
        (100 * F.least(x.size, y.size) >= percent * F.greatest(x.size, y.size))
        & (F.bit_count(x.sign.bitwiseXOR(y.sign)) <= MAX_SIGN_BITS)))


def _links(docs: DataFrame, profiles: DataFrame, groups: DataFrame, words: int, percent: int) -> DataFrame:
    """Exact comparison within every group."""
    chosen = groups.select("node").distinct().join(profiles.select("node", "doc_id"), "node")
    chosen = chosen.groupBy("node").agg(F.min("doc_id").alias("doc_id"))

    def load(batches):
        schema = pa.schema([("node", pa.int64()), ("shingles", pa.binary())])
        for batch in batches:
            texts = byte_column(batch, "text")
            yield from list_batches(((node, text_shingles(text, words).tobytes())
                                     for node, text in zip(batch.column(0).to_pylist(), texts)), schema, 500)

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sets = chosen.join(texts, "doc_id").select("node", "text").mapInArrow(load, "node long, shingles binary")

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        if len(group) < 2:
            return pd.DataFrame({"a": [], "b": []}, dtype="int64")
        sets = [np.frombuffer(s, np.uint64) for s in group["shingles"]]
        half = (group["block"] != group["low"]).to_numpy()
        links = similar_links(group["node"].to_numpy(), sets, half, percent)
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    return (dealt_blocks(groups, GROUP_BLOCK).join(sets, "node").groupBy("leader", "low", "high")
            .applyInPandas(compare, "a long, b long"))


def near_copies(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents by near-equal text.

    ``docs`` needs ``doc_id`` (whole number) and ``text``.  The set of a text
    holds its distinct runs of ``words`` words, A-Z in lower case; a shorter
    text counts as one run.  Two documents are linked when the intersection of
    their sets is at least ``percent`` per cent of the union.

    Returns one row per input row: ``doc_id``, ``n_shingles`` and
    ``component_id``, the smallest ``doc_id`` reachable by links, its own
    included.  Null, empty and blank texts have no n-grams and no links.
    Repeated rows and copies share a component; a null ``doc_id`` stays null
    unless a linked document has one.  Other columns of ``docs`` are ignored.
    """
    profiles = _profiles(docs, words, percent)
    links = _links(docs, profiles, _groups(profiles, percent), words, percent)
    roots = connected_components(links)
    full = profiles.where("node is not null").select("doc_id", "size", "node")
    rooted = saved(full.join(roots, "node", "left").select("doc_id", "size", F.coalesce("root", "node").alias("root")))
    lowest = rooted.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return (rooted.join(lowest, "root").select("doc_id", F.col("size").alias("n_shingles"), "component_id")
            .union(profiles.where("node is null").select("doc_id", "size", "doc_id")))
