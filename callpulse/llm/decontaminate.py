"""Documents that hold most of a benchmark item, in whatever order.

Greedy string tiling: runs of ``seed_words`` equal words, found by their
Karp-Rabin hashes, are joined between documents and items.  Adjoining seeds
make matches; the longest match is marked again and again, and what it leaves
of the others competes further, until no run of ``seed_words`` unmarked words is
left.  An item counts as leaked when the marked words cover enough of it, so a
passage whose sentences were moved around is caught as well.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .text import (as_bytes, byte_column, mix, ngram_hashes, prefix_hashes, signed, span_hashes, spans)

FILTER_CELLS = 1 << 23

_WORD = np.zeros(256, bool)
_WORD[48:58] = _WORD[97:123] = _WORD[65:91] = True
_WORD[128:] = True


def _three_byte(first: int, last: int) -> tuple[int, int]:
    return tuple(int.from_bytes(chr(point).encode(), "big") for point in (first, last))


# Scripts written without spaces: Thai and Lao, Burmese, Khmer, and kana with Chinese characters.
_UNSPACED = [_three_byte(*span) for span in ((0x0E00, 0x0EFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x3040, 0x9FFF))]
# Punctuation: general, East Asian, and wide forms of the ASCII signs.
_SIGNS = [_three_byte(*span) for span in ((0x2000, 0x206F), (0x3000, 0x303F), (0xFF01, 0xFF0F), (0xFF1A, 0xFF20),
                                         (0xFF3B, 0xFF40), (0xFF5B, 0xFF65))]


def plain_words(data: np.ndarray) -> np.ndarray:
    """Hashes of the runs of letters and digits; signs and punctuation part words.

    In scripts without spaces every character is a word.
    """
    inside = np.append(_WORD[data], False)
    cuts = np.zeros(len(data) + 1, bool)
    signs = np.flatnonzero((data[:-1] == 0xC2) & (data[1:] < 0xC0))
    inside[signs] = inside[signs + 1] = False
    at = np.flatnonzero(data[:-2] >> 4 == 0xE)
    if len(at):
        characters = data[at].astype(np.int32) << 16 | data[at + 1].astype(np.int32) << 8 | data[at + 2]
        for low, high in _SIGNS:
            found = at[(characters >= low) & (characters <= high)]
            inside[found] = inside[found + 1] = inside[found + 2] = False
        for low, high in _UNSPACED:
            found = at[(characters >= low) & (characters <= high)]
            cuts[found] = cuts[found + 3] = True
    before = np.concatenate(([False], inside[:-1]))
    starts = np.flatnonzero(inside & (~before | cuts))
    ends = np.flatnonzero(before & (~inside | cuts))
    return span_hashes(prefix_hashes(data), starts, ends)


def _lowered(batch: pa.RecordBatch) -> list[np.ndarray]:
    column = batch.schema.get_field_index("text")
    lowered = pc.utf8_lower(batch.column(column))
    return [as_bytes(text) for text in byte_column(batch.set_column(column, "text", lowered), "text")]


def tile(seeds: list[tuple[int, int]], seed_words: int) -> list[tuple[int, int, int]]:
    """Greedy tiling from seeds (position in document, position in item).

    Returns tiles (position in document, position in item, words), the longest
    first; of equally long ones the earliest in the document.
    """
    runs: list[list[int]] = []
    for at, place in sorted(set(seeds), key=lambda s: (s[0] - s[1], s[0])):
        if runs and runs[-1][0] + runs[-1][2] == at and runs[-1][1] + runs[-1][2] == place:
            runs[-1][2] += 1
        else:
            runs.append([at, place, 1])
    heap = [(-(length + seed_words - 1), at, place) for at, place, length in runs]
    heapq.heapify(heap)
    text_marks: set[int] = set()
    item_marks: set[int] = set()
    tiles = []
    while heap:
        length, at, place = heapq.heappop(heap)
        length = -length
        free = [at + k not in text_marks and place + k not in item_marks for k in range(length)]
        if all(free):
            tiles.append((at, place, length))
            text_marks.update(range(at, at + length))
            item_marks.update(range(place, place + length))
            continue
        for start, end in zip(*spans(np.array(free))):
            if end - start >= seed_words:
                heapq.heappush(heap, (-int(end - start), at + int(start), place + int(start)))
    return tiles


def _seed_filter(items: DataFrame, seed_words: int) -> np.ndarray:
    """Bit map of all seeds; its size does not depend on the number of items.

    Behind the seeds it has a bit for each seed length that occurs.
    """
    size = FILTER_CELLS + 8 * (seed_words // 8 + 1)

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.zeros(size, bool)
        for batch in batches:
            for data in _lowered(batch):
                plain = plain_words(data)
                length = min(seed_words, len(plain))
                if length:
                    cells[ngram_hashes(plain, length) & np.uint64(FILTER_CELLS - 1)] = True
                    cells[FILTER_CELLS + length] = True
        yield pa.RecordBatch.from_arrays([pa.array([np.packbits(cells).tobytes()], pa.binary())], names=["cells"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.zeros(size // 8, np.uint8)
        for batch in batches:
            for part in batch.column(0).to_pylist():
                cells |= as_bytes(part)
        yield pa.RecordBatch.from_arrays([pa.array([cells.tobytes()], pa.binary())], names=["cells"])

    rows = items.select("text").mapInArrow(mark, "cells binary").repartition(1).mapInArrow(merge, "cells binary")
    return np.unpackbits(as_bytes(rows.first().cells)).astype(bool)


def _seeds(rows: DataFrame, seed_words: int, key: str, known=None) -> DataFrame:
    """One row per seed: ``key``, hash of the text, number of words, position, and length and hash of the seed.

    An item shorter than ``seed_words`` is one seed.  With ``known``, a
    broadcast bit map of the items' seeds, only seeds in it are looked for, in
    all lengths that items have.
    """
    def lengths(words: int) -> list[int]:
        if known is None:
            return [min(seed_words, words)] if words else []
        return [n for n in range(1, seed_words + 1) if known.value[FILTER_CELLS + n]]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[] for _ in range(6)]
            for row, data in enumerate(_lowered(batch)):
                plain = plain_words(data)
                version = np.bitwise_xor.reduce(mix(plain + np.arange(len(plain), dtype=np.uint64)), initial=np.uint64(0))
                for length in lengths(len(plain)):
                    seeds = ngram_hashes(plain, length)
                    places = np.arange(len(seeds))
                    if known is not None:
                        places = np.flatnonzero(known.value[seeds & np.uint64(FILTER_CELLS - 1)])
                    if len(places):
                        same = [np.full(len(places), value) for value in (row, version, len(plain), length)]
                        for column, values in zip(found, (*same, places, seeds[places])):
                            column.append(values)
            if found[0]:
                owner, version, words, length, places, seeds = map(np.concatenate, found)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(owner)), pa.array(signed(version)), pa.array(words), pa.array(length),
                     pa.array(places), pa.array(signed(seeds))],
                    names=[key, "version", "words", "length", "place", "seed"])

    return rows.select(F.col(key).cast("long").alias(key), "text").mapInArrow(
        find, f"{key} long, version long, words long, length long, place long, seed long")


def leaked_items(docs: DataFrame, benchmark: DataFrame, seed_words: int = 5, percent: int = 80) -> DataFrame:
    """Benchmark items that documents contain.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id`` and
    ``text``.  Words are runs of letters and digits, compared without case; in
    scripts without spaces, such as Chinese and Thai, every character is one.
    Returns one row per document and item whose tiles of at least
    ``seed_words`` words cover ``percent`` per cent of the item's words or more:
    ``doc_id``, ``item_id``, ``item_words``, ``covered_words`` and ``tiles``.

    An item of fewer words counts when it occurs as a whole.  Null and empty
    texts, and those without a letter or digit, never match.  Where
    rows share a ``doc_id`` or ``item_id``, the best cover of any pair of their
    texts counts.  Other columns are ignored.
    """
    items = _seeds(benchmark, seed_words, "item_id").select(
        "item_id", F.col("version").alias("item_version"), F.col("words").alias("item_words"),
        F.col("place").alias("item_place"), "length", "seed").distinct()
    known = docs.sparkSession.sparkContext.broadcast(_seed_filter(benchmark, seed_words))
    hits = _seeds(docs, seed_words, "doc_id", known).drop("words")
    pairs = (hits.join(items, ["seed", "length"])
             .groupBy("doc_id", "version", "item_id", "item_version", "item_words")
             .agg(F.collect_set(F.struct("place", "item_place")).alias("seeds"))
             # tiles of s words have at least one seed for every s words they cover
             .where(F.size(F.array_distinct("seeds.item_place")) * 100 * seed_words >= F.col("item_words") * percent))

    def cover(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            tiles = [tile([(s["place"], s["item_place"]) for s in seeds], min(seed_words, words))
                     for seeds, words in zip(batch["seeds"], batch["item_words"])]
            yield pd.DataFrame({
                "doc_id": batch["doc_id"], "item_id": batch["item_id"], "item_words": batch["item_words"],
                "covered_words": [sum(t[2] for t in found) for found in tiles], "tiles": [len(t) for t in tiles]})

    covered = pairs.mapInPandas(cover, "doc_id long, item_id long, item_words long, covered_words long, tiles long")
    best = covered.where(F.col("covered_words") * 100 >= F.col("item_words") * percent).groupBy("doc_id", "item_id").agg(
        F.max_by(F.struct("item_words", "covered_words", "tiles"), F.struct(
            F.col("covered_words") / F.col("item_words"), "item_words", -F.col("tiles"))).alias("best"))
    return best.select("doc_id", "item_id", "best.*")
