"""Byte strings that occur more than once in the corpus, cut from its texts.

Every string of ``length`` bytes is judged in exactly one place, so texts of any
number can be compared without bringing them together:

1. The short window with the least hash inside a string is its anchor.  Equal
   strings have equal anchors, and only anchors that occur twice can belong to
   a repeated string.
2. The stretches of text whose strings share an anchor go to the shard of that
   anchor.
3. A shard builds one suffix array over its stretches by induced sorting and
   compares neighbours in text order (permuted common prefixes).  Neighbours
   that agree for ``length`` bytes are repeats.
4. The repeated strings of a text are joined into spans and cut.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import saved
from .text import as_bytes, byte_column, list_batches, prefix_hashes, signed, span_hashes, spans

WINDOW = 32
SHARD_BYTES = 4 << 20


# Suffix array

def _scatter(order: np.ndarray, symbols: np.ndarray, ends: np.ndarray, places: np.ndarray, step: int) -> None:
    """Append places to the buckets of their symbols, in the given order; move the bucket ends by ``step``."""
    if not len(places):
        return
    keys = symbols[places]
    by_key = np.argsort(keys, kind="stable")
    keys = keys[by_key]
    firsts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    counts = np.diff(np.concatenate((firsts, [len(keys)])))
    rank = np.arange(len(keys)) - np.repeat(firsts, counts)
    order[ends[keys] + step * rank] = places[by_key]
    ends[keys[firsts]] += step * counts


def _induce(data: np.ndarray, small: np.ndarray, starts: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Order all suffixes from the order of the leftmost-smaller ones (``seeds``).

    Buckets are worked through one symbol at a time.  All suffixes that a
    finished part of a bucket induces are placed at once.
    """
    size = len(data)
    order = np.full(size, -1, np.int64)
    heads, tails = starts[:-1].copy(), starts[1:] - 1
    seed_symbols = data[seeds]
    seed_starts = np.searchsorted(seed_symbols, np.arange(257))
    _scatter(order, data, heads, np.array([size - 1]), 1)  # the end of the text sorts before everything
    for symbol in range(256):
        done = starts[symbol]
        while done < heads[symbol]:  # runs of one symbol induce into their own bucket
            places = order[done : heads[symbol]] - 1
            done = heads[symbol]
            places = places[places >= 0]
            places = places[~small[places]]
            _scatter(order, data, heads, places[data[places] == symbol], 1)
        large = order[starts[symbol] : heads[symbol]]
        places = np.concatenate((large, seeds[seed_starts[symbol] : seed_starts[symbol + 1]])) - 1
        places = places[places >= 0]
        _scatter(order, data, heads, places[~small[places] & (data[places] > symbol)], 1)
    for symbol in range(255, -1, -1):
        done = starts[symbol + 1] - 1
        while done > tails[symbol]:
            places = order[tails[symbol] + 1 : done + 1][::-1] - 1
            done = tails[symbol]
            places = places[places >= 0]
            places = places[small[places]]
            _scatter(order, data, tails, places[data[places] == symbol], -1)
        places = order[starts[symbol] : starts[symbol + 1]][::-1] - 1
        places = places[places >= 0]
        _scatter(order, data, tails, places[small[places] & (data[places] < symbol)], -1)
    return order


def suffix_array(data: np.ndarray) -> np.ndarray:
    """Starts of all suffixes of a byte string in the order of the suffixes.

    Suffixes are classified as smaller or larger than the next one.  The
    leftmost smaller ones split the text into substrings; induced sorting orders
    and names these, their names make a shorter text, and its suffixes order the
    leftmost smaller ones of the first.  A second induced sort gives the array.
    The shorter text has too many symbols for buckets, so it is ordered by
    doubling the length compared until all ranks differ.
    """
    size = len(data)
    if size < 2:
        return np.arange(size)
    place = np.arange(size)
    differs = np.concatenate((data[1:] != data[:-1], [True]))
    following = np.minimum.accumulate(np.where(differs, place, size)[::-1])[::-1]
    small = np.zeros(size, bool)
    inner = following < size - 1
    small[inner] = data[following[inner]] < data[following[inner] + 1]
    seeds = np.flatnonzero(small[1:] & ~small[:-1]) + 1
    starts = np.concatenate(([0], np.cumsum(np.bincount(data, minlength=256))))
    if len(seeds) > 1:
        order = _induce(data, small, starts, seeds[np.argsort(data[seeds], kind="stable")])
        is_seed = np.zeros(size, bool)
        is_seed[seeds] = True
        order = order[is_seed[order]]
        # Substrings run up to and with the next leftmost smaller place; equal hashes name them alike.
        next_seed = np.full(size, size)
        next_seed[seeds[:-1]] = seeds[1:] + 1
        sums = prefix_hashes(data)
        pieces = span_hashes(sums, order, next_seed[order])
        lengths = next_seed[order] - order
        new = np.concatenate(([0], (pieces[1:] != pieces[:-1]) | (lengths[1:] != lengths[:-1])))
        names = np.zeros(size, np.int64)
        names[order] = np.cumsum(new) + 1
        seeds = seeds[_doubled(names[seeds])]
    return _induce(data, small, starts, seeds)


def _doubled(ranks: np.ndarray) -> np.ndarray:
    """Order of the suffixes of a text of ranks, which start at 1."""
    width, size = 1, len(ranks)
    order = np.argsort(ranks, kind="stable")
    while width < size:
        later = np.concatenate((ranks[width:], np.zeros(width, np.int64)))
        keys = ranks * np.int64(size + 1) + later
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        fresh = np.concatenate(([0], keys[1:] != keys[:-1]))
        ranks = np.empty(size, np.int64)
        ranks[order] = np.cumsum(fresh) + 1
        if ranks.max() == size:
            break
        width *= 2
    return order


def repeated_starts(data: np.ndarray, valid: np.ndarray, length: int) -> np.ndarray:
    """Which valid places start a string of ``length`` bytes that another valid place starts as well."""
    order = suffix_array(data)
    order = order[valid[order]]
    before = np.full(len(data), -1, np.int64)
    before[order[1:]] = order[:-1]
    place = np.flatnonzero(before >= 0)
    sums = prefix_hashes(data)
    same = place[span_hashes(sums, place, place + length) == span_hashes(sums, before[place], before[place] + length)]
    out = np.zeros(len(data), bool)
    out[same] = out[before[same]] = True
    return out


# Anchors

def anchors(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor hashes of a text, with the first and last start of the strings each one stands for."""
    count = len(data) - length + 1
    if count <= 0:
        none = np.zeros(0, np.int64)
        return none.astype(np.uint64), none, none
    window = min(WINDOW, length)
    sums = prefix_hashes(data)
    places = np.arange(len(data) - window + 1)
    hashes = span_hashes(sums, places, places + window)
    # Place of the first least hash inside each string: a sliding minimum by doubling.
    def least(one: np.ndarray, other: np.ndarray) -> np.ndarray:
        return np.where(hashes[one] <= hashes[other], one, other)

    span, chosen = 1, places
    inside = length - window + 1
    while 2 * span <= inside:
        chosen = least(chosen[:-span], chosen[span:])
        span *= 2
    if span < inside:
        chosen = least(chosen[:count], chosen[inside - span : inside - span + count])
    firsts = np.flatnonzero(np.concatenate(([True], chosen[1:] != chosen[:-1])))
    return hashes[chosen[firsts]], firsts, np.concatenate((firsts[1:], [count])) - 1


def _anchor_rows(texts: DataFrame, length: int) -> DataFrame:
    """Each stretch of text whose strings share an anchor, by its hash and place."""
    schema = pa.schema([("key", pa.int64()), ("anchor", pa.int64()), ("hash", pa.int64()),
                        ("first", pa.int32()), ("last", pa.int32())])

    def run(batches):
        for batch in batches:
            rows, found = [], []
            for row, text in enumerate(byte_column(batch, "text")):
                data = as_bytes(text)
                hashes, firsts, lasts = anchors(data, length)
                whole = span_hashes(prefix_hashes(data), firsts, lasts + length) if len(hashes) else hashes
                found.append((signed(hashes), signed(whole), firsts.astype(np.int32), lasts.astype(np.int32)))
                rows.append(np.full(len(hashes), row))
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(np.concatenate(rows))),
                     *[pa.array(np.concatenate(column)) for column in zip(*found)]], schema=schema)

    return texts.mapInArrow(run, "key long, anchor long, hash long, first int, last int")


def _stretches(texts: DataFrame, places: DataFrame, length: int) -> DataFrame:
    """Bytes of the given stretches, those of an anchor next to each other in one partition."""
    lists = places.groupBy("key").agg(F.collect_list(F.struct("anchor", "first", "last")).alias("places"))
    schema = pa.schema([("key", pa.int64()), ("anchor", pa.int64()), ("first", pa.int32()), ("stretch", pa.binary())])

    def cut(batches):
        for batch in batches:
            yield from list_batches((
                (key, place["anchor"], place["first"], text[place["first"] : place["last"] + length])
                for key, text, found in zip(batch.column(0).to_pylist(), byte_column(batch, "text"),
                                            batch.column(2).to_pylist()) for place in found), schema)

    rows = texts.join(lists, "key").mapInArrow(cut, "key long, anchor long, first int, stretch binary")
    return rows.repartition("anchor").sortWithinPartitions("anchor")


def _shard_repeats(length: int):
    """Function for the stretches of a shard: runs of starts whose strings repeat."""
    def search(rows: list[tuple[int, int, bytes]]) -> pd.DataFrame:
        sizes = np.array([len(row[2]) for row in rows])
        ends = np.cumsum(sizes)
        valid = np.zeros(ends[-1], bool)
        for end, size in zip(ends, sizes):
            valid[end - size : end - length + 1] = True
        repeated = repeated_starts(as_bytes(b"".join(row[2] for row in rows)), valid, length)
        found = []
        for (key, first, _), end, size in zip(rows, ends, sizes):
            starts, stops = spans(repeated[end - size : end - length + 1])
            found.extend((key, first + int(a), first + int(b) - 1) for a, b in zip(starts, stops))
        return pd.DataFrame(found, columns=["key", "first", "last"], dtype="int64")

    def run(batches):
        kept: list[tuple[int, int, bytes]] = []
        size, anchor = 0, None
        for batch in batches:
            for row in batch.itertuples(index=False):
                if size > SHARD_BYTES and row.anchor != anchor:
                    yield search(kept)
                    kept, size = [], 0
                kept.append((row.key, row.first, row.stretch))
                size, anchor = size + len(row.stretch), row.anchor
        if kept:
            yield search(kept)

    return run


def _texts(docs: DataFrame) -> DataFrame:
    """Texts under a key that only repeated rows share."""
    return docs.select(F.xxhash64("doc_id", "text").alias("key"), "text")


def repeated_runs(docs: DataFrame, length: int = 400) -> DataFrame:
    """Where repeated strings start: ``key`` of the text, ``first`` and ``last`` start of a run."""
    rows = saved(_anchor_rows(_texts(docs), length), "anchors")
    rows = rows.selectExpr(
        "*", "min(hash) over (partition by anchor) != max(hash) over (partition by anchor) as varied").selectExpr(
        "*", "row_number() over (partition by anchor, hash order by key, first) as number",
        "count(*) over (partition by anchor, hash) as copies").where("varied or copies > 1")
    rows = saved(rows, "shared")
    # Equal stretches repeat as a whole; one of them is enough to compare with the others.
    whole = rows.where("copies > 1").selectExpr("key", "cast(first as long) as first", "cast(last as long) as last")
    others = rows.where("varied and number = 1")
    partly = _stretches(_texts(docs), others, length).mapInPandas(
        _shard_repeats(length), "key long, first long, last long")
    return whole.union(partly)


def cut_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """Remove every byte that a repeated string of ``length`` bytes covers.

    ``docs`` needs ``doc_id`` and ``text``, read as UTF-8 bytes.  A string
    repeats when it starts anywhere else too, in the same text or another;
    strings may overlap, do not cross texts and are judged on the input.
    Returns one row per input row: ``doc_id``, ``n_bytes``, ``n_removed``,
    ``n_spans`` (runs of removed bytes), ``kept_sha256`` (of the bytes left) and
    ``kept``, those bytes.  Null counts as empty; shorter texts stay whole;
    repeated rows repeat each other.  Other columns are ignored.
    """
    runs = repeated_runs(docs, length).groupBy("key").agg(F.collect_set(F.struct("first", "last")).alias("runs"))
    schema = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()),
                        ("n_spans", pa.int64()), ("kept_sha256", pa.string()), ("kept", pa.binary())])

    def cut(doc_id, text, found):
        data = as_bytes(text)
        change = np.zeros(len(data) + 1, np.int64)
        for run in found or ():
            change[run["first"]] += 1
            change[run["last"] + length] -= 1
        removed = np.cumsum(change)[:-1] > 0
        kept = data[~removed].tobytes()
        return (doc_id, len(data), int(removed.sum()), len(spans(removed)[0]), hashlib.sha256(kept).hexdigest(), kept)

    def run(batches):
        for batch in batches:
            yield from list_batches(map(cut, batch.column(0).to_pylist(), byte_column(batch, "text"),
                                        batch.column(2).to_pylist()), schema, 500)

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("doc_id", "text").alias("key"))
    return texts.join(runs, "key", "left").select("doc_id", "text", "runs").mapInArrow(
        run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
