"""Lines that nearly repeat another line of the corpus.

Lines are compared as sets of five-character shingles.  MinHash signatures, cut
into bands, bring similar lines together; parities of the signatures rule out
most of the unlike ones that share a band as well.  The sets of the others are
compared exactly, large groups in blocks; distributed union-find joins the links.  Lines too short for a shingle are compared as they are.  One line of
each component stays, the first in the corpus.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import connected_components
from .groups import dealt_blocks, similar_links
from .storage import saved
from .text import list_batches, mix

SHINGLE = 5

# A signature holds the least hash in each of 64 parts of the hash space, and bands use the first 40.
PARTS = 64
BANDS = 10
ROWS = 4

# Rows with keys compared at once; lines of larger runs of one key are taken one after the other.
KEY_ROWS = 100_000
SHORT_RUN = 256

# Bits of the filter that tells which lines have candidates: up to 16 MB for each task.
FILTER_BITS = 1 << 27
RECENT = 1 << 18

# Characters hashed at once, so that the working arrays stay in the processor's cache.
CHUNK_CHARS = 1 << 16
GROUP_BLOCK = 1000
SMALL_GROUP = 12

_EMPTY = np.uint32(2**32 - 1)
_WORD = re.compile(r"[^\W_]")


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)


def _shingles(codes: np.ndarray) -> np.ndarray:
    """Hash of each run of five characters."""
    count = max(0, len(codes) - SHINGLE + 1)
    joined = codes[:count].astype(np.uint64)
    for k in range(1, SHINGLE):
        joined = joined * np.uint64(0x100000001B3) + codes[k : count + k]
    return mix(joined)


def signatures(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Band keys and parities of the signatures of lines, each of ``SHINGLE`` characters or more.

    Parities are those of the least hashes in each half of a part, in two numbers a line.
    """
    inside = np.zeros(len(codes) + 1, np.int32)
    inside[starts] = 1
    line = np.cumsum(inside[:-1]) - 1
    inside[ends - SHINGLE + 1] -= 1
    places = np.flatnonzero(np.cumsum(inside[:-1]))
    hashes = _shingles(codes)[places]
    halves = np.full(len(starts) * 2 * PARTS, _EMPTY)
    np.minimum.at(halves, line[places] * (2 * PARTS) + (hashes >> np.uint64(57)).view(np.int64), hashes.astype(np.uint32))
    halves = halves.reshape(-1, 2 * PARTS)
    parity = np.packbits((halves & np.uint32(1)).astype(bool) & (halves != _EMPTY), axis=1).view(np.int64)

    # An empty part takes the value of the next filled one.
    parts = np.minimum(halves[:, ::2], halves[:, 1::2])
    filled = parts != _EMPTY
    after = np.where(np.hstack((filled, filled)), np.arange(2 * PARTS), 2 * PARTS)
    after = np.minimum.accumulate(after[:, ::-1], axis=1)[:, ::-1][:, : BANDS * ROWS] % PARTS
    rows = np.take_along_axis(parts, after, axis=1).reshape(-1, BANDS, ROWS).astype(np.uint64)
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), rows.shape[:2])
    for row in range(ROWS):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + rows[:, :, row])
    # Half a key is enough: what meets by chance has other parities.
    return keys.astype(np.uint32).view(np.int32), parity


def _chunks(texts: list[str | None]) -> Iterator[tuple[int, list[str]]]:
    """Texts in lower case, some at a time, each time with the number of the first."""
    first, size, kept = 0, 0, []
    for number, text in enumerate(texts):
        kept.append((text or "").lower())
        size += len(kept[-1])
        if size >= CHUNK_CHARS:
            yield first, kept
            first, size, kept = number + 1, 0, []
    if kept:
        yield first, kept


class _Recent:
    """Tells which hashes a task has not met lately, so that frequent lines are sent a few times only."""

    def __init__(self):
        self.kept = np.zeros(RECENT, np.int64)
        self.kept[0] = 1  # no hash that belongs there

    def new(self, hashes: np.ndarray) -> np.ndarray:
        """Places of the hashes that are new, each hash once."""
        found, places = np.unique(hashes, return_index=True)
        slots = found & (RECENT - 1)
        places = places[self.kept[slots] != found]
        self.kept[slots] = found
        return np.sort(places)


def _split(chunk: list[str]) -> tuple[str, np.ndarray, np.ndarray, np.ndarray]:
    """All texts joined, their characters, and where lines start and end."""
    joined = "\n".join(chunk)
    codes = _codes(joined)
    ends = np.append(np.flatnonzero(codes == 10), len(codes))
    return joined, codes, np.append(0, ends[:-1] + 1), ends


def _hashes(joined: str, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return np.array([line_hash(joined[a:b]) for a, b in zip(starts.tolist(), ends.tolist())], np.int64)


def _read_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lines with words of texts (``doc_id``, ``version``, ``text``).

    Band keys and parities come with the first of equal lines, and may come
    again with later ones; a line without a whole shingle has none.
    """
    recent = _Recent()
    for batch in batches:
        texts, numbers, hashes = [np.zeros(0, np.int64)], [np.zeros(0, np.int32)], [np.zeros(0, np.int64)]
        keys, parities, counts = [np.zeros((0, BANDS), np.int32)], [np.zeros((0, 2), np.int64)], [np.zeros(1, np.int32)]
        for first, chunk in _chunks(batch.column(2).to_pylist()):
            joined, codes, starts, ends = _split(chunk)
            lines_before = np.cumsum([0] + [text.count("\n") + 1 for text in chunk])
            chosen = np.flatnonzero([bool(_WORD.search(joined, a, b)) for a, b in zip(starts.tolist(), ends.tolist())])
            if not len(chosen):
                continue
            owner = np.searchsorted(lines_before, chosen, "right") - 1
            texts.append(owner + first)
            numbers.append((chosen - lines_before[owner]).astype(np.int32))
            starts, ends = starts[chosen], ends[chosen]
            hashes.append(_hashes(joined, starts, ends))
            new = recent.new(hashes[-1])
            new = new[(ends - starts)[new] >= SHINGLE]
            counts.append(np.zeros(len(chosen), np.int32))
            parities.append(np.zeros((len(chosen), 2), np.int64))
            if len(new):
                key, parities[-1][new] = signatures(codes, starts[new], ends[new])
                keys.append(key)
                counts[-1][new] = BANDS
        owners = pa.array(np.concatenate(texts))
        offsets = pa.array(np.cumsum(np.concatenate(counts), dtype=np.int32))
        parity = np.concatenate(parities)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0).take(owners), batch.column(1).take(owners), pa.array(np.concatenate(numbers)),
             pa.array(np.concatenate(hashes)), pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(keys).reshape(-1))),
             pa.array(parity[:, 0].copy()), pa.array(parity[:, 1].copy())],
            names=["doc_id", "version", "number", "line", "keys", "sign", "sign2"])


def line_hash(line: str) -> int:
    return xxhash.xxh3_64_intdigest(line.encode("utf-8", "replace")) - 2**63


def _whole_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    """Columns of sorted rows, many rows at a time; rows with the same first column stay together."""
    kept, rows, enough = [], 0, KEY_ROWS
    for batch in batches:
        kept.append([column.to_numpy() for column in batch.columns])
        rows += batch.num_rows
        if rows >= enough:
            columns = [np.concatenate(parts) for parts in zip(*kept)]
            last = int(np.searchsorted(columns[0], columns[0][-1]))
            if last:
                yield [column[:last] for column in columns]
            kept, rows = [[column[last:] for column in columns]], rows - last
            enough = max(KEY_ROWS, 2 * rows)
    if rows:
        yield [np.concatenate(parts) for parts in zip(*kept)]


def _alike(signs: np.ndarray, ones: np.ndarray, a: np.ndarray | int, b: np.ndarray) -> np.ndarray:
    """Whether two lines may be similar: at similarity 0.8 about a fifth as many parities differ as are odd in either."""
    differ = np.bitwise_count(signs[0][a] ^ signs[0][b]) + np.bitwise_count(signs[1][a] ^ signs[1][b])
    # The same as 5 + (odd in either) / 4.
    return 7 * differ.astype(np.int16) <= 40 + ones[a] + ones[b]


def candidates(keys: np.ndarray, nodes: np.ndarray, *signs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Leaders and nodes of the lines that share a key and may be similar, for rows in order of key and node.

    Lines that may be similar, also by way of others with the same key, have the same leader.
    """
    once = np.append(True, (keys[1:] != keys[:-1]) | (nodes[1:] != nodes[:-1]))
    keys, nodes, signs = keys[once], nodes[once], [sign[once].view(np.uint64) for sign in signs]
    ones = (np.bitwise_count(signs[0]) + np.bitwise_count(signs[1])).astype(np.int16)
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    sizes = np.diff(np.append(starts, len(keys)))
    ends = np.repeat(starts + sizes, sizes)
    leader = np.arange(len(keys))

    at, step, pairs = np.flatnonzero(np.repeat(sizes <= SHORT_RUN, sizes)), 0, [np.zeros((2, 0), np.int64)]
    while len(at):
        step += 1
        at = at[at + step < ends[at]]
        found = at[_alike(signs, ones, at, at + step)]
        pairs.append(np.stack((found, found + step)))
    a, b = np.concatenate(pairs, axis=1)
    while True:
        lower = leader.copy()
        np.minimum.at(lower, b, leader[a])
        np.minimum.at(lower, a, leader[b])
        lower = lower[lower]
        if np.array_equal(lower, leader):
            break
        leader = lower

    for run in np.flatnonzero(sizes > SHORT_RUN):
        left = np.arange(starts[run], starts[run] + sizes[run])
        while len(left):
            first, edge = left[0], [left[:1]]
            left = left[1:]
            while edge:
                for one in edge.pop():
                    near = _alike(signs, ones, one, left)
                    if near.any():
                        leader[left[near]] = first
                        edge.append(left[near])
                        left = left[~near]
    grouped = np.bincount(leader, minlength=len(leader))[leader] > 1
    return nodes[leader[grouped]], nodes[grouped]


def _groups(lines: DataFrame) -> DataFrame:
    """Pairs (``leader``, ``node``): lines that may be similar have a leader in common."""
    keys = lines.select(F.explode("keys").alias("key"), F.col("line").alias("node"), "sign", "sign2")

    def compare(batches):
        for columns in _whole_runs(batches):
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in candidates(*columns)], names=["leader", "node"])

    # One shuffle brings keys and parities together, however many lines share a key.
    found = keys.repartition("key").sortWithinPartitions("key", "node").mapInArrow(compare, "leader long, node long")
    return saved(found.distinct(), "groups")


def _filter_of(nodes: DataFrame) -> tuple[np.ndarray, int]:
    """A bit for each node, at the last bits of its hash, and the number of bits."""
    size = min(FILTER_BITS, 1 << max(15, (16 * nodes.count()).bit_length()))
    place = F.col("node").bitwiseAND(F.lit(size - 1)) + 1
    blocks = nodes.groupBy(F.bitmap_bucket_number(place).alias("block")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    bits = np.zeros((size >> 15, 1 << 12), np.uint8)
    for row in blocks.toLocalIterator():
        bits[row.block - 1] = np.frombuffer(row.bits, np.uint8)
    return bits.reshape(-1), size


def _line_texts(texts: DataFrame, groups: DataFrame) -> DataFrame:
    """Texts of the lines in groups: ``node`` and ``line_text``; a few other lines come as well."""
    bits, size = _filter_of(groups.select("node"))
    shared = texts.sparkSession.sparkContext.broadcast(bits)
    schema = pa.schema([("node", pa.int64()), ("line_text", pa.string())])

    def pick(batches):
        recent, bits = _Recent(), shared.value
        for batch in batches:
            for _, chunk in _chunks(batch.column(0).to_pylist()):
                joined, _, starts, ends = _split(chunk)
                hashes = _hashes(joined, starts, ends)
                place = hashes & (size - 1)
                wanted = np.flatnonzero(bits[place >> 3] >> (place & 7).astype(np.uint8) & 1)
                wanted = wanted[recent.new(hashes[wanted])]
                found = [joined[a:b] for a, b in zip(starts[wanted].tolist(), ends[wanted].tolist())]
                yield pa.RecordBatch.from_arrays([pa.array(hashes[wanted]), pa.array(found, pa.string())], schema=schema)

    return texts.select("text").mapInArrow(pick, "node long, line_text string").dropDuplicates(["node"])


def few_links(nodes: list[int], lines: list[str], percent: int) -> list[tuple[int, int]]:
    """Links that join the similar lines of a small group, for which plain sets are faster than arrays."""
    sets = [{line[k : k + SHINGLE] for k in range(len(line) - SHINGLE + 1)} for line in lines]
    links = []
    group = list(range(len(nodes)))
    for b, other in enumerate(sets):
        for a in range(b):
            if group[a] != group[b]:
                both = len(sets[a] & other)
                if 100 * both >= percent * (len(sets[a]) + len(other) - both):
                    links.append((nodes[a], nodes[b]))
                    group = [group[a] if g == group[b] else g for g in group]
    return links


def _links(texts: DataFrame, lines: DataFrame, percent: int) -> DataFrame:
    """Links that join all similar lines: candidates by bands, then exact comparison within their groups."""
    groups = _groups(lines)
    members = dealt_blocks(groups, GROUP_BLOCK).join(_line_texts(texts, groups), "node")
    members = members.groupBy("leader", "low", "high").agg(F.collect_list(F.struct(
        "node", (F.col("block") != F.col("low")).alias("half"), "line_text")).alias("members")).where("size(members) > 1")

    def compare(batches):
        schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])
        for batch in batches:
            yield from list_batches((link for group in batch.column(0) for link in links_of(group.values)), schema)

    def links_of(group: pa.StructArray) -> list[tuple[int, int]]:
        nodes, half, lines = group.flatten()
        if len(lines) <= SMALL_GROUP:
            return few_links(nodes.to_pylist(), lines.to_pylist(), percent)
        sets = [np.unique(_shingles(_codes(line))) for line in lines.to_pylist()]
        return similar_links(nodes.to_numpy(), sets, half.to_numpy(zero_copy_only=False), percent)

    return members.select("members").mapInArrow(compare, "a long, b long")


def repeated_lines(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Lines of every text that repeat an earlier line, exactly or nearly.

    ``docs`` needs ``doc_id`` and ``text``.  Lines are compared without case;
    those without a letter or digit are layout and always stay.  Two lines are
    linked when their shingle sets overlap in ``percent`` per cent of the union,
    and lines without a whole shingle when they are equal.  The first line of a
    component, by ``doc_id`` and place, stays.

    Returns ``doc_id``, ``n_lines`` (lines compared), ``n_repeated`` and
    ``repeated``, the numbers of the repeated lines, counted from zero, in
    order; one row for each distinct ``doc_id`` and text.  Null and empty texts
    and those without words have no lines to compare.  A null ``doc_id`` comes after all
    others.  Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("version"), "text")
    texts = texts.where("text is not null")
    lines = saved(texts.mapInArrow(_read_lines, "doc_id long, version long, number int, line long, keys array<int>, "
                                   "sign long, sign2 long"), "lines")
    place = F.struct(F.col("doc_id").isNull().alias("late"), "doc_id", "version", "number")
    roots = connected_components(_links(texts, lines, percent)).withColumnRenamed("node", "line")

    # Only lines that occur again or have links can go; all others need no keeper.
    linked = roots.union(roots.select("root", "root").distinct())
    again = lines.groupBy("line").agg(F.min(place).alias("first"), F.count("*").alias("times")).join(linked, "line", "left")
    again = saved(again.where("times > 1 or root is not null").select("line", "first", F.coalesce("root", "line").alias("root")),
                  "again")
    marks = again.join(again.groupBy("root").agg(F.min("first").alias("keeper")), "root").select("line", "keeper")
    judged = lines.select("line", "doc_id", "version", "number").join(marks, "line", "left").withColumn(
        "again", F.col("keeper").isNotNull() & ~place.eqNullSafe(F.col("keeper")))
    found = judged.groupBy("doc_id", "version").agg(
        F.collect_set("number").alias("numbers"), F.collect_set(F.when(F.col("again"), F.col("number"))).alias("repeated"))
    return found.select("doc_id", "version", F.size("numbers").cast("long").alias("n_lines"),
                        F.size("repeated").cast("long").alias("n_repeated"), F.array_sort("repeated").alias("repeated"))


def drop_repeated_lines(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Documents without the lines that :func:`repeated_lines` finds, in the columns of ``docs``.

    A document that has no words left, or had none, is dropped.  Repeated rows
    stay repeated: they are one document to this operator.
    """
    # Lines without words are no reason to keep a document.
    found = repeated_lines(docs, percent).where("n_repeated < n_lines")
    found = found.select(F.struct(F.col("doc_id"), "version").alias("_row"), F.col("repeated").alias("_repeated"))
    row = F.struct(docs["doc_id"].cast("long").alias("doc_id"), F.xxhash64(docs["text"]).alias("version"))
    marked = docs.join(found, row.eqNullSafe(found["_row"]))
    kept = F.array_join(F.filter(F.split("text", "\n", -1), lambda line, k: ~F.array_contains("_repeated", k)), "\n")
    text = F.when(F.size("_repeated") == 0, F.col("text")).otherwise(kept)
    return marked.withColumn("text", text).select(*docs.columns)
