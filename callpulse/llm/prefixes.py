"""Trie of the turn sequences that conversations start with.

Every distinct sequence of a conversation's first ``d`` turns is a node of depth
``d``.  The trie says which starts are shared, and what sharing them saves.

1. A conversation becomes its path: 16 bytes for each turn.  Equal paths are one.
2. Paths are sorted.  The start that two neighbours share is an edge between them.
   Union-find takes the edges of a block, deepest first; each merge makes or
   widens the branching node at that depth, and the nodes between it and the next
   one below are complete.
3. Only nodes on a path at the edge of a block can go on in other blocks.  This
   contracted forest, two paths for each block, is merged across the boundaries
   by the same sums as a merge within a block.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import saved
from .text import list_batches

KEY = 16

# Paths and turns that one block holds in memory.
BLOCK_PATHS = 50_000
BLOCK_TURNS = 1_000_000

# Conversation ids that are joined to one text before hashing.
ID_RANGE = 4096

NO_ENDS = hashlib.sha256().hexdigest()

_NODES = pa.schema([
    ("block", pa.int64()), ("node", pa.binary()), ("above", pa.binary()), ("depth", pa.int64()),
    ("conv_id", pa.int64()), ("parent_conv_id", pa.int64()), ("n_convs", pa.int64()), ("n_children", pa.int64()),
    ("n_leaves", pa.int64()), ("gain", pa.int64()), ("chars_above", pa.int64()), ("ends_sha256", pa.string()),
    ("at_start", pa.bool_()), ("first", pa.binary()), ("first_chars", pa.list_(pa.int64())), ("last", pa.binary())])
_NODE_COLUMNS = ("block long, node binary, above binary, depth long, conv_id long, parent_conv_id long, n_convs long, "
                 "n_children long, n_leaves long, gain long, chars_above long, ends_sha256 string, at_start boolean, "
                 "first binary, first_chars array<long>, last binary")


def shared_turns(a: bytes, b: bytes) -> int:
    """Number of turns that two paths have in common from the start."""
    low, high = 0, min(len(a), len(b)) // KEY
    while low < high:
        middle = (low + high + 1) // 2
        if a[: KEY * middle] == b[: KEY * middle]:
            low = middle
        else:
            high = middle - 1
    return low


def _names(path: bytes) -> list[bytes]:
    """A name for each start of a path, equal in every block; the empty start comes first."""
    running = hashlib.md5()
    names = [running.digest()]
    for at in range(0, len(path), KEY):
        running.update(path[at : at + KEY])
        names.append(running.copy().digest())
    return names


def block_nodes(block: int, paths: list[tuple]) -> Iterator[tuple]:
    """Nodes of sorted distinct paths, each given as (path, characters by turn, least conversation, number, ends)."""
    size = len(paths)
    chars = [list(accumulate(row[1], initial=0)) for row in paths]
    shared = [0] + [shared_turns(paths[k - 1][0], paths[k][0]) for k in range(1, size)]
    above = list(range(size))

    # A component covers neighbouring paths.  These describe its shallowest node so far.
    first, last = list(range(size)), list(range(size))
    depth = [len(row[0]) // KEY for row in paths]
    conv, members = [row[2] for row in paths], [row[3] for row in paths]
    ends = [row[4] for row in paths]
    children, leaves = [0] * size, [1] * size
    gain = [(n - 1) * total[-1] for n, total in zip(members, chars)]
    node = list(range(size))
    known: list[tuple] = [()] * size
    done = []

    def find(k: int) -> int:
        while above[k] != k:
            above[k] = above[above[k]]
            k = above[k]
        return k

    def complete(k: int, to: int, parent: int) -> None:
        """Finish the nodes of a component that lie deeper than ``to``, where ``parent`` is."""
        known[node[k]] = (conv[k], first[k], last[k])
        done.append((first[k], last[k], to + 1, depth[k], conv[k], members[k], children[k], leaves[k], gain[k], ends[k],
                     parent))

    for edge in sorted(range(1, size), key=lambda k: -shared[k]):
        at = shared[edge]
        left, right = find(edge - 1), find(edge)
        if depth[left] > at:
            complete(left, at, len(known))
            node[left], depth[left], children[left], ends[left] = len(known), at, 1, NO_ENDS
            known.append(())
        complete(right, at, node[left])
        above[right] = left
        last[left] = last[right]
        conv[left] = min(conv[left], conv[right])
        members[left] += members[right]
        children[left] += 1
        leaves[left] += leaves[right] - (len(paths[edge - 1][0]) == KEY * at)
        gain[left] += gain[right] + chars[edge][at]
    complete(find(0), -1, len(known))
    known.append((None, 1, 0))

    edges = {0: _names(paths[0][0]), size - 1: _names(paths[-1][0])}

    def name(start: int, end: int, at: int) -> bytes | None:
        """Name of a node that may go on in another block."""
        return edges[0][at] if start == 0 else edges[size - 1][at] if end == size - 1 else None

    for start, end, top, bottom, least, n, kids, tips, sum_, hashed, parent in done:
        upper = known[parent]
        for at in range(top, bottom + 1):
            before = chars[start][at - 1] if at else 0
            own = name(start, end, at)
            up = None if not at else name(start, end, at - 1) if at > top else name(upper[1], upper[2], at - 1)
            root = at == 0
            yield (block, own, up, at, least, least if at > top else upper[0], n, kids if at == bottom else 1, tips,
                   sum_ if own else sum_ - (n - 1) * before, before, hashed if at == bottom else NO_ENDS, start == 0,
                   paths[0][0] if root else None, chars[0] if root else None, paths[-1][0] if root else None)


def _forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes of a sorted partition (path, chars, conv_id, n_convs, ids), a block at a time."""
    def distinct():
        path, row, running = None, None, None
        for batch in batches:
            for new, chars, conv_id, n, ids in zip(*(column.to_pylist() for column in batch.columns)):
                if new == path:
                    running.update(b"," + ids.encode())
                    row = (path, row[1], min(row[2], conv_id), row[3] + n)
                    continue
                if row:
                    yield *row, running.hexdigest()
                path, row, running = new, (new, chars, conv_id, n), hashlib.sha256(ids.encode())
        if row:
            yield *row, running.hexdigest()

    def nodes():
        block, kept, turns = TaskContext.get().partitionId() << 32, [], 0
        for row in distinct():
            kept.append(row)
            turns += len(row[1])
            if len(kept) == BLOCK_PATHS or turns >= BLOCK_TURNS:
                yield from block_nodes(block, kept)
                block, kept, turns = block + 1, [], 0
        if kept:
            yield from block_nodes(block, kept)

    return list_batches(nodes(), _NODES)


def _boundaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What the first path of each block shares with the last one of the block before, from blocks in order."""
    schema = pa.schema([("block", pa.int64()), ("shared", pa.int64()), ("shared_chars", pa.int64()), ("ended", pa.int64())])

    def edges():
        before = None
        for batch in batches:
            for block, first, chars, last in zip(*(column.to_pylist() for column in batch.columns)):
                at = -1 if before is None else shared_turns(before, first)
                yield block, at, chars[max(at, 0)], int(before is not None and len(before) == KEY * at)
                before = last

    return list_batches(edges(), schema)


def _paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """One row for each conversation: ``conv_id``, ``path`` and the characters of each turn."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn = F.struct("turn", F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)).alias("key"),
                    F.length(text).alias("chars"))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), turn.alias("at"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id")),
                                allowMissingColumns=True)
    grouped = rows.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("at")).alias("turns"))
    return grouped.select("conv_id", F.unhex(F.array_join("turns.key", "")).alias("path"),
                          F.col("turns.chars").alias("chars"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Nodes of the trie of conversation starts.

    ``turns`` needs ``conv_id`` (whole number), ``turn``, ``role`` and ``text``; a
    null role or text counts as empty.  Turns are ordered by ``turn``, null first;
    those that tie, repeated rows too, all count, in an order that depends on
    their content alone.  Conversations without turns belong to the root; they are
    named by ``conv_id`` in ``conversations``.  Rows without ``conv_id`` are left
    out, other columns ignored, and no conversations give no nodes.

    Returns one row for each node, from the root without text at ``depth`` 0:
    ``conv_id``, the least conversation that starts with it; ``parent_conv_id``,
    that of its parent; ``n_convs``; ``n_children``; ``n_leaves``, nodes without
    children in its subtree; ``saved_tokens``, for all nodes of the subtree the
    characters of the last turn for every conversation but one; ``ends_sha256``,
    the hash of the conversations that end there, ascending, joined by commas.

    A path takes 16 bytes for each turn and stands in one row.
    """
    paths = _paths(turns, conversations)
    # Copies of a conversation are joined in ranges of ids, so that none of these rows is long.
    copies = saved(paths.groupBy("path", F.expr("conv_id div %d" % ID_RANGE).alias("range")).agg(
        F.first("chars").alias("chars"), F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"),
        F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids")), "paths")
    nodes = saved(copies.repartitionByRange("path", "range").sortWithinPartitions("path", "range")
                  .select("path", "chars", "conv_id", "n_convs", "ids").mapInArrow(_forest, _NODE_COLUMNS), "nodes")

    edges = (nodes.where("depth = 0").select("block", "first", "first_chars", "last").repartition(1)
             .sortWithinPartitions("block")
             .mapInArrow(_boundaries, "block long, shared long, shared_chars long, ended long"))
    parts = nodes.where("node is not null").join(F.broadcast(edges), "block").withColumn(
        "goes_on", F.col("at_start") & (F.col("depth") <= F.col("shared")))
    merged = saved(parts.groupBy("node").agg(
        F.first("above").alias("above"), F.first("depth").alias("depth"), F.min("conv_id").alias("conv_id"),
        F.sum("n_convs").alias("n_convs"),
        F.sum(F.expr("n_children - int(goes_on and shared > depth)")).alias("n_children"),
        F.sum(F.expr("n_leaves - if(goes_on, ended, 0)")).alias("n_leaves"),
        (F.sum(F.expr("gain + if(goes_on, shared_chars, 0)")) - (F.sum("n_convs") - 1) * F.first("chars_above"))
        .alias("saved_tokens"),
        F.coalesce(F.max(F.when(F.col("ends_sha256") != NO_ENDS, F.col("ends_sha256"))), F.lit(NO_ENDS))
        .alias("ends_sha256")), "merged")

    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    names = merged.select(F.col("node").alias("above"), F.col("conv_id").alias("parent"))
    inner = nodes.where("node is null").withColumnRenamed("gain", "saved_tokens")
    # A node that goes on in many blocks has many children; each block looks up its own.
    by_block = nodes.where("node is not null").select("block", F.col("node").alias("above")).join(names, "above")
    return (merged.join(names, "above", "left").withColumn("parent_conv_id", F.col("parent")).select(columns)
            .unionByName(inner.where("above is null").select(columns))
            .unionByName(inner.where("above is not null").join(by_block, ["block", "above"])
                         .withColumn("parent_conv_id", F.col("parent")).select(columns)))
