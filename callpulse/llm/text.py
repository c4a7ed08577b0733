"""Word positions and 64-bit hashes of one text, computed with numpy.

A word is a run of bytes other than space and tab to carriage return.  These
are all one-byte characters, so working on UTF-8 bytes splits exactly where
working on characters would.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_rng = np.random.default_rng(20240817)
_BYTE_CODES = _rng.integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 2**64)

LOWER_ASCII = np.arange(256, dtype=np.uint8)
LOWER_ASCII[65:91] += 32
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True

_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, size: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < size:
        table = np.full(max(size, 1 << 16), base, dtype=np.uint64)
        table[0] = 1
        table = _powers[base] = np.multiply.accumulate(table)
    return table


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def as_bytes(text: bytes | None) -> np.ndarray:
    return np.frombuffer(text or b"", dtype=np.uint8)


def spans(inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of True."""
    edges = np.flatnonzero(np.diff(np.concatenate(([0], inside.view(np.int8), [0]))))
    return edges[::2], edges[1::2]


def word_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return spans(~_SPACE[data])


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Running polynomial sums, from which :func:`span_hashes` takes any span."""
    out = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_CODES[data] * _power_table(_BASE, len(data))[: len(data)], out=out[1:])
    return out


def span_hashes(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Equal byte strings get equal hashes, wherever they stand and in whichever text."""
    return mix((prefix[ends] - prefix[starts]) * _power_table(_BASE_INVERSE, len(prefix))[starts])


def word_hashes(data: np.ndarray) -> np.ndarray:
    return span_hashes(prefix_hashes(data), *word_spans(data))


def ngram_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` words, in order; empty when there are fewer words."""
    count = len(words) - size + 1
    if count <= 0:
        return words[:0]
    out = words[:count]
    for k in range(1, size):
        out = mix(out * np.uint64(0xD6E8FEB86659FD93) + words[k : k + count])
    return out


def shingle_set(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct n-grams; a text of fewer words counts as one n-gram, no words as none."""
    if 0 < len(words) < size:
        return ngram_hashes(words, len(words))
    return np.unique(ngram_hashes(words, size))


def byte_column(batch: pa.RecordBatch, name: str) -> list[bytes | None]:
    """A string column as UTF-8 bytes."""
    column = batch.column(batch.schema.get_field_index(name))
    kind = pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()
    return column.cast(kind).to_pylist()


def signed(values: np.ndarray) -> np.ndarray:
    """Hashes as Spark's bigint."""
    return values.view(np.int64)


def list_batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 2000) -> Iterator[pa.RecordBatch]:
    """Rows gathered into record batches."""
    kept: list[tuple] = []
    for row in rows:
        kept.append(row)
        if len(kept) == size:
            yield _batch(kept, schema)
            kept = []
    if kept:
        yield _batch(kept, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(column, type=field.type) for column, field in zip(zip(*rows), schema)], schema=schema
    )
