"""Byte-level BPE encoding and decoding with a lazily built transducer.

A text's encoding has one useful property: each of its prefixes ends in exactly
one token that fits the token before it, where two tokens fit when merging
their joined bytes gives them back.  So a machine can read bytes one by one.
Its state is the longest run of bytes read last that can begin or be a token;
the state names all tokens that may end here, and the token chosen at the place
where each of them would begin decides between them.  A token is thus settled
as soon as no longer one can take its place, at most one token's length later.
States, transitions and verdicts on pairs are worked out when first met and
looked up from then on.

Decoding joins the tokens' bytes and runs them through an incremental UTF-8
decoder, which holds back a character until its last byte has come.
"""

from __future__ import annotations

import base64
import codecs
import hashlib
import re
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .text import list_batches

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# What a worker remembers at most; beyond that it starts to learn anew.
MAX_PAIRS = 1_000_000
MAX_WORDS = 800_000
DECODE_STEP = 1 << 16

_AFTER_SPACE = re.compile(r"\s ").search


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a rank file: base64 and a number on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Tokenizer:
    """Encodes texts by the ranks of a byte-level BPE vocabulary, and decodes them."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        self.split = regex.compile(pattern).findall
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.begins = {token[:k] for token in ranks for k in range(len(token) + 1)}
        self.states = [b""]
        self.numbers = {b"": 0}
        self.moves: dict[int, int] = {}
        self.endings: list[list[tuple[int, int]]] = [[]]
        self.pairs: dict[tuple[int, int], bool] = {}
        self.words: dict[str, bytes] = {}

    def merge(self, piece: bytes) -> list[bytes]:
        """Plain BPE: join the adjacent pair of lowest rank until none is known."""
        parts = [piece[k : k + 1] for k in range(len(piece))]
        while len(parts) > 1:
            found = [self.ranks.get(a + b, len(self.ranks) + 1) for a, b in zip(parts, parts[1:])]
            best = min(found)
            if best > len(self.ranks):
                break
            at = found.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _fit(self, left: int, right: int) -> bool:
        if len(self.pairs) > MAX_PAIRS:
            self.pairs.clear()
        tokens = [self.tokens[rank] for rank in (left, right) if rank >= 0]
        found = self.pairs[left, right] = self.merge(b"".join(tokens)) == tokens
        return found

    def _move(self, state: int, byte: int) -> int:
        """Build the transition of a state on a byte, and the state it leads to if that is new."""
        read = self.states[state] + bytes((byte,))
        while read not in self.begins:
            read = read[1:]
        if read not in self.numbers:
            self.numbers[read] = len(self.states)
            self.states.append(read)
            ends = (read[k:] for k in range(len(read)))
            self.endings.append([(self.ranks[end], len(end)) for end in ends if end in self.ranks])
        number = self.moves[state << 8 | byte] = self.numbers[read]
        return number

    def encode_piece(self, piece: bytes) -> list[int]:
        """Ids of one piece of text that is encoded by itself."""
        whole = self.ranks.get(piece)
        if whole is not None:
            return [whole]
        moves, pairs, endings = self.moves, self.pairs, self.endings
        chosen = [-1]
        lengths = [0]
        state = 0
        for at, byte in enumerate(piece, 1):
            state = moves.get(state << 8 | byte) or self._move(state, byte)
            for token, length in endings[state]:
                before = chosen[at - length]
                fits = pairs.get((before, token))
                if fits or fits is None and self._fit(before, token):
                    break
            chosen.append(token)
            lengths.append(length)
        ids = []
        at = len(piece)
        while at:
            ids.append(chosen[at])
            at -= lengths[at]
        return ids[::-1]

    def _learn(self, word: str) -> bytes:
        pieces = [word] if word[1:].isalpha() and word[0] == " " else self.split(word)
        if len(self.words) > MAX_WORDS:
            self.words.clear()
        if len(pieces) == 1:
            found = array("i", self.encode_piece(word.encode())).tobytes()
        else:
            found = b"".join([self.words.get(piece) or self._learn(piece) for piece in pieces])
        self.words[word] = found
        return found

    def encode(self, text: str) -> np.ndarray:
        """Ids of a whole text.

        No piece of the split pattern reaches across a space that follows
        anything but white space, so texts are taken apart there and each such
        word is encoded once.
        """
        if _AFTER_SPACE(text):
            words = self.split(text)
        else:
            head, *words = text.split(" ")
            words = [head, *[" " + word for word in words]]
        known, learn = self.words.get, self._learn
        return np.frombuffer(b"".join([known(word) or learn(word) for word in words]), np.int32)

    def decode(self, ids: Iterable[np.ndarray]) -> Iterator[str]:
        """Text of a stream of ids, piece by piece; a character comes with its last byte."""
        decoder = codecs.getincrementaldecoder("utf-8")("replace")
        for part in ids:
            yield decoder.decode(b"".join(map(self.tokens.__getitem__, part.tolist())))
        yield decoder.decode(b"", True)


_ready: dict[int, Tokenizer] = {}


def _tokenizer(shared) -> Tokenizer:
    """The worker's tokenizer, kept between tasks with what it has learned."""
    if shared.id not in _ready:
        _ready.clear()
        _ready[shared.id] = Tokenizer(*shared.value)
    return _ready[shared.id]


class _Shared:
    """A broadcast vocabulary and a key for it."""

    def __init__(self, spark, ranks: dict[bytes, int], pattern: str):
        self.data = spark.sparkContext.broadcast((ranks, pattern))
        self.id = hash((frozenset(ranks.items()), pattern))

    @property
    def value(self):
        return self.data.value


def encode_documents(docs: DataFrame, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Token ids of every text: ``doc_id`` and ``tokens``, an array of whole numbers.

    ``docs`` needs ``doc_id`` and ``text``.  Null and empty texts have no
    tokens; each input row gives one row; other columns are ignored.
    """
    shared = _Shared(docs.sparkSession, ranks, pattern)
    schema = pa.schema([("doc_id", pa.int64()), ("tokens", pa.list_(pa.int32()))])

    def run(batches):
        tokenizer = _tokenizer(shared)
        for batch in batches:
            rows = zip(batch.column(0).to_pylist(), batch.column(1))
            yield from list_batches(((i, tokenizer.encode(t.as_py() or "")) for i, t in rows), schema, 500)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, tokens array<int>")


def decode_documents(encoded: DataFrame, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Texts of token arrays: ``doc_id`` and ``text``.

    Null and empty arrays give an empty text; bytes that are not UTF-8 become U+FFFD.
    """
    shared = _Shared(encoded.sparkSession, ranks, pattern)
    schema = pa.schema([("doc_id", pa.int64()), ("text", pa.string())])

    def run(batches):
        tokenizer = _tokenizer(shared)
        for batch in batches:
            rows = zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())
            yield from list_batches(((i, "".join(tokenizer.decode([np.array(t or [], int)]))) for i, t in rows),
                                    schema, 500)

    return encoded.select(F.col("doc_id").cast("long").alias("doc_id"), "tokens").mapInArrow(
        run, "doc_id long, text string")


def round_trip(docs: DataFrame, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Encode every text and decode the ids again, keeping digests of both.

    Returns one row per input row: ``doc_id``, ``n_tokens``, ``ids_sha256`` (of
    the decimal ids joined by commas) and ``decoded_sha256`` (of the decoded
    UTF-8 bytes).  Null counts as empty.
    """
    shared = _Shared(docs.sparkSession, ranks, pattern)
    schema = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("ids_sha256", pa.string()),
                        ("decoded_sha256", pa.string())])

    def run(batches):
        tokenizer = _tokenizer(shared)
        names = [str(k) for k in range(max(tokenizer.tokens, default=0) + 1)]

        def digests(doc_id, text):
            ids = tokenizer.encode(text or "")
            listed, decoded = hashlib.sha256(), hashlib.sha256()
            parts = [ids[k : k + DECODE_STEP] for k in range(0, len(ids), DECODE_STEP)]
            for k, part in enumerate(parts):
                listed.update((("," if k else "") + ",".join(map(names.__getitem__, part.tolist()))).encode())
            for piece in tokenizer.decode(parts):
                decoded.update(piece.encode())
            return doc_id, len(ids), listed.hexdigest(), decoded.hexdigest()

        for batch in batches:
            rows = zip(batch.column(0).to_pylist(), batch.column(1))
            yield from list_batches((digests(i, t.as_py()) for i, t in rows), schema)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
