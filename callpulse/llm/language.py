"""Language of texts: first the family, then the language within it.

Linear support vector machines read the frequencies of byte triples.  One tells
the families apart; within a family, one machine for each pair of languages
votes, so that close relatives are separated by what differs between those two
alone.
"""

from __future__ import annotations

import zlib
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .text import as_bytes, byte_column, list_batches

# Families of ISO 639-1 codes; a code that is not listed is a family of its own.
FAMILIES = {
    "germanic": "af da de en fy is lb nb nl nn no sv".split(),
    "romance": "ca es fr gl it oc pt ro".split(),
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk".split(),
    "uralic": "et fi hu".split(),
    "turkic": "az kk ky tr uz".split(),
    "indic": "bn gu hi mr ne pa ur".split(),
}
FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes}

CELLS = 1 << 13
UNKNOWN = "und"


def triples(text: bytes) -> np.ndarray:
    """Cell of each run of three bytes; what is neither letter nor mark counts as one space."""
    data = as_bytes(text)
    letter = (data >= 128) | ((data >= 97) & (data <= 122))
    keep = letter.copy()
    keep[1:] |= letter[:-1]
    data = np.where(letter, data, 32)[keep].astype(np.uint32)
    data = np.concatenate(([32], data, [32])).astype(np.uint32)
    joined = (data[:-2] << np.uint32(16)) | (data[1:-1] << np.uint32(8)) | data[2:]
    return ((joined * np.uint32(2654435761)) >> np.uint32(32 - CELLS.bit_length() + 1)).astype(np.int64)


def frequencies(cells: np.ndarray) -> np.ndarray:
    """Square roots of relative frequencies: a vector of length one."""
    counts = np.bincount(cells, minlength=CELLS)
    return np.sqrt(counts / max(1, counts.sum())).astype(np.float32)


def train_machine(rows: np.ndarray, positive: np.ndarray, rounds: int = 300, slack: float = 100.0) -> np.ndarray:
    """Weights and bias of a linear SVM with squared hinge loss, by accelerated gradient steps."""
    rows = np.hstack([rows, np.ones((len(rows), 1), np.float32)])
    sign = np.where(positive, 1, -1).astype(np.float32)
    share = np.where(positive, 0.5 / positive.sum(), 0.5 / (~positive).sum()).astype(np.float32)
    step = 1 / (1 + 4 * slack)
    weights = ahead = np.zeros(rows.shape[1], np.float32)
    for k in range(rounds):
        loss = np.maximum(0, 1 - sign * (rows @ ahead))
        found = ahead - step * (ahead - 2 * slack * (rows.T @ (share * sign * loss)))
        ahead = found + k / (k + 3) * (found - weights)
        weights = found
    return weights


class LanguageModel:
    """Machines for families (each against the rest) and for pairs of languages in a family."""

    def __init__(self, rows: np.ndarray, languages: list[str]):
        names = np.array(languages)
        family = np.array([FAMILY_OF.get(name, name) for name in languages])
        self.families = sorted(set(family.tolist()))
        self.members = {f: sorted(set(names[family == f].tolist())) for f in self.families}
        machines = []
        if len(self.families) > 1:
            machines = [train_machine(rows, family == f) for f in self.families]
        self.pairs = [pair for f in self.families for pair in combinations(self.members[f], 2)]
        for one, other in self.pairs:
            chosen = (names == one) | (names == other)
            machines.append(train_machine(rows[chosen], names[chosen] == one))
        self.weights = np.array(machines, np.float32).reshape(-1, CELLS + 1)

    def predict(self, vector: np.ndarray) -> tuple[str, float]:
        """Language and a score from 0 to 1: how clearly the closest decision on the way went."""
        if not self.families:
            return UNKNOWN, 0.0
        margins = self.weights[:, :-1] @ vector + self.weights[:, -1]
        count = len(self.families) if len(self.families) > 1 else 0
        best = int(np.argmax(margins[:count])) if count else 0
        clear = [margins[best]] if count else []
        members = self.members[self.families[best]]
        votes = dict.fromkeys(members, 0.0)
        for (one, other), margin in zip(self.pairs, margins[count:]):
            if one in votes:
                # Whole votes decide; margins below one settle ties.
                votes[one if margin > 0 else other] += 1 + min(abs(margin), 10) / 1000
        winner = max(members, key=votes.__getitem__)
        clear += [abs(m) for pair, m in zip(self.pairs, margins[count:]) if winner in pair]
        return winner, float(1 / (1 + np.exp(-3 * min(clear, default=1.0))))


def _rows(docs: DataFrame, column: str, use, schema: pa.Schema, ddl: str) -> DataFrame:
    """Apply ``use`` to the value of ``column`` and the lower-case text of each row."""
    def run(batches):
        for batch in batches:
            lowered = pc.utf8_lower(batch.column(1))
            known = pc.match_substring_regex(lowered, r"\p{L}").to_pylist()
            texts = byte_column(batch.set_column(1, "text", lowered), "text")
            yield from list_batches((use(key, text if letter else None) for key, text, letter in
                                     zip(batch.column(0).to_pylist(), texts, known)), schema, 500)

    return docs.select(column, "text").mapInArrow(run, ddl)


def train(docs: DataFrame, sample_per_language: int = 600) -> LanguageModel:
    """Learn from ``text`` and ``lang``; rows without a language or a letter don't count.

    At most about ``sample_per_language`` rows of each language are used,
    chosen by a hash of the text, so a corpus of any size gives a model of
    bounded cost.  No usable rows give a model that answers ``und``.
    """
    labelled = docs.where("lang is not null and text is not null")
    counts = labelled.groupBy("lang").count()
    part = F.pmod(F.xxhash64("text", F.lit(7)), F.lit(1 << 20)) * F.col("count") < sample_per_language * (1 << 20)
    sample = labelled.select("lang", "text").join(F.broadcast(counts), "lang").where(part)
    schema = pa.schema([("lang", pa.string()), ("vector", pa.binary())])

    def vector(language, text):
        # Most cells are empty, so that little of a vector travels.
        return language, zlib.compress(frequencies(triples(text)).astype(np.float16).tobytes()) if text else None

    found = _rows(sample, "lang", vector, schema, "lang string, vector binary").where("vector is not null")
    found = found.orderBy("lang", "vector").collect()
    rows = np.zeros((len(found), CELLS), np.float32)
    for row, one in zip(rows, found):
        row[:] = np.frombuffer(zlib.decompress(one.vector), np.float16)
    return LanguageModel(rows, [r.lang for r in found])


def predict_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Language of every whole text: ``doc_id``, ``lang_pred`` and ``score`` (0 to 1).

    ``docs`` needs ``doc_id`` and ``text``; one row per input row.  A text that
    is null, empty or without a letter is ``und`` with score 0.  Other columns
    are ignored, ``lang`` too.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = pa.schema([("doc_id", pa.int64()), ("lang_pred", pa.string()), ("score", pa.float64())])

    def predict(doc_id, text):
        return doc_id, *(shared.value.predict(frequencies(triples(text))) if text else (UNKNOWN, 0.0))

    return _rows(docs.withColumn("doc_id", F.col("doc_id").cast("long")), "doc_id", predict, schema,
                 "doc_id long, lang_pred string, score double")


def in_test_fold() -> Column:
    """True for the third of documents, by a checksum of ``doc_id``, that no model learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
