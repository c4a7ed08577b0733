"""Line-first cleaning: drop bad lines, then documents that lose too much.

Each line is judged by rules on its punctuation, its layout and its wording.
What is left of the text must still be most of it; otherwise the document goes.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .text import as_bytes, byte_column, list_batches, ngram_hashes, prefix_hashes, span_hashes, word_spans

WINDOW_WORDS = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True

# Marks that end a sentence or a heading that introduces one, before closing quotes and brackets.
_SENTENCE = re.compile(r"[.!?:;…。！？؟।][\"'»”’)\]]*(\s|$)")
# Separators of menus and link bars.
_MENU = re.compile(r"\s[|»›·•>/]\s|\s[|»›]\s*$|^\s*[|»›]")
# Wording that belongs to a site and not to a text.
_BOILERPLATE = re.compile(
    r"\b(cookie policy|accept (all )?cookies|uses cookies|privacy policy|terms of (use|service)|all rights reserved"
    r"|enable javascript|subscribe to our|sign up for our|click here|log ?in|read more|share this|follow us"
    r"|skip to (main )?content|back to top|lorem ipsum)\b", re.IGNORECASE)


def line_fault(line: str, seen: bool = False, max_symbol_percent: int = 10, short_line_words: int = 10) -> str | None:
    """Why a line fails, or None: ``symbols``, ``repeated``, ``menu``, ``boilerplate``,
    ``shouting`` or ``punctuation`` (a line of some length without the end of a sentence).
    """
    words = line.split()
    marks = sum(map(line.count, "#*$%&|<>{}~^"))
    if 100 * marks > max_symbol_percent * len(line.strip()):
        return "symbols"
    if seen:
        return "repeated"
    if len(_MENU.findall(line)) >= 2:
        return "menu"
    if len(words) <= 3 * short_line_words and _BOILERPLATE.search(line):
        return "boilerplate"
    if len(words) > 3 and line.count("!") * 4 > len(words) and line.upper() == line:
        return "shouting"
    if len(words) > short_line_words and not _SENTENCE.search(line):
        return "punctuation"
    return None


def repeated_words(words: np.ndarray, window: int = WINDOW_WORDS) -> int:
    """Words inside runs of ``window`` words that occur twice or more, the first included."""
    runs = ngram_hashes(words, window)
    if len(runs) < 2:
        return 0
    order = np.argsort(runs)
    same = runs[order[1:]] == runs[order[:-1]]
    if not same.any():
        return 0
    change = np.zeros(len(words) + 1, np.int64)
    twice = np.zeros(len(runs), bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    starts = np.flatnonzero(twice)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + window, -1)
    return int((np.cumsum(change) > 0).sum())


def clean_lines(docs: DataFrame, max_loss_percent: int = 30) -> DataFrame:
    """Measure every text, clean it line by line and decide whether to keep it.

    ``docs`` needs ``doc_id`` and ``text``.  Returns one row per input row:
    ``doc_id``; the counts ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines`` and ``n_repeat_words``; ``base_failed`` (fewer than 20
    words, or over 30 per cent of them in repeated runs of 8); ``kept``;
    ``lost_percent`` (part of the words on failed lines); and ``clean_text``,
    the text without those lines.  A text is kept when it passes the base and
    loses at most ``max_loss_percent``.  Null, empty and blank texts have
    counts of zero and are not kept.  Other columns are ignored.
    """
    schema = pa.schema([
        ("doc_id", pa.int64()), ("n_words", pa.int64()), ("word_chars", pa.int64()), ("n_symbols", pa.int64()),
        ("n_dup_lines", pa.int64()), ("n_repeat_words", pa.int64()), ("base_failed", pa.bool_()),
        ("kept", pa.bool_()), ("lost_percent", pa.float64()), ("clean_text", pa.string())])

    def judge(doc_id, text):
        data = as_bytes(text)
        starts, ends = word_spans(data)
        characters = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
        repeats = repeated_words(span_hashes(prefix_hashes(data), starts, ends))
        seen: set[bytes] = set()
        good, lost, repeated = [], 0, 0
        for line in (text or b"").split(b"\n"):
            words = len(line.split())
            if not words:
                good.append(line)
                continue
            again = line in seen
            repeated += again
            seen.add(line)
            if line_fault(line.decode("utf-8", "replace"), again):
                lost += words
            else:
                good.append(line)
        size = len(starts)
        failed = size < MIN_WORDS or 100 * repeats > MAX_REPEAT_PERCENT * size
        return (doc_id, size, int((characters[ends] - characters[starts]).sum()), int(_SYMBOL[data].sum()), repeated,
                repeats, failed, not failed and 100 * lost <= max_loss_percent * size,
                100.0 * lost / size if size else 0.0, b"\n".join(good))

    def run(batches):
        for batch in batches:
            yield from list_batches(map(judge, batch.column(0).to_pylist(), byte_column(batch, "text")), schema, 1000)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
             "base_failed boolean, kept boolean, lost_percent double, clean_text string")
