"""Spelling variants: words one letter apart, where one of them is much more common.

A word is cut into chunks.  One inserted, deleted or replaced letter leaves all
chunks but one as they are, and moves those behind it by one place at most.  So
each word is looked up under its chunks, and every word of equal length or one
letter less under its own grams at the places where these chunks would stand.

Half of a word is too common a key: pairs under it grow with the square of the
vocabulary.  So the half that holds the change is cut in two again, and a key
joins the unchanged half to the unchanged quarter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .storage import saved

LEAST_LENGTH = 7
CHUNKS = 4

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def word_counts(docs: DataFrame, least_length: int = LEAST_LENGTH) -> DataFrame:
    """Words of all texts, A-Z in lower case, and how often each occurs: ``word`` and ``n``.

    A word is a whole run of letters from A-Z, a-z and U+00C0 to U+00FF with at
    least ``least_length`` of them.
    """
    run = F.lit("[A-Za-zÀ-ÿ]{%d,}" % least_length)
    words = docs.select(F.explode(F.regexp_extract_all("text", run, F.lit(0))).alias("word"))
    # Counted as written first, which leaves few words to lower.
    words = words.groupBy("word").agg(F.count("*").alias("n"))
    return words.groupBy(F.translate("word", _UPPER, _UPPER.lower()).alias("word")).agg(F.sum("n").alias("n"))


def _keys(length: Column, missing: int) -> Column:
    """For each chunk: its number, end, and the hash of a word of ``length`` letters without it.

    ``missing`` letters of the chunk are not in the word, so what stands behind it has moved.
    """
    def key(chunk: int) -> Column:
        start, end = F.floor(length * chunk / CHUNKS), F.floor(length * (chunk + 1) / CHUNKS)
        before = F.substring(F.col("word"), F.lit(1), start.cast("int"))
        behind = F.substring(F.col("word"), (end + 1 - missing).cast("int"), length.cast("int"))
        return F.struct(F.xxhash64(length.cast("int"), F.lit(chunk), before, behind).alias("key"), end.cast("int").alias("end"))

    return F.array(*[key(chunk) for chunk in range(CHUNKS)])


def near_words(words: DataFrame) -> DataFrame:
    """Pairs of distinct words that differ by exactly one letter, in both directions.

    ``words`` has distinct values of ``word``, each of at least ``CHUNKS`` letters, and ``n``.
    Returns ``word``, ``near`` and ``near_n``.
    """
    length = F.length("word")
    chunks = words.select("word", "n", F.explode(_keys(length, 0)).alias("at")).select(
        F.col("word").alias("long"), F.col("n").alias("long_n"), "at.key", "at.end")
    grams = words.select("word", "n", F.explode(F.concat(_keys(length, 0), _keys(length + 1, 1))).alias("at")).select(
        F.col("word").alias("short"), F.col("n").alias("short_n"), "at.key")
    # Of several chunks that can hold the change, the one with the first difference counts.
    found = chunks.join(grams, "key").where(
        (F.col("long") != F.col("short"))
        & (F.substring(F.col("long"), F.lit(1), F.col("end")) != F.substring(F.col("short"), F.lit(1), F.col("end")))
        & (F.levenshtein("long", "short", 1) == 1))
    one = F.struct(F.col("long").alias("word"), F.col("short").alias("near"), F.col("short_n").alias("near_n"))
    other = F.struct(F.col("short").alias("word"), F.col("long").alias("near"), F.col("long_n").alias("near_n"))
    # Words of equal length meet twice, once from each side.
    both = F.when(F.length("long") == F.length("short"), F.array(one)).otherwise(F.array(one, other))
    return found.select(F.explode(both).alias("pair")).select("pair.*")


def _roots(links: DataFrame) -> DataFrame:
    """Follow forms to the last.  A form is more common than its word, so there are no circles."""
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        hops = saved(links.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                                F.col("next").isNotNull().alias("moved")), "roots")
        links = hops.select("word", "root")
        if hops.where("moved").isEmpty():
            return links


def spelling_forms(docs: DataFrame, least_length: int = LEAST_LENGTH, least_count: int = 2, times: int = 10) -> DataFrame:
    """Words of all texts with the more common form that each may be a variant of.

    ``docs`` needs ``text``; null and empty texts have no words, repeated rows
    count again, other columns are ignored.  Words are those of
    :func:`word_counts` that occur at least ``least_count`` times.  The form of a
    word is the most common word one letter away, the first by code point among
    equals, if it occurs at least ``times`` as often.

    Returns one row for each word: ``word``, ``form`` or null, ``root``, the last
    of the forms that follow each other (the word itself without one), ``n``,
    ``n_near``, the number of words one letter away, and ``form_n``.
    """
    if least_length < CHUNKS or times < 2:
        raise ValueError(f"words need {CHUNKS} letters or more, and forms must be at least twice as common")
    words = saved(word_counts(docs, least_length).where(F.col("n") >= least_count), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), "near"))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    common = -F.col("best.rank") >= times * F.col("n")
    forms = saved(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(common, F.col("best.near")).alias("form"), F.when(common, -F.col("best.rank")).alias("form_n")), "forms")
    roots = _roots(forms.where("form is not null").select("word", F.col("form").alias("root")))
    return forms.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
