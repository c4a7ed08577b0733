"""The operators applied to the tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import (bpe, cleaning, decontaminate, language, licenses, lines, mixing, near_copies, pages, repeats,
               surrogates)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def run_leaked_items(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that documents contain, also with their sentences moved around."""
    return decontaminate.leaked_items(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def run_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose sets of four-word runs are at least 85 per cent equal."""
    return near_copies.near_copies(_table(spark, folder, "documents"), words=4, percent=85)


def run_find_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that documents name or quote."""
    return licenses.find_licenses(_table(spark, folder, "documents"))


def run_cut_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the 400-byte strings that occur more than once.

    A cut can part a character; what is left of it shows as a replacement character in ``text``.
    """
    found = repeats.cut_repeats(_table(spark, folder, "documents"), length=400)
    return found.withColumn("text", F.make_valid_utf8(F.col("kept").cast("string"))).drop("kept")


def run_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that nearly repeat an earlier line of the corpus."""
    return lines.repeated_lines(_table(spark, folder, "documents"))


def run_extract_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of web pages."""
    return pages.extract_text(_table(spark, folder, "pages"))


def run_predict_language(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; a third of them is held out from training."""
    docs = _table(spark, folder, "documents")
    model = language.train(docs.where(~language.in_test_fold()))
    found = language.predict_language(docs, model)
    return found.select("doc_id", language.in_test_fold().alias("held_out"), "lang_pred", "score")


def run_tokenize(spark: SparkSession, folder: str) -> DataFrame:
    """Documents encoded with the multilingual vocabulary of TOKENIZER_DIR and decoded again."""
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    return bpe.round_trip(_table(spark, folder, "documents"), ranks)


def run_clean_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts of documents, and which of them stay after line-first cleaning."""
    found = cleaning.clean_lines(_table(spark, folder, "documents"))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                        "base_failed", "kept", F.round("lost_percent", 3).alias("lost_percent"))


def run_replace_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with surrogates for personal data and secrets.

    The key comes from SURROGATE_KEY, so that it is in no code or table; a run
    without it uses a key that is known, which is good for trials only.
    """
    return surrogates.replace_personal_data(_table(spark, folder, "documents"), os.environ.get("SURROGATE_KEY", "trial"))


def run_mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources takes of every document; every first source in three weighs most."""
    found = mixing.mix_sources(_table(spark, folder, "documents"), weights=(5, 2, 1))
    return found.select("doc_id", "size", "source_size", "target", "taken", "source")
