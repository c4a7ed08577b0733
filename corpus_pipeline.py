"""From raw documents to token ids for training, in five stages.

Each stage takes the documents that the one before it kept.  ``run`` writes
every stage to the shared folder and starts the next one from the files, so a
long job loses at most the stage it was in.  Stages judge each text of an id by
itself: ids may be missing or stand for several texts.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callpulse.llm import bpe, decontaminate, language, lines, near_copies
from callpulse.llm.storage import saved, short_batches


def _stage(function: Callable) -> Callable:
    """A stage sends its texts to Python in small batches, so that workers stay small from stage to stage."""
    @functools.wraps(function)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        short_batches(spark)
        return function(spark, docs, sf_dir)

    return run_stage


def _numbered(docs: DataFrame) -> DataFrame:
    """Documents with a number in ``_row`` that follows from id and text; only exact repeats share one."""
    return docs.withColumn("_row", F.xxhash64(F.col("doc_id").isNull(), "doc_id", F.col("text").isNull(), "text"))


def _by_row(docs: DataFrame) -> DataFrame:
    """Documents with the number of :func:`_numbered` for an id."""
    return _numbered(docs).withColumn("doc_id", F.col("_row")).drop("_row")


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Documents but those whose number is a ``doc_id`` of ``rejected``."""
    # Saved first: with a known, small size they go to the texts, and the texts are not shuffled.
    rows = saved(rejected.select(F.col("doc_id").alias("_row")).distinct(), "rejected")
    return _numbered(docs).join(rows, "_row", "left_anti").select(*docs.columns)


@_stage
def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a language: null, empty and letterless texts."""
    model = language.train(docs.where(~language.in_test_fold()))
    rejected = language.predict_language(_by_row(docs), model).where(f"lang_pred = '{language.UNKNOWN}'")
    return _without(docs, rejected)


@_stage
def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first of nearly equal lines; documents without any line left go."""
    return lines.drop_repeated_lines(docs)


@_stage
def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies, and one row of exact repeats."""
    groups = near_copies.near_copies(_by_row(docs)).select(F.col("doc_id").alias("_row"), "component_id")
    ids = _numbered(docs).select("_row", "doc_id")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("late"), "doc_id", "_row")).alias("first")
    kept = groups.join(ids, "_row").groupBy("component_id").agg(first).select("first._row")
    return _numbered(docs).join(kept, "_row").dropDuplicates(["_row"]).select(*docs.columns)


@_stage
def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    benchmark = spark.read.parquet(f"{sf_dir.rstrip('/')}/benchmark.parquet")
    leaks = decontaminate.leaked_items(_by_row(docs), benchmark)
    return _without(docs, leaks)


@_stage
def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, by the multilingual vocabulary of TOKENIZER_DIR."""
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    return bpe.encode_documents(docs, ranks)


STAGES = [
    ("language", keep_known_languages),
    ("lines", drop_repeated_lines),
    ("near copies", keep_one_of_near_copies),
    ("benchmark", drop_benchmark_leaks),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
