"""Small constant tables built inside the plan (no data sent from Python)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def constant_rows(spark: SparkSession, rows: list[list[Column]]) -> DataFrame:
    """A DataFrame of the given rows of aliased literal Columns (same names per row)."""
    return spark.range(1).select(F.inline(F.array(*[F.struct(*row) for row in rows])))
