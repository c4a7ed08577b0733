"""The metric store: long-form KPI rows kept as a Parquet folder table.

Rows are partitioned by the UTC date of ``calculated_at`` so that expiry and
time-bounded reads prune whole folders.  Writes replace only the partitions
they touch (dynamic partition overwrite) and commit through Spark's job
commit, so a snapshot is stored whole or not at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schemas import METRIC_COLUMNS

PARTITION_COLUMN = "calculated_date"


def write_metric_store(rows: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write long-form metric rows, partitioned by the date of ``calculated_at``."""
    out = rows.withColumn(PARTITION_COLUMN, F.to_date("calculated_at"))
    # A rebalanced day is split into several tasks and files when it is large.
    (out.hint("rebalance", PARTITION_COLUMN).write.mode(mode)
     .option("partitionOverwriteMode", "dynamic").partitionBy(PARTITION_COLUMN).parquet(path))


def read_metric_store(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    cols = columns or [c for c in METRIC_COLUMNS]
    return spark.read.parquet(path).select(*cols)
