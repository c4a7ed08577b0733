"""Reading the call-centre tables from a folder of Parquet files.

Each table lives at ``<folder>/<name>.parquet``.  Reads are lazy; filters and
column selections applied later reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from ..session import apply_settings

TABLES = (
    "queues",
    "queue_requests",
    "agents",
    "agent_updates",
    "call_history",
    "call_arrivals",
    "call_messages",
    "event_batches",
    "metric_history",
    "live_snapshots",
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_written(spark: SparkSession, path: str, schema) -> DataFrame:
    """What a job has written so far: no rows if there is nothing yet, or only empty writes."""
    try:
        written = spark.read.schema(schema).parquet(path)
        if not written.isEmpty():
            return written
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
    # No tie to the folder, so that a later write to it doesn't touch what is computed from this.
    return spark.createDataFrame([], schema)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Lazy DataFrame over one table of the folder (session pinned to UTC)."""
    apply_settings(spark)
    return spark.read.parquet(table_path(folder, name))
