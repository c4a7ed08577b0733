"""Tables written between the steps of a job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import job_dir


def saved(rows: DataFrame, name: str = "step") -> DataFrame:
    """Write rows as Parquet in the shared folder and read them back.

    Later steps start from the files, so a lost executor repeats only the step
    it was in, and several readers share one computation.
    """
    path = job_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def short_batches(spark: SparkSession, rows: int = 1000) -> None:
    """Send texts to Python workers in small batches, whose memory they keep after the job."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(rows))
