"""Land the raw call event stream into a folder table, exactly once per message."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schemas import MESSAGE_SCHEMA
from ..session import job_dir
from ..sources.streams import table_stream

LANDED_COLUMNS = ["seq", "msg_key", "payload", "arrived_at", "source_partition", "arrival_date"]


def _land_batch(spark: SparkSession, out: str):
    def land(batch: DataFrame, batch_id: int) -> None:
        rows = batch.dropDuplicates(["seq"]).withColumn("arrival_date", F.to_date("arrived_at"))
        try:
            landed = spark.read.parquet(out).select("seq", "arrival_date")
            # A replayed message repeats its arrival time, so only the dates of
            # this batch can hold it: the anti-join reads those partitions only.
            dates = [r[0] for r in rows.select("arrival_date").distinct().collect()]
            landed = landed.filter(F.col("arrival_date").isin(dates))
            rows = rows.join(landed, ["seq", "arrival_date"], "left_anti")
        except Exception as missing:  # first batch: nothing landed yet
            if "PATH_NOT_FOUND" not in str(missing) and "Path does not exist" not in str(missing):
                raise
        rows.select(*LANDED_COLUMNS).write.mode("append").partitionBy("arrival_date").parquet(out)

    return land


def land_call_stream(spark: SparkSession, source: DataFrame, out: str, checkpoint: str,
                     trigger: dict | None = None):
    """Start the landing query; returns the StreamingQuery."""
    writer = (source.writeStream.foreachBatch(_land_batch(spark, out))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def run_land_call_stream(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Land ``call_messages`` read as a stream; returns the landed table."""
    base = out or job_dir(spark, "landed-messages")
    query = land_call_stream(spark, table_stream(spark, folder, "call_messages", MESSAGE_SCHEMA),
                             f"{base}/table", f"{base}/checkpoint")
    query.awaitTermination()
    return spark.read.parquet(f"{base}/table").select(*LANDED_COLUMNS)
