"""The history writer as a Structured Streaming job.

Reads raw call events from the earliest message, and for every micro-batch:
decodes, normalises, validates and reference-checks the messages, keeps the
first passing copy of each call id that is not stored yet, appends those
calls to the history table, keeps every refused message with its stage and
reason in a quarantine table, and records ingest counts.

Restarts resume from the checkpoint.  A message sent again, in the same batch or
a later one, counts once, by its ``seq``.  What earlier batches have seen and
stored is looked up in an index (:mod:`callpulse.sources.seen`), so a batch
doesn't read the whole history.  Every output of a batch has a partition or
version of its own, which a retry replaces whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.sizing import BROADCAST_ROW_LIMIT
from ..operators import ingest
from ..schemas import CALL_COLUMNS, CALL_SCHEMA, MESSAGE_SCHEMA
from ..session import job_dir
from ..sources.seen import SeenKeys, range_bucket
from ..sources.streams import table_stream
from ..sources.tables import read_table, read_written


def _ingest_batch(spark: SparkSession, folder: str, out: str):
    agents = read_table(spark, folder, "agents")
    queues = read_table(spark, folder, "queues")
    messages = SeenKeys(spark, f"{out}/seen_messages", "seq", "long", range_bucket)
    calls = SeenKeys(spark, f"{out}/stored_calls", "call_id", "string")
    calls.start_with(read_table(spark, folder, "call_history"))

    def ingest_batch(batch: DataFrame, batch_id: int) -> None:
        new = batch.dropDuplicates(["seq"]).join(messages.known(batch, batch_id), "seq", "left_anti")
        classified = ingest.classify_messages(new, agents, queues).persist()
        try:
            stored = calls.known(classified.where("passing"), batch_id)
            small = classified.limit(BROADCAST_ROW_LIMIT + 1).count() <= BROADCAST_ROW_LIMIT
            chosen = ingest.new_calls(classified, stored, batch_fits_broadcast=small).persist()
            tag = F.lit(batch_id).cast("long").alias("batch_id")
            (ingest.to_stored_calls(chosen).select(tag, *CALL_COLUMNS)
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("batch_id").parquet(f"{out}/calls"))
            (ingest.reject_stage(classified, chosen).select(tag, "seq", "arrived_at", "stage", "reason")
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("batch_id").parquet(f"{out}/quarantine"))
            (ingest.ingest_counts(classified, chosen).select(tag, "*")
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("batch_id").parquet(f"{out}/counts"))
            calls.add(chosen, batch_id)
            messages.add(classified, batch_id)
            chosen.unpersist()
        finally:
            classified.unpersist()

    return ingest_batch


def ingest_call_stream(spark: SparkSession, folder: str, source: DataFrame, out: str,
                       checkpoint: str, trigger: dict | None = None):
    """Start the history writer; returns the StreamingQuery."""
    writer = (source.writeStream.foreachBatch(_ingest_batch(spark, folder, out))
              .option("checkpointLocation", checkpoint))
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def run_ingest_call_history(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Run the history writer over ``call_messages``; returns the calls it appended."""
    base = out or job_dir(spark, "history-ingest")
    source = table_stream(spark, folder, "call_messages", MESSAGE_SCHEMA)
    ingest_call_stream(spark, folder, source, base, f"{base}/checkpoint").awaitTermination()
    return read_written(spark, f"{base}/calls", CALL_SCHEMA).select(*CALL_COLUMNS)
