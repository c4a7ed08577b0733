"""Streaming sources over folder tables of raw messages or stored calls.

In production the call events come from a message broker topic read from
the earliest offset (``readStream.format("kafka")`` with
``startingOffsets=earliest``); the same jobs read a folder of Parquet files
with a fixed schema, which is what this module provides.  A single table
file is addressed through a one-character glob so that the file source,
which lists folders, can watch it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ..session import apply_settings
from .tables import table_path


def table_stream(spark: SparkSession, folder: str, name: str, schema: StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame over ``<folder>/<name>.parquet`` (file or folder)."""
    apply_settings(spark)
    path = table_path(folder, name)
    reader = spark.readStream.schema(schema).option("basePath", folder.rstrip("/"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path[:-1] + "[" + path[-1] + "]")


def kafka_stream(spark: SparkSession, servers: str, topic: str) -> DataFrame:
    """The call-event topic of a broker as (seq, msg_key, payload, arrived_at, source_partition).

    Needs the Spark Kafka connector on the classpath.  ``seq`` is unique and
    follows the offsets, then the partitions: events of one key, which share a
    partition, are in order of arrival, and no partition takes precedence.
    """
    from pyspark.sql import functions as F

    raw = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
           .option("subscribe", topic).option("startingOffsets", "earliest").load())
    return raw.select(
        (F.col("offset") * F.lit(1 << 16) + F.col("partition")).alias("seq"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("payload"),
        F.col("timestamp").alias("arrived_at"),
        F.col("partition").alias("source_partition"))


def write_call_events(encoded: DataFrame, path: str, extra: list[str] | None = None) -> None:
    """Publish encoded events (key, value and any ``extra`` columns) to a folder table.

    The folder stands in for the event topic: one Parquet row per message,
    written by one job commit, so a failed publish leaves nothing behind.
    """
    cols = list(extra or []) + ["key", "value"]
    encoded.select(*cols).write.mode("append").parquet(path)


def publish_to_kafka(encoded: DataFrame, servers: str, topic: str) -> None:
    """Publish encoded events to a broker topic, acknowledged by all replicas.

    Needs the Spark Kafka connector on the classpath.
    """
    (encoded.select("key", "value").write.format("kafka")
     .option("kafka.bootstrap.servers", servers).option("kafka.acks", "all")
     .option("topic", topic).save())
