"""The realtime path as Structured Streaming jobs.

The publisher extends the per-second realtime log: every micro-batch adds the
records from the last second already published, which may have been incomplete,
to the newest arrival.  What they need of the past is a small table, replaced
by each batch: the events that the buffer still holds, and the last event of
each agent.  So a batch costs the same however long the log is, and a restart
goes on from that table.

The live view keeps the current record that dashboards poll.  It follows agent
states by timers (:mod:`callpulse.streaming.agent_stream`) and writes a record
every second, also while no event arrives.

Every output of a batch has the batch's number and is replaced whole if the
batch is retried.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import realtime
from ..schemas import MESSAGE_SCHEMA, REALTIME_COLUMNS
from ..session import job_dir
from ..sources.streams import table_stream
from ..sources.tables import read_written
from ..sources.versions import RecentVersions, read_version
from .agent_stream import agent_state_changes, latest_states

EVENT_COLUMNS = ["seq", "arrived_at", "agent_id", "status", "wait_seconds", "talk_seconds",
                 "wrap_up_seconds", "sla_met"]

LOG_DDL = f"{realtime.REALTIME_SERIES_DDL}, batch_id bigint"

# Buffer figures of a record; the others follow from the agents' states.
_SERVICE_COLUMNS = ["longest_wait_sec", "avg_wait_sec", "calls_per_minute", "service_level", "abandonment_rate"]


def _needed_later(events: DataFrame, buffer_seconds: int) -> DataFrame:
    """Events that later records depend on: those in the buffer, and the last one of each agent."""
    latest = F.expr("max(arrived_at) over ()")
    last_seq = F.expr("max_by(seq, struct(arrived_at, seq)) over (partition by agent_id)")
    marked = events.withColumns({"_latest": latest, "_last": last_seq})
    in_buffer = F.col("arrived_at") > F.col("_latest") - F.make_dt_interval(secs=F.lit(buffer_seconds))
    return marked.where(in_buffer | ((F.col("agent_id") != "") & (F.col("seq") == F.col("_last")))).select(*EVENT_COLUMNS)


def _publish_batch(spark: SparkSession, out: str, buffer_seconds: int):
    context_table, newest_table = RecentVersions(f"{out}/context"), RecentVersions(f"{out}/newest")

    def publish(batch: DataFrame, batch_id: int) -> None:
        events = realtime.realtime_events(batch).select(*EVENT_COLUMNS)
        known = read_version(spark, context_table.path, before=batch_id)
        if known is not None:
            events = events.unionByName(known)
        events = events.dropDuplicates(["seq"]).persist()
        try:
            newest = read_version(spark, newest_table.path, before=batch_id)
            published = newest.select(F.unix_seconds("updated_at")).first() if newest is not None else None
            records = realtime.realtime_snapshot_series(events, buffer_seconds=buffer_seconds,
                                                        from_second=published[0] if published else None)
            (records.select(F.lit(batch_id).cast("long").alias("batch_id"), *REALTIME_COLUMNS)
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("batch_id").parquet(f"{out}/log"))
            # The newest record is read back from the written log, not recomputed.
            written = read_written(spark, f"{out}/log", LOG_DDL).filter(F.col("batch_id") == batch_id).select(*REALTIME_COLUMNS)
            both = written if newest is None else written.unionByName(newest)
            newest_table.write(both.orderBy(F.col("updated_at").desc()).limit(1), batch_id)
            context_table.write(_needed_later(events, buffer_seconds), batch_id)
        finally:
            events.unpersist()

    return publish


def realtime_stream(spark: SparkSession, source: DataFrame, out: str, checkpoint: str,
                    trigger: dict | None = None, buffer_seconds: int = realtime.BUFFER_SECONDS):
    """Start the realtime publisher; returns the StreamingQuery.

    For a live dashboard run it with ``trigger={"processingTime": "1 second"}``.
    """
    writer = (source.writeStream.foreachBatch(_publish_batch(spark, out, buffer_seconds))
              .option("checkpointLocation", checkpoint))
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_log(spark: SparkSession, out: str) -> DataFrame:
    """The realtime log: one record for every second.

    A second that a batch left incomplete was published again by the next one, which counts.
    """
    log = read_written(spark, f"{out}/log", LOG_DDL)
    last = log.groupBy("updated_at").agg(F.max_by(F.struct(*REALTIME_COLUMNS), "batch_id").alias("record"))
    return last.select("record.*")


def run_realtime_snapshot_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Run the realtime publisher over ``call_messages``; returns the snapshot log."""
    base = out or job_dir(spark, "realtime")
    source = table_stream(spark, folder, "call_messages", MESSAGE_SCHEMA)
    realtime_stream(spark, source, base, f"{base}/checkpoint").awaitTermination()
    return read_log(spark, base)


def _live_batch(spark: SparkSession, out: str, total_agents: int):
    agents, current = RecentVersions(f"{out}/agents"), RecentVersions(f"{out}/current")

    def show(changes: DataFrame, batch_id: int) -> None:
        now = datetime.now(timezone.utc).replace(microsecond=0)
        known = read_version(spark, agents.path, before=batch_id)
        states = agents.write(latest_states(changes if known is None else changes.unionByName(known)), batch_id)
        newest = read_version(spark, f"{out}/newest")
        record = realtime.occupancy_record(states, total_agents)
        if newest is None:
            record = record.select("*", *[F.lit(0).alias(name) for name in _SERVICE_COLUMNS])
        else:
            record = record.crossJoin(newest.select(*_SERVICE_COLUMNS))
        record = record.withColumn("updated_at", F.lit(now).cast("timestamp"))
        current.write(record.select(*[F.col(name).cast(kind) for name, kind in _record_types()]), batch_id)

    return show


def _record_types() -> list[tuple[str, str]]:
    return [tuple(column.strip().split(" ")) for column in realtime.REALTIME_SERIES_DDL.split(",")]


def live_view(spark: SparkSession, source: DataFrame, out: str, checkpoint: str, trigger: dict | None = None,
              time_scale: float = realtime.TIME_SCALE, total_agents: int = realtime.TOTAL_AGENTS):
    """Keep the current realtime record of ``out``, where the publisher writes, up to date every second.

    ``source`` is the stream of raw messages.  Agents turn to wrap-up and free as
    time passes; buffer figures are the publisher's newest, which stand still
    while nothing arrives.  Returns the StreamingQuery.
    """
    changes = agent_state_changes(realtime.realtime_events(source), time_scale)
    return (changes.writeStream.outputMode("update").foreachBatch(_live_batch(spark, out, total_agents))
            .option("checkpointLocation", checkpoint).trigger(**(trigger or {"processingTime": "1 second"})).start())


def read_current(spark: SparkSession, out: str, as_of: datetime | None = None, ttl_seconds: int = 30) -> DataFrame:
    """What a dashboard gets: the current record, or no row once it is ``ttl_seconds`` old."""
    record = read_version(spark, f"{out}/current")
    if record is None:
        return spark.createDataFrame([], realtime.REALTIME_SERIES_DDL)
    return realtime.current_realtime(record, as_of or datetime.now(timezone.utc), ttl_seconds)
