"""Jobs that extend what earlier runs stored, and streams whose batches store nothing."""

import os
import tempfile
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from callpulse.operators import realtime
from callpulse.plans import store
from callpulse.schemas import MESSAGE_SCHEMA
from callpulse.sources.streams import table_stream
from callpulse.sources.tables import read_table
from callpulse.sources.versions import read_version, write_version
from callpulse.streaming import history, realtime_job
from tests.helpers import data_dir


def test_snapshots_accumulate_in_one_store(spark, small_dir):
    out = tempfile.mkdtemp(prefix="callpulse-store-")
    for minute in ("23:56", "23:58", "23:58"):
        found = store.run_kpi_snapshot_job(spark, small_dir, f"2026-11-08T{minute}:00Z", out)
    times = ["2026-11-08 23:56:00", "2026-11-08 23:58:00"]
    counts = {str(r.calculated_at): r["count"] for r in found.filter(
        (F.col("name") == "calls_count") & F.col("queue_id").isNull()).groupBy("calculated_at").count().collect()}
    assert [counts[t] for t in times] == [2, 2]
    assert found.select("metric_id").distinct().count() == found.count()


def test_a_failed_write_leaves_the_table_readable(spark):
    out = tempfile.mkdtemp(prefix="callpulse-versions-")
    assert read_version(spark, f"{out}/none") is None
    write_version(spark.range(3), out)
    with pytest.raises(Exception):
        write_version(spark.range(9).select(F.raise_error(F.lit("made to fail")).alias("id")), out)
    assert read_version(spark, out).count() == 3
    assert write_version(read_version(spark, out).filter("id > 0"), out).count() == 2


def test_streams_start_with_a_batch_of_junk(spark):
    src, folder = data_dir("sf0.001"), tempfile.mkdtemp(prefix="callpulse-junk-")
    for name in ("agents", "queues", "call_history"):
        os.symlink(f"{src}/{name}.parquet", f"{folder}/{name}.parquet")
    messages = read_table(spark, src, "call_messages").limit(300).cache()
    junk = messages.limit(5).withColumn("payload", F.lit("junk")).withColumn("seq", -F.col("seq") - 1)
    for rows in (junk, messages):
        rows.coalesce(1).write.mode("append").parquet(f"{folder}/call_messages.parquet")
        source = table_stream(spark, folder, "call_messages", MESSAGE_SCHEMA)
        history.ingest_call_stream(spark, folder, source, f"{folder}/h", f"{folder}/h-check").awaitTermination()
        source = table_stream(spark, folder, "call_messages", MESSAGE_SCHEMA)
        realtime_job.realtime_stream(spark, source, f"{folder}/r", f"{folder}/r-check").awaitTermination()
    stored = spark.read.parquet(f"{folder}/h/calls").count()
    counts = spark.read.parquet(f"{folder}/h/counts").agg(F.sum("stored")).first()[0]
    assert stored == counts > 0
    assert spark.read.parquet(f"{folder}/r/log").count() > 0


def test_a_free_event_ends_a_call_in_the_series(spark):
    start = datetime(2026, 11, 2, 10, tzinfo=timezone.utc)
    # Made-up events: a long call, then an abandoned one that names the same agent; waits that overflow 64 bits together.
    rows = [(1, start, "agent-1", "completed", 2**62, 6000, 60, True),
            (2, start + timedelta(seconds=3), "agent-1", "abandoned", 2**62, 0, 0, False),
            (3, start + timedelta(seconds=6), "agent-2", "voicemail", 2**62, 0, 0, False)]
    events = spark.createDataFrame(rows, "seq long, arrived_at timestamp, agent_id string, status string, wait_seconds long, "
                                         "talk_seconds long, wrap_up_seconds long, sla_met boolean")
    series = realtime.realtime_snapshot_series(events).orderBy("updated_at").collect()
    assert len(series) == 7
    for record in series:
        point = realtime.realtime_snapshot(events, record.updated_at.replace(tzinfo=timezone.utc)).first()
        assert record.asDict() == point.asDict()
    assert [r.agents_in_call for r in series] == [1, 1, 1, 0, 0, 0, 0]
    assert series[-1].avg_wait_sec == 2**62
