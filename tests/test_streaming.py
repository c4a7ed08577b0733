"""Stream equals batch: the streaming jobs over several micro-batches and a restart."""

import json
import os
import tempfile
import time
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from callpulse.functions.timeutil import epoch_micros
from callpulse.operators import ingest, realtime, series
from callpulse.schemas import CALL_SCHEMA, MESSAGE_SCHEMA
from callpulse.sources.store import read_metric_store
from callpulse.sources.tables import read_table
from callpulse.sources.streams import table_stream
from callpulse.sources.seen import hash_bucket
from callpulse.sources.versions import complete_versions, read_version
from callpulse.streaming import agent_stream, history, kpi_stream, landing, realtime_job
from tests.helpers import data_dir, row_order, rows_of_spark


def _split(df, column, parts, folder, name):
    """Write ``df`` as ``parts`` files ordered by ``column`` under folder/name.parquet/."""
    ordered = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(column)))
    for i in range(1, parts + 1):
        ordered.filter(F.col("_part") == i).drop("_part").coalesce(1).write.mode("append") \
            .parquet(os.path.join(folder, f"{name}.parquet"))


def make_split_dir(spark):
    """A copy of the smallest tables with messages and history in three files each."""
    src = data_dir("sf0.001")
    folder = tempfile.mkdtemp(prefix="callpulse-split-")
    _split(read_table(spark, src, "call_messages"), "arrived_at", 3, folder, "call_messages")
    _split(read_table(spark, src, "call_history"), "created_at", 3, folder, "call_history")
    for name in ("agents", "queues"):
        read_table(spark, src, name).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


@pytest.fixture(scope="module")
def split_dir(spark):
    return make_split_dir(spark)


def _run_in_two_legs(start_query, spark, folder, name, schema):
    """Run a stream one file per batch, stopping after two files and resuming."""
    source = table_stream(spark, folder, name, schema, max_files_per_trigger=1)
    q = start_query(source, {"processingTime": "0 seconds"})
    while len(q.recentProgress) < 2 or q.lastProgress is None:
        q.awaitTermination(1)
    q.stop()
    source = table_stream(spark, folder, name, schema, max_files_per_trigger=1)
    start_query(source, {"availableNow": True}).awaitTermination()


def test_ingest_stream_equals_batch(spark, split_dir):
    out = tempfile.mkdtemp(prefix="callpulse-ingest-")
    _run_in_two_legs(lambda s, t: history.ingest_call_stream(spark, split_dir, s, out, f"{out}/ck", t),
                     spark, split_dir, "call_messages", MESSAGE_SCHEMA)
    streamed = spark.read.parquet(f"{out}/calls").select("call_id")
    batch = ingest.new_calls(
        ingest.classify_messages(read_table(spark, split_dir, "call_messages"),
                                 read_table(spark, split_dir, "agents"), read_table(spark, split_dir, "queues")),
        read_table(spark, split_dir, "call_history"))
    assert sorted(rows_of_spark(streamed), key=row_order) == sorted(
        rows_of_spark(batch.select("call_id")), key=row_order)
    counts = spark.read.parquet(f"{out}/counts").agg(F.sum("received"), F.sum("stored")).first()
    assert counts[1] == streamed.count()


def test_replayed_messages_count_once(spark, split_dir, monkeypatch):
    """A made-up message in each of four batches, beside new ones; the index is folded every second batch."""
    monkeypatch.setattr(history.SeenKeys.__init__, "__defaults__", (hash_bucket, 2))
    folder, out = tempfile.mkdtemp(prefix="callpulse-replay-"), tempfile.mkdtemp(prefix="callpulse-replay-out-")
    for name in ("agents", "queues", "call_history"):
        read_table(spark, split_dir, name).write.parquet(f"{folder}/{name}.parquet")
    queue = read_table(spark, folder, "queues").first().queue_id
    stored = read_table(spark, folder, "call_history").first().call_id
    now = datetime(2026, 11, 5, 12, tzinfo=timezone.utc)

    def message(seq, call_id):
        return seq, call_id, json.dumps({
            "call_id": call_id, "queue": queue, "call_type": "inbound", "status": "completed",
            "started_at": "2026-11-05T11:00:00Z", "ended_at": "2026-11-05T11:05:00Z"}), now, 0

    for k in range(4):
        rows = [message(7, "made-up-7"), message(7, "made-up-7"), message(100 + k, f"made-up-{k}"),
                message(200 + k, "made-up-7"), message(300 + k, stored), (400 + k, "x", "no JSON", now, 0)]
        spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/call_messages.parquet")
        source = table_stream(spark, folder, "call_messages", MESSAGE_SCHEMA)
        history.ingest_call_stream(spark, folder, source, out, f"{out}/ck").awaitTermination()
    calls = [r.call_id for r in spark.read.parquet(f"{out}/calls").collect()]
    assert sorted(calls) == ["made-up-0", "made-up-1", "made-up-2", "made-up-3", "made-up-7"]
    refused = sorted((r.seq, r.stage) for r in spark.read.parquet(f"{out}/quarantine").collect())
    assert refused == ([(200 + k, "duplicate") for k in range(4)] + [(300 + k, "duplicate") for k in range(4)]
                       + [(400 + k, "decode") for k in range(4)])
    counts = spark.read.parquet(f"{out}/counts").agg(F.sum("received"), F.sum("stored")).first()
    assert tuple(counts) == (17, 5)
    assert len(complete_versions(spark, f"{out}/stored_calls/runs")) == 3


def test_landing_once_per_seq(spark, split_dir):
    out = tempfile.mkdtemp(prefix="callpulse-land-")
    _run_in_two_legs(lambda s, t: landing.land_call_stream(spark, s, f"{out}/t", f"{out}/ck", t),
                     spark, split_dir, "call_messages", MESSAGE_SCHEMA)
    landed = spark.read.parquet(f"{out}/t")
    distinct = read_table(spark, split_dir, "call_messages").select("seq").distinct().count()
    assert landed.count() == distinct == landed.select("seq").distinct().count()


def test_realtime_stream_equals_series(spark, split_dir):
    out = tempfile.mkdtemp(prefix="callpulse-rt-")
    _run_in_two_legs(lambda s, t: realtime_job.realtime_stream(spark, s, out, f"{out}/ck", t),
                     spark, split_dir, "call_messages", MESSAGE_SCHEMA)
    log = realtime_job.read_log(spark, out)
    series_rows = realtime.realtime_snapshot_series(
        realtime.realtime_events(read_table(spark, split_dir, "call_messages")))
    assert sorted(rows_of_spark(log), key=row_order) == sorted(
        rows_of_spark(series_rows.select(*log.columns)), key=row_order)


def test_kpi_stream_equals_restated(spark, split_dir):
    out = tempfile.mkdtemp(prefix="callpulse-kpi-")
    _run_in_two_legs(lambda s, t: kpi_stream.kpi_series_stream(spark, s, out, f"{out}/ck", trigger=t),
                     spark, split_dir, "call_history", CALL_SCHEMA)
    streamed = read_metric_store(spark, f"{out}/store")
    restated = series.kpi_series(read_table(spark, split_dir, "call_history"), "restated")
    got = sorted(rows_of_spark(streamed), key=row_order)
    want = sorted(rows_of_spark(restated.select(*streamed.columns)), key=row_order)
    assert len(got) == len(want)
    for a, b in zip(got, want):
        assert a[0] == b[0] and a[2:] == b[2:] and abs(a[1] - b[1]) < 1e-6


def test_a_late_call_rewrites_its_own_days_only(spark, split_dir):
    """The last file holds one call, made up from another, that ended days before the rest was stored."""
    folder, out = tempfile.mkdtemp(prefix="callpulse-late-"), tempfile.mkdtemp(prefix="callpulse-late-out-")
    calls = read_table(spark, split_dir, "call_history")
    late = calls.where("ended_at between '2026-11-04 00:00:00' and '2026-11-04 12:00:00'").limit(1).withColumn(
        "ended_at", F.lit("2026-11-03 23:55:00").cast("timestamp")).withColumn("call_id", F.lit("made-up-late"))
    written = []
    for rows in (calls, late):
        rows.coalesce(1).write.mode("append").parquet(f"{folder}/call_history.parquet")
        source = table_stream(spark, folder, "call_history", CALL_SCHEMA)
        kpi_stream.kpi_series_stream(spark, source, out, f"{out}/ck").awaitTermination()
        written.append({day: sorted(os.listdir(f"{out}/store/{day}")) for day in os.listdir(f"{out}/store") if "=" in day})
    changed = {day for day in written[1] if written[0].get(day) != written[1][day]}
    assert changed == {"calculated_date=2026-11-03", "calculated_date=2026-11-04"}
    want = series.kpi_series(read_table(spark, folder, "call_history"), "restated")
    got = read_metric_store(spark, f"{out}/store")
    key = ["calculated_at", "time_window", "name", F.coalesce("queue_id", F.lit("-")).alias("queue")]
    both = got.select(*key, "value").join(want.select(*key, F.col("value").alias("other")),
                                          ["calculated_at", "time_window", "name", "queue"], "full_outer")
    assert both.where("value is null or other is null or abs(value - other) > 1e-6").count() == 0


def test_publisher_carries_only_what_it_needs(spark, split_dir):
    out = tempfile.mkdtemp(prefix="callpulse-rt-")
    _run_in_two_legs(lambda s, t: realtime_job.realtime_stream(spark, s, out, f"{out}/ck", t),
                     spark, split_dir, "call_messages", MESSAGE_SCHEMA)
    events = realtime.realtime_events(read_table(spark, split_dir, "call_messages"))
    latest = events.agg(F.max("arrived_at")).first()[0]
    needed = events.filter(F.col("arrived_at") > latest - timedelta(seconds=realtime.BUFFER_SECONDS)).select("seq").union(
        realtime.agent_last_event(events, "2100-01-01T00:00:00Z").select("seq")).distinct()
    kept = read_version(spark, f"{out}/context")
    assert sorted(r.seq for r in kept.collect()) == sorted(r.seq for r in needed.collect())


def test_agent_changes_give_the_states_at_any_time(spark, split_dir):
    """Over two starts of the stream, the last change of each agent by T is its state at T."""
    out = tempfile.mkdtemp(prefix="callpulse-agents-")

    def run_until(files):
        """Timers keep this stream going for ever, so it is stopped after the given number of files."""
        query = start(table_stream(spark, split_dir, "call_messages", MESSAGE_SCHEMA, max_files_per_trigger=1))
        until = time.time() + 120
        while f'"logOffset":{files - 1}}}' not in str(query.lastProgress and query.lastProgress.json).replace(" ", ""):
            assert query.exception() is None and time.time() < until
            time.sleep(0.2)
        query.stop()

    def start(source):
        changes = agent_stream.agent_state_changes(realtime.realtime_events(source))
        return (changes.writeStream.outputMode("update").trigger(processingTime="0 seconds")
                .option("checkpointLocation", f"{out}/ck")
                .foreachBatch(lambda rows, k: rows.write.mode("overwrite").parquet(f"{out}/changes/batch={k}")).start())

    run_until(2)
    run_until(3)
    changes = spark.read.schema(agent_stream.CHANGES).parquet(f"{out}/changes").persist()
    events = realtime.realtime_events(read_table(spark, split_dir, "call_messages")).persist()
    arrivals = [r[0] for r in events.select("arrived_at").orderBy("arrived_at").collect()]
    for at in [arrivals[0], arrivals[len(arrivals) // 3] + timedelta(seconds=7), arrivals[-1] + timedelta(seconds=4)]:
        by_then = changes.filter(F.col("changed_us") <= epoch_micros(at))
        got = {(r.agent_id, r.state) for r in agent_stream.latest_states(by_then).collect()}
        assert got == {(r.agent_id, r.state) for r in realtime.agent_states(events, at).collect()}


def test_live_view_moves_on_without_events(spark):
    """One made-up call: its agent goes from the call to wrap-up to free while nothing else arrives."""
    folder, out = tempfile.mkdtemp(prefix="callpulse-live-"), tempfile.mkdtemp(prefix="callpulse-live-out-")
    payload = json.dumps({"call_id": "made-up", "agent_id": "agent-1", "status": "completed", "talk_seconds": 12,
                          "wrap_up_seconds": 12})
    source = spark.readStream.schema(MESSAGE_SCHEMA).parquet(f"{folder}/[m]essages")
    view = realtime_job.live_view(spark, source, out, f"{out}/ck", time_scale=1)
    seen = []
    try:
        now = datetime.now(timezone.utc) + timedelta(seconds=3)
        rows = [(1, "made-up", payload, now, 0)]
        spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.parquet(f"{folder}/messages")
        until = time.time() + 60
        while time.time() < until and seen[-1:] != [(0, 0, 20)] or len(seen) < 3:
            assert view.exception() is None and time.time() < until + 5
            for r in realtime_job.read_current(spark, out).collect():
                state = (r.agents_in_call, r.agents_wrap_up, r.agents_available)
                if seen[-1:] != [state] and (seen or state != (0, 0, 20)):
                    seen.append(state)
            time.sleep(0.3)
    finally:
        view.stop()
    assert seen == [(1, 0, 19), (0, 1, 19), (0, 0, 20)]
    later = datetime.now(timezone.utc) + timedelta(seconds=31)
    assert realtime_job.read_current(spark, out, later).collect() == []
