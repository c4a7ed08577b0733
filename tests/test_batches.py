"""Batch bodies: outcomes per body and element, and what gets published and stored."""

from pyspark.sql import functions as F

from callpulse.operators import encode, ingest
from callpulse.plans import ingest as jobs
from callpulse.sources.tables import read_table
from tests.helpers import printable

# Bodies below are made up for the test.
EVENT = ('{"call_id": "%s", "queue": "support", "call_type": "inbound", "status": "completed", '
         '"ended_at": "2026-11-02T10:00:00Z", "wait_seconds": 5}')


def _bodies(spark, rows):
    return spark.createDataFrame(rows, "batch_id long, body string").withColumn(
        "received_at", F.current_timestamp())


def test_body_outcomes(spark):
    bodies = _bodies(spark, [
        (1, "[%s, %s]" % (EVENT % "a", EVENT % "b")),
        (2, "[%s, {\"wait_seconds\": 1.5}]" % (EVENT % "c")),
        (3, "[]"),
        (4, EVENT % "d"),
        (5, "[%s" % (EVENT % "e")),
        (6, "[null]"),
        (7, "[5]"),
    ])
    rows = {(r.batch_id, r.position): r for r in printable(ingest.decode_batches(bodies)).collect()}
    assert sorted(rows) == [(1, 0), (1, 1), (2, 0), (2, 1), (4, None), (5, None), (6, 0), (7, 0)]
    assert rows[(1, 1)].body_ok and rows[(1, 1)].call_id == "b"
    assert rows[(2, 0)].element_ok and not rows[(2, 0)].body_ok
    assert rows[(2, 1)].element_ok is False and rows[(2, 1)].call_id is None
    assert rows[(4, None)].body_ok is False and rows[(4, None)].element_ok is None
    assert rows[(6, 0)].body_ok and rows[(6, 0)].call_id == ""
    assert rows[(7, 0)].element_ok is False and not rows[(7, 0)].body_ok
    accepted = ingest.accepted_batch_events(ingest.decode_batches(bodies))
    published = encode.encode_decoded(accepted, ["batch_id", "position"]).collect()
    assert sorted((r.batch_id, r.position) for r in published) == [(1, 0), (1, 1), (6, 0)]
    keys = {(r.batch_id, r.position): r.key for r in published}
    assert keys[(1, 0)] == "a" and len(keys[(6, 0)]) == 36  # an empty id gets a random UUID key


def test_rejected_bodies(spark):
    bodies = _bodies(spark, [
        (1, "[%s]" % (EVENT % "a")),
        (2, "[%s, 7, {\"sla_met\": 1}]" % (EVENT % "b")),
        (3, "{}"),
        (4, "[]"),
    ])
    refused = {r.batch_id: (r.reason, r.failing_positions)
               for r in ingest.rejected_bodies(ingest.decode_batches(bodies)).collect()}
    assert refused == {2: ("bad_element", [1, 2]), 3: ("not_an_array", [])}


def test_jobs_report_what_they_publish_and_store(spark, small_dir, tmp_path):
    bodies = ingest.decode_batches(read_table(spark, small_dir, "event_batches"))
    refused = {r.batch_id for r in ingest.rejected_bodies(bodies).collect()}
    received = read_table(spark, small_dir, "event_batches").select("batch_id").distinct().count()

    published = jobs.run_publish_event_batches(spark, small_dir, f"{tmp_path}/a", f"{tmp_path}/b")
    counts = spark.read.parquet(f"{tmp_path}/b/counts").first()
    assert counts.asDict() == {"received": received, "accepted": received - len(refused), "refused": len(refused),
                               "published": published.count()}
    assert {r.batch_id for r in spark.read.parquet(f"{tmp_path}/b/rejected_bodies").collect()} == refused
    assert spark.read.parquet(f"{tmp_path}/a").count() == counts.published == ingest.accepted_batch_events(bodies).count()

    added = jobs.run_history_from_batches(spark, small_dir, f"{tmp_path}/c").count()
    rejected = spark.read.parquet(f"{tmp_path}/c/rejected_events")
    assert added > 0 and added + rejected.count() == counts.published
    assert jobs.run_history_from_batches(spark, small_dir, f"{tmp_path}/c").count() == 0
    assert spark.read.parquet(f"{tmp_path}/c/calls").count() == added

    events = jobs.run_publish_call_events(spark, small_dir, f"{tmp_path}/d", f"{tmp_path}/e")
    messages = read_table(spark, small_dir, "call_messages").select("seq").distinct().count()
    assert spark.read.parquet(f"{tmp_path}/e/counts").first().asDict() == {
        "received": messages, "published": events.count()}
