"""Decoding rules of raw call-event JSON, on small made-up payloads."""

import pytest
from pyspark.sql import functions as F
from callpulse.operators import ingest
from tests.helpers import printable

# Payloads below are made up for the test.
GOOD = ('{"call_id": "c-1", "agent_id": "agent-1", "queue": "support", "call_type": "inbound", '
        '"status": "completed", "ended_at": "2026-11-02T10:00:00+03:00", "wait_seconds": 12, '
        '"sla_met": true, "customer_rating": 5, "sentiment_score": 1}')


def test_pipeline_on_dirty_rows(spark):
    # Messages made up for the test; seq 2 replays seq 1, seq 5 is a valid copy after an invalid one.
    rows = [
        (1, "k1", GOOD, "2026-11-02 07:00:05"),
        (1, "k1", GOOD, "2026-11-02 07:00:05"),
        (3, "k3", '{"call_id": "c-2", "queue": "support", "call_type": "", "status": "completed"}',
         "2026-11-02 07:00:06"),
        (4, "k4", GOOD.replace('"c-1"', '"c-3"').replace('"customer_rating": 5', '"customer_rating": 6'),
         "2026-11-02 07:00:07"),
        (5, "k5", GOOD.replace('"c-1"', '"c-3"'), "2026-11-02 07:00:08"),
        (6, "k6", GOOD.replace('"support"', '"nowhere"').replace('"c-1"', '"c-4"'), "2026-11-02 07:00:09"),
        (7, "k7", '{"call_id": ', "2026-11-02 07:00:10"),
        (8, "k8", GOOD.replace('"agent-1"', '""').replace('"c-1"', '"c-5"'), "2026-11-02 07:00:11"),
        (9, "k9", GOOD, "2026-11-02 07:00:12"),
    ]
    messages = spark.createDataFrame(rows, "seq long, msg_key string, payload string, arrived_at string") \
        .withColumn("arrived_at", F.to_timestamp("arrived_at"))
    agents = spark.createDataFrame([("agent-1",)], "agent_id string")
    queues = spark.createDataFrame([("support",)], "queue_id string")
    stored = spark.createDataFrame([("c-9",)], "call_id string")
    classified = ingest.classify_messages(messages, agents, queues)
    outcomes = {r.seq: r for r in printable(classified).collect()}
    assert sorted(outcomes) == [1, 3, 4, 5, 6, 7, 8, 9]
    assert outcomes[3].reasons == ["call_type"] and not outcomes[3].passing
    assert outcomes[4].reasons == ["customer_rating"]
    assert outcomes[6].queue_ok is False
    assert outcomes[7].decoded is False
    assert outcomes[8].agent_id is None and outcomes[8].agent_ok is True
    chosen = {r.call_id: (r.seq, r.copies) for r in ingest.dedupe_calls(classified, stored).collect()}
    assert chosen == {"c-1": (1, 2), "c-3": (5, 1), "c-5": (8, 1)}
    summary = {(r.stage, r.reason): r.messages
               for r in ingest.reject_summary(classified, ingest.dedupe_calls(classified, stored)).collect()}
    assert summary == {("validate", "call_type"): 1, ("validate", "customer_rating"): 1,
                       ("reference", "queue"): 1, ("decode", ""): 1, ("duplicate", ""): 1}


def test_odd_values_among_undecodable_rows(spark):
    # Made-up payloads: half a surrogate pair, a number beyond any float, and whole numbers at the limits.
    payloads = ['{"call_id": "\\ud800x"}', '{"sentiment_score": ' + "9" * 321 + "}", '{"wait_seconds": 9007199254740993}',
                '{"wait_seconds": 9223372036854775807}', "junk"]
    rows = [(k, "key", text, None, 0) for k, text in enumerate(payloads)]
    messages = spark.createDataFrame(rows, "seq long, msg_key string, payload string, arrived_at timestamp, source_partition int")
    found = {r.seq: r for r in ingest.decode_messages(messages).select(
        "seq", "decoded", "call_id", "wait_seconds").collect()}
    assert [found[k].decoded for k in range(5)] == [True, False, True, True, False]
    assert found[0].call_id == "�x"
    assert (found[2].wait_seconds, found[3].wait_seconds) == (9007199254740993, 2**63 - 1)
