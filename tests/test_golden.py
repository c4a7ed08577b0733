"""Hand-worked calls covering each window boundary, FCR above 100 and both busy states."""

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from callpulse.operators import history_reports, kpis, realtime
from callpulse.operators.encode import encode_call_events
from callpulse.operators.ingest import decode_messages

T = datetime(2024, 1, 1, 12, 0, tzinfo=timezone.utc)

# (call_id, agent_id, queue_id, status, age, wait, talk, hold, wrap, fcr, sla_met, rating, sentiment)
CALLS = [
    ("c1", "agent-1", "support", "completed", 3, 10, 60, 0, 20, True, True, 5, 0.5),
    ("c2", "agent-2", "sales", "transferred", 4, 25, 30, 10, 20, True, False, None, -0.25),
    ("c3", None, "support", "abandoned", 120, 46, 0, 0, 0, False, False, None, None),
    ("c4", "agent-1", "billing", "completed", 300, 20, 80, 20, 10, True, True, 4, 0.75),
    ("c5", None, "vip", "voicemail", 600, 5, 0, 0, 0, False, False, None, None),
    ("c6", "agent-3", "sales", "completed", 601, 8, 40, 0, 10, False, True, 1, -1.0),
]

EXPECTED = {
    "calls_count": (3, 5), "avg_wait_seconds": (27, 21.2), "avg_talk_seconds": (30, 34),
    "avg_handle_time": (73.666667, 71.2), "sla_percent": (33.333333, 40),
    "abandonment_rate": (33.333333, 20), "transfer_rate": (33.333333, 20), "fcr_rate": (200, 150),
    "avg_customer_rating": (5, 4.5), "avg_sentiment": (0.125, 0.333333),
}


@pytest.fixture(scope="module")
def calls(spark):
    rows = []
    for c in CALLS:
        ended = T - timedelta(seconds=c[4])
        started = ended - timedelta(seconds=c[5] + c[6] + c[8])
        rows.append((c[0], c[1], "555 0100", c[2], "inbound", started,
                     started + timedelta(seconds=c[5]) if c[3] in ("completed", "transferred") else None,
                     ended, c[3], "", c[5], c[6], c[7], c[8], 0, c[9], c[11], c[12], c[10], None, None, ended))
    ddl = ("call_id string, agent_id string, customer_phone string, queue_id string, call_type string, "
           "started_at timestamp, answered_at timestamp, ended_at timestamp, status string, "
           "disconnect_reason string, wait_seconds int, talk_seconds int, hold_seconds int, "
           "wrap_up_seconds int, transfer_count int, is_first_call_resolution boolean, customer_rating int, "
           "sentiment_score double, sla_met boolean, ivr_path string, skill_used string, created_at timestamp")
    return spark.createDataFrame(rows, ddl)


def test_snapshot_values(calls):
    rows = kpis.metrics_snapshot(calls, T).collect()
    assert len(rows) == 50
    centre = {(r.name, r.time_window): r.value for r in rows if r.queue_id is None}
    for name, (two, ten) in EXPECTED.items():
        assert centre[(name, "2m")] == pytest.approx(two, abs=1e-6)
        assert centre[(name, "10m")] == pytest.approx(ten, abs=1e-6)
    assert sum(1 for r in rows if r.queue_id is not None) == 24
    assert centre[("agent_calls_agent-1", "10m")] == 2 and centre[("agent_calls_agent-2", "10m")] == 1
    assert {n for n, w in centre if n.startswith("status_")} == {
        "status_completed", "status_abandoned", "status_transferred", "status_voicemail"}


def test_empty_window_gives_zeros(calls):
    later = T + timedelta(days=1)
    rows = kpis.metrics_snapshot(calls, later).collect()
    assert len(rows) == 20 and all(r.value == 0.0 for r in rows)


def test_realtime_record(spark, calls):
    # The stored golden calls re-encoded as stream messages that arrive when they end.
    messages = encode_call_events(calls).select(
        F.monotonically_increasing_id().alias("seq"), F.col("key").alias("msg_key"),
        F.col("value").alias("payload"), F.col("timestamp").alias("arrived_at"))
    events = realtime.realtime_events(messages)
    record = realtime.realtime_snapshot(events, T).first()
    assert (record.agents_in_call, record.agents_wrap_up, record.agents_available) == (1, 1, 18)
    assert (record.avg_wait_sec, record.longest_wait_sec, record.calls_per_minute) == (25, 46, 0)
    assert record.service_level == pytest.approx(50) and record.abandonment_rate == pytest.approx(25)
    assert decode_messages(messages).filter("decoded").count() == 6


def test_daily_report_totals(calls):
    rows = {(str(r.day), r.queue_id): r for r in history_reports.daily_service_report(calls).collect()}
    total = rows[("None", None)]
    assert set(rows) == {(day, queue) for day in ("2024-01-01", "None")
                         for queue in ("support", "sales", "billing", "vip", None)}
    assert (total.calls_count, rows[("2024-01-01", "support")].calls_count) == (6, 2)
    assert total.avg_wait_seconds == pytest.approx(19) and total.fcr_rate == pytest.approx(100)
    assert history_reports.daily_service_report(calls.limit(0)).count() == 0
