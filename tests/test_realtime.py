"""The per-second realtime series against the single-instant operator."""

import random
from datetime import timedelta, timezone

from callpulse.operators import realtime
from callpulse.sources.tables import read_table
from tests.helpers import data_dir


def test_series_equals_point_records(spark):
    events = realtime.realtime_events(read_table(spark, data_dir("sf0.001"), "call_messages")).cache()
    series = {r.updated_at: r.asDict() for r in realtime.realtime_snapshot_series(events).collect()}
    seconds = sorted(series)
    assert seconds[-1] - seconds[0] == timedelta(seconds=len(seconds) - 1)
    rng = random.Random(11)
    arrivals = [r.arrived_at for r in events.select("arrived_at").collect()]
    sample = rng.sample(seconds, 12) + seconds[:1] + seconds[-1:]
    sample += [a.replace(microsecond=0) + timedelta(seconds=1) for a in rng.sample(arrivals, 12)]
    for t in sample:
        if t not in series:
            continue
        point = realtime.realtime_snapshot(events, t.replace(tzinfo=timezone.utc)).first().asDict()
        assert point == series[t], t
    events.unpersist()


def test_buffer_evicts_only_on_arrival(spark):
    # Arrivals made up for the test: two events, then silence.
    from pyspark.sql import functions as F
    rows = [(1, "2026-11-05 11:50:00", "agent-1", "completed", 10, 30, 5, True),
            (2, "2026-11-05 11:54:00", "", "abandoned", 50, 0, 0, False)]
    events = spark.createDataFrame(
        rows, "seq long, arrived_at string, agent_id string, status string, wait_seconds long, "
              "talk_seconds long, wrap_up_seconds long, sla_met boolean").withColumn(
        "arrived_at", F.to_timestamp("arrived_at"))
    late = "2026-11-05T12:30:00Z"
    assert sorted(r.seq for r in realtime.recent_calls(events, late).collect()) == [1, 2]
    figures = realtime.realtime_service_metrics(events, late).first()
    assert (figures.calls, figures.avg_wait_sec, figures.longest_wait_sec) == (2, 30, 50)
    assert figures.abandonment_rate == 50.0
    assert realtime.agent_occupancy(events, "2026-11-05T11:50:02Z").first().agents_in_call == 1
    assert realtime.agent_occupancy(events, "2026-11-05T11:50:03Z").first().agents_wrap_up == 1
    assert realtime.agent_occupancy(events, "2026-11-05T11:50:04Z").first().agents_available == 20


def test_buffer_reaches_back_over_undecodable_messages(spark):
    # Made-up messages: one event, then an hour of text that is no event.
    rows = [(1, "{}", 0), (2, "{}", 200)] + [(k, "not an event", 60 * k) for k in range(5, 65)]
    messages = spark.createDataFrame(rows, "seq long, payload string, second long").selectExpr(
        "seq", "payload", "timestamp_seconds(1793880000 + second) as arrived_at")
    as_of = "2026-11-06T00:00:00Z"
    everything = realtime.recent_calls(realtime.realtime_events(messages), as_of).select("seq").collect()
    found = realtime.recent_calls(realtime.buffer_events(messages, as_of), as_of).select("seq").collect()
    assert sorted(found) == sorted(everything) and len(found) == 2


def test_buffer_starts_between_two_events_of_a_second(spark):
    # Made-up bursts 300 seconds apart: the buffer's start parts the events of one second.
    events = spark.range(40).selectExpr(
        "id as seq", "timestamp_micros(1793880000000000 + (id div 10) * 150000000 + (id % 10) * 130000 + id * 7) as arrived_at",
        "'' as agent_id", "if(id % 3 = 0, 'abandoned', 'completed') as status", "100 - id as wait_seconds",
        "0L as talk_seconds", "0L as wrap_up_seconds", "id % 2 = 0 as sla_met")
    for row in realtime.realtime_snapshot_series(events).filter("second(updated_at) in (0, 1, 2, 30, 31, 32)").collect():
        point = realtime.realtime_snapshot(events, row.updated_at.replace(tzinfo=timezone.utc)).first()
        assert point.asDict() == row.asDict()
