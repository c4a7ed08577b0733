"""Load reports against simple loops and independent SQL; all rows here are made up or from the test tables."""

import math
from collections import defaultdict
from datetime import datetime, timedelta, timezone

import pytest

from callpulse.operators import realtime, workload
from callpulse.plans import workload as jobs
from callpulse.sources.tables import read_table
from tests.helpers import duck, same_rows

T0 = datetime(2026, 11, 5, 10, tzinfo=timezone.utc)
YEAR_ONE = datetime(1, 1, 1, tzinfo=timezone.utc)


@pytest.mark.parametrize("job,sql", [
    (jobs.run_callers_waiting_by_hour, jobs.CALLERS_WAITING_BY_HOUR_SQL),
    (jobs.run_repeat_contacts, jobs.REPEAT_CONTACTS_SQL)], ids=["waiting", "repeats"])
def test_job_matches_sql(spark, small_dir, job, sql):
    ok, detail = same_rows(job(spark, small_dir), duck(small_dir), sql)
    assert ok, detail


def test_waits_across_hours(spark):
    rows = [("a", T0 + timedelta(minutes=50), 1200), ("a", T0 + timedelta(minutes=55), 60),
            ("a", T0 + timedelta(minutes=56), 60), ("b", T0 + timedelta(minutes=56), 7200), ("b", T0, 0), ("b", T0, -5)]
    found = workload.callers_waiting_by_hour(spark.createDataFrame(rows, "queue_id string, started_at timestamp, wait_seconds int"))
    got = {((r.hour.replace(tzinfo=timezone.utc) - T0).seconds // 3600, r.queue_id): (r.peak_waiting, round(r.mean_waiting * 3600, 6))
           for r in found.selectExpr("to_timestamp_ntz(date_format(hour, 'yyyy-MM-dd HH:mm:ss')) as hour", "queue_id",
                                     "peak_waiting", "mean_waiting").collect()}
    assert got == {(0, "a"): (2, 720), (0, "b"): (1, 240), (0, None): (3, 960), (1, "a"): (1, 600), (1, "b"): (1, 3600),
                   (1, None): (2, 4200), (2, "b"): (1, 3360), (2, None): (1, 3360)}


def agents_by_definition(load, handle, threshold):
    """Erlang C written out, in logarithms against overflow."""
    agents = math.floor(load) + 1
    while True:
        terms = [k * math.log(load) - math.lgamma(k + 1) for k in range(agents + 1)]
        top = max(terms)
        busy = math.exp(terms[-1] - top) * agents / (agents - load)
        waiting = busy / (busy + sum(math.exp(t - top) for t in terms[:-1]))
        if 1 - waiting * math.exp(-(agents - load) * threshold / handle) >= 0.8:
            return agents
        agents += 1


def test_agents_needed(spark):
    cases = [(load, handle, threshold) for load in (0.001, 0.5, 0.99, 1.0, 2.5, 10.0, 99.9, 640.25)
             for handle in (30.0, 400.0) for threshold in (0, 20, 600)]
    df = spark.createDataFrame(cases, "load double, handle double, threshold int")
    found = df.select("*", workload.erlang_agents(df.load, df.handle, df.threshold).alias("n")).collect()
    assert [r.n for r in found] == [agents_by_definition(*case) for case in cases]


def test_staffing_rows(spark):
    calls = [("a", T0, "completed", 100, 20, "x"), ("a", T0 + timedelta(minutes=59), "transferred", 200, 40, "x"),
             ("a", T0, "abandoned", 999, 0, None), ("b", T0, "abandoned", 5, 5, "y"), ("lost", T0, "completed", 60, 0, "z"),
             ("a", YEAR_ONE, "completed", 1, 1, "x")]
    calls = spark.createDataFrame(calls, "queue_id string, started_at timestamp, status string, talk_seconds int, "
                                         "wrap_up_seconds int, agent_id string")
    queues = spark.createDataFrame([("a", 20), ("b", 20)], "queue_id string, sla_threshold_seconds int")
    found = {r.queue_id: (r.calls, r.handle_seconds, r.load, r.agents_needed, r.agents_seen)
             for r in workload.staffing_review(calls, queues).collect()}
    assert found == {"a": (3, 180.0, 0.15, 1, 1), "b": (1, None, None, None, 1), "lost": (1, 60.0, 60 / 3600, None, 1)}


def test_a_call_does_not_repeat_itself(spark):
    """Calls that start after their own end, and one exactly at the end of the window."""
    day = timedelta(days=1)
    rows = [("1", "+1", "a", "inbound", T0 + timedelta(hours=1), T0, True), ("2", "+2", "a", "inbound", T0 + timedelta(hours=1), T0, True),
            ("3", "+2", "b", "inbound", T0 + timedelta(hours=1), T0 + day * 9, True), ("4", "+4", "b", "inbound", T0, T0, True),
            ("5", "+4", "b", "inbound", T0 + day, T0 + day, None), ("6", "+6", "b", "inbound", T0, T0, True),
            ("7", "+6", "b", "outbound", T0 + day / 2, T0 + day, None)]
    calls = spark.createDataFrame(rows, "call_id string, customer_phone string, queue_id string, call_type string, "
                                        "started_at timestamp, ended_at timestamp, is_first_call_resolution boolean")
    found = {r.queue_id: (r.resolved, r.repeated) for r in workload.repeat_contacts(calls).collect()}
    assert found == {"a": (2, 1), "b": (3, 1), None: (5, 2)}


def test_utilisation_matches_a_loop(spark, small_dir):
    events = realtime.realtime_events(read_table(spark, small_dir, "call_messages")).dropDuplicates(["seq"])
    by_agent, last = defaultdict(list), 0
    for r in events.selectExpr("agent_id", "unix_micros(arrived_at) a", "seq", "status", "talk_seconds t", "wrap_up_seconds w").collect():
        last = max(last, r.a)
        if r.agent_id:
            by_agent[r.agent_id].append((r.a, r.seq, r.status, r.t, r.w))
    expected = defaultdict(lambda: [0, 0])
    for agent, found in by_agent.items():
        found.sort()
        for this, following in zip(found, [*found[1:], (last,)]):
            a, _, status, talk, wrap = this
            if status in realtime.FREE_STATUSES:
                continue
            middle = max(a, min(a + talk * 10**6, following[0]))
            for k, (start, end) in enumerate([(a, middle), (middle, max(middle, min(a + (talk + wrap) * 10**6, following[0])))]):
                while start < end:
                    hour = start // 3_600_000_000
                    part = min(end, (hour + 1) * 3_600_000_000)
                    expected[agent, hour][k] += part - start
                    start = part
    got = {(r.agent_id, r.h): [round(r.in_call_seconds * 1e6), round(r.wrap_up_seconds * 1e6)]
           for r in workload.agent_utilisation_by_hour(events).selectExpr("*", "unix_seconds(hour) div 3600 as h").collect()}
    assert got == dict(expected)
    assert all(sum(v) <= 3_600_000_000 for v in got.values())
