"""Dashboard reads on small made-up metric stores, including an empty one."""

from datetime import datetime, timezone

from callpulse.functions.kpi import KPI_NAMES
from callpulse.operators import reads

DDL = ("metric_id long, name string, value double, time_window string, queue_id string, "
       "calculated_at timestamp")
T1 = datetime(2026, 11, 8, 10, 0, tzinfo=timezone.utc)
T2 = datetime(2026, 11, 8, 10, 2, tzinfo=timezone.utc)


def test_empty_store_defaults(spark):
    empty = spark.createDataFrame([], DDL)
    nested = reads.nest_latest_metrics(empty).collect()
    assert sorted(r.time_window for r in nested) == ["10m", "2m"]
    assert all(r.values == {n: 0.0 for n in KPI_NAMES} for r in nested)
    report = reads.kpi_report(empty).collect()
    assert [r.name for r in sorted(report, key=lambda r: r.position)] == KPI_NAMES
    shown = {r.name: (r.value_2m, r.value_10m) for r in report}
    assert shown["calls_count"] == ("0", "0") and shown["avg_sentiment"] == ("0.00", "0.00")
    assert reads.nest_queue_metrics(empty).count() == 0


def test_marker_and_formats(spark):
    # A made-up store: an older complete snapshot and a newer one without queue rows.
    rows = [
        (1, "calls_count", 4.0, "10m", None, T1), (2, "calls_count", 3.0, "10m", "sales", T1),
        (3, "status_completed", 2.5, "10m", None, T1),
        (4, "calls_count", 7.0, "10m", None, T2), (5, "sla_percent", 66.65, "10m", None, T2),
        (6, "avg_sentiment", 1.005, "10m", None, T2), (7, "agent_calls_agent_calls_x", 2.0, "10m", None, T2),
        (8, "avg_wait_seconds", 2.5, "2m", None, T2), (9, "status_abandoned", 2.5, "10m", None, T2),
    ]
    store = spark.createDataFrame(rows, DDL)
    latest = {(r.time_window, r.name) for r in reads.latest_metrics(store).collect()}
    assert ("10m", "calls_count") in latest and ("10m", "status_completed") not in latest
    assert ("2m", "avg_wait_seconds") not in latest  # no 2m marker at all
    assert reads.latest_queue_metrics(store).count() == 0
    dist = reads.status_distribution(store).collect()
    assert [(r["rank"], r["status"], r["count"]) for r in dist] == [(1, "abandoned", 3)]
    formats = {r.metric_id: (r.kind, r.number) for r in reads.format_metrics(store).collect()}
    assert formats[5] == ("percent", "66.7") and formats[6] == ("sentiment", "1.00")
    assert formats[8] == ("seconds", "3") and formats[4] == ("count", "7")
