"""Reports on deliveries and delays; all rows here are made up or from the test tables."""

from datetime import date, datetime, timezone

import numpy as np

from callpulse.functions.percentiles import exact_percentiles
from callpulse.operators import delivery, ingest
from callpulse.plans import ingest as jobs
from callpulse.sources.tables import read_table

EVENT = '{"call_id": "%s", "queue": "support", "status": "completed"}'


def test_repeats_across_clients_and_days(spark):
    def at(day, hour):
        return datetime(2026, 11, day, hour, tzinfo=timezone.utc)

    one, two = "[%s]" % (EVENT % "a"), "[%s, %s]" % (EVENT % "a", EVENT % "b")
    bodies = spark.createDataFrame([
        (5, one, at(2, 8), "x"), (1, one, at(2, 8), "y"), (2, one, at(3, 1), "y"), (3, "[]", at(2, 9), "x"),
        (4, "[]", at(2, 9), "x"), (6, "[7, 8]", at(3, 9), "y"), (7, "[7, 8]", at(3, 9), "x"), (8, "{}", at(3, 9), "x"),
        (9, two, at(3, 9), "x")], "batch_id long, body string, received_at timestamp, client_id string")
    decoded = ingest.decode_batches(bodies, ("client_id",))
    stored = decoded.filter("batch_id = 1 or batch_id = 9 and position = 1")
    got = {(r.client_id, r.day): tuple(r)[2:] for r in delivery.client_delivery_report(bodies, decoded, stored).collect()}
    # bodies, rejected, repeated, events, calls stored
    assert got == {("x", date(2026, 11, 2)): (3, 0, 2, 1, 0), ("y", date(2026, 11, 2)): (1, 0, 0, 1, 1),
                   ("y", date(2026, 11, 3)): (2, 1, 1, 1, 0), ("x", date(2026, 11, 3)): (3, 2, 1, 2, 1)}


def test_report_agrees_with_the_jobs(spark, small_dir, tmp_path):
    rows = jobs.run_client_delivery_report(spark, small_dir).collect()
    sent = read_table(spark, small_dir, "event_batches")
    assert sum(r.bodies for r in rows) == sent.count()
    assert sum(r.bodies - r.repeated for r in rows) == sent.select("body").distinct().count()
    assert all(r.calls_stored <= r.events for r in rows)
    assert sum(r.events for r in rows) == jobs.run_publish_event_batches(spark, small_dir, f"{tmp_path}/a", f"{tmp_path}/b").count()
    assert sum(r.calls_stored for r in rows) == jobs.run_history_from_batches(spark, small_dir, f"{tmp_path}/c").count()


def test_percentiles_by_selection(spark):
    rng = np.random.default_rng(5)
    groups = {"wide": rng.integers(-10**13, 10**13, 3000), "narrow": rng.integers(10**9, 10**9 + 50, 999),
              "equal": np.full(100, 7), "one": np.array([-3]), "two": np.array([0, 1]), "signs": np.arange(-600, 601)}
    rows = [(key, int(v)) for key, values in groups.items() for v in values] + [("one", None), ("none", None)]
    parts = {"p0": 0.0, "p50": 0.5, "p99": 0.99, "p100": 1.0}
    found = {r.key: r for r in exact_percentiles(spark.createDataFrame(rows, "key string, value long"), ["key"], parts).collect()}
    for key, values in groups.items():
        row = found.pop(key)
        assert (row["min"], row["max"], row.rows) == (values.min(), values.max(), len(values) + (key == "one"))
        np.testing.assert_allclose([row[name] for name in parts], np.quantile(values, list(parts.values())), rtol=1e-12, atol=1e-3)
    assert tuple(found["none"]) == ("none", 1, None, None, None, None, None, None)
