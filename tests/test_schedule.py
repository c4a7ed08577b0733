"""The analyser as a service: every run extends and expires one metric store."""

from collections import Counter
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from callpulse.operators import kpis
from callpulse.plans import store as jobs
from callpulse.sources.tables import read_table
from callpulse.sources.versions import complete_versions, read_version
from tests.helpers import rows_of_spark

STEP = timedelta(minutes=2)
LAST = datetime(2026, 11, 9, tzinfo=timezone.utc)
FIGURES = ["name", "value", "time_window", "queue_id", "calculated_at"]


def test_snapshots_of_a_schedule_equal_single_ones(spark, small_dir):
    calls = read_table(spark, small_dir, "call_history")
    first = LAST - 3 * STEP
    got = Counter(rows_of_spark(kpis.scheduled_snapshots(calls, first, LAST, STEP).select(*FIGURES)))
    want = Counter()
    for n in range(4):
        at = first + n * STEP
        seen = calls.filter(F.col("created_at") <= F.lit(at))
        want += Counter(rows_of_spark(kpis.metrics_snapshot(seen, at).select(*FIGURES)))
    assert got == want


def test_schedule_keeps_one_store(spark, small_dir, tmp_path):
    out = str(tmp_path / "metrics")
    first = LAST - 35 * STEP
    once = jobs.run_analyser_schedule(spark, small_dir, first, LAST, out=out)
    rows = Counter(rows_of_spark(once.select(*FIGURES)))
    assert once.select("metric_id").distinct().count() == once.count()
    oldest = LAST - timedelta(hours=1)
    ticks = [first + n * STEP for n in range(36)]
    old = read_table(spark, small_dir, "metric_history").filter(
        (F.col("calculated_at") >= F.lit(oldest)) & ~F.col("calculated_at").isin(ticks))
    new = kpis.scheduled_snapshots(read_table(spark, small_dir, "call_history"), oldest, LAST, STEP)
    assert rows == Counter(rows_of_spark(old.select(*FIGURES))) + Counter(rows_of_spark(new.select(*FIGURES)))
    kept = old.join(once, "metric_id", "left_anti")
    assert kept.isEmpty()

    # A run that breaks off leaves a version without its mark; readers and the next schedule pass it over.
    (tmp_path / "metrics" / f"version={max(complete_versions(spark, out)) + 1}").mkdir()
    assert Counter(rows_of_spark(read_version(spark, out).select(*FIGURES))) == rows
    again = jobs.run_analyser_schedule(spark, small_dir, LAST - STEP, LAST, out=out)
    assert Counter(rows_of_spark(again.select(*FIGURES))) == rows
