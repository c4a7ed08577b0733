"""Analyser runs against the metric store."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.timeutil import instant, ts_lit
from ..operators import kpis, store
from ..plans.kpi import KPI_AS_OF
from ..session import job_dir
from ..sources.tables import read_table
from ..sources.versions import RecentVersions, complete_versions, read_version, write_version


def _stored_metrics(spark: SparkSession, folder: str, path: str) -> DataFrame:
    stored = read_version(spark, path)
    return read_table(spark, folder, "metric_history") if stored is None else stored


def run_expire_metrics(spark: SparkSession, folder: str, as_of: str = KPI_AS_OF,
                       out: str | None = None) -> DataFrame:
    """Write the metric store without the rows older than the retention period.

    ``out`` is a store that earlier runs have written; the first run starts
    from ``metric_history``.
    """
    path = out or job_dir(spark, "metric-store")
    return write_version(store.expire_metrics(_stored_metrics(spark, folder, path), as_of), path)


def run_kpi_snapshot_job(spark: SparkSession, folder: str, as_of: str = KPI_AS_OF,
                         out: str | None = None) -> DataFrame:
    """One analyser run at T: snapshot, add to the store all or nothing, expire.

    Runs with the same ``out`` extend one store; the first one starts from
    ``metric_history``.  The new store is written by one Spark job and becomes
    visible only when the job commits, so readers never see half a snapshot.
    """
    snapshot = kpis.metrics_snapshot(read_table(spark, folder, "call_history"), as_of)
    path = out or job_dir(spark, "metric-store")
    return write_version(store.add_snapshot(_stored_metrics(spark, folder, path), snapshot, as_of), path)


def run_analyser_schedule(spark: SparkSession, folder: str, first: str | datetime = "2026-11-08T22:00:00Z",
                          last: str | datetime = KPI_AS_OF, every: timedelta = timedelta(minutes=2),
                          out: str | None = None) -> DataFrame:
    """The analyser as a service: one run for each instant of the schedule, all on one metric store.

    Every run adds its snapshot to the store that the run before it left and
    expires old rows, in a single commit.  If one fails, readers keep the
    store of the last complete run, and the schedule can be started again on it.
    The figures of all runs are computed together, from one scan of the calls.
    """
    path = out or job_dir(spark, "metric-store")
    figures = job_dir(spark, "snapshots")
    (kpis.scheduled_snapshots(read_table(spark, folder, "call_history"), first, last, every)
     .repartitionByRange("calculated_at").write.parquet(figures))
    snapshots = spark.read.parquet(figures)
    versions = RecentVersions(path)
    number = max(complete_versions(spark, path), default=0)
    at, stored = instant(first), _stored_metrics(spark, folder, path)
    while at <= instant(last):
        number += 1
        stored = versions.write(store.add_snapshot(stored, snapshots.filter(F.col("calculated_at") == ts_lit(at)), at), number)
        at += every
    return stored


EXPIRE_METRICS_SQL = """
SELECT metric_id, name, value, time_window, queue_id, calculated_at FROM metric_history
WHERE calculated_at >= TIMESTAMPTZ '2026-11-09 00:00:00+00' - INTERVAL 1 HOUR
"""
