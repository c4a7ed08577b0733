"""Report jobs over the whole call history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import history_reports
from ..session import job_dir
from ..sources.tables import read_table
from ..sources.versions import write_version


def run_queue_wait_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Per day and queue, the median, 90th and 99th percentile of waiting time."""
    return history_reports.queue_wait_distribution(read_table(spark, folder, "call_history"))


def run_ingest_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Per arrival hour, the delays from call end to arrival and from arrival to storage."""
    return history_reports.ingest_latency(read_table(spark, folder, "call_history"),
                                          read_table(spark, folder, "call_arrivals"))


def run_daily_service_report(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the ten KPIs per day and queue, with totals; readers of ``out`` see the newest report only."""
    report = history_reports.daily_service_report(read_table(spark, folder, "call_history"))
    return write_version(report, out or job_dir(spark, "service-report"))


QUEUE_WAIT_DISTRIBUTION_SQL = """
SELECT CAST(ended_at AS DATE) AS day, queue_id, COUNT(*) AS calls, quantile_cont(wait_seconds, 0.5) AS p50,
       quantile_cont(wait_seconds, 0.9) AS p90, quantile_cont(wait_seconds, 0.99) AS p99
FROM call_history GROUP BY ALL
"""

INGEST_LATENCY_SQL = """
WITH a AS (SELECT call_id, MIN(arrived_at) AS arrived_at FROM call_arrivals GROUP BY call_id),
d AS (SELECT date_trunc('hour', a.arrived_at) AS hour,
             CASE WHEN year(ended_at) > 1 THEN (epoch_us(a.arrived_at) - epoch_us(ended_at)) / 1e6 END AS delivery,
             (epoch_us(created_at) - epoch_us(a.arrived_at)) / 1e6 AS storage
      FROM call_history JOIN a USING (call_id))
SELECT hour, COUNT(*) AS calls, MIN(delivery) AS delivery_min, quantile_cont(delivery, 0.5) AS delivery_p50,
       quantile_cont(delivery, 0.9) AS delivery_p90, quantile_cont(delivery, 0.99) AS delivery_p99,
       MAX(delivery) AS delivery_max, MIN(storage) AS storage_min, quantile_cont(storage, 0.5) AS storage_p50,
       quantile_cont(storage, 0.9) AS storage_p90, quantile_cont(storage, 0.99) AS storage_p99,
       MAX(storage) AS storage_max
FROM d GROUP BY hour
"""
