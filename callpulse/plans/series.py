"""KPI series backfills, their comparison, and late-storage reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import series
from ..session import checkpointer, job_dir
from ..sources.store import read_metric_store, write_metric_store
from ..sources.tables import read_table


def _series(spark: SparkSession, folder: str, mode: str) -> DataFrame:
    return series.kpi_series(read_table(spark, folder, "call_history"), mode,
                             checkpoint=checkpointer(spark))


def run_kpi_series_restated(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Backfill of the restated series, written to a metric store (one snapshot per tick)."""
    path = store or job_dir(spark, "kpi-series-restated")
    write_metric_store(_series(spark, folder, "restated"), path)
    return read_metric_store(spark, path)


def run_kpi_series_as_seen(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Backfill of the series as the live analyser wrote it, to a metric store."""
    path = store or job_dir(spark, "kpi-series-as-seen")
    write_metric_store(_series(spark, folder, "as_seen"), path)
    return read_metric_store(spark, path)


def run_kpi_revisions(spark: SparkSession, folder: str) -> DataFrame:
    return series.revisions_of_calls(read_table(spark, folder, "call_history"),
                                     checkpoint=checkpointer(spark))


def run_late_calls_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return series.late_calls_by_day(read_table(spark, folder, "call_history"))


LATE_CALLS_BY_DAY_SQL = """
SELECT CAST(ended_at AS DATE) AS day, queue_id, COUNT(*) AS calls,
       COUNT(*) FILTER (WHERE epoch_us(created_at) > (floor(epoch_us(ended_at) / 120000000) + 1) * 120000000)
         AS late_2m,
       COUNT(*) FILTER (WHERE epoch_us(created_at) > floor((epoch_us(ended_at) + 600000000) / 120000000) * 120000000)
         AS late_10m
FROM call_history GROUP BY ALL
"""

# Restated series: ticks every 2 minutes, closed windows [T - W, T).
KPI_SERIES_RESTATED_SQL = """
WITH ticks AS (
  SELECT TIMESTAMPTZ '2026-11-02 00:02:00+00' + i * INTERVAL 2 MINUTE AS t
  FROM range(5040) r(i)
), win AS (SELECT * FROM (VALUES ('2m', 2), ('10m', 10)) v(time_window, w)),
calls_at AS (
  SELECT ticks.t, win.time_window, c.*
  FROM ticks JOIN win ON TRUE
  JOIN call_history c ON c.ended_at >= ticks.t - win.w * INTERVAL 1 MINUTE AND c.ended_at < ticks.t
), centre AS (
  SELECT ticks.t, win.time_window,
         COUNT(c.t)::DOUBLE AS calls_count,
         COALESCE(AVG(c.wait_seconds), 0) AS avg_wait_seconds,
         COALESCE(AVG(c.talk_seconds), 0) AS avg_talk_seconds,
         COALESCE(AVG(c.wait_seconds::BIGINT + c.talk_seconds + c.hold_seconds + c.wrap_up_seconds), 0)
           AS avg_handle_time,
         COALESCE(AVG(CASE WHEN c.sla_met THEN 100.0 ELSE 0.0 END), 0) AS sla_percent,
         COALESCE(AVG(CASE WHEN c.status = 'abandoned' THEN 100.0 ELSE 0.0 END), 0) AS abandonment_rate,
         COALESCE(AVG(CASE WHEN c.status = 'transferred' THEN 100.0 ELSE 0.0 END), 0) AS transfer_rate,
         CASE WHEN COUNT(*) FILTER (WHERE c.status = 'completed') > 0 THEN
           COUNT(*) FILTER (WHERE c.is_first_call_resolution) * 100.0
           / COUNT(*) FILTER (WHERE c.status = 'completed') ELSE 0 END AS fcr_rate,
         COALESCE(AVG(c.customer_rating), 0) AS avg_customer_rating,
         COALESCE(AVG(c.sentiment_score), 0) AS avg_sentiment
  FROM ticks JOIN win ON TRUE
  LEFT JOIN calls_at c ON c.t = ticks.t AND c.time_window = win.time_window
  GROUP BY ticks.t, win.time_window
)
SELECT name, value, time_window, CAST(NULL AS VARCHAR) AS queue_id, t AS calculated_at
FROM centre UNPIVOT (value FOR name IN (calls_count, avg_wait_seconds, avg_talk_seconds,
  avg_handle_time, sla_percent, abandonment_rate, transfer_rate, fcr_rate, avg_customer_rating,
  avg_sentiment))
UNION ALL
SELECT name, value, time_window, queue_id, t FROM (
  SELECT t, time_window, queue_id, COUNT(*)::DOUBLE AS calls_count, AVG(wait_seconds) AS avg_wait_seconds,
         AVG(CASE WHEN sla_met THEN 100.0 ELSE 0.0 END) AS sla_percent,
         AVG(CASE WHEN status = 'abandoned' THEN 100.0 ELSE 0.0 END) AS abandonment_rate
  FROM calls_at GROUP BY ALL
) UNPIVOT (value FOR name IN (calls_count, avg_wait_seconds, sla_percent, abandonment_rate))
UNION ALL
SELECT 'status_' || status, COUNT(*)::DOUBLE, time_window, NULL, t
FROM calls_at WHERE time_window = '10m' GROUP BY ALL
UNION ALL
SELECT 'agent_calls_' || agent_id, COUNT(*)::DOUBLE, time_window, NULL, t
FROM calls_at WHERE time_window = '10m' AND agent_id IS NOT NULL
  AND status IN ('completed', 'transferred') GROUP BY ALL
"""

# As-seen series: the same ticks; calls stored by T with ended_at >= T - W.
KPI_SERIES_AS_SEEN_SQL = KPI_SERIES_RESTATED_SQL.replace(
    "c.ended_at >= ticks.t - win.w * INTERVAL 1 MINUTE AND c.ended_at < ticks.t",
    "c.ended_at >= ticks.t - win.w * INTERVAL 1 MINUTE AND c.created_at <= ticks.t")

KPI_REVISIONS_SQL = """
SELECT COALESCE(a.calculated_at, r.calculated_at) AS calculated_at,
       COALESCE(a.time_window, r.time_window) AS time_window,
       CASE WHEN a.calculated_at IS NOT NULL THEN a.queue_id ELSE r.queue_id END AS queue_id,
       COALESCE(a.name, r.name) AS name, a.value AS as_seen, r.value AS restated,
       r.value - a.value AS delta
FROM (""" + KPI_SERIES_AS_SEEN_SQL + """) a
FULL OUTER JOIN (""" + KPI_SERIES_RESTATED_SQL + """) r
  ON a.calculated_at = r.calculated_at AND a.time_window = r.time_window
 AND a.queue_id IS NOT DISTINCT FROM r.queue_id AND a.name = r.name
WHERE a.value IS NULL OR r.value IS NULL OR abs(r.value - a.value) > 1e-9
"""


def run_storage_delay_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return series.storage_delay_by_day(read_table(spark, folder, "call_history"))


STORAGE_DELAY_BY_DAY_SQL = """
WITH h AS (
  SELECT CAST(ended_at AS DATE) AS day, queue_id,
         CAST(floor((epoch_us(created_at) - epoch_us(ended_at)) / 1000000) AS BIGINT) AS delay,
         COUNT(*) AS k
  FROM call_history GROUP BY ALL
), r AS (
  SELECT day, queue_id, delay,
         SUM(k) OVER (PARTITION BY day, queue_id ORDER BY delay) AS cum,
         SUM(k) OVER (PARTITION BY day, queue_id) AS calls
  FROM h
)
SELECT day, queue_id, MAX(calls) AS calls,
       MIN(delay) FILTER (WHERE cum >= ceil(calls * 0.5)) AS p50_delay_seconds,
       MIN(delay) FILTER (WHERE cum >= ceil(calls * 0.9)) AS p90_delay_seconds,
       MIN(delay) FILTER (WHERE cum >= ceil(calls * 0.99)) AS p99_delay_seconds,
       MAX(delay) AS max_delay_seconds
FROM r GROUP BY day, queue_id
"""
