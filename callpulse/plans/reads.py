"""Dashboard read jobs over the stored metric series and realtime log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import reads
from ..sources.tables import read_table


def _metrics(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "metric_history")


def run_latest_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return reads.latest_metrics(_metrics(spark, folder))


def run_latest_queue_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return reads.latest_queue_metrics(_metrics(spark, folder))


def run_status_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return reads.status_distribution(_metrics(spark, folder))


def run_agent_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    return reads.agent_leaderboard(_metrics(spark, folder), read_table(spark, folder, "agents"))


def run_top_agents(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return reads.top_agents(_metrics(spark, folder), read_table(spark, folder, "agents"), k)


def run_recent_global_metrics(spark: SparkSession, folder: str, n: int = 100) -> DataFrame:
    return reads.recent_global_metrics(_metrics(spark, folder), n)


def run_nest_latest_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return reads.nest_latest_metrics(_metrics(spark, folder))


def run_nest_queue_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return reads.nest_queue_metrics(_metrics(spark, folder))


def run_kpi_report(spark: SparkSession, folder: str) -> DataFrame:
    return reads.kpi_report(_metrics(spark, folder))


def run_queue_call_shares(spark: SparkSession, folder: str) -> DataFrame:
    return reads.queue_call_shares(_metrics(spark, folder))


def run_status_shares(spark: SparkSession, folder: str) -> DataFrame:
    return reads.status_shares(_metrics(spark, folder))


def run_queue_health(spark: SparkSession, folder: str) -> DataFrame:
    return reads.queue_health(_metrics(spark, folder))


def run_format_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return reads.format_metrics(_metrics(spark, folder))


def run_label_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return reads.label_metrics(_metrics(spark, folder))


def run_health_bands(spark: SparkSession, folder: str) -> DataFrame:
    return reads.health_bands(read_table(spark, folder, "live_snapshots"))


def run_snapshot_integrity(spark: SparkSession, folder: str) -> DataFrame:
    return reads.snapshot_integrity(_metrics(spark, folder), read_table(spark, folder, "queues"),
                                    read_table(spark, folder, "agents"))


# Independent statements of the read jobs, in DuckDB SQL over the tables.

_MARKERS = """
WITH mk AS (SELECT time_window, MAX(calculated_at) AS marker FROM metric_history
            WHERE queue_id IS NULL AND name = 'calls_count' GROUP BY time_window)
"""

LATEST_METRICS_SQL = _MARKERS + """
SELECT m.time_window, m.name, m.value, m.calculated_at
FROM metric_history m JOIN mk ON m.time_window = mk.time_window AND m.calculated_at = mk.marker
WHERE m.queue_id IS NULL
"""

LATEST_QUEUE_METRICS_SQL = _MARKERS + """
SELECT m.time_window, m.queue_id, m.name, m.value
FROM metric_history m JOIN mk ON m.time_window = mk.time_window AND m.calculated_at = mk.marker
WHERE m.queue_id IS NOT NULL AND m.time_window IN ('2m', '10m')
"""

STATUS_DISTRIBUTION_SQL = _MARKERS + """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY value DESC, status) AS INTEGER) AS rank, status,
       CAST(CASE WHEN value < 0 THEN -ROUND(-value) ELSE ROUND(value) END AS INTEGER) AS count
FROM (SELECT substr(m.name, 8) AS status, m.value
      FROM metric_history m JOIN mk ON mk.time_window = '10m' AND m.time_window = '10m'
           AND m.calculated_at = mk.marker
      WHERE m.queue_id IS NULL AND starts_with(m.name, 'status_'))
"""

AGENT_LEADERBOARD_SQL = _MARKERS + """
SELECT a.agent_id, a.full_name,
       CAST(CASE WHEN m.value < 0 THEN -ROUND(-m.value) ELSE ROUND(m.value) END AS INTEGER) AS calls_count
FROM metric_history m JOIN mk ON mk.time_window = '10m' AND m.time_window = '10m'
     AND m.calculated_at = mk.marker
JOIN agents a ON a.agent_id = replace(m.name, 'agent_calls_', '')
WHERE m.queue_id IS NULL AND starts_with(m.name, 'agent_calls_')
"""

TOP_AGENTS_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY calls_count DESC, agent_id) AS INTEGER) AS rank,
       agent_id, full_name, calls_count, 0.0::DOUBLE AS avg_talk_time, 0.0::DOUBLE AS sla_percent,
       0.0::DOUBLE AS avg_rating
FROM (""" + AGENT_LEADERBOARD_SQL + """) ORDER BY calls_count DESC, agent_id LIMIT 10
"""

RECENT_GLOBAL_METRICS_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY calculated_at DESC, metric_id) AS INTEGER) AS rank,
       metric_id, name, value, time_window, queue_id, calculated_at
FROM metric_history WHERE queue_id IS NULL
ORDER BY calculated_at DESC, metric_id LIMIT 100
"""

QUEUE_CALL_SHARES_SQL = """
SELECT time_window, queue_id, calls, SUM(calls) OVER (PARTITION BY time_window) AS total,
       CASE WHEN SUM(calls) OVER (PARTITION BY time_window) <> 0
            THEN calls * 100.0 / SUM(calls) OVER (PARTITION BY time_window) ELSE 0 END AS share_percent
FROM (SELECT time_window, queue_id,
             CAST(CASE WHEN value < 0 THEN -ROUND(-value) ELSE ROUND(value) END AS BIGINT) AS calls
      FROM (""" + LATEST_QUEUE_METRICS_SQL + """) WHERE name = 'calls_count')
"""

HEALTH_BANDS_SQL = """
SELECT updated_at,
       CASE WHEN service_level >= 80 THEN 'green' WHEN service_level >= 60 THEN 'amber' ELSE 'red' END
         AS service_band,
       CASE WHEN abandonment_rate <= 5 THEN 'green' WHEN abandonment_rate <= 10 THEN 'amber'
            ELSE 'red' END AS abandonment_band,
       CASE WHEN avg_wait_sec > 20 THEN 'amber' ELSE 'green' END AS wait_band
FROM live_snapshots
"""


def run_dashboard_refresh(spark: SparkSession, folder: str,
                          as_of: str = "2026-11-05T12:00:00Z") -> DataFrame:
    """One full dashboard read cycle as a long-form panel table."""
    from ..operators.dashboard import dashboard_refresh

    return dashboard_refresh(_metrics(spark, folder), read_table(spark, folder, "agents"),
                             read_table(spark, folder, "live_snapshots"), as_of)


STATUS_SHARES_SQL = """
SELECT status, count, SUM(count) OVER () AS total,
       CASE WHEN SUM(count) OVER () <> 0 THEN count * 100.0 / SUM(count) OVER () ELSE 0 END
         AS share_percent
FROM (""" + STATUS_DISTRIBUTION_SQL + """)
"""

QUEUE_HEALTH_SQL = """
SELECT time_window, queue_id, sla AS sla_percent, ab AS abandonment_rate,
       CASE WHEN sla >= 80 THEN 'green' WHEN sla >= 60 THEN 'amber' ELSE 'red' END AS service_band,
       CASE WHEN ab <= 5 THEN 'green' WHEN ab <= 10 THEN 'amber' ELSE 'red' END AS abandonment_band
FROM (SELECT time_window, queue_id,
             COALESCE(MAX(value) FILTER (WHERE name = 'sla_percent'), 0) AS sla,
             COALESCE(MAX(value) FILTER (WHERE name = 'abandonment_rate'), 0) AS ab
      FROM (""" + LATEST_QUEUE_METRICS_SQL + """) GROUP BY time_window, queue_id)
"""

SNAPSHOT_INTEGRITY_SQL = """
WITH kpi(name) AS (VALUES ('calls_count'), ('avg_wait_seconds'), ('avg_talk_seconds'),
  ('avg_handle_time'), ('sla_percent'), ('abandonment_rate'), ('transfer_rate'), ('fcr_rate'),
  ('avg_customer_rating'), ('avg_sentiment')),
per_snapshot AS (
  SELECT m.calculated_at,
         COUNT(*) FILTER (WHERE m.queue_id IS NULL AND m.name IN (SELECT name FROM kpi)) AS centre_rows,
         COUNT(DISTINCT (m.time_window, m.name)) FILTER (WHERE m.queue_id IS NULL
           AND m.name IN (SELECT name FROM kpi)) AS centre_keys,
         COUNT(DISTINCT m.queue_id) FILTER (WHERE m.queue_id IS NOT NULL
           AND m.queue_id NOT IN (SELECT queue_id FROM queues)) AS queue_gaps,
         COUNT(*) FILTER (WHERE m.queue_id IS NULL AND starts_with(m.name, 'agent_calls_')
           AND substr(m.name, 13) NOT IN (SELECT agent_id FROM agents)) AS unknown_agents
  FROM metric_history m GROUP BY m.calculated_at
), per_window AS (
  SELECT calculated_at, time_window,
         COALESCE(SUM(value) FILTER (WHERE queue_id IS NULL AND name = 'calls_count'), 0) AS centre,
         COALESCE(SUM(value) FILTER (WHERE queue_id IS NOT NULL AND name = 'calls_count'), 0) AS queues,
         COALESCE(SUM(value) FILTER (WHERE queue_id IS NULL AND starts_with(name, 'status_')), 0)
           AS statuses
  FROM metric_history GROUP BY calculated_at, time_window
)
SELECT p.calculated_at, p.centre_rows, p.centre_rows = 20 AND p.centre_keys = 20 AS complete,
       p.queue_gaps, p.unknown_agents,
       BOOL_AND(abs(w.queues - w.centre) < 1e-9
                AND (w.time_window <> '10m' OR abs(w.statuses - w.centre) < 1e-9)) AS counts_match
FROM per_snapshot p JOIN per_window w USING (calculated_at)
GROUP BY p.calculated_at, p.centre_rows, p.centre_keys, p.queue_gaps, p.unknown_agents
"""
