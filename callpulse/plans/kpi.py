"""KPI snapshot jobs over the stored call history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import kpis
from ..sources.tables import read_table

# Default evaluation time of the KPI jobs: the end of the stored week.
KPI_AS_OF = "2026-11-09T00:00:00Z"


def run_calls_in_window(spark: SparkSession, folder: str, as_of: str = KPI_AS_OF,
                        window_minutes: int = 10) -> DataFrame:
    calls = read_table(spark, folder, "call_history")
    return kpis.calls_in_window(calls, as_of, window_minutes).select(
        "call_id", "queue_id", "status", "ended_at")


def run_global_kpis(spark: SparkSession, folder: str, as_of: str = KPI_AS_OF,
                    window_minutes: int = 10) -> DataFrame:
    return kpis.global_kpis(read_table(spark, folder, "call_history"), as_of, window_minutes)


def run_queue_kpis(spark: SparkSession, folder: str, as_of: str = KPI_AS_OF,
                   window_minutes: int = 10) -> DataFrame:
    return kpis.queue_kpis(read_table(spark, folder, "call_history"), as_of, window_minutes)


def run_status_counts(spark: SparkSession, folder: str, as_of: str = KPI_AS_OF) -> DataFrame:
    return kpis.status_counts(read_table(spark, folder, "call_history"), as_of, 10)


def run_agent_call_counts(spark: SparkSession, folder: str, as_of: str = KPI_AS_OF) -> DataFrame:
    return kpis.agent_call_counts(read_table(spark, folder, "call_history"), as_of, 10)


def run_metrics_snapshot(spark: SparkSession, folder: str, as_of: str = KPI_AS_OF) -> DataFrame:
    return kpis.metrics_snapshot(read_table(spark, folder, "call_history"), as_of)


def run_derive_sla_met(spark: SparkSession, folder: str, threshold: int = 20) -> DataFrame:
    return kpis.derive_sla_met(read_table(spark, folder, "call_history"), threshold)


def run_queue_sla_compliance(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.queue_sla_compliance(read_table(spark, folder, "call_history"),
                                     read_table(spark, folder, "queues"))


# Independent statements of what the jobs above return, in DuckDB SQL over
# the tables registered as views under their names (default parameters).

CALLS_IN_WINDOW_SQL = """
SELECT call_id, queue_id, status, ended_at FROM call_history
WHERE ended_at >= TIMESTAMPTZ '2026-11-09 00:00:00+00' - INTERVAL 10 MINUTE
"""

_WINDOW_CALLS = """
WITH w AS (SELECT * FROM call_history
           WHERE ended_at >= TIMESTAMPTZ '2026-11-09 00:00:00+00' - INTERVAL {w} MINUTE)
"""

_QUEUE_BODY = """
SELECT name, value, '{w}m' AS time_window, queue_id,
       TIMESTAMPTZ '2026-11-09 00:00:00+00' AS calculated_at
FROM (
  SELECT queue_id, COUNT(*)::DOUBLE AS calls_count, AVG(wait_seconds) AS avg_wait_seconds,
         AVG(CASE WHEN sla_met THEN 100.0 ELSE 0.0 END) AS sla_percent,
         COUNT(*) FILTER (WHERE status = 'abandoned') * 100.0 / COUNT(*) AS abandonment_rate
  FROM w GROUP BY queue_id
) q
UNPIVOT (value FOR name IN (calls_count, avg_wait_seconds, sla_percent, abandonment_rate))
"""

_STATUS_BODY = """
SELECT 'status_' || status AS name, COUNT(*)::DOUBLE AS value, '10m' AS time_window,
       CAST(NULL AS VARCHAR) AS queue_id, TIMESTAMPTZ '2026-11-09 00:00:00+00' AS calculated_at
FROM w GROUP BY status
"""

_AGENT_BODY = """
SELECT 'agent_calls_' || agent_id AS name, COUNT(*)::DOUBLE AS value, '10m' AS time_window,
       CAST(NULL AS VARCHAR) AS queue_id, TIMESTAMPTZ '2026-11-09 00:00:00+00' AS calculated_at
FROM w WHERE agent_id IS NOT NULL AND status IN ('completed', 'transferred') GROUP BY agent_id
"""

QUEUE_KPIS_SQL = _WINDOW_CALLS.format(w=10) + _QUEUE_BODY.format(w=10)
STATUS_COUNTS_SQL = _WINDOW_CALLS.format(w=10) + _STATUS_BODY
AGENT_CALL_COUNTS_SQL = _WINDOW_CALLS.format(w=10) + _AGENT_BODY

DERIVE_SLA_MET_SQL = """
SELECT call_id, d AS derived, sla_met AS stored, d <> sla_met AS differs
FROM (SELECT call_id, sla_met,
             COALESCE(status IN ('completed', 'transferred') AND wait_seconds <= 20, FALSE) AS d
      FROM call_history)
"""

QUEUE_SLA_COMPLIANCE_SQL = """
SELECT c.queue_id, q.sla_threshold_seconds AS threshold, COUNT(*) AS calls,
       AVG(CASE WHEN c.sla_met THEN 100.0 ELSE 0.0 END) AS sla_percent_stored,
       AVG(CASE WHEN c.status IN ('completed', 'transferred')
                 AND c.wait_seconds <= q.sla_threshold_seconds THEN 100.0 ELSE 0.0 END) AS sla_percent_own
FROM call_history c JOIN queues q ON c.queue_id = q.queue_id
GROUP BY c.queue_id, q.sla_threshold_seconds
"""


def run_agent_scorecard(spark: SparkSession, folder: str, as_of: str = KPI_AS_OF,
                        window_minutes: int = 10) -> DataFrame:
    return kpis.agent_scorecard(read_table(spark, folder, "call_history"), as_of, window_minutes)


AGENT_SCORECARD_SQL = """
SELECT agent_id, COUNT(*) AS calls_count, AVG(talk_seconds) AS avg_talk_time,
       AVG(CASE WHEN sla_met THEN 100.0 ELSE 0.0 END) AS sla_percent,
       COALESCE(AVG(customer_rating), 0) AS avg_rating, '10m' AS time_window,
       TIMESTAMPTZ '2026-11-09 00:00:00+00' AS calculated_at
FROM call_history
WHERE ended_at >= TIMESTAMPTZ '2026-11-09 00:00:00+00' - INTERVAL 10 MINUTE
  AND agent_id IS NOT NULL AND status IN ('completed', 'transferred')
GROUP BY agent_id
"""
