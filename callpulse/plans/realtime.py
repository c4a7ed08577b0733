"""Realtime jobs over the raw message stream and the stored realtime log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..functions.timeutil import ts_lit
from ..operators import realtime
from ..session import checkpointer
from ..sources.tables import read_table

# Default evaluation time of the realtime jobs: the middle of the stored week.
REALTIME_AS_OF = "2026-11-05T12:00:00Z"


def _recent(spark: SparkSession, folder: str, as_of: str) -> DataFrame:
    """Events of the last minutes before ``as_of``: all that the buffer can hold."""
    return realtime.buffer_events(read_table(spark, folder, "call_messages"), as_of)


def _events(spark: SparkSession, folder: str, as_of: str) -> DataFrame:
    """Decodable events up to ``as_of``; later messages are neither read nor decoded."""
    messages = read_table(spark, folder, "call_messages")
    return realtime.realtime_events(messages.filter(messages["arrived_at"] <= ts_lit(as_of)))


def run_recent_calls(spark: SparkSession, folder: str, as_of: str = REALTIME_AS_OF) -> DataFrame:
    return realtime.recent_calls(_recent(spark, folder, as_of), as_of)


def run_realtime_service_metrics(spark: SparkSession, folder: str,
                                 as_of: str = REALTIME_AS_OF) -> DataFrame:
    return realtime.realtime_service_metrics(_recent(spark, folder, as_of), as_of)


def run_agent_last_event(spark: SparkSession, folder: str, as_of: str = REALTIME_AS_OF) -> DataFrame:
    return realtime.agent_last_event(_events(spark, folder, as_of), as_of)


def run_agent_states(spark: SparkSession, folder: str, as_of: str = REALTIME_AS_OF,
                     time_scale: float = realtime.TIME_SCALE) -> DataFrame:
    return realtime.agent_states(_events(spark, folder, as_of), as_of, time_scale)


def run_agent_occupancy(spark: SparkSession, folder: str, as_of: str = REALTIME_AS_OF,
                        total_agents: int = realtime.TOTAL_AGENTS) -> DataFrame:
    return realtime.agent_occupancy(_events(spark, folder, as_of), as_of, total_agents=total_agents)


def run_realtime_snapshot(spark: SparkSession, folder: str, as_of: str = REALTIME_AS_OF) -> DataFrame:
    return realtime.realtime_snapshot(_events(spark, folder, as_of), as_of, recent=_recent(spark, folder, as_of))


def run_realtime_snapshot_series(spark: SparkSession, folder: str) -> DataFrame:
    # The series reads the events several times, so they are decoded into a saved table.
    events = checkpointer(spark)(realtime.realtime_events(read_table(spark, folder, "call_messages")))
    return realtime.realtime_snapshot_series(events)


def run_current_realtime(spark: SparkSession, folder: str, as_of: str = REALTIME_AS_OF,
                         ttl_seconds: int = 30) -> DataFrame:
    return realtime.current_realtime(read_table(spark, folder, "live_snapshots"), as_of, ttl_seconds)


def run_realtime_trend(spark: SparkSession, folder: str, as_of: str = REALTIME_AS_OF,
                       n: int = 60) -> DataFrame:
    return realtime.realtime_trend(read_table(spark, folder, "live_snapshots"), as_of, n)


CURRENT_REALTIME_SQL = """
SELECT agents_available, agents_in_call, agents_wrap_up, agents_offline, longest_wait_sec,
       avg_wait_sec, calls_per_minute, service_level, abandonment_rate, updated_at
FROM (SELECT * FROM live_snapshots WHERE updated_at <= TIMESTAMPTZ '2026-11-05 12:00:00+00'
      ORDER BY updated_at DESC LIMIT 1)
WHERE TIMESTAMPTZ '2026-11-05 12:00:00+00' - updated_at < INTERVAL 30 SECOND
"""

REALTIME_TREND_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY updated_at) - 1 AS INTEGER) AS idx, updated_at,
       service_level, abandonment_rate
FROM (SELECT * FROM live_snapshots WHERE updated_at <= TIMESTAMPTZ '2026-11-05 12:00:00+00'
      ORDER BY updated_at DESC LIMIT 60)
"""
