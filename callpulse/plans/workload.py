"""Load reports over the whole history and the event stream."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from ..operators import workload
from ..operators.realtime import realtime_events
from ..session import checkpointer
from ..sources.tables import read_table


def run_callers_waiting_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Queue build-up: most callers waiting at once and the mean number, per queue and hour."""
    return workload.callers_waiting_by_hour(read_table(spark, folder, "call_history"))


def run_staffing_review(spark: SparkSession, folder: str) -> DataFrame:
    """Agents needed to answer 80 per cent of calls within the queue's threshold, beside those seen."""
    return workload.staffing_review(read_table(spark, folder, "call_history"), read_table(spark, folder, "queues"))


def run_repeat_contacts(spark: SparkSession, folder: str, within: timedelta = timedelta(hours=24)) -> DataFrame:
    """Calls marked as resolved after which the customer called again."""
    return workload.repeat_contacts(read_table(spark, folder, "call_history"), within)


def run_agent_utilisation_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Seconds in calls and in wrap-up per agent and hour, from the event stream on real time."""
    # Decoded once, since the events are read several times.
    events = checkpointer(spark)(realtime_events(read_table(spark, folder, "call_messages")).dropDuplicates(["seq"]))
    return workload.agent_utilisation_by_hour(events)


CALLERS_WAITING_BY_HOUR_SQL = """
WITH w AS (SELECT queue_id, epoch_us(started_at) AS s, epoch_us(started_at) + CAST(wait_seconds AS BIGINT) * 1000000 AS e
           FROM call_history WHERE wait_seconds > 0 AND year(started_at) > 1),
h AS (SELECT queue_id, hour, greatest(s, hour * 3600000000) AS s, least(e, (hour + 1) * 3600000000) AS e
      FROM (SELECT *, unnest(range(s // 3600000000, (e - 1) // 3600000000 + 1)) AS hour FROM w)),
own AS (SELECT a.hour, a.queue_id, a.s, COUNT(*) AS waiting FROM h a JOIN h b
        ON a.hour = b.hour AND a.queue_id = b.queue_id AND b.s <= a.s AND b.e > a.s GROUP BY ALL),
every AS (SELECT a.hour, a.s, COUNT(*) AS waiting FROM (SELECT DISTINCT hour, s FROM h) a JOIN h b
          ON a.hour = b.hour AND b.s <= a.s AND b.e > a.s GROUP BY ALL),
-- calls of a queue that start together were counted once for each of them
peaks AS (SELECT hour, queue_id, MAX(waiting / same) AS peak FROM own JOIN
          (SELECT hour, queue_id, s, COUNT(*) AS same FROM h GROUP BY ALL) USING (hour, queue_id, s) GROUP BY ALL
          UNION ALL SELECT hour, NULL, MAX(waiting) FROM every GROUP BY hour),
means AS (SELECT hour, queue_id, SUM(e - s) / 3600000000.0 AS mean FROM h GROUP BY GROUPING SETS ((hour, queue_id), (hour)))
SELECT to_timestamp(hour * 3600) AS hour, peaks.queue_id, CAST(peak AS BIGINT) AS peak_waiting, CAST(mean AS DOUBLE) AS mean_waiting
FROM peaks JOIN means USING (hour) WHERE peaks.queue_id IS NOT DISTINCT FROM means.queue_id
"""
REPEAT_CONTACTS_SQL = """
WITH r AS (SELECT queue_id, EXISTS (
    SELECT 1 FROM call_history o WHERE o.customer_phone = c.customer_phone AND o.call_type = 'inbound'
    AND o.call_id <> c.call_id AND o.started_at > c.ended_at AND o.started_at <= c.ended_at + INTERVAL 24 HOUR) AS again
  FROM call_history c WHERE is_first_call_resolution AND customer_phone <> '' AND year(ended_at) > 1)
SELECT queue_id, COUNT(*) AS resolved, COUNT(*) FILTER (again) AS repeated,
       100.0 * COUNT(*) FILTER (again) / COUNT(*) AS repeat_percent
FROM r GROUP BY ROLLUP (queue_id) HAVING COUNT(*) > 0
"""
