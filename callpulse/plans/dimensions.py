"""Dimension jobs: seeding queues, upserting agents, directory listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import dimensions
from ..session import checkpointer, job_dir
from ..sources.tables import read_table
from ..sources.versions import write_version


def run_seed_queues(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Seed the queue table from the requests and write the result."""
    seeded = dimensions.seed_queues(read_table(spark, folder, "queues"),
                                    read_table(spark, folder, "queue_requests"))
    return write_version(seeded, out or job_dir(spark, "queues"))


def run_upsert_agents(spark: SparkSession, folder: str, out: str | None = None,
                      report: str | None = None) -> DataFrame:
    """Apply the agent updates, check that emails stay unique, write the directory.

    Refused updates go to ``<report>/rejected_updates`` with their reasons.
    """
    agents, updates = read_table(spark, folder, "agents"), read_table(spark, folder, "agent_updates")
    settled = dimensions.settled_updates(agents, updates, checkpointer(spark))
    result = checkpointer(spark)(dimensions.upsert_agents(agents, updates, settled=settled))
    if not dimensions.duplicate_emails(result).isEmpty():
        raise ValueError("agent directory would hold an email twice after the upsert")
    rejects = dimensions.agent_update_rejects(agents, updates, settled=settled)
    rejects.write.mode("append").parquet(f"{report or job_dir(spark, 'agents-report')}/rejected_updates")
    return write_version(result, out or job_dir(spark, "agents"))


def run_agent_update_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return dimensions.agent_update_rejects(read_table(spark, folder, "agents"),
                                           read_table(spark, folder, "agent_updates"),
                                           checkpoint=checkpointer(spark))


def run_active_agents(spark: SparkSession, folder: str) -> DataFrame:
    return dimensions.active_agents(read_table(spark, folder, "agents"))


def run_active_queues(spark: SparkSession, folder: str) -> DataFrame:
    return dimensions.active_queues(read_table(spark, folder, "queues"))


ACTIVE_AGENTS_SQL = """
SELECT agent_id, full_name, email, primary_queue, skills, strftime(hire_date, '%Y-%m-%d') AS hire_date,
       is_active
FROM agents WHERE is_active
"""

ACTIVE_QUEUES_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY priority, queue_name COLLATE "C", queue_id) AS INTEGER) AS position,
       queue_id, queue_name, description, sla_threshold_seconds, priority, is_active
FROM queues WHERE is_active
"""
