"""Queue and agent dimensions: seeding, upserts and directory listings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Defaults of a seeded queue whose request leaves a field NULL.
DEFAULT_SLA_SECONDS = 20
DEFAULT_PRIORITY = 1
DEFAULT_ACTIVE = True

QUEUE_COLUMNS = ["queue_id", "queue_name", "description", "sla_threshold_seconds", "priority",
                 "is_active", "created_at"]
AGENT_COLUMNS = ["agent_id", "full_name", "email", "primary_queue", "skills", "hire_date",
                 "is_active", "created_at", "updated_at"]


def seed_queues(queues: DataFrame, requests: DataFrame, run_time: Column | None = None) -> DataFrame:
    """Queue table after seeding: existing rows unchanged, plus one row per new id.

    The earliest request (by requested_at, then request_id) of an id not yet
    present wins; NULL threshold, priority and flag take the defaults.
    """
    now = run_time if run_time is not None else F.current_timestamp()
    fresh = requests.join(queues.select("queue_id"), "queue_id", "left_anti")
    first = fresh.groupBy("queue_id").agg(F.min_by(
        F.struct("queue_name", "description", "sla_threshold_seconds", "priority", "is_active"),
        F.struct("requested_at", "request_id")).alias("r"))
    added = first.select(
        "queue_id", "r.queue_name", "r.description",
        F.coalesce("r.sla_threshold_seconds", F.lit(DEFAULT_SLA_SECONDS)).cast("int").alias("sla_threshold_seconds"),
        F.coalesce("r.priority", F.lit(DEFAULT_PRIORITY)).cast("int").alias("priority"),
        F.coalesce("r.is_active", F.lit(DEFAULT_ACTIVE)).alias("is_active"),
        now.alias("created_at"))
    return queues.select(*QUEUE_COLUMNS).unionByName(added)


def active_queues(queues: DataFrame) -> DataFrame:
    """Active queues numbered by priority, then name (code points), then id."""
    order = Window.orderBy("priority", "queue_name", "queue_id")  # a handful of queues
    active = queues.filter(F.col("is_active"))
    return active.select(F.row_number().over(order).cast("int").alias("position"), "queue_id",
                         "queue_name", "description", "sla_threshold_seconds", "priority", "is_active")


def active_agents(agents: DataFrame) -> DataFrame:
    """Active agents with the hire date as yyyy-MM-dd text (read by full name)."""
    return agents.filter(F.col("is_active")).select(
        "agent_id", "full_name", "email", "primary_queue", "skills",
        F.date_format("hire_date", "yyyy-MM-dd").alias("hire_date"), "is_active")


# ------------------------------------------------------------------ upsert
#
# Updates apply one at a time in (received_at, update_id) order.  An update is
# refused when is_active is NULL, or when its email is, at that moment, the
# email of another agent.  Whether an update is accepted depends only on the
# updates before it, so the statuses form a chain that a fixed-point
# iteration settles exactly: start by accepting every update with a flag,
# derive who holds which email over time from the accepted ones, re-decide
# every update from that, and repeat until nothing changes.  A fixed point of
# a rule that only looks backwards in time is unique, so the first stable
# round is the sequential answer.  Each round is a join on email, and the
# lineage is cut between rounds.


def _order_key(received: Column, update_id: Column) -> Column:
    return F.struct(received.alias("t"), update_id.alias("u"))


def _holdings(agents: DataFrame, accepted: DataFrame) -> DataFrame:
    """(agent_id, email, since, until): who holds which email between which updates."""
    origin = agents.select("agent_id", "email", _order_key(
        F.lit("0001-01-01 00:00:00").cast("timestamp"), F.lit(-(2 ** 63)).cast("long")).alias("since"))
    taken = accepted.select("agent_id", "email", "key").withColumnRenamed("key", "since")
    entries = origin.unionByName(taken)
    # One agent's own changes, in order: a short per-agent sequence.
    nxt = F.lead("since").over(Window.partitionBy("agent_id").orderBy("since"))
    return entries.withColumn("until", nxt)


def _decide(updates: DataFrame, holdings: DataFrame) -> DataFrame:
    """Each update with ``owner``: another agent holding its email at that moment."""
    h = holdings.select(F.col("agent_id").alias("owner"), F.col("email").alias("_email"),
                        "since", "until")
    cond = ((updates["email"] == h["_email"]) & (updates["agent_id"] != h["owner"])
            & (h["since"] < updates["key"]) & (h["until"].isNull() | (h["until"] > updates["key"])))
    owners = updates.join(h, cond, "left").groupBy("update_id").agg(F.min("owner").alias("owner"))
    return updates.join(owners, "update_id", "left")


def _settle(agents: DataFrame, updates: DataFrame, checkpoint) -> DataFrame:
    """Updates with their final ``owner`` (NULL when the email was free)."""
    flagged = updates.filter(F.col("is_active").isNotNull())
    accepted = flagged
    previous = None
    while True:
        decided = checkpoint(_decide(flagged, _holdings(agents, accepted)))
        now_accepted = decided.filter(F.col("owner").isNull()).select("update_id")
        if previous is not None:
            changed = (previous.join(now_accepted, "update_id", "left_anti").limit(1).count()
                       + now_accepted.join(previous, "update_id", "left_anti").limit(1).count())
            if changed == 0:
                return decided
        previous = now_accepted
        accepted = flagged.join(now_accepted, "update_id", "left_semi")


def _prepared(updates: DataFrame) -> DataFrame:
    return updates.withColumn("key", _order_key(F.col("received_at"), F.col("update_id")))


def settled_updates(agents: DataFrame, updates: DataFrame, checkpoint=lambda df: df) -> DataFrame:
    """Every update that has an ``is_active`` flag, with the ``owner`` of its email if another agent has it."""
    return _settle(agents, _prepared(updates), checkpoint)


def agent_update_rejects(agents: DataFrame, updates: DataFrame, checkpoint=lambda df: df,
                         settled: DataFrame | None = None) -> DataFrame:
    """(update_id, agent_id, reason, owner) for every refused update.

    ``settled`` may hold what :func:`settled_updates` gave for the same tables.
    """
    prepared = _prepared(updates)
    decided = settled_updates(agents, updates, checkpoint) if settled is None else settled
    null_active = prepared.filter(F.col("is_active").isNull()).select(
        "update_id", "agent_id", F.lit("null_active").alias("reason"), F.lit(None).cast("string").alias("owner"))
    taken = decided.filter(F.col("owner").isNotNull()).select(
        "update_id", "agent_id", F.lit("email_taken").alias("reason"), "owner")
    return null_active.unionByName(taken)


def upsert_agents(agents: DataFrame, updates: DataFrame, run_time: Column | None = None,
                  checkpoint=lambda df: df, settled: DataFrame | None = None) -> DataFrame:
    """The agent directory after applying every accepted update, in order.

    ``settled`` may hold what :func:`settled_updates` gave for the same tables.
    """
    now = run_time if run_time is not None else F.current_timestamp()
    decided = settled_updates(agents, updates, checkpoint) if settled is None else settled
    accepted = decided.filter(F.col("owner").isNull())
    per_agent = accepted.groupBy("agent_id").agg(
        F.max_by(F.struct("full_name", "email", "primary_queue", "skills", "is_active"), "key").alias("last"),
        F.min_by("hire_date", "key").alias("first_hire_date"))
    merged = agents.select(*AGENT_COLUMNS).join(per_agent, "agent_id", "full_outer")
    known = F.col("created_at").isNotNull()
    touched = F.col("last").isNotNull()

    def pick(field: str) -> Column:
        return F.when(touched, F.col(f"last.{field}")).otherwise(F.col(field)).alias(field)

    return merged.select(
        "agent_id", pick("full_name"), pick("email"), pick("primary_queue"), pick("skills"),
        F.when(known, F.col("hire_date")).otherwise(F.col("first_hire_date")).alias("hire_date"),
        pick("is_active"),
        F.when(known, F.col("created_at")).otherwise(now).alias("created_at"),
        F.when(touched, now).otherwise(F.col("updated_at")).alias("updated_at"))


def duplicate_emails(agents: DataFrame) -> DataFrame:
    """Emails held by more than one agent (empty when the directory is consistent)."""
    return agents.groupBy("email").agg(F.count(F.lit(1)).alias("agents")).filter(F.col("agents") > 1)
