"""Queue seeding and agent upserts against a sequential brute force."""

import pandas as pd
import pytest

from callpulse.operators import dimensions
from callpulse.plans import dimensions as jobs
from callpulse.sources.tables import read_table
from tests.helpers import data_dir


def sequential_upsert(agents: pd.DataFrame, updates: pd.DataFrame):
    """Apply updates one at a time, the obvious way, as the expected result."""
    current = {r.agent_id: dict(r._asdict()) for r in agents.itertuples(index=False)}
    rejected = []
    for u in updates.sort_values(["received_at", "update_id"]).itertuples(index=False):
        if u.is_active is None or pd.isna(u.is_active):
            rejected.append((u.update_id, u.agent_id, "null_active", None))
            continue
        owners = [a for a, r in current.items() if r["email"] == u.email and a != u.agent_id]
        if owners:
            rejected.append((u.update_id, u.agent_id, "email_taken", owners[0]))
            continue
        row = current.setdefault(u.agent_id, {"agent_id": u.agent_id, "hire_date": u.hire_date})
        row.update(full_name=u.full_name, email=u.email, primary_queue=u.primary_queue,
                   skills=list(u.skills), is_active=bool(u.is_active))
    directory = sorted((a, r["full_name"], r["email"], r["primary_queue"], tuple(r["skills"]),
                        str(r["hire_date"]), bool(r["is_active"])) for a, r in current.items())
    return directory, sorted(rejected)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_upsert_matches_sequential(spark, scale):
    folder = data_dir(scale)
    want_dir, want_rej = sequential_upsert(pd.read_parquet(f"{folder}/agents.parquet"),
                                           pd.read_parquet(f"{folder}/agent_updates.parquet"))
    agents, updates = read_table(spark, folder, "agents"), read_table(spark, folder, "agent_updates")
    got_dir = sorted((r.agent_id, r.full_name, r.email, r.primary_queue, tuple(r.skills),
                      str(r.hire_date), bool(r.is_active))
                     for r in dimensions.upsert_agents(agents, updates).collect())
    got_rej = sorted((r.update_id, r.agent_id, r.reason, r.owner)
                     for r in dimensions.agent_update_rejects(agents, updates).collect())
    assert got_rej == want_rej
    assert got_dir == want_dir
    assert dimensions.duplicate_emails(dimensions.upsert_agents(agents, updates)).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_seed_queues(spark, scale):
    folder = data_dir(scale)
    queues = pd.read_parquet(f"{folder}/queues.parquet")
    requests = pd.read_parquet(f"{folder}/queue_requests.parquet").sort_values(["requested_at", "request_id"])
    fresh = requests[~requests.queue_id.isin(set(queues.queue_id))].drop_duplicates("queue_id")
    want = sorted(list(queues.queue_id) + list(fresh.queue_id))
    seeded = dimensions.seed_queues(read_table(spark, folder, "queues"),
                                    read_table(spark, folder, "queue_requests")).collect()
    assert sorted(r.queue_id for r in seeded) == want
    by_id = {r.queue_id: r for r in seeded}
    for f in fresh.itertuples(index=False):
        row = by_id[f.queue_id]
        assert row.queue_name == f.queue_name
        assert row.sla_threshold_seconds == (20 if pd.isna(f.sla_threshold_seconds) else f.sla_threshold_seconds)
        assert row.priority == (1 if pd.isna(f.priority) else f.priority)
        assert row.is_active == (True if f.is_active is None or pd.isna(f.is_active) else bool(f.is_active))


def test_upsert_job_reports_what_it_refuses(spark, small_dir, tmp_path):
    directory = jobs.run_upsert_agents(spark, small_dir, f"{tmp_path}/agents", f"{tmp_path}/report")
    refused = spark.read.parquet(f"{tmp_path}/report/rejected_updates")
    want = jobs.run_agent_update_rejects(spark, small_dir)
    assert sorted(map(tuple, refused.collect())) == sorted(map(tuple, want.collect()))
    assert refused.count() > 0 and directory.count() == directory.select("agent_id").distinct().count()
