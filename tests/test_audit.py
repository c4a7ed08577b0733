"""The history audit: its missing calls are those that an ingest run adds, and altered copies are told apart."""

from pyspark.sql import functions as F

from callpulse.operators import audit, ingest
from callpulse.sources.tables import read_table


def test_missing_and_altered_calls(spark, small_dir):
    tables = [read_table(spark, small_dir, name) for name in ("call_messages", "agents", "queues", "call_history")]
    classified = ingest.classify_messages(*tables[:3]).persist()
    added = ingest.new_calls(classified, tables[3]).persist()
    found = audit.history_audit(classified, tables[3]).persist()
    assert sorted(r.call_id for r in found.where("verdict = 'missing'").collect()) == sorted(r.call_id for r in added.select("call_id").collect())
    assert found.where("(verdict = 'differs') != (size(fields) > 0)").count() == 0

    # Made up: the added calls are stored, some of them without a flag or with a longer wait.
    stored = ingest.to_stored_calls(added)
    queue = stored.select("queue_id").first().queue_id
    altered = stored.withColumns({
        "sla_met": F.when(F.col("queue_id") != queue, F.col("sla_met")),
        "wait_seconds": F.when(F.col("status") == "abandoned", F.col("wait_seconds") + 1).otherwise(F.col("wait_seconds"))})
    verdicts = {r.call_id: (r.verdict, r.fields) for r in audit.history_audit(classified, altered).collect()}
    for r in stored.select("call_id", "queue_id", "status").collect():
        fields = ["sla_met"] * (r.queue_id == queue) + ["wait_seconds"] * (r.status == "abandoned")
        assert verdicts[r.call_id] == ("differs" if fields else "same", fields)
