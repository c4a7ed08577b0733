"""History-path jobs over the raw message and batch tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import audit, delivery, encode, ingest
from ..schemas import EVENT_COLUMNS
from ..session import checkpointer, job_dir
from ..sources.streams import write_call_events
from ..sources.tables import read_table, read_written


OUTCOME_COLUMNS = ["seq", "arrived_at", "call_id", "decoded", "reasons", "valid", "queue_ok",
                   "agent_ok", "passing"]


def _classified(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct message with its outcome at each stage."""
    return ingest.classify_messages(read_table(spark, folder, "call_messages"),
                                    read_table(spark, folder, "agents"),
                                    read_table(spark, folder, "queues"))


def _outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """The outcome columns of every message, saved once in the shared folder.

    The ingest reports read the outcomes twice (to pick the stored copies and
    to count or classify the rest); saving the narrow outcome columns means
    each payload is decoded once.
    """
    return checkpointer(spark)(_classified(spark, folder).select(*OUTCOME_COLUMNS))


def run_decode_call_messages(spark: SparkSession, folder: str) -> DataFrame:
    decoded = ingest.decode_messages(read_table(spark, folder, "call_messages"))
    return decoded.select("seq", "arrived_at", "decoded", *EVENT_COLUMNS)


def run_normalize_calls(spark: SparkSession, folder: str) -> DataFrame:
    decoded = ingest.decode_messages(read_table(spark, folder, "call_messages"))
    return ingest.normalize_calls(decoded).select(
        "seq", "call_id", "agent_id", "queue_id", "call_type", "status", "ivr_path",
        "skill_used", "customer_phone", "disconnect_reason")


def run_validate_calls(spark: SparkSession, folder: str) -> DataFrame:
    decoded = ingest.decode_messages(read_table(spark, folder, "call_messages"))
    return ingest.validate_calls(ingest.normalize_calls(decoded)).select(
        "seq", "call_id", "valid", "reasons")


def run_check_references(spark: SparkSession, folder: str) -> DataFrame:
    decoded = ingest.decode_messages(read_table(spark, folder, "call_messages"))
    checked = ingest.check_references(ingest.normalize_calls(decoded),
                                      read_table(spark, folder, "agents"),
                                      read_table(spark, folder, "queues"))
    return checked.select("seq", "queue_ok", "agent_ok")


def run_dedupe_calls(spark: SparkSession, folder: str) -> DataFrame:
    chosen = ingest.dedupe_calls(_classified(spark, folder), read_table(spark, folder, "call_history"))
    return chosen.select("call_id", "seq", "copies")


def run_new_calls(spark: SparkSession, folder: str) -> DataFrame:
    """Calls a batch ingest of the whole message table would append."""
    chosen = ingest.new_calls(_classified(spark, folder), read_table(spark, folder, "call_history"))
    return ingest.to_stored_calls(chosen)


def run_ingest_counts(spark: SparkSession, folder: str) -> DataFrame:
    classified = _outcomes(spark, folder)
    chosen = ingest.dedupe_calls(classified, read_table(spark, folder, "call_history"))
    return ingest.ingest_counts(classified, chosen)


def run_reject_summary(spark: SparkSession, folder: str) -> DataFrame:
    classified = _outcomes(spark, folder)
    chosen = ingest.dedupe_calls(classified, read_table(spark, folder, "call_history"))
    return ingest.reject_summary(classified, chosen)


def run_duplicate_calls_report(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.duplicate_calls_report(_classified(spark, folder),
                                         read_table(spark, folder, "call_history"))


def run_encode_call_events(spark: SparkSession, folder: str) -> DataFrame:
    return encode.encode_call_events(read_table(spark, folder, "call_history"))


def run_publish_call_events(spark: SparkSession, folder: str, out: str | None = None,
                            report: str | None = None) -> DataFrame:
    """Producer path for single events: every decodable message, re-encoded and
    published to a folder standing in for the event topic; returns what was published.

    The numbers of messages received and events published go to ``<report>/counts``.
    """
    decoded = ingest.decode_messages(read_table(spark, folder, "call_messages"))
    encoded = encode.encode_decoded(decoded.filter(F.col("decoded")), ["seq"])
    published = checkpointer(spark)(encoded.select("seq", "key", "value"))
    write_call_events(published, out or job_dir(spark, "published-events"), ["seq"])
    received = read_table(spark, folder, "call_messages").select("seq").distinct()
    _write_counts(report or job_dir(spark, "publish-report"), received=received, published=published)
    return published


def _write_counts(report: str, **tables: DataFrame) -> None:
    """One row with the number of rows of each table, appended to ``<report>/counts``."""
    tagged = [table.select(F.lit(name).alias("name")) for name, table in tables.items()]
    counted = reduce(DataFrame.unionByName, tagged).agg(
        *[F.count_if(F.col("name") == name).alias(name) for name in tables])
    counted.write.mode("append").parquet(f"{report}/counts")


def run_decode_event_batches(spark: SparkSession, folder: str) -> DataFrame:
    decoded = ingest.decode_batches(read_table(spark, folder, "event_batches"))
    return decoded.select("batch_id", "position", "element_ok", "body_ok", "call_id", "queue",
                          "status", "ended_at")


def run_publish_event_batches(spark: SparkSession, folder: str, out: str | None = None,
                              report: str | None = None) -> DataFrame:
    """Producer path for batch bodies: the events of accepted bodies, re-encoded and
    published to a folder standing in for the event topic; returns what was published.

    Refused bodies go to ``<report>/rejected_bodies`` with their reasons, the
    numbers of bodies received, accepted and refused and of events published to
    ``<report>/counts``.
    """
    report = report or job_dir(spark, "publish-report")
    decoded = checkpointer(spark)(ingest.decode_batches(read_table(spark, folder, "event_batches")))
    keys = ["batch_id", "position"]
    published = checkpointer(spark)(
        encode.encode_decoded(ingest.accepted_batch_events(decoded), keys).select(*keys, "key", "value"))
    write_call_events(published, out or job_dir(spark, "published-batches"), keys)
    refused = ingest.rejected_bodies(decoded)
    refused.write.mode("append").parquet(f"{report}/rejected_bodies")
    received = read_table(spark, folder, "event_batches").select("batch_id", "received_at").distinct()
    accepted = received.join(refused.select("batch_id"), "batch_id", "left_anti")
    _write_counts(report, received=received, accepted=accepted, refused=refused, published=published)
    return published


def run_rejected_bodies(spark: SparkSession, folder: str) -> DataFrame:
    """Batch bodies the producer refuses, with the positions of failing elements."""
    return ingest.rejected_bodies(ingest.decode_batches(read_table(spark, folder, "event_batches")))


def _judged_events(spark: SparkSession, folder: str, decoded: DataFrame) -> DataFrame:
    """Events of accepted bodies with the outcome of every check."""
    events = ingest.accepted_batch_events(decoded).withColumn("decoded", F.lit(True))
    checked = ingest.check_references(ingest.validate_calls(ingest.normalize_calls(events)),
                                      read_table(spark, folder, "agents"), read_table(spark, folder, "queues"))
    return checked.withColumns({"decoded": F.lit(True), "passing": F.col("valid") & F.col("queue_ok") & F.col("agent_ok")})


def run_history_from_batches(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Calls the batch endpoint's accepted bodies add to the history.

    They are appended to ``<out>/calls``; events that were not stored go to
    ``<out>/rejected_events`` and refused bodies to ``<out>/rejected_bodies``,
    with their reasons.  Calls in the history or in ``out`` are not added again.
    """
    out = out or job_dir(spark, "history-from-batches")
    decoded = checkpointer(spark)(ingest.decode_batches(read_table(spark, folder, "event_batches")))
    judged = _judged_events(spark, folder, decoded)
    keys = ("batch_id", "position")
    known = read_table(spark, folder, "call_history").select("call_id").union(
        read_written(spark, f"{out}/calls", "call_id string"))
    chosen = checkpointer(spark)(ingest.dedupe_calls(
        judged, known, list(keys), [*keys, *[c for c in ingest.NORMALISED_COLUMNS if c != "call_id"]]))
    stored = checkpointer(spark)(ingest.to_stored_calls(chosen))
    stored.write.mode("append").parquet(f"{out}/calls")
    ingest.reject_stage(judged, chosen, keys, "received_at").write.mode("append").parquet(f"{out}/rejected_events")
    ingest.rejected_bodies(decoded).write.mode("append").parquet(f"{out}/rejected_bodies")
    return stored.select("call_id", "agent_id", "queue_id", "status", "ended_at", "wait_seconds",
                         "talk_seconds", "sla_met", "created_at")


def run_client_delivery_report(spark: SparkSession, folder: str) -> DataFrame:
    """What each client of the batch endpoint sent per day, and what came of it."""
    bodies = read_table(spark, folder, "event_batches")
    decoded = checkpointer(spark)(ingest.decode_batches(bodies, ("client_id",)))
    stored = ingest.dedupe_calls(_judged_events(spark, folder, decoded), read_table(spark, folder, "call_history"),
                                 ["batch_id", "position"], ["client_id", "received_at"])
    return delivery.client_delivery_report(bodies, decoded, stored)


def run_stream_history_audit(spark: SparkSession, folder: str) -> DataFrame:
    """After an outage: calls on the event stream that the history lacks or holds with other values."""
    return audit.history_audit(_classified(spark, folder), read_table(spark, folder, "call_history"))
