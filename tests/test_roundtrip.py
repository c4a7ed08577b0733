"""Encoding stored calls as stream messages and decoding them gives the calls back."""

from pyspark.sql import functions as F

from callpulse.operators import encode, ingest
from callpulse.schemas import INT_FIELDS
from callpulse.sources.tables import read_table
from tests.helpers import data_dir, row_order, rows_of_spark

FIELDS = ["call_id", "agent_id", "customer_phone", "queue_id", "call_type", "started_at", "answered_at",
          "ended_at", "status", "disconnect_reason", *INT_FIELDS, "is_first_call_resolution",
          "customer_rating", "sentiment_score", "sla_met", "ivr_path", "skill_used"]


def test_encode_decode_round_trip(spark):
    calls = read_table(spark, data_dir("sf0.01"), "call_history")
    messages = encode.encode_call_events(calls).select(
        F.monotonically_increasing_id().alias("seq"), F.col("key").alias("msg_key"),
        F.col("value").alias("payload"), F.col("timestamp").alias("arrived_at"))
    decoded = ingest.decode_messages(messages)
    assert decoded.filter(~F.col("decoded")).count() == 0
    back = ingest.normalize_calls(decoded).select(
        *[F.col(c).cast("int").alias(c) if c in INT_FIELDS + ["customer_rating"] else F.col(c)
          for c in FIELDS])
    # Stored NULL first-call-resolution flags travel as false, and empty optional texts as absent.
    want = calls.select(*[
        F.coalesce(F.col(c), F.lit(False)).alias(c) if c == "is_first_call_resolution"
        else F.nullif(F.col(c), F.lit("")).alias(c) if c in ("agent_id", "ivr_path", "skill_used")
        else F.col(c) for c in FIELDS])
    assert sorted(rows_of_spark(back), key=row_order) == sorted(rows_of_spark(want), key=row_order)
