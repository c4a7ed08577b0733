"""Schemas of the call event, the stored call and the metric series."""

from __future__ import annotations

from pyspark.sql import types as T

# Fields of one call event in wire order, with their Spark types.  Integers are
# 64-bit on the wire and narrowed to 32 bits when stored.
EVENT_FIELDS = [
    ("call_id", T.StringType()),
    ("agent_id", T.StringType()),
    ("customer_phone", T.StringType()),
    ("queue", T.StringType()),
    ("call_type", T.StringType()),
    ("skill_used", T.StringType()),
    ("ivr_path", T.StringType()),
    ("started_at", T.TimestampType()),
    ("answered_at", T.TimestampType()),
    ("ended_at", T.TimestampType()),
    ("status", T.StringType()),
    ("disconnect_reason", T.StringType()),
    ("wait_seconds", T.LongType()),
    ("talk_seconds", T.LongType()),
    ("hold_seconds", T.LongType()),
    ("wrap_up_seconds", T.LongType()),
    ("transfer_count", T.LongType()),
    ("is_first_call_resolution", T.BooleanType()),
    ("sla_met", T.BooleanType()),
    ("customer_rating", T.LongType()),
    ("sentiment_score", T.DoubleType()),
]
EVENT_COLUMNS = [name for name, _ in EVENT_FIELDS]
EVENT_SCHEMA = T.StructType([T.StructField(n, t) for n, t in EVENT_FIELDS])

STRING_FIELDS = [n for n, t in EVENT_FIELDS if isinstance(t, T.StringType)]
INT_FIELDS = ["wait_seconds", "talk_seconds", "hold_seconds", "wrap_up_seconds", "transfer_count"]
TIME_FIELDS = ["started_at", "answered_at", "ended_at"]

# Columns of the stored call history, in table order.
CALL_COLUMNS = [
    "call_id", "agent_id", "customer_phone", "queue_id", "call_type", "started_at",
    "answered_at", "ended_at", "status", "disconnect_reason", "wait_seconds",
    "talk_seconds", "hold_seconds", "wrap_up_seconds", "transfer_count",
    "is_first_call_resolution", "customer_rating", "sentiment_score", "sla_met",
    "ivr_path", "skill_used", "created_at",
]

CALL_SCHEMA = T.StructType([
    T.StructField("call_id", T.StringType()),
    T.StructField("agent_id", T.StringType()),
    T.StructField("customer_phone", T.StringType()),
    T.StructField("queue_id", T.StringType()),
    T.StructField("call_type", T.StringType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("answered_at", T.TimestampType()),
    T.StructField("ended_at", T.TimestampType()),
    T.StructField("status", T.StringType()),
    T.StructField("disconnect_reason", T.StringType()),
    T.StructField("wait_seconds", T.IntegerType()),
    T.StructField("talk_seconds", T.IntegerType()),
    T.StructField("hold_seconds", T.IntegerType()),
    T.StructField("wrap_up_seconds", T.IntegerType()),
    T.StructField("transfer_count", T.IntegerType()),
    T.StructField("is_first_call_resolution", T.BooleanType()),
    T.StructField("customer_rating", T.IntegerType()),
    T.StructField("sentiment_score", T.DoubleType()),
    T.StructField("sla_met", T.BooleanType()),
    T.StructField("ivr_path", T.StringType()),
    T.StructField("skill_used", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
])

# One raw message of the call event stream.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("payload", T.StringType()),
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("source_partition", T.IntegerType()),
])

# Long-form KPI rows as stored in the metric series.
METRIC_SCHEMA = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("time_window", T.StringType()),
    T.StructField("queue_id", T.StringType()),
    T.StructField("calculated_at", T.TimestampType()),
])
METRIC_COLUMNS = [f.name for f in METRIC_SCHEMA.fields]

STORED_METRIC_SCHEMA = T.StructType([T.StructField("metric_id", T.LongType())] + METRIC_SCHEMA.fields)

# One realtime dashboard record.
REALTIME_COLUMNS = [
    "agents_available", "agents_in_call", "agents_wrap_up", "agents_offline",
    "longest_wait_sec", "avg_wait_sec", "calls_per_minute", "service_level",
    "abandonment_rate", "updated_at",
]
