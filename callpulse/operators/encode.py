"""Encoding typed call events as stream messages (key, compact JSON value).

The value mirrors the producer's wire format: a flat JSON object whose six
optional fields are left out when empty (``agent_id``, ``skill_used`` and
``ivr_path`` when NULL or ''; ``answered_at``, ``customer_rating`` and
``sentiment_score`` when NULL).  Times are RFC 3339 texts in UTC.  The key
is the call id, or a fresh random UUID when the id is empty, while the
payload keeps the empty id.  ``to_json`` drops NULL fields, so the optional
fields only need to be NULL to be omitted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..schemas import INT_FIELDS

RFC3339_MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def _time_text(col: str) -> Column:
    return F.date_format(F.col(col), RFC3339_MICROS)


def _optional_text(col: str) -> Column:
    return F.nullif(F.col(col), F.lit(""))


def event_value(queue_col: str = "queue_id") -> Column:
    """Compact JSON text of the call event in the current row."""
    fields = [
        F.col("call_id").alias("call_id"),
        _optional_text("agent_id").alias("agent_id"),
        F.col("customer_phone").alias("customer_phone"),
        F.col(queue_col).alias("queue"),
        F.col("call_type").alias("call_type"),
        _optional_text("skill_used").alias("skill_used"),
        _optional_text("ivr_path").alias("ivr_path"),
        _time_text("started_at").alias("started_at"),
        _time_text("answered_at").alias("answered_at"),
        _time_text("ended_at").alias("ended_at"),
        F.col("status").alias("status"),
        F.col("disconnect_reason").alias("disconnect_reason"),
        *[F.col(n).cast("long").alias(n) for n in INT_FIELDS],
        F.coalesce(F.col("is_first_call_resolution"), F.lit(False)).alias("is_first_call_resolution"),
        F.col("sla_met").alias("sla_met"),
        F.col("customer_rating").cast("long").alias("customer_rating"),
        F.col("sentiment_score").alias("sentiment_score"),
    ]
    return F.to_json(F.struct(*fields))


def event_key() -> Column:
    """Message key: the call id, or a random UUID for an empty id."""
    return F.when(F.col("call_id") == "", F.expr("uuid()")).otherwise(F.col("call_id"))


def encode_call_events(calls: DataFrame) -> DataFrame:
    """(call_id, key, value, timestamp) per stored call; timestamp is ended_at."""
    return calls.select("call_id", event_key().alias("key"), event_value("queue_id").alias("value"),
                        F.col("ended_at").alias("timestamp"))


def encode_decoded(events: DataFrame, keys: list[str]) -> DataFrame:
    """(keys..., key, value) for decoded events in wire shape (``queue`` column)."""
    return events.select(*keys, event_key().alias("key"), event_value("queue").alias("value"))
