"""History path: decode, normalise, validate, reference-check and deduplicate.

Raw messages carry ``seq`` (arrival order; equal ``seq`` means the same
message replayed), ``payload`` (one JSON call event) and ``arrived_at``.
The stages, each a DataFrame operator:

1. :func:`decode_messages`    one row per distinct seq, typed event or not
2. :func:`normalize_calls`    stored shape: ``queue`` -> ``queue_id``, '' -> NULL
3. :func:`validate_calls`     row rules of the stored table, failing fields listed
4. :func:`check_references`   queue must exist; agent NULL or existing
5. :func:`dedupe_calls`       first passing copy per call id not yet stored

Invalid copies never claim an id, so validation runs before deduplication.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.decode import RAW_EVENT_TYPE, decode_body_raw, decode_event_raw, typed_fields
from ..functions.sizing import broadcast_if_small
from ..schemas import INT_FIELDS

# Allowed values of the two enumerated columns.
CALL_TYPES = ["inbound", "outbound", "callback"]
STATUSES = ["completed", "abandoned", "transferred", "voicemail"]

# Longest text, in characters, each stored string column accepts.
MAX_LENGTHS = {
    "call_id": 50, "agent_id": 50, "customer_phone": 20, "queue_id": 50,
    "call_type": 20, "status": 20, "disconnect_reason": 30, "ivr_path": 200,
    "skill_used": 50,
}

INT32_MIN, INT32_MAX = -(2 ** 31), 2 ** 31 - 1

# Optional strings stored as NULL when empty.
EMPTY_AS_NULL = ["agent_id", "ivr_path", "skill_used"]


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per seq (replays of a message are exact copies)."""
    return messages.dropDuplicates(["seq"])


def decode_messages(messages: DataFrame) -> DataFrame:
    """(seq, arrived_at, payload, decoded, 21 event fields) per distinct seq."""
    return (distinct_messages(messages.select("seq", "arrived_at", "payload"))
            .select("seq", "arrived_at", "payload", decode_event_raw(F.col("payload")).alias("raw"))
            .select("seq", "arrived_at", "payload", F.col("raw.decoded").alias("decoded"),
                    *typed_fields(F.col("raw"))))


def _stored_shape(decoded: DataFrame) -> list[Column]:
    """The columns of decoded events under their stored names, empty optional strings as NULL."""
    cols = []
    for name in decoded.columns:
        if name == "queue":
            cols.append(F.col("queue").alias("queue_id"))
        elif name in EMPTY_AS_NULL:
            cols.append(F.nullif(F.col(name), F.lit("")).alias(name))
        else:
            cols.append(F.col(name))
    return cols


def normalize_calls(decoded: DataFrame) -> DataFrame:
    """Stored call shape of decoded events: ``queue_id``, empty optional strings NULL."""
    return decoded.filter(F.col("decoded")).select(*_stored_shape(decoded)).drop("decoded")


def _outside_int32(col: Column) -> Column:
    return (col < F.lit(INT32_MIN)) | (col > F.lit(INT32_MAX))


def failing_fields() -> Column:
    """Sorted distinct names of the fields of a normalised call that break a rule."""
    checks: list[tuple[str, Column]] = [
        ("call_type", ~F.col("call_type").isin(CALL_TYPES)),
        ("status", ~F.col("status").isin(STATUSES)),
        ("customer_rating", F.col("customer_rating").isNotNull()
         & ((F.col("customer_rating") < 1) | (F.col("customer_rating") > 5))),
        ("sentiment_score", F.col("sentiment_score").isNotNull()
         & ((F.col("sentiment_score") < -1.0) | (F.col("sentiment_score") > 1.0))),
    ]
    checks += [(n, _outside_int32(F.col(n))) for n in INT_FIELDS + ["customer_rating"]]
    checks += [(n, F.char_length(F.col(n)) > F.lit(limit)) for n, limit in MAX_LENGTHS.items()]
    names = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(n)) for n, cond in checks])
    return F.array_sort(F.array_distinct(F.array_compact(names)))


def validate_calls(normalized: DataFrame) -> DataFrame:
    """Adds ``reasons`` (failing field names, ascending) and ``valid``."""
    return (normalized.withColumn("reasons", failing_fields())
            .withColumn("valid", F.size("reasons") == 0))


def check_references(calls: DataFrame, agents: DataFrame, queues: DataFrame) -> DataFrame:
    """Adds ``queue_ok`` and ``agent_ok``: exact-match lookups in the dimensions.

    Inactive queues and agents still match.  Both dimensions are joined as
    broadcast lookups when their size allows.
    """
    q = broadcast_if_small(queues.select(F.col("queue_id").alias("_q")).distinct())
    a = broadcast_if_small(agents.select(F.col("agent_id").alias("_a")).distinct())
    return (calls.join(q, calls["queue_id"] == q["_q"], "left")
            .join(a, calls["agent_id"] == a["_a"], "left")
            .withColumn("queue_ok", F.col("_q").isNotNull())
            .withColumn("agent_ok", F.col("agent_id").isNull() | F.col("_a").isNotNull())
            .drop("_q", "_a"))


def classify_messages(messages: DataFrame, agents: DataFrame, queues: DataFrame) -> DataFrame:
    """Every distinct message with its outcome at each stage.

    Columns: seq, arrived_at, payload, decoded, the normalised call fields
    (NULL when not decoded), reasons, valid, queue_ok, agent_ok and
    ``passing`` (decoded, valid and referenced).
    """
    decoded = decode_messages(messages)
    checked = check_references(validate_calls(decoded.select(*_stored_shape(decoded))), agents, queues)
    judged = checked.withColumns({name: F.when(F.col("decoded"), F.col(name))
                                  for name in ("reasons", "valid", "queue_ok", "agent_ok")})
    return judged.withColumn(
        "passing", F.coalesce(F.col("decoded") & F.col("valid") & F.col("queue_ok")
                              & F.col("agent_ok"), F.lit(False)))


def exclude_stored(candidates: DataFrame, stored: DataFrame, key: str = "call_id",
                   candidates_fit_broadcast: bool = False) -> DataFrame:
    """Rows of ``candidates`` whose ``key`` is not a key of ``stored``.

    For a batch that is known to be small next to the history (a streaming
    micro-batch that has been materialised and sized), its keys are broadcast
    to find the stored ones, so the history is scanned but never shuffled.
    Otherwise an ordinary anti-join, which shuffles only the key column of
    the history.
    """
    if candidates_fit_broadcast:
        hits = stored.select(key).join(F.broadcast(candidates.select(key)), key, "left_semi")
        return candidates.join(F.broadcast(hits.distinct()), key, "left_anti")
    return candidates.join(stored.select(key), key, "left_anti")


def first_passing(passing: DataFrame, order: list[str], payload_cols: list[str]) -> DataFrame:
    """Per call_id the passing row smallest in ``order``, with the number of copies.

    ``min_by`` over a struct keeps the whole winning row through map-side
    partial aggregation, so a call id sent many times costs one row per
    partition in the shuffle, not all its copies.
    """
    order_key = F.struct(*[F.col(c) for c in order])
    row = F.struct(*[F.col(c) for c in payload_cols])
    return (passing.groupBy("call_id")
            .agg(F.min_by(row, order_key).alias("row"), F.count(F.lit(1)).alias("copies"))
            .select("call_id", "copies", "row.*"))


def dedupe_calls(classified: DataFrame, stored_calls: DataFrame,
                 order: list[str] | None = None, payload_cols: list[str] | None = None,
                 batch_fits_broadcast: bool = False) -> DataFrame:
    """First passing copy (smallest seq) of each call id not already stored."""
    order = order or ["seq"]
    payload_cols = payload_cols or ["seq"]
    winners = first_passing(classified.filter(F.col("passing")), order,
                            [c for c in payload_cols if c != "call_id"])
    return exclude_stored(winners, stored_calls, candidates_fit_broadcast=batch_fits_broadcast)


def to_stored_calls(calls: DataFrame, created_at: Column | None = None) -> DataFrame:
    """Project normalised calls onto the call-history columns (32-bit integers)."""
    created = created_at if created_at is not None else F.current_timestamp()
    return calls.select(
        "call_id", "agent_id", "customer_phone", "queue_id", "call_type", "started_at",
        "answered_at", "ended_at", "status", "disconnect_reason",
        *[F.col(n).cast("int").alias(n) for n in INT_FIELDS],
        "is_first_call_resolution",
        F.col("customer_rating").cast("int").alias("customer_rating"),
        "sentiment_score", "sla_met", "ivr_path", "skill_used",
        created.alias("created_at"),
    )


NORMALISED_COLUMNS = [
    "call_id", "agent_id", "customer_phone", "queue_id", "call_type", "skill_used",
    "ivr_path", "started_at", "answered_at", "ended_at", "status", "disconnect_reason",
    *INT_FIELDS, "is_first_call_resolution", "sla_met", "customer_rating", "sentiment_score",
]


def new_calls(classified: DataFrame, stored_calls: DataFrame,
              batch_fits_broadcast: bool = False) -> DataFrame:
    """The calls an ingest run appends: first passing copy of each new id."""
    return dedupe_calls(classified, stored_calls, ["seq"],
                        ["seq", *[c for c in NORMALISED_COLUMNS if c != "call_id"]],
                        batch_fits_broadcast)


def reject_stage(classified: DataFrame, chosen: DataFrame, keys: tuple[str, ...] = ("seq",),
                 arrival: str = "arrived_at") -> DataFrame:
    """(keys, arrival, stage, reason) for every message that was not stored."""
    not_chosen = classified.join(chosen.select(*keys), list(keys), "left_anti")
    stage = (F.when(~F.col("decoded"), F.lit("decode"))
             .when(~F.col("valid"), F.lit("validate"))
             .when(~(F.col("queue_ok") & F.col("agent_ok")), F.lit("reference"))
             .otherwise(F.lit("duplicate")))
    reason = (F.when(stage == "validate", F.element_at("reasons", 1))
              .when(stage == "reference", F.when(~F.col("queue_ok"), F.lit("queue")).otherwise(F.lit("agent")))
              .otherwise(F.lit("")))
    return not_chosen.select(*keys, arrival, stage.alias("stage"), reason.alias("reason"))


def reject_summary(classified: DataFrame, chosen_seqs: DataFrame) -> DataFrame:
    """Messages not stored, counted per (stage, reason)."""
    return (reject_stage(classified, chosen_seqs).groupBy("stage", "reason")
            .agg(F.count(F.lit(1)).alias("messages")))


def ingest_counts(classified: DataFrame, chosen_seqs: DataFrame) -> DataFrame:
    """Per arrival minute: messages received, decoded, valid and newly stored."""
    flagged = classified.join(chosen_seqs.select("seq", F.lit(1).alias("_stored")), "seq", "left")

    def count_if(cond: Column) -> Column:
        return F.sum(F.when(cond, 1).otherwise(0)).cast("long")

    return (flagged.groupBy(F.date_trunc("minute", "arrived_at").alias("minute"))
            .agg(F.count(F.lit(1)).alias("received"),
                 count_if(F.col("decoded")).alias("decoded"),
                 count_if(F.col("passing")).alias("valid"),
                 count_if(F.col("_stored").isNotNull()).alias("stored")))


def duplicate_calls_report(classified: DataFrame, stored_calls: DataFrame) -> DataFrame:
    """Call ids carried by two or more decoded messages, and whether copies agree."""
    decoded = classified.filter(F.col("decoded"))
    per_id = (decoded.groupBy("call_id")
              .agg(F.count(F.lit(1)).alias("copies"),
                   F.sum(F.when(F.col("passing"), 1).otherwise(0)).cast("long").alias("valid_copies"),
                   F.count_distinct("payload").alias("distinct_payloads"),
                   F.min("seq").alias("first_seq"),
                   F.max("arrived_at").alias("last_arrival"))
              .filter(F.col("copies") >= 2))
    stored_ids = stored_calls.select("call_id").join(per_id.select("call_id"), "call_id", "left_semi")
    return (per_id.join(stored_ids.withColumn("_s", F.lit(True)).distinct(), "call_id", "left")
            .select("call_id", "copies", "valid_copies", "distinct_payloads",
                    F.coalesce("_s", F.lit(False)).alias("already_stored"),
                    "first_seq", "last_arrival"))


# ---------------------------------------------------------------- batches

def decode_batches(batches: DataFrame, carried: tuple[str, ...] = ()) -> DataFrame:
    """One row per element of each readable array body, or one body row.

    Columns: batch_id, received_at, position, element_ok, body_ok and the 21
    event fields (NULL unless the element decodes), and columns of ``batches``
    named in ``carried``.  A body that is not a
    readable JSON array yields one row with position NULL; an empty array
    yields none.  Each body is decoded once, in one generator pass.
    """
    parsed = batches.select("batch_id", "received_at", *carried, decode_body_raw(F.col("body")).alias("b"))
    is_array = F.coalesce(F.col("b.is_array"), F.lit(False))
    body_ok = is_array & F.forall(F.coalesce(F.col("b.elements"), F.array()), lambda e: e["decoded"])
    positioned = F.transform(F.col("b.elements"),
                             lambda e, i: F.struct(i.alias("position"), e.alias("e")))
    body_row = F.array(F.struct(F.lit(None).cast("int").alias("position"),
                                F.lit(None).cast(RAW_EVENT_TYPE).alias("e")))
    rows = parsed.select("batch_id", "received_at", *carried, body_ok.alias("body_ok"),
                         F.explode(F.when(is_array, positioned).otherwise(body_row)).alias("x"))
    return rows.select("batch_id", "received_at", *carried, F.col("x.position").cast("int").alias("position"),
                       F.col("x.e.decoded").alias("element_ok"), "body_ok",
                       *typed_fields(F.col("x.e")))


def accepted_batch_events(decoded_batches: DataFrame) -> DataFrame:
    """Events of accepted bodies (every element decodes), with batch_id and position."""
    return decoded_batches.filter(F.col("body_ok") & F.col("position").isNotNull())


def rejected_bodies(decoded_batches: DataFrame) -> DataFrame:
    """(batch_id, received_at, reason, failing_positions) of every refused body.

    reason is 'not_an_array' for a body that is not a readable JSON array, else
    'bad_element' with the positions of the elements that do not decode.
    """
    refused = decoded_batches.filter(~F.col("body_ok"))
    return refused.groupBy("batch_id", "received_at").agg(
        F.array_sort(F.collect_list(F.when(~F.col("element_ok"), F.col("position")))).alias("failing_positions"),
        F.max(F.col("position").isNull().cast("int")).alias("_whole")).select(
        "batch_id", "received_at",
        F.when(F.col("_whole") == 1, F.lit("not_an_array")).otherwise(F.lit("bad_element")).alias("reason"),
        "failing_positions")
