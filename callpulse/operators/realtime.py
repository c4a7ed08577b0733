"""Realtime view: the recent-call buffer, agent states and the per-second record.

The realtime path counts every decodable event (no validation and no
deduplication of calls; a replayed message ``seq`` counts once), by its
*arrival* time:

* the buffer at ``T`` holds the events with ``L - 5 min < arrived_at <= T``,
  where ``L`` is the latest arrival by ``T`` (events are evicted only when a
  new one arrives, so figures freeze while the stream is idle);
* an agent's state at ``T`` follows from its latest event by ``T``: in a call
  while ``T - arrived_at < talk / time_scale`` seconds, then in wrap-up while
  ``< (talk + wrap) / time_scale``; abandoned and voicemail calls leave the
  agent free.  ``time_scale`` compresses demo time (default 10).
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.timeline import carry_forward, running_totals
from ..functions.timeutil import epoch_micros, floor_div, ts_lit
from ..schemas import REALTIME_COLUMNS
from .ingest import decode_messages

BUFFER_SECONDS = 300
TIME_SCALE = 10
TOTAL_AGENTS = 20
FREE_STATUSES = ["abandoned", "voicemail"]
_US = 1_000_000


def realtime_events(messages: DataFrame) -> DataFrame:
    """Decodable messages, one per seq, with the fields the realtime view reads."""
    return decode_messages(messages).filter(F.col("decoded")).select(
        "seq", "arrived_at", "agent_id", "status", "wait_seconds", "talk_seconds",
        "wrap_up_seconds", "sla_met")


def buffer_events(messages: DataFrame, as_of: str | datetime,
                  buffer_seconds: int = BUFFER_SECONDS) -> DataFrame:
    """The events that the buffer at T can hold, without decoding all that came before.

    The buffer ends at the latest decodable event, so the span looked at starts
    with two buffer lengths before the latest message and doubles until it holds
    the whole buffer before such an event.
    """
    seen = messages.filter(F.col("arrived_at") <= ts_lit(as_of))
    first, last = seen.agg(F.unix_micros(F.min("arrived_at")), F.unix_micros(F.max("arrived_at"))).first()
    if last is None:
        return realtime_events(seen)
    span = 2 * buffer_seconds * _US
    while True:
        start = last - span
        events = realtime_events(seen.filter(F.col("arrived_at") > F.timestamp_micros(F.lit(start))))
        if start < first:
            return events
        latest = events.agg(F.unix_micros(F.max("arrived_at"))).first()[0]
        if latest is not None and latest - buffer_seconds * _US >= start:
            return events
        span *= 2


def _arrived_by(events: DataFrame, as_of) -> DataFrame:
    return events.filter(F.col("arrived_at") <= ts_lit(as_of))


def recent_calls(events: DataFrame, as_of: str | datetime,
                 buffer_seconds: int = BUFFER_SECONDS) -> DataFrame:
    """The buffer at T: arrivals after (latest arrival by T) - buffer, up to T."""
    seen = _arrived_by(events, as_of)
    latest = seen.agg(F.max("arrived_at")).scalar()
    cutoff = latest - F.make_dt_interval(secs=F.lit(buffer_seconds))
    return seen.filter(F.col("arrived_at") > cutoff).select(
        "seq", "arrived_at", "status", "wait_seconds", "talk_seconds", "sla_met", "agent_id")


def _exact_sum(waits: Column) -> Column:
    """Sum of 64-bit waits, which may need more than 64 bits."""
    return F.sum(waits.cast("decimal(20,0)"))


def _trunc_div(a: Column, b: Column) -> Column:
    """Integer division truncating toward zero, for b > 0 (as long)."""
    magnitude = (F.abs(a) - F.pmod(F.abs(a), b)) / b
    return F.when(a < 0, -magnitude).otherwise(magnitude).cast("long")


def _service_columns(n: Column, sum_wait: Column, max_wait: Column, n_sla: Column,
                     n_abandoned: Column) -> list[Column]:
    """Buffer figures from its count, wait sum and maximum, and flag counts."""
    safe_n = F.greatest(n, F.lit(1))
    return [
        F.greatest(F.coalesce(max_wait, F.lit(0)), F.lit(0)).cast("long").alias("longest_wait_sec"),
        F.when(n > 0, _trunc_div(sum_wait, safe_n)).otherwise(F.lit(0)).cast("long").alias("avg_wait_sec"),
        _trunc_div(n, F.lit(5)).alias("calls_per_minute"),
        F.when(n > 0, n_sla * 100.0 / n).otherwise(F.lit(0.0)).alias("service_level"),
        F.when(n > 0, n_abandoned * 100.0 / n).otherwise(F.lit(0.0)).alias("abandonment_rate"),
    ]


def _buffer_aggregates() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("n"),
        F.coalesce(_exact_sum(F.col("wait_seconds")), F.lit(0)).alias("sum_wait"),
        F.max("wait_seconds").alias("max_wait"),
        F.count(F.when(F.col("sla_met"), 1)).alias("n_sla"),
        F.count(F.when(F.col("status") == "abandoned", 1)).alias("n_abandoned"),
    ]


def realtime_service_metrics(events: DataFrame, as_of: str | datetime,
                             buffer_seconds: int = BUFFER_SECONDS) -> DataFrame:
    """One row of service figures over the buffer at T; zeros when it is empty."""
    agg = recent_calls(events, as_of, buffer_seconds).agg(*_buffer_aggregates())
    return agg.select(F.col("n").alias("calls"), *_service_columns(
        F.col("n"), F.col("sum_wait"), F.col("max_wait"), F.col("n_sla"), F.col("n_abandoned"))).select(
        "calls", "avg_wait_sec", "longest_wait_sec", "calls_per_minute", "service_level",
        "abandonment_rate")


def agent_last_event(events: DataFrame, as_of: str | datetime) -> DataFrame:
    """Per agent (non-empty id, exact text) the latest event by (arrived_at, seq).

    ``max_by`` aggregates map-side first, so an agent holding a large share of
    the events still costs one row per partition in the shuffle.
    """
    scoped = _arrived_by(events, as_of).filter(F.col("agent_id") != "")
    latest = scoped.groupBy("agent_id").agg(F.max_by(
        F.struct("seq", "arrived_at", "status", "talk_seconds", "wrap_up_seconds"),
        F.struct("arrived_at", "seq")).alias("e"))
    return latest.select("agent_id", "e.*")


def agent_state(as_of_us: Column, arrived_at: Column, status: Column, talk: Column,
                wrap: Column, time_scale: float = TIME_SCALE) -> Column:
    """'in_call', 'wrap_up' or 'free' of an agent whose last event is this one."""
    elapsed_scaled = (as_of_us - F.unix_micros(arrived_at)).cast("double") * F.lit(float(time_scale))
    talk_us = talk.cast("double") * F.lit(float(_US))
    busy_us = (talk + wrap).cast("double") * F.lit(float(_US))
    return (F.when(status.isin(FREE_STATUSES), F.lit("free"))
            .when(elapsed_scaled < talk_us, F.lit("in_call"))
            .when(elapsed_scaled < busy_us, F.lit("wrap_up"))
            .otherwise(F.lit("free")))


def agent_states(events: DataFrame, as_of: str | datetime,
                 time_scale: float = TIME_SCALE) -> DataFrame:
    """(agent_id, state) at T from each agent's last event."""
    last = agent_last_event(events, as_of)
    t_us = F.lit(epoch_micros(as_of))
    return last.select("agent_id", agent_state(t_us, F.col("arrived_at"), F.col("status"),
                                               F.col("talk_seconds"), F.col("wrap_up_seconds"),
                                               time_scale).alias("state"))


def _occupancy_columns(in_call: Column, wrap_up: Column, total_agents: int) -> list[Column]:
    return [
        F.greatest(F.lit(total_agents) - in_call - wrap_up, F.lit(0)).cast("long").alias("agents_available"),
        in_call.cast("long").alias("agents_in_call"),
        wrap_up.cast("long").alias("agents_wrap_up"),
        F.lit(0).cast("long").alias("agents_offline"),
    ]


def agent_occupancy(events: DataFrame, as_of: str | datetime, time_scale: float = TIME_SCALE,
                    total_agents: int = TOTAL_AGENTS) -> DataFrame:
    return occupancy_record(agent_states(events, as_of, time_scale), total_agents)


def occupancy_record(states: DataFrame, total_agents: int = TOTAL_AGENTS) -> DataFrame:
    """One row with the number of agents in each ``state``."""
    agg = states.agg(F.count(F.when(F.col("state") == "in_call", 1)).alias("c"),
                     F.count(F.when(F.col("state") == "wrap_up", 1)).alias("w"))
    return agg.select(*_occupancy_columns(F.col("c"), F.col("w"), total_agents))


def realtime_snapshot(events: DataFrame, as_of: str | datetime, time_scale: float = TIME_SCALE,
                      total_agents: int = TOTAL_AGENTS,
                      buffer_seconds: int = BUFFER_SECONDS,
                      recent: DataFrame | None = None) -> DataFrame:
    """The realtime record at T: occupancy and buffer figures in one row.

    ``recent`` may hold just the events of :func:`buffer_events`, from which
    the buffer figures are then taken.

    The agent states and the buffer rows are tagged and reduced by a single
    global aggregate, so the one-row result needs no join.
    """
    states = agent_states(events, as_of, time_scale).select(
        F.col("state"), F.lit(None).cast("long").alias("wait_seconds"),
        F.lit(None).cast("boolean").alias("sla_met"), F.lit(None).cast("string").alias("status"))
    buffer = recent_calls(events if recent is None else recent, as_of, buffer_seconds).select(
        F.lit(None).cast("string").alias("state"), "wait_seconds", "sla_met", "status")
    both = states.unionByName(buffer)
    is_buffer = F.col("state").isNull()
    agg = both.agg(
        F.count(F.when(F.col("state") == "in_call", 1)).alias("c"),
        F.count(F.when(F.col("state") == "wrap_up", 1)).alias("w"),
        F.count(F.when(is_buffer, 1)).alias("n"),
        F.coalesce(_exact_sum(F.when(is_buffer, F.col("wait_seconds"))), F.lit(0)).alias("sum_wait"),
        F.max(F.when(is_buffer, F.col("wait_seconds"))).alias("max_wait"),
        F.count(F.when(is_buffer & F.col("sla_met"), 1)).alias("n_sla"),
        F.count(F.when(is_buffer & (F.col("status") == "abandoned"), 1)).alias("n_abandoned"))
    service = _service_columns(F.col("n"), F.col("sum_wait"), F.col("max_wait"), F.col("n_sla"),
                               F.col("n_abandoned"))
    return agg.select(*_occupancy_columns(F.col("c"), F.col("w"), total_agents),
                      *service,
                      ts_lit(as_of).alias("updated_at")).select(
        "agents_available", "agents_in_call", "agents_wrap_up", "agents_offline",
        "longest_wait_sec", "avg_wait_sec", "calls_per_minute", "service_level",
        "abandonment_rate", "updated_at")


# ------------------------------------------------------------- per second

def _buffer_figures_per_second(ev: DataFrame, buffer_seconds: int) -> DataFrame:
    """Buffer aggregates at the latest arrival ``a_us`` of each second that has one: over (a - buffer, a].

    The buffer holds the events of ``buffer_seconds`` whole seconds and, of the
    second before these, the ones after the buffer's start.  Both parts are
    reduced map-side to one row for each second, so a burst of events is spread
    over all tasks.  Frames then cover these rows only, in blocks one
    buffer wide that also receive a copy of the block before (its halo).
    """
    timed = ev.select(_ceil_second(F.col("a_us")).alias("second"), "a_us", "wait_seconds", "sla_met", "status")
    whole = timed.groupBy("second").agg(F.max("a_us").alias("a_us"), *_buffer_aggregates())
    ends = whole.select((F.col("second") - buffer_seconds).alias("second"), F.col("a_us").alias("_end"))
    edge = (timed.join(ends, "second").filter(F.col("a_us") > F.col("_end") - buffer_seconds * _US)
            .groupBy((F.col("second") + buffer_seconds).alias("second")).agg(*_buffer_aggregates()))
    own = whole.withColumn("_part", floor_div(F.col("second"), buffer_seconds)).withColumn("_own", F.lit(True))
    halo = own.withColumn("_part", F.col("_part") + 1).withColumn("_own", F.lit(False))
    frame = Window.partitionBy("_part").orderBy("second").rangeBetween(1 - buffer_seconds, Window.currentRow)
    sums = ["n", "sum_wait", "n_sla", "n_abandoned"]
    framed = own.unionByName(halo).select(
        "second", "a_us", "_own", F.max("max_wait").over(frame).alias("max_wait"),
        *[F.sum(name).over(frame).alias(name) for name in sums]).filter("_own")
    before = edge.select("second", *[F.col(name).alias(f"_{name}") for name in [*sums, "max_wait"]])
    return framed.join(before, "second", "left").select(
        "second", "a_us", F.greatest("max_wait", "_max_wait").alias("max_wait"),
        *[(F.col(name) + F.coalesce(f"_{name}", F.lit(0))).alias(name) for name in sums])


def next_arrival_per_agent(ev: DataFrame, bucket_seconds: int) -> DataFrame:
    """Adds ``next_us``: the arrival of the same agent's next event (NULL if none).

    Events are ordered per agent by (arrival, seq).  The lead is taken inside
    (agent, time bucket) partitions, so one very busy agent is spread over
    many tasks; the last event of a bucket looks up the first arrival of the
    agent's next non-empty bucket in a small (agent, bucket) table.
    """
    width = bucket_seconds * _US
    b = ev.withColumn("_bucket", floor_div(F.col("a_us"), width))
    within = Window.partitionBy("agent_id", "_bucket").orderBy("a_us", "seq")
    firsts = b.groupBy("agent_id", "_bucket").agg(F.min("a_us").alias("_first"))
    following = firsts.select(
        "agent_id", "_bucket",
        F.lead("_first").over(Window.partitionBy("agent_id").orderBy("_bucket")).alias("_next_first"))
    return (b.withColumn("_lead", F.lead("a_us").over(within))
            .join(following, ["agent_id", "_bucket"], "left")
            .withColumn("next_us", F.coalesce("_lead", "_next_first"))
            .drop("_bucket", "_lead", "_next_first"))


def _ceil_second(us: Column) -> Column:
    return F.ceil(us / F.lit(float(_US))).cast("long")


def _state_deltas(ev: DataFrame, time_scale: float, bucket_seconds: int) -> DataFrame:
    """(second, d_call, d_wrap): +1/-1 where agents enter and leave each state."""
    # Any later event ends a state, also one that leaves the agent free.
    agents = next_arrival_per_agent(ev.filter(F.col("agent_id") != ""), bucket_seconds).filter(
        ~F.col("status").isin(FREE_STATUSES))
    start = F.col("a_us").cast("double")
    talk_end = start + F.col("talk_seconds").cast("double") * F.lit(_US / float(time_scale))
    busy_end = start + (F.col("talk_seconds") + F.col("wrap_up_seconds")).cast("double") * F.lit(
        _US / float(time_scale))
    stop = F.coalesce(F.col("next_us").cast("double"), F.lit(float("inf")))
    spans = agents.select(
        _ceil_second(start).alias("call_from"),
        _ceil_second(F.least(talk_end, stop)).alias("call_to"),
        _ceil_second(F.greatest(talk_end, start)).alias("wrap_from"),
        _ceil_second(F.least(busy_end, stop)).alias("wrap_to"))
    edges = spans.select(F.explode(F.array(
        F.when(F.col("call_to") > F.col("call_from"),
               F.struct(F.col("call_from").alias("second"), F.lit(1).alias("d_call"), F.lit(0).alias("d_wrap"))),
        F.when(F.col("call_to") > F.col("call_from"),
               F.struct(F.col("call_to").alias("second"), F.lit(-1).alias("d_call"), F.lit(0).alias("d_wrap"))),
        F.when(F.col("wrap_to") > F.col("wrap_from"),
               F.struct(F.col("wrap_from").alias("second"), F.lit(0).alias("d_call"), F.lit(1).alias("d_wrap"))),
        F.when(F.col("wrap_to") > F.col("wrap_from"),
               F.struct(F.col("wrap_to").alias("second"), F.lit(0).alias("d_call"), F.lit(-1).alias("d_wrap"))),
    )).alias("e")).filter(F.col("e").isNotNull()).select("e.*")
    return edges.groupBy("second").agg(F.sum("d_call").alias("d_call"), F.sum("d_wrap").alias("d_wrap"))


def realtime_snapshot_series(events: DataFrame, time_scale: float = TIME_SCALE,
                             total_agents: int = TOTAL_AGENTS,
                             buffer_seconds: int = BUFFER_SECONDS,
                             agent_bucket_seconds: int = 3600,
                             block_seconds: int = 86_400,
                             from_second: int | None = None) -> DataFrame:
    """The realtime record at every whole second of the arrival span.

    From the first whole second at or after the earliest arrival through the
    first at or after the latest.  Buffer figures change only on arrivals and
    are carried forward; agent states are counted from +1/-1 edges at the
    seconds where agents enter and leave a call or wrap-up, summed as running
    totals.  Both use block-wise passes (see :mod:`callpulse.functions.timeline`).

    ``from_second`` (epoch seconds) starts the series later, for incremental
    runs that pass earlier events only as context.
    """
    spark = events.sparkSession
    ev = events.withColumn("a_us", F.unix_micros("arrived_at"))
    bounds = ev.agg(_ceil_second(F.min("a_us")).alias("lo"), _ceil_second(F.max("a_us")).alias("hi"))
    lo, hi = bounds.first()
    if lo is not None and from_second is not None:
        lo = max(lo, from_second)
    if lo is None or lo > hi:
        return spark.createDataFrame([], REALTIME_SERIES_DDL)
    spine = spark.range(lo, hi + 1).withColumnRenamed("id", "second")

    # Anything before the first second of the series is folded into it: the
    # latest buffer figures so far, and the net of all earlier state edges.
    first = F.lit(lo)
    figures = _buffer_figures_per_second(ev, buffer_seconds)
    per_second = (figures.withColumn("second", F.greatest(F.col("second"), first))
                  .groupBy("second").agg(F.max_by(F.struct("n", "sum_wait", "max_wait", "n_sla",
                                                           "n_abandoned"), F.col("a_us")).alias("f"))
                  .select("second", "f.*"))
    deltas = (_state_deltas(ev, time_scale, agent_bucket_seconds)
              .withColumn("second", F.greatest(F.col("second"), first))
              .groupBy("second").agg(F.sum("d_call").alias("d_call"), F.sum("d_wrap").alias("d_wrap")))

    timeline = (spine.join(deltas, "second", "left").join(per_second, "second", "left")
                .fillna(0, ["d_call", "d_wrap"]))
    counted = running_totals(timeline, "second", ["d_call", "d_wrap"], block_seconds)
    filled = carry_forward(counted, "second", ["n", "sum_wait", "max_wait", "n_sla", "n_abandoned"],
                           block_seconds)
    service = _service_columns(F.col("n"), F.col("sum_wait"), F.col("max_wait"), F.col("n_sla"),
                               F.col("n_abandoned"))
    return filled.select(*_occupancy_columns(F.col("d_call_total"), F.col("d_wrap_total"), total_agents),
                         *service, F.timestamp_seconds("second").alias("updated_at"))


REALTIME_SERIES_DDL = (
    "agents_available bigint, agents_in_call bigint, agents_wrap_up bigint, agents_offline bigint, "
    "longest_wait_sec bigint, avg_wait_sec bigint, calls_per_minute bigint, service_level double, "
    "abandonment_rate double, updated_at timestamp")


# ------------------------------------------------------------- stored log

def current_realtime(snapshots: DataFrame, as_of: str | datetime, ttl_seconds: int = 30) -> DataFrame:
    """The newest stored record by T, or no row once it is ``ttl`` old."""
    t = ts_lit(as_of)
    fresh = snapshots.filter((F.col("updated_at") <= t)
                             & (F.col("updated_at") > t - F.make_dt_interval(secs=F.lit(ttl_seconds))))
    return fresh.orderBy(F.col("updated_at").desc()).limit(1).select(*REALTIME_COLUMNS)


def realtime_trend(snapshots: DataFrame, as_of: str | datetime, n: int = 60) -> DataFrame:
    """The last ``n`` records by T, oldest first, indexed from 0."""
    last = (snapshots.filter(F.col("updated_at") <= ts_lit(as_of))
            .orderBy(F.col("updated_at").desc()).limit(n))
    order = Window.orderBy("updated_at")
    return last.select((F.row_number().over(order) - 1).cast("int").alias("idx"), "updated_at",
                       "service_level", "abandonment_rate")
