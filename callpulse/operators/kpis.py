"""KPI snapshot operators over the stored call history.

A trailing window of length ``W`` at time ``T`` holds the calls with
``ended_at >= T - W``: inclusive, and with no upper bound, so calls dated
after ``T`` count as well.  That is how the live analyser reads its table.
Operators that need closed windows (the restated series) live in
:mod:`callpulse.operators.series`.

All operators scan ``calls`` once: the window filter is a plain comparison
with a literal, so it reaches the Parquet scan as a pushed filter, and every
output (centre, queue, status, agent rows) is derived from one small
pre-aggregate of the windowed calls.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.kpi import (
    HANDLED_STATUSES,
    KPI_NAMES,
    PARTIALS,
    QUEUE_KPI_NAMES,
    kpi_value_columns,
    row_partials,
    sum_partials,
    to_long,
)
from ..functions.sizing import broadcast_if_small
from ..functions.timeutil import epoch_micros, floor_div, instant, minutes, ts_lit, window_label

SNAPSHOT_WINDOWS = (2, 10)
STATUS_PREFIX = "status_"
AGENT_PREFIX = "agent_calls_"


def calls_in_window(calls: DataFrame, as_of: str | datetime, window_minutes: int = 10) -> DataFrame:
    """Calls counted by a trailing window: ``ended_at >= T - W`` (no upper bound)."""
    start = instant(as_of) - minutes(window_minutes)
    return calls.filter(F.col("ended_at") >= ts_lit(start))


def _stamp(df: DataFrame, label: str | None, as_of) -> DataFrame:
    out = df
    if label is not None:
        out = out.withColumn("time_window", F.lit(label))
    return out.withColumn("calculated_at", ts_lit(as_of))


def _metric_shape(df: DataFrame) -> DataFrame:
    return df.select(
        "name",
        F.col("value").cast("double").alias("value"),
        "time_window",
        F.col("queue_id").cast("string").alias("queue_id"),
        "calculated_at",
    )


def global_kpis(calls: DataFrame, as_of: str | datetime, window_minutes: int = 10) -> DataFrame:
    """The ten centre-wide KPIs as ten long rows; zeros when the window is empty."""
    windowed = calls_in_window(calls, as_of, window_minutes).select(*row_partials())
    totals = windowed.agg(*sum_partials())  # global aggregate: one row even on no input
    rows = to_long(totals, [], KPI_NAMES).withColumn("queue_id", F.lit(None).cast("string"))
    return _metric_shape(_stamp(rows, window_label(window_minutes), as_of))


def queue_kpis(calls: DataFrame, as_of: str | datetime, window_minutes: int = 10) -> DataFrame:
    """calls_count, avg_wait_seconds, sla_percent, abandonment_rate per queue with calls."""
    windowed = calls_in_window(calls, as_of, window_minutes).select("queue_id", *row_partials())
    per_queue = windowed.groupBy("queue_id").agg(*sum_partials())
    rows = to_long(per_queue, ["queue_id"], QUEUE_KPI_NAMES)
    return _metric_shape(_stamp(rows, window_label(window_minutes), as_of))


def status_counts(calls: DataFrame, as_of: str | datetime, window_minutes: int = 10) -> DataFrame:
    """Calls per status present in the window, named ``status_<status>``."""
    windowed = calls_in_window(calls, as_of, window_minutes)
    rows = (windowed.groupBy("status").count()
            .select(F.concat(F.lit(STATUS_PREFIX), "status").alias("name"),
                    F.col("count").alias("value"),
                    F.lit(None).cast("string").alias("queue_id")))
    return _metric_shape(_stamp(rows, window_label(window_minutes), as_of))


def agent_call_counts(calls: DataFrame, as_of: str | datetime, window_minutes: int = 10) -> DataFrame:
    """Completed or transferred calls per non-NULL agent, named ``agent_calls_<id>``."""
    windowed = calls_in_window(calls, as_of, window_minutes).filter(
        F.col("agent_id").isNotNull() & F.col("status").isin(HANDLED_STATUSES))
    rows = (windowed.groupBy("agent_id").count()
            .select(F.concat(F.lit(AGENT_PREFIX), "agent_id").alias("name"),
                    F.col("count").alias("value"),
                    F.lit(None).cast("string").alias("queue_id")))
    return _metric_shape(_stamp(rows, window_label(window_minutes), as_of))


def level_keys(window_labels: list[tuple[str, Column]], detail_label: str) -> Column:
    """(time_window, level, key) tags of one call: every grouping it counts in.

    Levels: 'centre' (no key), 'queue' (queue_id), and for the detail window
    'status' (status) and 'agent' (agent_id of a handled call).
    """
    handled_agent = F.when(F.col("status").isin(HANDLED_STATUSES), F.col("agent_id"))
    tags = []
    for label, member in window_labels:
        def tag(level: str, key: Column | None) -> Column:
            k = key if key is not None else F.lit(None).cast("string")
            return F.when(member, F.struct(F.lit(label).alias("time_window"), F.lit(level).alias("level"),
                                           k.alias("key")))
        tags += [tag("centre", None), tag("queue", F.col("queue_id"))]
        if label == detail_label:
            tags += [tag("status", F.col("status")),
                     F.when(handled_agent.isNotNull(), tag("agent", handled_agent))]
    return F.array_compact(F.array(*tags))


def long_rows(level: Column, key: Column) -> Column:
    """The long (name, value) rows of one grouping row of summed partials."""
    values = kpi_value_columns()

    def pairs(names: list[str]) -> Column:
        return F.array(*[F.struct(F.lit(n).alias("name"), values[n].alias("value")) for n in names])

    count_row = F.array(F.struct(F.col("n").cast("double").alias("value")))
    return (F.when(level == "centre", pairs(KPI_NAMES))
            .when(level == "queue", pairs(QUEUE_KPI_NAMES))
            .when(level == "status", F.transform(count_row, lambda r: F.struct(
                F.concat(F.lit(STATUS_PREFIX), key).alias("name"), r["value"].alias("value"))))
            .otherwise(F.transform(count_row, lambda r: F.struct(
                F.concat(F.lit(AGENT_PREFIX), key).alias("name"), r["value"].alias("value")))))


def _snapshots(seen: DataFrame, instants: DataFrame, windows: tuple[int, ...], detail_window: int) -> DataFrame:
    """Snapshot rows of calls that are paired with instants in ``calculated_at``.

    Every pair is tagged with each grouping it counts in and reduced map-side,
    so a single shuffle carries one row per (instant, window, grouping, key) and
    partition.  Zero rows for the centre of every window and each of the
    ``instants`` are added before a second, tiny reduction, so empty windows
    still report their ten KPIs.
    """
    labels = [(window_label(w), F.col("ended_at") >= F.col("calculated_at") - F.lit(minutes(w))) for w in windows]
    groups = ["calculated_at", "time_window", "level", "key"]
    tagged = seen.select("calculated_at", F.explode(level_keys(labels, window_label(detail_window))).alias("g"),
                         *row_partials()).select("calculated_at", "g.*", *PARTIALS)
    grouped = tagged.groupBy(*groups).agg(*sum_partials())
    zeros = instants.select("calculated_at", F.explode(F.array(*[F.lit(window_label(w)) for w in windows])).alias("time_window"),
                            F.lit("centre").alias("level"), F.lit(None).cast("string").alias("key"),
                            *[F.lit(0).cast("long").alias(p) for p in PARTIALS])
    complete = grouped.unionByName(zeros).groupBy(*groups).agg(*sum_partials())
    rows = complete.select(*groups, F.explode(long_rows(F.col("level"), F.col("key"))).alias("r"))
    return rows.select(
        F.col("r.name").alias("name"), F.col("r.value").cast("double").alias("value"), "time_window",
        F.when(F.col("level") == "queue", F.col("key")).cast("string").alias("queue_id"), "calculated_at")


def metrics_snapshot(calls: DataFrame, as_of: str | datetime,
                     windows: tuple[int, ...] = SNAPSHOT_WINDOWS, detail_window: int = 10) -> DataFrame:
    """One KPI snapshot at T: centre and queue KPIs for each window, status and
    agent counts for the detail (10-minute) window, stamped ``calculated_at = T``.

    One scan of the calls of the longest window.
    """
    scoped = calls_in_window(calls, as_of, max(windows)).withColumn("calculated_at", ts_lit(as_of))
    return _snapshots(scoped, calls.sparkSession.range(1).select(ts_lit(as_of).alias("calculated_at")), windows, detail_window)


def scheduled_snapshots(calls: DataFrame, first: str | datetime, last: str | datetime, every: timedelta,
                        windows: tuple[int, ...] = SNAPSHOT_WINDOWS, detail_window: int = 10) -> DataFrame:
    """The snapshots of a whole schedule, each over the calls stored by then (``created_at <= T``).

    All of them come from one scan.  A call is paired only with the instants
    between its storage and the end of its longest window, most often five.
    """
    start, step = epoch_micros(first), every // timedelta(microseconds=1)
    count = (epoch_micros(last) - start) // step + 1
    longest = minutes(max(windows))
    from_tick = F.greatest(-floor_div(start - F.unix_micros("created_at"), step), F.lit(0))
    to_tick = F.least(floor_div(F.unix_micros("ended_at") + longest // timedelta(microseconds=1) - start, step), F.lit(count - 1))
    seen = (calls.filter((F.col("ended_at") >= ts_lit(instant(first) - longest)) & (F.col("created_at") <= ts_lit(last)))
            .withColumns({"_from": from_tick, "_to": to_tick}).filter("_from <= _to")
            .withColumn("_tick", F.explode(F.sequence("_from", "_to")))
            .withColumn("calculated_at", F.timestamp_micros(F.col("_tick") * step + start)))
    instants = calls.sparkSession.range(count).select(F.timestamp_micros(F.col("id") * step + start).alias("calculated_at"))
    return _snapshots(seen, instants, windows, detail_window)


def derive_sla_met(calls: DataFrame, threshold=20) -> DataFrame:
    """Recompute the service-level flag and compare it with the stored one.

    ``threshold`` is seconds, or a Column (e.g. a queue's own threshold).
    Negative waits qualify, as the service-level rule states.
    """
    limit = threshold if not isinstance(threshold, (int, float)) else F.lit(threshold)
    derived = F.col("status").isin(HANDLED_STATUSES) & (F.col("wait_seconds") <= limit)
    return calls.select(
        "call_id",
        F.coalesce(derived, F.lit(False)).alias("derived"),
        F.col("sla_met").alias("stored"),
    ).withColumn("differs", F.col("derived") != F.col("stored"))


def queue_sla_compliance(calls: DataFrame, queues: DataFrame) -> DataFrame:
    """Per queue, service level by the stored flag and by the queue's own threshold.

    The queue dimension is broadcast after a size check; the calls are
    reduced per queue map-side before the only shuffle.
    """
    joined = calls.select("queue_id", "status", "wait_seconds", "sla_met").join(
        broadcast_if_small(queues.select("queue_id", F.col("sla_threshold_seconds").alias("threshold"))),
        "queue_id")
    own = F.col("status").isin(HANDLED_STATUSES) & (F.col("wait_seconds") <= F.col("threshold"))
    agg = joined.groupBy("queue_id", "threshold").agg(
        F.count(F.lit(1)).alias("calls"),
        F.sum(F.when(F.col("sla_met"), 1).otherwise(0)).alias("n_stored"),
        F.sum(F.when(own, 1).otherwise(0)).alias("n_own"),
    )
    return agg.select(
        "queue_id",
        F.col("threshold").cast("int").alias("threshold"),
        "calls",
        (F.col("n_stored") * 100.0 / F.col("calls")).alias("sla_percent_stored"),
        (F.col("n_own") * 100.0 / F.col("calls")).alias("sla_percent_own"),
    )


def agent_scorecard(calls: DataFrame, as_of: str | datetime, window_minutes: int = 10) -> DataFrame:
    """Per agent over a trailing window: handled calls, mean talk time, service
    level and mean rating of the handled calls.

    These are the real figures behind the leaderboard columns the dashboard
    shows as zeros.  Handled means completed or transferred with an agent.
    """
    handled = calls_in_window(calls, as_of, window_minutes).filter(
        F.col("agent_id").isNotNull() & F.col("status").isin(HANDLED_STATUSES))
    agg = handled.groupBy("agent_id").agg(
        F.count(F.lit(1)).alias("calls_count"),
        F.avg("talk_seconds").alias("avg_talk_time"),
        (F.avg(F.when(F.col("sla_met"), 100.0).otherwise(0.0))).alias("sla_percent"),
        F.coalesce(F.avg("customer_rating"), F.lit(0.0)).alias("avg_rating"))
    return agg.select("agent_id", "calls_count", "avg_talk_time", "sla_percent", "avg_rating",
                      F.lit(window_label(window_minutes)).alias("time_window"),
                      ts_lit(as_of).alias("calculated_at"))
