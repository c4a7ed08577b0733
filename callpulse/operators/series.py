"""KPI snapshot series over a run of 2-minute ticks, as backfills.

Two readings of the same history:

* **as seen** - what the live analyser wrote at each tick ``T``: the calls
  stored by then (``created_at <= T``) with ``ended_at >= T - W`` and no
  upper bound, so late-stored calls are missed and future-dated calls count;
* **restated** - closed windows ``T - W <= ended_at < T`` over every stored
  call, so each call counts exactly where it belongs.

Either way a call counts at a *contiguous range of ticks* per window.  Each
call therefore emits two edge rows per window (+partials at the first tick,
-partials after the last), edges are summed per (tick, key) map-side, and
running totals along the tick axis give every tick's partial sums.  The work
is linear in the calls, whatever the range lengths (a future-dated call may
count at thousands of ticks), and the shuffles carry pre-aggregated edges.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.kpi import HANDLED_STATUSES, PARTIALS, row_partials
from ..functions.timeline import running_totals
from ..functions.timeutil import epoch_micros, floor_div, instant, window_label
from .kpis import long_rows

TICK_SECONDS = 120
FIRST_TICK = "2026-11-02T00:02:00Z"
LAST_TICK = "2026-11-09T00:00:00Z"
SERIES_WINDOWS = (2, 10)
DETAIL_WINDOW = 10
_US = 1_000_000
CALL_COLUMNS = ["ended_at", "queue_id", "status", "agent_id", "wait_seconds", "talk_seconds", "hold_seconds",
                "wrap_up_seconds", "sla_met", "is_first_call_resolution", "customer_rating", "sentiment_score"]
EDGE_KEYS = ["mode", "time_window", "level", "key", "idx"]


def tick_count(first_tick: str | datetime, last_tick: str | datetime, tick_seconds: int) -> int:
    span = instant(last_tick) - instant(first_tick)
    return int(span.total_seconds()) // tick_seconds + 1


def _first_after(us: Column, first_us: int, step: int) -> Column:
    """Index of the first tick strictly after ``us``."""
    return floor_div(us - F.lit(first_us), step) + 1


def _first_at_or_after(us: Column, first_us: int, step: int) -> Column:
    return -floor_div(F.lit(first_us) - us, step)


def _last_at_or_before(us: Column, first_us: int, step: int) -> Column:
    return floor_div(us - F.lit(first_us), step)


def _edges(calls: DataFrame, modes: tuple[str, ...], first_us: int, n_ticks: int, step: int,
           windows: tuple[int, ...], detail_window: int, also_by: tuple[str, ...] = ()) -> DataFrame:
    """Summed +/- partials per (mode, time_window, level, key, idx) where calls enter and leave.

    ``also_by`` names further columns of ``calls`` to sum by.

    Calls of the same queue, status and ticks are summed first; each such sum
    emits, for every grouping it belongs to, an entry edge at the first tick it
    counts at and an exit edge after the last.  Agents have their calls counted
    only, so their other partials are 0.
    """
    ended = F.unix_micros("ended_at")
    detail = window_label(detail_window)
    # Tick ranges first, as plain columns, so the generator below stays small.
    bounds = []
    for mode in modes:
        for w in windows:
            if mode == "restated":
                start = _first_after(ended, first_us, step)
            else:
                start = _first_at_or_after(F.unix_micros("created_at"), first_us, step)
            stop = _last_at_or_before(ended + F.lit(w * 60 * _US), first_us, step)
            bounds += [F.greatest(start, F.lit(0)).alias(f"_s_{mode}_{w}"),
                       F.least(stop, F.lit(n_ticks - 1)).alias(f"_e_{mode}_{w}")]
    ranges = [b for mode in modes for w in windows for b in (f"_s_{mode}_{w}", f"_e_{mode}_{w}")]
    calls = calls.select("*", F.when(F.col("status").isin(HANDLED_STATUSES), F.col("agent_id"))
                         .alias("_agent"), *bounds)
    edges, agent_edges = [], []
    for mode in modes:
        for w in windows:
            label = window_label(w)
            start, stop = F.col(f"_s_{mode}_{w}"), F.col(f"_e_{mode}_{w}")
            levels = [("centre", F.lit(None).cast("string"), edges), ("queue", F.col("queue_id"), edges)]
            if label == detail:
                levels += [("status", F.col("status"), edges), ("agent", F.col("_agent"), agent_edges)]
            for level, key, found in levels:
                def edge(idx: Column, sign: int) -> Column:
                    return F.struct(F.lit(mode).alias("mode"), F.lit(label).alias("time_window"),
                                    F.lit(level).alias("level"), key.alias("key"), idx.alias("idx"),
                                    F.lit(sign).alias("sign"))
                found.append(F.when(start <= stop, edge(start, 1)))
                found.append(F.when((start <= stop) & (stop < n_ticks - 1), edge(stop + 1, -1)))

    def summed(rows: DataFrame, found: list[Column], partials: list[str]) -> DataFrame:
        tagged = rows.select(F.explode(F.array_compact(F.array(*found))).alias("g"), *also_by, *partials)
        return tagged.groupBy(*[F.col(f"g.{k}").alias(k) for k in EDGE_KEYS], *also_by).agg(
            *[F.sum(F.col(p) * F.col("g.sign")).alias(p) for p in partials])

    alike = calls.select(*ranges, "queue_id", "status", *also_by, *row_partials()).groupBy(
        *ranges, "queue_id", "status", *also_by).agg(*[F.sum(p).alias(p) for p in PARTIALS])
    edges = summed(alike, edges, PARTIALS)
    if not agent_edges:
        return edges
    handled = calls.where(F.col("_agent").isNotNull()).withColumn("n", F.lit(1).cast("long"))
    return edges.unionByName(summed(handled, agent_edges, ["n"]).withColumns(
        {p: F.lit(0).cast("long") for p in PARTIALS if p != "n"}))


def _expand(totals: DataFrame, keys: list[str], n_ticks: int) -> DataFrame:
    """Rows (keys, idx) for every tick where the running ``n`` is positive."""
    nxt = F.lead("idx").over(Window.partitionBy(*keys).orderBy("idx"))
    spans = totals.withColumn("_next", F.coalesce(nxt, F.lit(n_ticks))).filter(F.col("n") > 0)
    return spans.withColumn("idx", F.explode(F.sequence(F.col("idx"), F.col("_next") - 1))).drop("_next")


def kpi_series(calls: DataFrame, mode: str = "restated", first_tick: str | datetime = FIRST_TICK,
               last_tick: str | datetime = LAST_TICK, tick_seconds: int = TICK_SECONDS,
               windows: tuple[int, ...] = SERIES_WINDOWS, detail_window: int = DETAIL_WINDOW,
               block_ticks: int = 720, checkpoint=lambda df: df) -> DataFrame:
    """Long-form snapshot rows at every tick from ``first_tick`` to ``last_tick``.

    ``mode`` is 'restated' (closed windows over all calls) or 'as_seen' (the
    live analyser's view at each tick).  Centre-wide rows exist at every tick
    for every window; queue rows where the queue had calls; status and agent
    rows for the detail window only.
    """
    return series_by_mode(calls, (mode,), first_tick, last_tick, tick_seconds, windows,
                          detail_window, block_ticks, checkpoint).drop("mode")


def series_by_mode(calls: DataFrame, modes: tuple[str, ...] = ("restated",),
                   first_tick: str | datetime = FIRST_TICK, last_tick: str | datetime = LAST_TICK,
                   tick_seconds: int = TICK_SECONDS, windows: tuple[int, ...] = SERIES_WINDOWS,
                   detail_window: int = DETAIL_WINDOW, block_ticks: int = 720,
                   checkpoint=lambda df: df) -> DataFrame:
    """The series of every mode in ``modes`` at once, with a ``mode`` column.

    The calls are scanned once for all modes; the summed edges (a table of
    ticks x keys, whatever the number of calls) are passed through
    ``checkpoint`` because several branches read them.
    """
    for mode in modes:
        if mode not in ("restated", "as_seen"):
            raise ValueError(f"unknown series mode {mode!r}")
    first_us = epoch_micros(first_tick)
    step = tick_seconds * _US
    n_ticks = tick_count(first_tick, last_tick, tick_seconds)
    cols = CALL_COLUMNS + (["created_at"] if "as_seen" in modes else [])
    edges = checkpoint(_edges(calls.select(*cols), tuple(modes), first_us, n_ticks, step, windows,
                              detail_window))
    return _series_of_edges(edges, modes, first_us, n_ticks, step, windows, block_ticks)


def daily_edges(calls: DataFrame, first_tick: str | datetime = FIRST_TICK, last_tick: str | datetime = LAST_TICK,
                tick_seconds: int = TICK_SECONDS) -> DataFrame:
    """What calls add to the restated series, per ``ended_day``: sums that add up over batches of calls."""
    dated = calls.select(*CALL_COLUMNS, F.to_date("ended_at").alias("ended_day"))
    return _edges(dated, ("restated",), epoch_micros(first_tick), tick_count(first_tick, last_tick, tick_seconds),
                  tick_seconds * _US, SERIES_WINDOWS, DETAIL_WINDOW, ("ended_day",))


def series_of_daily_edges(edges: DataFrame, first_tick: str | datetime, tick_seconds: int, start: int, ticks: int,
                          block_ticks: int = 720) -> DataFrame:
    """Rows of the restated series at ``ticks`` ticks from number ``start`` on.

    ``edges`` are those of :func:`daily_edges`, of all days whose calls can
    count at these ticks.  What happened before the first tick is folded into it.
    """
    moved = edges.withColumn("idx", F.greatest(F.col("idx") - start, F.lit(0).cast("long"))).where(F.col("idx") < ticks)
    summed = moved.groupBy(*EDGE_KEYS).agg(*[F.sum(p).alias(p) for p in PARTIALS])
    step = tick_seconds * _US
    return _series_of_edges(summed, ("restated",), epoch_micros(first_tick) + start * step, ticks, step,
                            SERIES_WINDOWS, block_ticks).drop("mode")


def _series_of_edges(edges: DataFrame, modes: tuple[str, ...], first_us: int, n_ticks: int, step: int,
                     windows: tuple[int, ...], block_ticks: int) -> DataFrame:
    """Running totals of summed edges, as snapshot rows at every tick."""
    spark = edges.sparkSession
    keys = ["mode", "time_window", "level", "key"]

    # Centre: every tick of every window and mode, from a spine.
    combos = [(m, window_label(w)) for m in modes for w in windows]
    spine = spark.range(n_ticks).withColumnRenamed("id", "idx").select(
        "idx", F.inline(F.array(*[F.struct(F.lit(m).alias("mode"), F.lit(x).alias("time_window"))
                                  for m, x in combos])),
        F.lit("centre").alias("level"), F.lit(None).cast("string").alias("key"))
    centre = (spine.join(edges.filter(F.col("level") == "centre").drop("key"),
                         ["mode", "time_window", "level", "idx"], "left").fillna(0, PARTIALS))
    centre = running_totals(centre, "idx", PARTIALS, block_ticks, ["mode", "time_window"])
    # Other levels: rows only at ticks where the key has calls.
    others = running_totals(edges.filter(F.col("level") != "centre"), "idx", PARTIALS, block_ticks, keys)
    totals = [F.col(f"{p}_total").alias(p) for p in PARTIALS]
    others = _expand(others.select(*keys, "idx", *totals), keys, n_ticks)
    both = centre.select(*keys, "idx", *totals).unionByName(others)
    rows = both.select("mode", "time_window", "level", "key", "idx",
                       F.explode(long_rows(F.col("level"), F.col("key"))).alias("r"))
    return rows.select(
        F.col("r.name").alias("name"), F.col("r.value").cast("double").alias("value"), "time_window",
        F.when(F.col("level") == "queue", F.col("key")).cast("string").alias("queue_id"),
        F.timestamp_micros(F.lit(first_us) + F.col("idx") * F.lit(step)).alias("calculated_at"),
        "mode")


def revisions_of_calls(calls: DataFrame, first_tick: str | datetime = FIRST_TICK, last_tick: str | datetime = LAST_TICK,
                       tick_seconds: int = TICK_SECONDS, windows: tuple[int, ...] = SERIES_WINDOWS,
                       detail_window: int = DETAIL_WINDOW, block_ticks: int = 720, tolerance: float = 1e-9,
                       checkpoint=lambda df: df) -> DataFrame:
    """:func:`kpi_revisions` of the two series of ``calls``, without spelling out either.

    Both series change at edges only, so they are compared once for each run of
    ticks between two edges, and only runs where they differ become rows.
    """
    first_us, step = epoch_micros(first_tick), tick_seconds * _US
    n_ticks = tick_count(first_tick, last_tick, tick_seconds)
    modes = ("as_seen", "restated")
    edges = checkpoint(_edges(calls.select(*CALL_COLUMNS, "created_at"), modes, first_us, n_ticks, step, windows,
                              detail_window))

    def compared(rows: DataFrame, keys: list[str], partials: list[str]) -> DataFrame:
        sides = {f"{mode}_{p}": F.coalesce(F.sum(F.when(F.col("mode") == mode, F.col(p))), F.lit(0))
                 for mode in modes for p in partials}
        merged = rows.groupBy(*keys, "idx").agg(*[total.alias(name) for name, total in sides.items()])
        totals = running_totals(merged, "idx", list(sides), block_ticks, keys)
        after = F.lead("idx").over(Window.partitionBy(*keys).orderBy("idx"))
        spans = totals.withColumn("_next", F.coalesce(after, F.lit(n_ticks)))
        if "level" not in keys:
            spans = spans.withColumns({"level": F.lit("centre"), "key": F.lit(None).cast("string")})
        for mode in modes:
            # The centre has rows at every tick, others only where they have calls.
            shown = (F.col("level") == "centre") | (F.col("n") > 0)
            spans = spans.withColumns({p: F.col(f"{mode}_{p}_total") if p in partials else F.lit(0) for p in PARTIALS})
            spans = spans.withColumn(mode, F.transform(long_rows(F.col("level"), F.col("key")), lambda r: F.struct(
                r["name"].alias("name"), F.when(shown, r["value"]).alias("value"))))
        return spans.select("time_window", "level", "key", "idx", "_next", F.explode(F.arrays_zip(*modes)).alias("r"))

    level = F.col("level")
    found = compared(edges.where(level == "centre"), ["time_window"], PARTIALS)
    found = found.unionByName(compared(edges.where(level == "queue"), ["time_window", "level", "key"], PARTIALS))
    found = found.unionByName(compared(edges.where(level.isin("status", "agent")), ["time_window", "level", "key"], ["n"]))
    seen, restated = F.col("r.as_seen.value"), F.col("r.restated.value")
    found = found.where((seen.isNull() != restated.isNull()) | (F.abs(restated - seen) > tolerance))
    found = found.withColumn("idx", F.explode(F.sequence(F.col("idx"), F.col("_next") - 1)))
    return found.select(
        F.timestamp_micros(F.lit(first_us) + F.col("idx") * F.lit(step)).alias("calculated_at"), "time_window",
        F.when(level == "queue", F.col("key")).cast("string").alias("queue_id"), F.col("r.as_seen.name").alias("name"),
        seen.alias("as_seen"), restated.alias("restated"), (restated - seen).alias("delta"))


def kpi_revisions(as_seen: DataFrame, restated: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Keys where the two series disagree by more than ``tolerance`` or one is missing."""
    a = as_seen.select("calculated_at", "time_window", "queue_id", "name", F.col("value").alias("as_seen"))
    r = restated.select(F.col("calculated_at").alias("_c"), F.col("time_window").alias("_w"),
                        F.col("queue_id").alias("_q"), F.col("name").alias("_n"),
                        F.col("value").alias("restated"))
    on = ((a["calculated_at"] == r["_c"]) & (a["time_window"] == r["_w"])
          & a["queue_id"].eqNullSafe(r["_q"]) & (a["name"] == r["_n"]))
    joined = a.join(r, on, "full_outer")
    out = joined.select(
        F.coalesce("calculated_at", "_c").alias("calculated_at"),
        F.coalesce("time_window", "_w").alias("time_window"),
        F.when(F.col("calculated_at").isNotNull(), F.col("queue_id")).otherwise(F.col("_q")).alias("queue_id"),
        F.coalesce("name", "_n").alias("name"), "as_seen", "restated",
        (F.col("restated") - F.col("as_seen")).alias("delta"))
    return out.filter(F.col("as_seen").isNull() | F.col("restated").isNull()
                      | (F.abs(F.col("delta")) > tolerance))


def late_calls_by_day(calls: DataFrame, tick_seconds: int = TICK_SECONDS) -> DataFrame:
    """Per (ended_at date, queue): calls, and those stored too late for the live
    2m snapshot (after the first tick past their end) and the 10m one (after
    the last tick within 10 minutes of their end).  Ticks are epoch-aligned."""
    step = tick_seconds * _US
    ended = F.unix_micros("ended_at")
    t2 = (floor_div(ended, step) + 1) * F.lit(step)
    t10 = floor_div(ended + F.lit(10 * 60 * _US), step) * F.lit(step)
    created = F.unix_micros("created_at")
    return (calls.groupBy(F.to_date("ended_at").alias("day"), "queue_id")
            .agg(F.count(F.lit(1)).alias("calls"),
                 F.count(F.when(created > t2, 1)).alias("late_2m"),
                 F.count(F.when(created > t10, 1)).alias("late_10m")))


def storage_delay_by_day(calls: DataFrame, quantiles: tuple[float, ...] = (0.5, 0.9, 0.99)) -> DataFrame:
    """Per (ended_at date, queue): calls and the delay from call end to storage.

    Delays are whole seconds (floor of created_at - ended_at).  A quantile q is
    the smallest delay d with at least ceil(q x calls) calls stored within d:
    exact at one-second resolution, from a histogram of (day, queue, delay)
    counts, so no group's raw rows are ever gathered in one place.
    """
    delay = floor_div(F.unix_micros("created_at") - F.unix_micros("ended_at"), _US)
    hist = (calls.select(F.to_date("ended_at").alias("day"), "queue_id", delay.alias("delay"))
            .groupBy("day", "queue_id", "delay").agg(F.count(F.lit(1)).alias("k")))
    group = Window.partitionBy("day", "queue_id")
    upto = group.orderBy("delay").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = hist.select("day", "queue_id", "delay", F.sum("k").over(upto).alias("cum"),
                         F.sum("k").over(group).alias("calls"))
    picks = [F.min(F.when(F.col("cum") >= F.ceil(F.col("calls") * F.lit(q)), F.col("delay")))
             .alias(f"p{int(round(q * 100))}_delay_seconds") for q in quantiles]
    return ranked.groupBy("day", "queue_id").agg(F.first("calls").alias("calls"), *picks,
                                                 F.max("delay").alias("max_delay_seconds"))
