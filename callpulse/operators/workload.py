"""Load on queues and agents over the whole history: waiting callers, staffing, repeat calls, utilisation.

Times are whole microseconds of the epoch inside, so that spans add up exactly.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.sizing import broadcast_if_small
from ..functions.timeutil import floor_div
from .realtime import FREE_STATUSES, next_arrival_per_agent

_SECOND = 1_000_000
_MINUTE = 60 * _SECOND
_HOUR = 60 * _MINUTE
HANDLED = ["completed", "transferred"]


def _by_hour(spans: DataFrame) -> DataFrame:
    """Cut spans (``start``, ``end``, the end excluded) at full hours; ``hour`` counts them from the epoch."""
    hours = F.sequence(floor_div(F.col("start"), _HOUR), floor_div(F.col("end") - 1, _HOUR))
    cut = spans.where("end > start").withColumn("hour", F.explode(hours))
    return cut.withColumns({"start": F.greatest("start", F.col("hour") * _HOUR),
                            "end": F.least("end", (F.col("hour") + 1) * _HOUR)})


def _hour_time(hour: Column) -> Column:
    return F.timestamp_seconds(hour * 3600).alias("hour")


def callers_waiting_by_hour(calls: DataFrame) -> DataFrame:
    """Most callers waiting at once and the mean number waiting, per hour and queue and over all queues.

    A call waits from ``started_at`` for ``wait_seconds``.  A sweep over starts
    (+1) and ends (-1) counts those waiting.  Minutes are swept by themselves and
    joined as (sum, highest prefix), so a busy hour is many small tasks.
    """
    start = F.unix_micros("started_at")
    waits = _by_hour(calls.where((F.col("wait_seconds") > 0) & (F.year("started_at") > 1)).select(
        "queue_id", start.alias("start"), (start + F.col("wait_seconds").cast("long") * _SECOND).alias("end")))
    edges = waits.select("queue_id", "hour", F.explode(F.array(
        F.struct(F.col("start").alias("at"), F.lit(1).alias("change")),
        F.struct(F.col("end").alias("at"), F.lit(-1).alias("change")))).alias("edge")).select("queue_id", "hour", "edge.*")
    # Those who leave and those who come at one instant don't overlap: only the sum counts.
    instants = edges.groupingSets(
        [[F.col("hour"), F.col("at"), F.col("queue_id")], [F.col("hour"), F.col("at")]], "hour", "at", "queue_id").agg(
        F.grouping("queue_id").alias("total"), F.sum("change").alias("change"))
    instants = instants.withColumn("minute", floor_div(F.col("at"), _MINUTE))
    place = ["total", "queue_id", "hour"]
    swept = instants.withColumn("waiting", F.sum("change").over(Window.partitionBy(*place, "minute").orderBy("at")))
    minutes = swept.groupBy(*place, "minute").agg(
        F.sum("change").alias("change"), F.max("waiting").alias("top"),
        F.sum(F.col("change") * ((F.col("hour") + 1) * _HOUR - F.col("at"))).alias("waited"))
    before = Window.partitionBy(*place).orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    found = minutes.withColumn("peak", F.coalesce(F.sum("change").over(before), F.lit(0)) + F.col("top"))
    return found.groupBy(*place).agg(F.max("peak").alias("peak"), F.sum("waited").alias("waited")).select(
        _hour_time(F.col("hour")), "queue_id", F.col("peak").cast("long").alias("peak_waiting"),
        (F.col("waited") / F.lit(float(_HOUR))).alias("mean_waiting"))


def erlang_agents(load: Column, handle_seconds: Column, threshold: Column, percent: int = 80) -> Column:
    """Least number of agents that answer ``percent`` per cent of calls within ``threshold`` seconds.

    Erlang C by the recurrence of the inverse loss probability, 1/B(k) = 1 + k / load / B(k - 1),
    which needs neither powers nor factorials.  With 2 x sqrt(load) + 5 agents more than
    the load, fewer than a fifth of the callers wait at all, so the search ends there.
    """
    share = (100 - percent) / 100

    def step(known: Column, agents: Column) -> Column:
        inverse = 1 + known.inverse * agents / load
        waiting = 1 / (inverse * (1 - load / agents) + load / agents)
        late = waiting * F.exp(-(agents - load) * threshold / handle_seconds)
        found = F.when((agents > load) & (late <= share), agents)
        return F.struct(inverse.alias("inverse"), F.coalesce(known.agents, found).alias("agents"))

    tried = F.sequence(F.lit(1).cast("long"), F.ceil(load + 2 * F.sqrt(load) + 5).cast("long"))
    start = F.struct(F.lit(1.0).alias("inverse"), F.lit(None).cast("long").alias("agents"))
    return F.when(load > 0, F.aggregate(tried, start, step, lambda known: known.agents))


def staffing_review(calls: DataFrame, queues: DataFrame) -> DataFrame:
    """Per hour and queue: calls, mean handling time, load, agents needed and agents seen.

    ``load`` is in agents busy all hour.  Without handled calls or handling time there is
    neither load nor need, and no need is known for a queue that ``queues`` lacks.
    """
    dated = calls.where(F.year("started_at") > 1)
    handled = F.when(F.col("status").isin(HANDLED), F.col("talk_seconds").cast("long") + F.col("wrap_up_seconds"))
    hours = dated.groupBy(F.date_trunc("hour", "started_at").alias("hour"), "queue_id").agg(
        F.count("*").alias("calls"), F.avg(handled).alias("handle_seconds"),
        F.count_distinct("agent_id").alias("agents_seen"))
    load = F.when(F.col("handle_seconds") > 0, F.col("calls") * F.col("handle_seconds") / 3600)
    known = broadcast_if_small(queues.select("queue_id", "sla_threshold_seconds"))
    return hours.withColumn("load", load).join(known, "queue_id", "left").select(
        "hour", "queue_id", "calls", "handle_seconds", "load",
        F.when(F.col("sla_threshold_seconds").isNotNull(), erlang_agents(
            F.col("load"), F.col("handle_seconds"), F.col("sla_threshold_seconds"))).alias("agents_needed"), "agents_seen")


def repeat_contacts(calls: DataFrame, within: timedelta = timedelta(hours=24)) -> DataFrame:
    """Resolved calls that the same phone follows up with another inbound call, per queue and in total.

    The next call of a phone is looked up in its own hour, and beyond in a table of the
    first call of each hour, so a phone with very many calls is spread over many tasks
    and no pairs are formed.
    """
    ended, started = F.unix_micros("ended_at"), F.unix_micros("started_at")
    inbound = F.col("call_type") == "inbound"
    named = calls.where("customer_phone != ''")
    resolved = named.where(F.col("is_first_call_resolution") & (F.year("ended_at") > 1))
    # A call that starts after its own end, by a wrong clock, doesn't repeat itself.
    odd = inbound & (F.col("started_at") > F.col("ended_at"))
    rows = resolved.select("customer_phone", "queue_id", "call_id", odd.alias("odd"), ended.alias("at"),
                           F.lit(None).cast("long").alias("start")).unionByName(
        named.where(inbound).select("customer_phone", started.alias("at"), started.alias("start")), allowMissingColumns=True)
    rows = rows.withColumn("hour", floor_div(F.col("at"), _HOUR))
    later = Window.partitionBy("customer_phone", "hour").orderBy("at").rangeBetween(1, Window.unboundedFollowing)
    firsts = rows.groupBy("customer_phone", "hour").agg(F.min("start").alias("first"))
    hours_after = Window.partitionBy("customer_phone").orderBy("hour").rowsBetween(1, Window.unboundedFollowing)
    firsts = firsts.select("customer_phone", "hour", F.min("first").over(hours_after).alias("beyond"))
    until = F.col("at") + within // timedelta(microseconds=1)
    found = (rows.withColumn("next", F.min("start").over(later)).where("start is null")
             .join(firsts, ["customer_phone", "hour"])
             .withColumn("repeated", F.coalesce(F.coalesce("next", "beyond") <= until, F.lit(False))))

    others = named.where(inbound).select("customer_phone", F.col("call_id").alias("other"), started.alias("other_start"))
    doubtful = found.where("odd and repeated")
    checked = doubtful.join(others, "customer_phone").where(
        (F.col("other") != F.col("call_id")) & (F.col("other_start") > F.col("at")) & (F.col("other_start") <= until))
    judged = found.where("not (odd and repeated)").select("queue_id", "repeated").unionByName(
        doubtful.join(checked.select("call_id").distinct().withColumn("seen", F.lit(True)), "call_id", "left")
        .select("queue_id", F.coalesce("seen", F.lit(False)).alias("repeated")))
    counts = judged.rollup("queue_id").agg(F.count("*").alias("resolved"), F.count_if("repeated").alias("repeated"))
    return counts.where("resolved > 0").withColumn("repeat_percent", F.col("repeated") * 100.0 / F.col("resolved"))


def agent_utilisation_by_hour(events: DataFrame) -> DataFrame:
    """Seconds that each agent spends in calls and in wrap-up, per hour.

    ``events`` are those of ``operators.realtime.realtime_events``.  Talk time starts on
    arrival, wrap-up follows, and the agent's next event ends both.  Time ends at
    the latest arrival of all.
    """
    arrived = events.withColumn("a_us", F.unix_micros("arrived_at"))
    last = arrived.agg(F.max("a_us").alias("last"))
    spans = (next_arrival_per_agent(arrived.where("agent_id != ''"), 3600).where(~F.col("status").isin(FREE_STATUSES))
             .crossJoin(F.broadcast(last)))
    # Doubles hold these microseconds exactly, and don't overflow on absurd talk times.
    talk, wrap = F.col("talk_seconds").cast("double"), F.col("wrap_up_seconds").cast("double")
    stop = F.coalesce("next_us", "last").cast("double")

    def until(seconds: Column) -> Column:
        return F.greatest(F.least(F.col("a_us") + seconds * _SECOND, stop), F.col("a_us")).cast("long")

    cut = _by_hour(spans.select("agent_id", F.explode(F.array(
        F.struct(F.lit(True).alias("in_call"), F.col("a_us").alias("start"), until(talk).alias("end")),
        F.struct(F.lit(False).alias("in_call"), until(talk).alias("start"), until(talk + wrap).alias("end")))).alias("span"))
        .select("agent_id", "span.*"))
    spent = F.col("end") - F.col("start")

    def seconds(chosen: Column) -> Column:
        return F.sum(F.when(chosen, spent).otherwise(0)) / F.lit(float(_SECOND))

    return cut.groupBy("agent_id", "hour").agg(
        seconds(F.col("in_call")).alias("in_call_seconds"), seconds(~F.col("in_call")).alias("wrap_up_seconds")).select(
        "agent_id", _hour_time(F.col("hour")), "in_call_seconds", "wrap_up_seconds")
