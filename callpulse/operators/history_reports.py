"""Lasting reports over the whole call history, which the metric store does not keep."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.kpi import kpi_value_columns, row_partials, sum_partials
from ..functions.percentiles import exact_percentiles

PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def queue_wait_distribution(calls: DataFrame) -> DataFrame:
    """Per UTC day of call end and queue: calls and exact percentiles of their wait.

    Percentiles lie between neighbouring waits in proportion.  Tasks first count
    equal waits, so a busy queue sends its distinct waits and not its calls.
    """
    return calls.groupBy(F.to_date("ended_at").alias("day"), "queue_id").agg(
        F.count("*").alias("calls"),
        *[F.percentile("wait_seconds", part).alias(name) for name, part in PERCENTILES.items()])


def ingest_latency(calls: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Per UTC hour of arrival: how long stored calls took to arrive and to be stored.

    A call arrives when its id is first received.  ``delivery`` runs from the end
    of the call to its arrival, ``storage`` from there to the history, in
    seconds.  Calls whose end is unknown (year 1) have no delivery time.
    """
    def micros(start: Column, end: Column) -> Column:
        return F.unix_micros(end) - F.unix_micros(start)

    arrived = arrivals.groupBy("call_id").agg(F.min("arrived_at").alias("arrived_at"))
    ended = F.when(F.year("ended_at") > 1, F.col("ended_at"))
    delays = calls.join(arrived, "call_id").select(
        F.date_trunc("hour", "arrived_at").alias("hour"),
        micros(ended, F.col("arrived_at")).alias("delivery"),
        micros(F.col("arrived_at"), F.col("created_at")).alias("storage"))
    spread = exact_percentiles(delays.unpivot("hour", ["delivery", "storage"], "delay", "value"), ["hour", "delay"], PERCENTILES)
    return spread.groupBy("hour").agg(F.max("rows").alias("calls"), *[
        (F.max(F.when(F.col("delay") == delay, F.col(name))) / 1e6).alias(f"{delay}_{name}")
        for delay in ("delivery", "storage") for name in ("min", *PERCENTILES, "max")])


def daily_service_report(calls: DataFrame) -> DataFrame:
    """The ten KPIs per UTC day of call end and queue, with totals.

    A null ``queue_id`` stands for all queues and a null ``day`` for all days.
    Totals are taken over the calls themselves: the sums behind the KPIs of each
    day and queue are added up, never their means.  No calls, no rows.
    """
    sums = calls.select(F.to_date("ended_at").alias("day"), "queue_id", *row_partials()).groupBy(
        "day", "queue_id").agg(*sum_partials())
    totals = sums.cube("day", "queue_id").agg(*sum_partials())
    return totals.select("day", "queue_id", *[value.alias(name) for name, value in kpi_value_columns().items()]).withColumn(
        "calls_count", F.col("calls_count").cast("long"))
