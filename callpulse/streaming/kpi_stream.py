"""The restated KPI series kept current while calls are appended to the history.

The history is read as a stream in storage order.  A call changes the series by
edges: sums that are added where it starts to count and taken away where it
stops.  Each micro-batch stores the edges of its own calls, by the day the calls
ended, and then writes anew only the days of the series that these reach, from
the stored edges.  Calls of earlier batches are never read again, and a call
stored very late costs the one or two days it belongs to.

The store is partitioned by day, and days written anew replace their partitions,
so a retried batch ends up with the same rows.  The first batch writes every
tick of the series, so idle ticks keep their twenty centre-wide rows.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.timeutil import UTC, instant
from ..operators import series
from ..schemas import CALL_SCHEMA
from ..session import checkpointer, job_dir
from ..sources.store import read_metric_store, write_metric_store
from ..sources.streams import table_stream

_DAY = timedelta(days=1)


def _runs(days: list) -> list[tuple]:
    """First and last of each run of days that follow one another."""
    runs = []
    for day in sorted(days):
        if runs and day - runs[-1][1] == _DAY:
            runs[-1] = (runs[-1][0], day)
        else:
            runs.append((day, day))
    return runs


def _series_batch(spark: SparkSession, out: str, first_tick: str, last_tick: str, tick_seconds: int):
    first, last = instant(first_tick), instant(last_tick)
    step = timedelta(seconds=tick_seconds)
    count = series.tick_count(first, last, tick_seconds)
    longest = 60 * max(series.SERIES_WINDOWS) // tick_seconds
    save = checkpointer(spark)

    def ticks_of(first_day, last_day) -> tuple[int, int]:
        """Number of the first tick in these days, and how many there are."""
        start = datetime(first_day.year, first_day.month, first_day.day, tzinfo=UTC)
        end = datetime(last_day.year, last_day.month, last_day.day, tzinfo=UTC) + _DAY
        low = max(0, -((first - start) // step))
        high = min(count, -((first - end) // step))
        return low, high - low

    def update(batch: DataFrame, batch_id: int) -> None:
        edges = series.daily_edges(batch, first, last, tick_seconds)
        (edges.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("ended_day", "batch_id").parquet(f"{out}/edges"))
        stored = spark.read.schema(f"{edges.drop('ended_day')._jdf.schema().toDDL()}, ended_day date, batch_id long").parquet(
            f"{out}/edges").where(F.col("batch_id") <= batch_id)
        if batch_id == 0:
            runs = [(first.date(), last.date())]
        else:
            # Calls that still count at the last tick have no edge after it.
            ticks = F.array_compact(F.array("idx", F.when(F.col("idx") + longest >= count, count - 1)))
            time = F.timestamp_seconds(F.lit(int(first.timestamp())) + F.col("tick") * tick_seconds)
            reached = (stored.where(F.col("batch_id") == batch_id).select(F.explode(ticks).alias("tick"))
                       .select(F.to_date(time).alias("day")).distinct())
            runs = _runs([row.day for row in reached.collect()])
        for first_day, last_day in runs:
            start, ticks = ticks_of(first_day, last_day)
            if ticks > 0:
                # Calls of the day before can still count after midnight.
                near = stored.where(F.col("ended_day").between(first_day - _DAY, last_day))
                rows = series.series_of_daily_edges(save(near), first, tick_seconds, start, ticks)
                write_metric_store(rows, f"{out}/store")

    return update


def kpi_series_stream(spark: SparkSession, source: DataFrame, out: str, checkpoint: str,
                      first_tick: str = series.FIRST_TICK, last_tick: str = series.LAST_TICK,
                      tick_seconds: int = series.TICK_SECONDS, trigger: dict | None = None):
    """Start the series maintainer; returns the StreamingQuery."""
    writer = (source.writeStream.foreachBatch(_series_batch(spark, out, first_tick, last_tick, tick_seconds))
              .option("checkpointLocation", checkpoint))
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def run_kpi_series_stream(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Maintain the restated series over ``call_history`` read as a stream."""
    base = out or job_dir(spark, "kpi-series-stream")
    source = table_stream(spark, folder, "call_history", CALL_SCHEMA)
    kpi_series_stream(spark, source, base, f"{base}/checkpoint").awaitTermination()
    return read_metric_store(spark, f"{base}/store")
