"""One dashboard read cycle, as a single long-form panel table.

Every panel of the dashboard becomes rows of (panel, position, item, label,
value, display, band): the KPI table, the queue panel (call shares and
health bands), the status panel, the agent leaderboard, the current realtime
record and the realtime trend.  Each panel is one of the read operators, so
the cycle costs one scan of the metric store per panel input and no data
reaches the driver.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.display import fixed
from . import reads, realtime

PANEL_COLUMNS = ["panel", "position", "item", "label", "value", "display", "band"]


def _panel(df: DataFrame, panel: str, position: Column, item: Column, label: Column,
           value: Column, display: Column, band: Column | None = None) -> DataFrame:
    return df.select(F.lit(panel).alias("panel"), position.cast("int").alias("position"),
                     item.cast("string").alias("item"), label.cast("string").alias("label"),
                     value.cast("double").alias("value"), display.cast("string").alias("display"),
                     (band if band is not None else F.lit(None)).cast("string").alias("band"))


def dashboard_refresh(metrics: DataFrame, agents: DataFrame, snapshots: DataFrame,
                      as_of: str | datetime, trend_points: int = 60) -> DataFrame:
    latest = reads.latest_metrics(metrics).filter(F.col("name").isin(list(reads.KPI_LABELS)))
    kind = reads.metric_kind(F.col("name"))
    kpis = _panel(latest, "kpi", F.lit(None), F.concat_ws("@", "name", "time_window"),
                  F.concat(reads.label_of(F.col("name"), reads.KPI_LABELS), F.lit(" ("),
                           reads.label_of(F.col("time_window"), reads.WINDOW_LABELS), F.lit(")")),
                  F.col("value"), reads.metric_display(kind, reads.metric_number(kind, F.col("value"))),
                  F.when(F.col("name") == "sla_percent", reads.service_band(F.col("value")))
                  .when(F.col("name") == "abandonment_rate", reads.abandonment_band(F.col("value"))))
    shares = reads.queue_call_shares(metrics).join(reads.queue_health(metrics),
                                                   ["time_window", "queue_id"], "left")
    queues = _panel(shares, "queue", F.lit(None), F.concat_ws("@", "queue_id", "time_window"),
                    reads.label_of(F.col("queue_id"), reads.QUEUE_LABELS), F.col("share_percent"),
                    F.concat(fixed(F.col("share_percent"), 1), F.lit("% of "), F.col("total").cast("string"),
                             F.lit(" calls")), F.col("service_band"))
    statuses = _panel(reads.status_shares(metrics), "status", F.lit(None), F.col("status"),
                      reads.label_of(F.col("status"), reads.STATUS_LABELS), F.col("share_percent"),
                      F.concat(F.col("count").cast("string"), F.lit(" ("), fixed(F.col("share_percent"), 1),
                               F.lit("%)")))
    board = _panel(reads.top_agents(metrics, agents), "leaderboard", F.col("rank"), F.col("agent_id"),
                   F.col("full_name"), F.col("calls_count"), F.col("calls_count").cast("string"))
    current = realtime.current_realtime(snapshots, as_of)
    fields = ["agents_available", "agents_in_call", "agents_wrap_up", "agents_offline",
              "longest_wait_sec", "avg_wait_sec", "calls_per_minute", "service_level", "abandonment_rate"]
    flat = current.select(F.explode(F.array(*[
        F.struct(F.lit(f).alias("item"), F.col(f).cast("double").alias("value")) for f in fields])).alias("r"),
        "avg_wait_sec").select("r.*", "avg_wait_sec")
    live = _panel(flat, "realtime", F.lit(None), F.col("item"), F.col("item"), F.col("value"),
                  F.when(F.col("item").isin("service_level", "abandonment_rate"),
                         F.concat(fixed(F.col("value"), 1), F.lit("%")))
                  .otherwise(F.col("value").cast("long").cast("string")),
                  F.when(F.col("item") == "service_level", reads.service_band(F.col("value")))
                  .when(F.col("item") == "abandonment_rate", reads.abandonment_band(F.col("value")))
                  .when(F.col("item") == "avg_wait_sec", reads.wait_band(F.col("value"))))
    trend = _panel(realtime.realtime_trend(snapshots, as_of, trend_points), "trend", F.col("idx"),
                   F.date_format("updated_at", "HH:mm:ss"), F.lit("Service level"), F.col("service_level"),
                   F.concat(fixed(F.col("service_level"), 1), F.lit("%")),
                   reads.service_band(F.col("service_level")))
    return kpis.unionByName(queues).unionByName(statuses).unionByName(board).unionByName(live).unionByName(trend)
