"""Read-side operators over the stored KPI metric series.

A snapshot is the set of rows sharing one ``calculated_at``.  Readers locate
the newest snapshot of a window by its *marker*: the largest
``calculated_at`` of a centre-wide ``calls_count`` row of that window.  The
marker table has one row per window, so joining it back is a broadcast
that adaptive execution picks from the runtime size of that tiny aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.display import fixed, round_half_away, whole
from ..functions.kpi import KPI_NAMES
from ..functions.literals import constant_rows
from ..functions.sizing import broadcast_if_small
from .kpis import AGENT_PREFIX, STATUS_PREFIX

SNAPSHOT_LABELS = ["2m", "10m"]
DETAIL_LABEL = "10m"


def markers(metrics: DataFrame) -> DataFrame:
    """(time_window, marker): newest centre-wide calls_count time per window."""
    return (metrics.filter(F.col("queue_id").isNull() & (F.col("name") == "calls_count"))
            .groupBy("time_window").agg(F.max("calculated_at").alias("marker")))


def _at_marker(rows: DataFrame, metrics: DataFrame, windows: list[str] | None = None) -> DataFrame:
    """``rows`` stored at their window's marker (markers taken from ``metrics``)."""
    m = markers(metrics)
    if windows is not None:
        m = m.filter(F.col("time_window").isin(windows))
        rows = rows.filter(F.col("time_window").isin(windows))
    return rows.join(m, (rows["time_window"] == m["time_window"])
                     & (rows["calculated_at"] == m["marker"]), "left_semi")


def latest_metrics(metrics: DataFrame) -> DataFrame:
    """All centre-wide rows at each window's marker, repeats included."""
    rows = _at_marker(metrics.filter(F.col("queue_id").isNull()), metrics)
    return rows.select("time_window", "name", "value", "calculated_at")


def latest_queue_metrics(metrics: DataFrame) -> DataFrame:
    """Per-queue rows at the centre-wide marker of the 2m and 10m windows."""
    rows = _at_marker(metrics.filter(F.col("queue_id").isNotNull()), metrics, SNAPSHOT_LABELS)
    return rows.select("time_window", "queue_id", "name", "value")


def _detail_rows(metrics: DataFrame, prefix: str) -> DataFrame:
    rows = metrics.filter(F.col("queue_id").isNull() & F.col("name").startswith(prefix))
    return _at_marker(rows, metrics, [DETAIL_LABEL])


def status_distribution(metrics: DataFrame) -> DataFrame:
    """(rank, status, count) of the newest 10m snapshot, largest first."""
    rows = _detail_rows(metrics, STATUS_PREFIX).select(
        F.expr(f"substring(name, {len(STATUS_PREFIX) + 1})").alias("status"),
        "value", round_half_away(F.col("value")).cast("int").alias("count"))
    # One snapshot holds one row per status, so this ordering window is small.
    order = Window.orderBy(F.col("value").desc(), F.col("status").asc())
    return rows.select(F.row_number().over(order).cast("int").alias("rank"), "status", "count")


def agent_leaderboard(metrics: DataFrame, agents: DataFrame) -> DataFrame:
    """Agent call counts of the newest 10m snapshot joined to the directory."""
    rows = _detail_rows(metrics, AGENT_PREFIX).select(
        F.replace(F.col("name"), F.lit(AGENT_PREFIX), F.lit("")).alias("agent_id"),
        round_half_away(F.col("value")).cast("int").alias("calls_count"))
    return rows.join(broadcast_if_small(agents.select("agent_id", "full_name")), "agent_id").select(
        "agent_id", "full_name", "calls_count")


def top_agents(metrics: DataFrame, agents: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` of the leaderboard, with the dashboard's placeholder zeros."""
    board = agent_leaderboard(metrics, agents)
    top = board.orderBy(F.col("calls_count").desc(), F.col("agent_id").asc()).limit(k)
    order = Window.orderBy(F.col("calls_count").desc(), F.col("agent_id").asc())
    return top.select(
        F.row_number().over(order).cast("int").alias("rank"), "agent_id", "full_name", "calls_count",
        F.lit(0.0).alias("avg_talk_time"), F.lit(0.0).alias("sla_percent"),
        F.lit(0.0).alias("avg_rating"))


def recent_global_metrics(metrics: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` newest centre-wide rows (may cut through a snapshot), ranked."""
    top = (metrics.filter(F.col("queue_id").isNull())
           .orderBy(F.col("calculated_at").desc(), F.col("metric_id").asc()).limit(n))
    order = Window.orderBy(F.col("calculated_at").desc(), F.col("metric_id").asc())
    return top.select(F.row_number().over(order).cast("int").alias("rank"), "metric_id", "name",
                      "value", "time_window", "queue_id", "calculated_at")


def _name_map(rows: DataFrame, keys: list[str]) -> DataFrame:
    one_per_name = rows.groupBy(*keys, "name").agg(F.max("value").alias("value"))
    return one_per_name.groupBy(*keys).agg(
        F.map_from_entries(F.collect_list(F.struct("name", "value"))).alias("values"))


def nest_latest_metrics(metrics: DataFrame) -> DataFrame:
    """Window -> (name -> value) of the latest centre-wide snapshots.

    When the store holds no marker at all, two rows ('2m', '10m') map the ten
    KPI names to 0.0, stamped with the run time.
    """
    latest = latest_metrics(metrics)
    nested = (_name_map(latest, ["time_window"])
              .join(latest.groupBy("time_window").agg(F.max("calculated_at").alias("calculated_at")),
                    "time_window"))
    spark = metrics.sparkSession
    zero_map = F.create_map(*[x for n in KPI_NAMES for x in (F.lit(n), F.lit(0.0))])
    zeros = constant_rows(spark, [[F.lit(w).alias("time_window"), zero_map.alias("values")]
                                  for w in SNAPSHOT_LABELS]).withColumn("calculated_at", F.current_timestamp())
    present = latest.select(F.lit(1).alias("_k")).limit(1)
    defaults = zeros.withColumn("_k", F.lit(1)).join(present, "_k", "left_anti").drop("_k")
    return nested.select("time_window", "values", "calculated_at").unionByName(defaults)


def nest_queue_metrics(metrics: DataFrame) -> DataFrame:
    """(time_window, queue_id) -> (name -> value) of the latest queue rows."""
    return _name_map(latest_queue_metrics(metrics), ["time_window", "queue_id"])


# ---------------------------------------------------------------- display

# Display labels chosen for the dashboard, by code.
KPI_LABELS = {
    "calls_count": "Calls",
    "avg_wait_seconds": "Average wait",
    "avg_talk_seconds": "Average talk time",
    "avg_handle_time": "Average handle time",
    "sla_percent": "Service level",
    "abandonment_rate": "Abandonment rate",
    "transfer_rate": "Transfer rate",
    "fcr_rate": "First-call resolution",
    "avg_customer_rating": "Customer rating",
    "avg_sentiment": "Sentiment",
}
STATUS_LABELS = {
    "completed": "Completed",
    "abandoned": "Abandoned",
    "transferred": "Transferred",
    "voicemail": "Voicemail",
}
QUEUE_LABELS = {
    "support": "Support",
    "sales": "Sales",
    "billing": "Billing",
    "tech-support": "Technical support",
    "vip": "VIP",
}
WINDOW_LABELS = {"2m": "Last 2 minutes", "10m": "Last 10 minutes"}


def label_of(code: Column, labels: dict[str, str]) -> Column:
    """Display label of a code; unknown codes are shown as they are."""
    lookup = F.create_map(*[F.lit(x) for kv in labels.items() for x in kv])
    return F.coalesce(F.try_element_at(lookup, code), code)


def metric_kind(name: Column) -> Column:
    """Formatting kind of a metric name, first match wins."""
    return (F.when(name.contains("percent") | name.contains("rate"), F.lit("percent"))
            .when(name == "avg_sentiment", F.lit("sentiment"))
            .when(name == "avg_customer_rating", F.lit("rating"))
            .when(name.contains("seconds") | name.contains("time"), F.lit("seconds"))
            .otherwise(F.lit("count")))


def metric_number(kind: Column, value: Column) -> Column:
    """Number text: one decimal for percentages and ratings, two for sentiment,
    whole numbers for seconds and counts."""
    return (F.when(kind.isin("percent", "rating"), fixed(value, 1))
            .when(kind == "sentiment", fixed(value, 2))
            .otherwise(whole(value)))


def metric_display(kind: Column, number: Column) -> Column:
    return (F.when(kind == "percent", F.concat(number, F.lit("%")))
            .when(kind == "rating", F.concat(number, F.lit(" of 5")))
            .when(kind == "seconds", F.concat(number, F.lit(" s")))
            .otherwise(number))


def format_metrics(metrics: DataFrame) -> DataFrame:
    """(metric_id, kind, number, display) for every stored metric row."""
    kind = metric_kind(F.col("name"))
    with_kind = metrics.select("metric_id", "value", kind.alias("kind"))
    with_number = with_kind.withColumn("number", metric_number(F.col("kind"), F.col("value")))
    return with_number.select("metric_id", "kind", "number",
                              metric_display(F.col("kind"), F.col("number")).alias("display"))


def label_metrics(metrics: DataFrame) -> DataFrame:
    """(kind, code, known, label) for every metric, status, queue and window code."""
    name = F.col("name")
    is_status = name.startswith(STATUS_PREFIX)
    is_agent = name.startswith(AGENT_PREFIX)
    codes = metrics.select(
        F.explode(F.array(
            F.when(~is_status & ~is_agent, F.struct(F.lit("metric").alias("kind"), name.alias("code"))),
            F.when(is_status, F.struct(F.lit("status").alias("kind"),
                                       F.expr(f"substring(name, {len(STATUS_PREFIX) + 1})").alias("code"))),
            F.when(F.col("queue_id").isNotNull(),
                   F.struct(F.lit("queue").alias("kind"), F.col("queue_id").alias("code"))),
            F.struct(F.lit("window").alias("kind"), F.col("time_window").alias("code")),
        )).alias("c")).filter(F.col("c").isNotNull()).select("c.kind", "c.code").distinct()
    kind = F.col("kind")
    code = F.col("code")
    label = (F.when(kind == "metric", label_of(code, KPI_LABELS))
             .when(kind == "status", label_of(code, STATUS_LABELS))
             .when(kind == "queue", label_of(code, QUEUE_LABELS))
             .otherwise(label_of(code, WINDOW_LABELS)))
    known = (F.when(kind == "metric", code.isin(list(KPI_LABELS)))
             .when(kind == "status", code.isin(list(STATUS_LABELS)))
             .when(kind == "queue", code.isin(list(QUEUE_LABELS)))
             .otherwise(code.isin(list(WINDOW_LABELS))))
    return codes.select("kind", "code", known.alias("known"), label.alias("label"))


def kpi_report(metrics: DataFrame) -> DataFrame:
    """The ten KPIs as rows with formatted 2m and 10m values side by side.

    A value that the latest snapshot lacks shows as '-'; an empty store shows zeros.
    """
    spark = metrics.sparkSession
    spine = constant_rows(spark, [[F.lit(i + 1).cast("int").alias("position"), F.lit(n).alias("name")]
                                  for i, n in enumerate(KPI_NAMES)])
    latest = (nest_latest_metrics(metrics).select("time_window", F.explode("values").alias("name", "value"))
              .filter(F.col("name").isin(KPI_NAMES) & F.col("time_window").isin(SNAPSHOT_LABELS)))
    texts = latest.select("name", "time_window",
                          metric_number(metric_kind(F.col("name")), F.col("value")).alias("number"))
    wide = texts.groupBy("name").pivot("time_window", SNAPSHOT_LABELS).agg(F.first("number"))
    joined = spine.join(wide, "name", "left")
    return joined.select("position", "name", label_of(F.col("name"), KPI_LABELS).alias("label"),
                         F.coalesce(F.col("`2m`"), F.lit("-")).alias("value_2m"),
                         F.coalesce(F.col("`10m`"), F.lit("-")).alias("value_10m"))


def queue_call_shares(metrics: DataFrame) -> DataFrame:
    """Per window, each queue's share of the rounded calls in the latest queue rows."""
    counts = (latest_queue_metrics(metrics).filter(F.col("name") == "calls_count")
              .select("time_window", "queue_id", round_half_away(F.col("value")).alias("calls")))
    # One window holds one row per queue, so the per-window total is a small window sum.
    total = F.sum("calls").over(Window.partitionBy("time_window"))
    with_total = counts.withColumn("total", total.cast("long"))
    share = F.when(F.col("total") != 0, F.col("calls") * 100.0 / F.col("total")).otherwise(F.lit(0.0))
    return with_total.select("time_window", "queue_id", F.col("calls").cast("long").alias("calls"),
                             "total", share.alias("share_percent"))


def status_shares(metrics: DataFrame) -> DataFrame:
    """Each status as a percentage of all status counts of the newest 10m snapshot."""
    dist = status_distribution(metrics)
    total = F.sum("count").over(Window.partitionBy(F.lit(1))).cast("long")
    with_total = dist.withColumn("total", total)
    share = F.when(F.col("total") != 0, F.col("count") * 100.0 / F.col("total")).otherwise(F.lit(0.0))
    return with_total.select("status", "count", "total", share.alias("share_percent"))


def service_band(level: Column) -> Column:
    """Service level: green at 80 or more, amber at 60 or more, else red."""
    return F.when(level >= 80, F.lit("green")).when(level >= 60, F.lit("amber")).otherwise(F.lit("red"))


def abandonment_band(rate: Column) -> Column:
    """Abandonment: green up to 5, amber up to 10, else red."""
    return F.when(rate <= 5, F.lit("green")).when(rate <= 10, F.lit("amber")).otherwise(F.lit("red"))


def wait_band(avg_wait: Column) -> Column:
    """Realtime average wait: amber above 20 seconds."""
    return F.when(avg_wait > 20, F.lit("amber")).otherwise(F.lit("green"))


def health_bands(snapshots: DataFrame) -> DataFrame:
    return snapshots.select("updated_at", service_band(F.col("service_level")).alias("service_band"),
                            abandonment_band(F.col("abandonment_rate")).alias("abandonment_band"),
                            wait_band(F.col("avg_wait_sec")).alias("wait_band"))


def queue_health(metrics: DataFrame) -> DataFrame:
    """Bands per (time_window, queue_id) of the latest queue rows; missing values are 0."""
    rows = latest_queue_metrics(metrics)
    wide = rows.groupBy("time_window", "queue_id").agg(
        F.max(F.when(F.col("name") == "sla_percent", F.col("value"))).alias("sla_percent"),
        F.max(F.when(F.col("name") == "abandonment_rate", F.col("value"))).alias("abandonment_rate"))
    filled = wide.select("time_window", "queue_id",
                         F.coalesce("sla_percent", F.lit(0.0)).alias("sla_percent"),
                         F.coalesce("abandonment_rate", F.lit(0.0)).alias("abandonment_rate"))
    return filled.select("*", service_band(F.col("sla_percent")).alias("service_band"),
                         abandonment_band(F.col("abandonment_rate")).alias("abandonment_band"))


def snapshot_integrity(metrics: DataFrame, queues: DataFrame, agents: DataFrame) -> DataFrame:
    """Shape checks of every stored snapshot (one row per calculated_at)."""
    is_centre = F.col("queue_id").isNull()
    is_kpi = is_centre & F.col("name").isin(KPI_NAMES)
    agent_id = F.when(is_centre & F.col("name").startswith(AGENT_PREFIX),
                      F.expr(f"substring(name, {len(AGENT_PREFIX) + 1})"))
    tagged = (metrics
              .join(broadcast_if_small(queues.select(F.col("queue_id").alias("_q")).distinct()),
                    F.col("queue_id") == F.col("_q"), "left")
              .withColumn("_agent", agent_id)
              .join(broadcast_if_small(agents.select(F.col("agent_id").alias("_a")).distinct()),
                    F.col("_agent") == F.col("_a"), "left"))
    per_snapshot = tagged.groupBy("calculated_at").agg(
        F.count(F.when(is_kpi, 1)).alias("centre_rows"),
        F.count_distinct(F.when(is_kpi, F.struct("time_window", "name"))).alias("centre_keys"),
        F.count_distinct(F.when(F.col("queue_id").isNotNull() & F.col("_q").isNull(),
                                F.col("queue_id"))).alias("queue_gaps"),
        F.count(F.when(F.col("_agent").isNotNull() & F.col("_a").isNull(), 1)).alias("unknown_agents"))
    # Per window: centre calls_count against the sum of queue counts and of status counts.
    per_window = metrics.groupBy("calculated_at", "time_window").agg(
        F.sum(F.when(is_centre & (F.col("name") == "calls_count"), F.col("value"))).alias("centre"),
        F.sum(F.when(F.col("queue_id").isNotNull() & (F.col("name") == "calls_count"),
                     F.col("value"))).alias("queues"),
        F.sum(F.when(is_centre & F.col("name").startswith(STATUS_PREFIX), F.col("value"))).alias("statuses"))
    c = F.coalesce(F.col("centre"), F.lit(0.0))
    ok = (F.abs(F.coalesce(F.col("queues"), F.lit(0.0)) - c) < 1e-9) & (
        (F.col("time_window") != DETAIL_LABEL)
        | (F.abs(F.coalesce(F.col("statuses"), F.lit(0.0)) - c) < 1e-9))
    matches = per_window.groupBy("calculated_at").agg(F.bool_and(ok).alias("counts_match"))
    return per_snapshot.join(matches, "calculated_at").select(
        "calculated_at", F.col("centre_rows").cast("long").alias("centre_rows"),
        ((F.col("centre_rows") == 20) & (F.col("centre_keys") == 20)).alias("complete"),
        F.col("queue_gaps").cast("long").alias("queue_gaps"),
        F.col("unknown_agents").cast("long").alias("unknown_agents"), "counts_match")
