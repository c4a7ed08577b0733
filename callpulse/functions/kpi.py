"""KPI formulas as mergeable partial sums.

Every centre KPI is a ratio of sums and counts, so calls are first reduced to
the partial columns below (map-side, per group), the partials are summed over
any grouping or window, and only then turned into KPI values.  Averages are
never averaged.

The formulas are the centre's established definitions, kept as they are:

* ``avg_handle_time`` averages wait + talk + hold + wrap-up, wait included;
* ``fcr_rate`` divides first-call resolutions of *any* status by completed
  calls, so it can exceed 100;
* ``sla_percent`` trusts the ``sla_met`` flag carried by each call;
* a KPI over no calls, or with a zero divisor, is 0, never NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The ten centre-wide KPI names, in dashboard order.
KPI_NAMES = [
    "calls_count",
    "avg_wait_seconds",
    "avg_talk_seconds",
    "avg_handle_time",
    "sla_percent",
    "abandonment_rate",
    "transfer_rate",
    "fcr_rate",
    "avg_customer_rating",
    "avg_sentiment",
]

# The four KPIs stored per queue.
QUEUE_KPI_NAMES = ["calls_count", "avg_wait_seconds", "sla_percent", "abandonment_rate"]

# Statuses whose calls count as handled by an agent.
HANDLED_STATUSES = ["completed", "transferred"]

# Sentiment scores are summed as whole nano-units (score x 1e9, rounded): long
# sums are exact and independent of order and partitioning, and fast to
# merge, while a mean differs from the double mean by under 1e-9.
SENTIMENT_SCALE = 1_000_000_000

PARTIALS = [
    "n", "sum_wait", "sum_talk", "sum_handle", "n_sla", "n_abandoned",
    "n_transferred", "n_fcr", "n_completed", "sum_rating", "n_rating",
    "sum_sentiment", "n_sentiment",
]


def _flag(cond: Column) -> Column:
    return F.when(cond, F.lit(1)).otherwise(F.lit(0)).cast("long")


def row_partials() -> list[Column]:
    """Per-call contributions to the partial sums (one value per PARTIALS)."""
    wait = F.col("wait_seconds").cast("long")
    return [
        F.lit(1).cast("long").alias("n"),
        wait.alias("sum_wait"),
        F.col("talk_seconds").cast("long").alias("sum_talk"),
        (wait + F.col("talk_seconds").cast("long") + F.col("hold_seconds").cast("long")
         + F.col("wrap_up_seconds").cast("long")).alias("sum_handle"),
        _flag(F.col("sla_met")).alias("n_sla"),
        _flag(F.col("status") == "abandoned").alias("n_abandoned"),
        _flag(F.col("status") == "transferred").alias("n_transferred"),
        _flag(F.col("is_first_call_resolution")).alias("n_fcr"),
        _flag(F.col("status") == "completed").alias("n_completed"),
        F.coalesce(F.col("customer_rating").cast("long"), F.lit(0).cast("long")).alias("sum_rating"),
        _flag(F.col("customer_rating").isNotNull()).alias("n_rating"),
        F.coalesce(F.round(F.col("sentiment_score") * F.lit(float(SENTIMENT_SCALE))).cast("long"),
                   F.lit(0).cast("long")).alias("sum_sentiment"),
        _flag(F.col("sentiment_score").isNotNull()).alias("n_sentiment"),
    ]


def sum_partials(prefix: str = "") -> list[Column]:
    """Aggregate expressions summing partial columns (NULL-free: 0 on no rows)."""
    return [F.coalesce(F.sum(F.col(prefix + p)), F.lit(0).cast("long")).alias(p) for p in PARTIALS]


def _ratio(num: str, den: str, scale: float = 1.0) -> Column:
    value = F.col(num).cast("double") / F.col(den).cast("double")
    if scale != 1.0:
        value = value * F.lit(scale)
    return F.when(F.col(den) > 0, value).otherwise(F.lit(0.0))


def kpi_value_columns() -> dict[str, Column]:
    """KPI name -> double Column over a frame of summed partials."""
    return {
        "calls_count": F.col("n").cast("double"),
        "avg_wait_seconds": _ratio("sum_wait", "n"),
        "avg_talk_seconds": _ratio("sum_talk", "n"),
        "avg_handle_time": _ratio("sum_handle", "n"),
        "sla_percent": _ratio("n_sla", "n", 100.0),
        "abandonment_rate": _ratio("n_abandoned", "n", 100.0),
        "transfer_rate": _ratio("n_transferred", "n", 100.0),
        "fcr_rate": _ratio("n_fcr", "n_completed", 100.0),
        "avg_customer_rating": _ratio("sum_rating", "n_rating"),
        "avg_sentiment": _ratio("sum_sentiment", "n_sentiment", 1.0 / SENTIMENT_SCALE),
    }


def to_long(df: DataFrame, keys: list[str], names: list[str]) -> DataFrame:
    """Turn summed partials into long (keys..., name, value) KPI rows."""
    values = kpi_value_columns()
    wide = df.select(*keys, *[values[n].alias(n) for n in names])
    return wide.unpivot(keys, names, "name", "value")
