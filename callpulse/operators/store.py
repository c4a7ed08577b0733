"""Metric store maintenance: retention and adding a snapshot all or nothing."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.timeutil import instant, ts_lit
from ..schemas import METRIC_COLUMNS

RETENTION = timedelta(hours=1)


def expire_metrics(metrics: DataFrame, as_of: str | datetime, keep: timedelta = RETENTION) -> DataFrame:
    """Rows inside the retention period: ``calculated_at >= T - keep`` (later rows stay)."""
    return metrics.filter(F.col("calculated_at") >= ts_lit(instant(as_of) - keep))


def add_snapshot(store: DataFrame, snapshot: DataFrame, as_of: str | datetime,
                 keep: timedelta = RETENTION) -> DataFrame:
    """The store after one analyser run at T: expired rows gone, T's snapshot in.

    Rows already stored at exactly T are this run's earlier attempt and are
    replaced, so repeating the run leaves one copy.  New rows get fresh ids
    above the largest stored id.
    """
    kept = expire_metrics(store, as_of, keep).filter(F.col("calculated_at") != ts_lit(as_of))
    top = F.coalesce(store.agg(F.max("metric_id")).scalar(), F.lit(0))
    new = snapshot.select(*METRIC_COLUMNS).withColumn(
        "metric_id", top + 1 + F.monotonically_increasing_id())
    return kept.select("metric_id", *METRIC_COLUMNS).unionByName(new.select("metric_id", *METRIC_COLUMNS))
