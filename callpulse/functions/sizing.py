"""Size checks before broadcasting a side of a join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension (rows) that is shipped whole to every task.
BROADCAST_ROW_LIMIT = 2_000_000


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast ``df`` only when it holds at most ``limit`` rows.

    The count is a cheap action on a dimension table; beyond the limit the
    join is left to the planner (sort-merge or AQE's runtime choice).
    """
    n = df.limit(limit + 1).count()
    return F.broadcast(df) if n <= limit else df
