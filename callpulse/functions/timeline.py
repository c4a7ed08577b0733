"""Distributed running totals and carry-forward over a long time axis.

A running total over a whole timeline written as one ordered window would
move every row into a single partition.  These helpers split the axis into
coarse blocks instead: each block is summed on its own, the (small) table of
block totals is accumulated, and every row adds its block's offset.  Work per
task is bounded by the block size, whatever the length of the timeline.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .timeutil import floor_div


def running_totals(df: DataFrame, order_col: str, value_cols: list[str], block: int,
                   keys: list[str] | None = None) -> DataFrame:
    """Adds ``<col>_total``: the sum of ``col`` over rows with ``order_col`` <= this row's.

    ``order_col`` is a long (e.g. a second or a tick index) unique per key;
    ``block`` is the block width on that axis.  ``keys`` run separate totals.
    """
    keys = keys or []
    blocked = df.withColumn("_block", floor_div(F.col(order_col), block))
    per_block = blocked.groupBy(*keys, "_block").agg(*[F.sum(c).alias(f"_b_{c}") for c in value_cols])
    # The block table has one row per (key, block): small next to the axis itself.
    before = Window.partitionBy(*keys).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_block.select(*keys, "_block", *[
        F.coalesce(F.sum(f"_b_{c}").over(before), F.lit(0)).alias(f"_o_{c}") for c in value_cols])
    within = Window.partitionBy(*keys, "_block").orderBy(order_col).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    out = blocked.join(offsets, [*keys, "_block"], "left")
    for c in value_cols:
        out = out.withColumn(f"{c}_total", F.sum(c).over(within) + F.col(f"_o_{c}"))
    return out.drop("_block", *[f"_o_{c}" for c in value_cols])


def carry_forward(df: DataFrame, order_col: str, value_cols: list[str], block: int,
                  keys: list[str] | None = None) -> DataFrame:
    """Fills NULL ``value_cols`` with the last non-NULL row before them on the axis.

    The values of one row travel together: a row either has all of them or
    none (``value_cols[0]`` decides).
    """
    keys = keys or []
    packed = df.withColumn("_v", F.when(F.col(value_cols[0]).isNotNull(),
                                       F.struct(*[F.col(c) for c in value_cols])))
    blocked = packed.withColumn("_block", floor_div(F.col(order_col), block))
    within = Window.partitionBy(*keys, "_block").orderBy(order_col).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    last_in_block = blocked.groupBy(*keys, "_block").agg(
        F.max_by("_v", F.when(F.col("_v").isNotNull(), F.col(order_col))).alias("_last"))
    before = Window.partitionBy(*keys).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carried = last_in_block.select(*keys, "_block", F.last("_last", ignorenulls=True).over(before)
                                   .alias("_prev"))
    filled = (blocked.withColumn("_here", F.last("_v", ignorenulls=True).over(within))
              .join(carried, [*keys, "_block"], "left")
              .withColumn("_v", F.coalesce("_here", "_prev")))
    return filled.select(*[c for c in df.columns if c not in value_cols],
                         *[F.col(f"_v.{c}").alias(c) for c in value_cols])
