"""Exact percentiles of values that hardly ever repeat, without gathering a group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _bin(value: Column) -> Column:
    """An ordered number for ranges of whole numbers, each about 0.2 per cent wide."""
    size = F.abs(value)
    shift = F.greatest(F.floor(F.log2(F.greatest(size, F.lit(1)))) - 9, F.lit(0)).cast("int")
    return F.signum(value).cast("long") * (shift * 1024 + F.call_function("shiftright", size, shift))


def exact_percentiles(values: DataFrame, keys: list[str], parts: dict[str, float]) -> DataFrame:
    """Per ``keys``: ``rows``, and of the whole numbers in ``value`` the ``min``, the ``max`` and the percentiles ``parts``.

    Keys are never NULL.  Percentiles lie between neighbouring values in proportion.  NULL values
    count as rows only.  A histogram tells which bins hold the wanted ranks;
    only the values of these bins are put in order, each bin on its own.
    """
    counted = values.groupBy(*keys, "value").agg(F.count("*").alias("n")).withColumn("bin", _bin(F.col("value")))
    whole = Window.partitionBy(*keys)
    known = F.when(F.col("bin").isNotNull(), F.col("n"))
    bins = (counted.groupBy(*keys, "bin").agg(F.sum("n").alias("n"), F.min("value").alias("low"), F.max("value").alias("high"))
            .select(*keys, "bin", "n", F.sum("n").over(whole).alias("rows"), F.sum(known).over(whole).alias("known"),
                    F.min("low").over(whole).alias("min"), F.max("high").over(whole).alias("max"),
                    (F.sum(known).over(whole.orderBy("bin")) - F.col("n")).alias("below")))

    def rank(part: float) -> Column:
        return (F.col("known") - 1) * F.lit(part)

    def holds(start: Column, at: Column) -> Column:
        return (start <= at) & (at < start + F.col("n"))

    ranks = [edge(rank(part)) for part in parts.values() for edge in (F.floor, F.ceil)]
    wanted = bins.filter(F.col("known").isNull() | F.col("bin").isNotNull() & F.greatest(
        *[holds(F.col("below"), at) for at in ranks])).drop("n")
    inside = Window.partitionBy(*keys, "bin").orderBy("value")
    placed = wanted.join(counted, [*keys, "bin"], "left").withColumn(
        "start", F.col("below") + F.sum("n").over(inside) - F.col("n"))

    def value_at(at: Column) -> Column:
        return F.max(F.when(holds(F.col("start"), at), F.col("value")))

    found = placed.groupBy(*keys, "rows", "known", "min", "max").agg(*[
        value_at(edge(rank(part))).alias(f"{name}_{side}")
        for name, part in parts.items() for side, edge in (("low", F.floor), ("high", F.ceil))])
    return found.select(*keys, "rows", "min", "max", *[
        (F.col(f"{name}_low") + (F.col(f"{name}_high") - F.col(f"{name}_low")) * (rank(part) - F.floor(rank(part)))).alias(name)
        for name, part in parts.items()])
