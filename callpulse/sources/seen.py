"""Keys that earlier micro-batches have handled, kept so that a batch reads few of them.

Old keys lie in runs, each cut into buckets; a batch reads the buckets that its
own keys fall into.  The keys of the latest batches lie in small tables of their
own and are folded into a new run from time to time.  A run counts once it is
complete, and everything a batch writes is replaced whole if it is retried.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .versions import complete_versions

# Buckets named in a filter; a batch that touches more reads them all.
MOST_NAMED = 1000


def hash_bucket(key: str, buckets: int = 256) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets))


def range_bucket(key: str, width: int = 1 << 20) -> Column:
    """For whole numbers that grow with time: a batch touches the latest buckets, and few others."""
    return F.floor(F.col(key) / width).cast("long")


class SeenKeys:
    """The keys of batches up to now; ``bucket`` is a function of the key column's name."""

    def __init__(self, spark: SparkSession, path: str, key: str, kind: str, bucket=hash_bucket, fold_every: int = 100):
        self.spark, self.path, self.key, self.kind = spark, path, key, kind
        self.bucket, self.fold_every = bucket(key).alias("bucket"), fold_every

    def _write_run(self, keys: DataFrame, number: int) -> None:
        """Run ``number`` has the keys of batches below it that no earlier run has."""
        # Static: the mark of a complete version is written for whole folders only.
        (keys.select(self.key, self.bucket).hint("rebalance", "bucket").write.mode("overwrite")
         .option("partitionOverwriteMode", "static").partitionBy("bucket").parquet(f"{self.path}/runs/version={number}"))

    def start_with(self, keys: DataFrame) -> None:
        """Keys from before the first batch; done once."""
        if not complete_versions(self.spark, f"{self.path}/runs"):
            self._write_run(keys, 0)

    def _recent(self, first: int, before: int) -> list[DataFrame]:
        found = [n for n in complete_versions(self.spark, f"{self.path}/recent") if first <= n < before]
        paths = [f"{self.path}/recent/version={n}" for n in found]
        return [self.spark.read.schema(f"{self.key} {self.kind}").parquet(*paths)] if paths else []

    def known(self, keys: DataFrame, batch_id: int) -> DataFrame:
        """Distinct keys that were seen before this batch, out of those that may match ``keys``."""
        runs = [n for n in complete_versions(self.spark, f"{self.path}/runs") if n <= batch_id]
        found = self._recent(max(runs, default=0), batch_id)
        if runs:
            old = (self.spark.read.schema(f"{self.key} {self.kind}, bucket long").option("basePath", f"{self.path}/runs")
                   .parquet(*[f"{self.path}/runs/version={n}" for n in runs]))
            touched = [row[0] for row in keys.select(self.bucket).distinct().limit(MOST_NAMED + 1).collect()]
            found.append((old.where(F.col("bucket").isin(touched)) if len(touched) <= MOST_NAMED else old).select(self.key))
        if not found:
            return self.spark.createDataFrame([], f"{self.key} {self.kind}")
        return found[0] if len(found) == 1 else found[0].union(found[1])

    def add(self, keys: DataFrame, batch_id: int) -> None:
        """Record the new keys of a batch."""
        keys.select(self.key).write.mode("overwrite").parquet(f"{self.path}/recent/version={batch_id}")
        last = max((n for n in complete_versions(self.spark, f"{self.path}/runs") if n <= batch_id), default=0)
        if batch_id + 1 - last >= self.fold_every:
            self._write_run(self._recent(last, batch_id + 1)[0], batch_id + 1)
