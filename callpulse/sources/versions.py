"""Tables that a job reads, changes and writes back to the same place.

Every write makes a new ``version=<n>`` folder in the table's own folder and
leaves the older ones alone.  Spark marks a folder as complete when its job
commits, and readers take the newest complete one.  A run that fails half-way
changes nothing for them, and a run can read the table it extends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_COMPLETE = "_SUCCESS"


def _versions(spark: SparkSession, path: str) -> dict[int, bool]:
    """Number of each version and whether it is complete."""
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(root):
        return {}
    found = {}
    for entry in files.listStatus(root):
        name, _, number = entry.getPath().getName().partition("=")
        if name == "version" and number.isdigit():
            mark = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(entry.getPath(), _COMPLETE)
            found[int(number)] = files.exists(mark)
    return found


def complete_versions(spark: SparkSession, path: str) -> list[int]:
    """Numbers of the complete versions of a table."""
    return sorted(number for number, done in _versions(spark, path).items() if done)


def read_version(spark: SparkSession, path: str, before: int | None = None) -> DataFrame | None:
    """The newest complete version of a table (below ``before``), or None if there is none."""
    complete = [number for number in complete_versions(spark, path) if before is None or number < before]
    return spark.read.parquet(f"{path}/version={max(complete)}") if complete else None


def write_version(rows: DataFrame, path: str, number: int | None = None) -> DataFrame:
    """Write a new version of a table and read it back.

    With a ``number``, such as that of a micro-batch, what an earlier attempt
    at the same version has left is replaced.
    """
    spark = rows.sparkSession
    mode = "error" if number is None else "overwrite"
    if number is None:
        number = max(_versions(spark, path), default=0) + 1
    rows.write.mode(mode).parquet(f"{path}/version={number}")
    return spark.read.parquet(f"{path}/version={number}")


class RecentVersions:
    """Writes versions of a table that changes all the time, and removes its own old ones.

    Only versions that this object wrote are ever removed, and not before
    ``keep`` newer ones are complete, so that readers can finish.
    """

    def __init__(self, path: str, keep: int = 30):
        self.path, self.keep, self.written = path, keep, []

    def write(self, rows: DataFrame, number: int) -> DataFrame:
        table = write_version(rows, self.path, number)
        self.written = [n for n in self.written if n != number] + [number]
        spark = rows.sparkSession
        while len(self.written) > self.keep:
            old = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.path}/version={self.written.pop(0)}")
            old.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(old, True)
        return table
