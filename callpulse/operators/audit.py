"""Comparison of the call history with the event stream it was written from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schemas import CALL_COLUMNS
from .ingest import first_passing


def history_audit(classified: DataFrame, stored: DataFrame) -> DataFrame:
    """Calls of the stream that the history lacks or holds with other values.

    ``classified`` are messages as ``ingest.classify_messages`` judges them.  One row per
    call id among those that pass: ``seq`` of its first passing message, ``verdict``
    (missing, differs or same) and ``fields``, the names of columns that differ.  Null
    agrees only with null.  The time of storing is not compared.
    """
    columns = sorted(set(CALL_COLUMNS) - {"call_id", "created_at"})
    sent = first_passing(classified.where("passing"), ["seq"], ["seq", *columns])
    joined = sent.join(stored.select("call_id", F.struct(*columns).alias("kept")), "call_id", "left")
    missing = F.col("kept").isNull()
    differing = F.array_compact(F.array(*[
        F.when(~missing & ~F.col(name).eqNullSafe(F.col(f"kept.{name}")), F.lit(name)) for name in columns]))
    return joined.select("call_id", "seq", differing.alias("fields"), missing.alias("missing")).select(
        "call_id", "seq", F.when(F.col("missing"), "missing").when(F.size("fields") > 0, "differs").otherwise("same")
        .alias("verdict"), "fields")
