"""What the clients of the batch endpoint deliver."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COUNTS = ("bodies", "rejected", "repeated", "events", "calls_stored")


def client_delivery_report(bodies: DataFrame, decoded: DataFrame, stored: DataFrame) -> DataFrame:
    """Per client and UTC day of receipt: bodies sent, refused and repeated, events published, calls stored.

    ``decoded`` holds the elements of all bodies and ``stored`` the event that
    was stored for each new call, both with ``client_id`` and ``received_at``.
    A body is repeated if an earlier one, by (``received_at``, ``batch_id``) and
    from any client, has the same text.

    Each text is counted for the client and day that sent it first; all other
    bodies are repeats, so no body has to be joined to its first copy.  Texts
    are told apart by their SHA-256 and length and are never shuffled themselves.
    """
    sent = bodies.select("client_id", "received_at", "batch_id", F.sha2("body", 256).alias("digest"),
                         F.length("body").alias("size"))
    first = sent.groupBy("digest", "size").agg(
        F.min(F.struct("received_at", "batch_id", "client_id")).alias("first")).select("first.*")
    opening = F.coalesce("position", F.lit(0)) == 0  # one element, or the body itself, stands for the body
    parts = [
        (sent, {"bodies": F.lit(1), "repeated": F.lit(1)}),
        (first, {"repeated": F.lit(-1)}),
        (decoded, {"rejected": (~F.col("body_ok") & opening).cast("int"),
                   "events": (F.col("body_ok") & F.col("position").isNotNull()).cast("int")}),
        (stored, {"calls_stored": F.lit(1)}),
    ]
    counted = [rows.select("client_id", F.to_date("received_at").alias("day"),
                           *[counts.get(name, F.lit(0)).cast("long").alias(name) for name in COUNTS])
               for rows, counts in parts]
    return reduce(DataFrame.unionByName, counted).groupBy("client_id", "day").agg(
        *[F.sum(name).alias(name) for name in COUNTS])
