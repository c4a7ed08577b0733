"""Helpers for comparing Spark results with DuckDB statements of them."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = ("queues", "queue_requests", "agents", "agent_updates", "call_history", "call_arrivals",
          "call_messages", "event_batches", "metric_history", "live_snapshots")


def data_dir(scale: str) -> str:
    """Folder of one scale of the test tables, under $TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6) + 0.0
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return (f"{v.year:04d}-{v.month:02d}-{v.day:02d}T{v.hour:02d}:{v.minute:02d}:"
                f"{v.second:02d}.{v.microsecond:06d}")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(sorted((str(k), _norm(x)) for k, x in v.items()))
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        if v and isinstance(v[0], tuple) and len(v[0]) == 2 and not isinstance(v, tuple):
            return tuple(sorted((str(k), _norm(x)) for k, x in v))
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def printable(df):
    """Timestamps as ISO texts: Python cannot hold the year-1 instants Spark can."""
    from pyspark.sql import functions as F
    from pyspark.sql import types as T

    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            cols.append(F.date_format(f.name, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in printable(df).collect()]


def rows_of_duck(con, sql: str, columns: list[str]) -> list[tuple]:
    res = con.execute(f"SELECT {', '.join(columns)} FROM ({sql}) AS oracle")
    return [tuple(_norm(x) for x in r) for r in res.fetchall()]


def row_order(row):
    """A sort key for rows holding NULLs and mixed types, floats rounded for order."""
    return tuple((x is None, str(type(x)), str(round(x, 4)) if isinstance(x, float) else str(x))
                 for x in row)


_key = row_order


def same_rows(spark_df, con, sql: str) -> tuple[bool, str]:
    """Compare a Spark result with an SQL statement as multisets of rows."""
    from collections import Counter

    cols = spark_df.columns
    got = Counter(rows_of_spark(spark_df))
    want = Counter(rows_of_duck(con, sql, cols))
    if got == want:
        return True, f"{sum(got.values())} rows"
    extra = sorted((got - want).elements(), key=_key)
    missing = sorted((want - got).elements(), key=_key)
    if len(extra) == len(missing) and all(_close(a, b) for a, b in zip(extra, missing)):
        return True, f"{sum(got.values())} rows ({len(extra)} equal within 1e-6)"
    return False, (f"spark {sum(got.values())} rows, sql {sum(want.values())} rows; "
                   f"extra {extra[:5]}; missing {missing[:5]}")


def _close(a: tuple, b: tuple) -> bool:
    """Rows equal but for doubles that differ in the last rounded place."""
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, float):
            if abs(x - y) > 2e-6:
                return False
        elif x != y:
            return False
    return True
