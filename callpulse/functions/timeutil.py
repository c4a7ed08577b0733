"""Instants, tick arithmetic and microsecond helpers."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

UTC = timezone.utc


def instant(value: str | datetime) -> datetime:
    """A timezone-aware UTC datetime from an ISO text or a datetime."""
    if isinstance(value, datetime):
        return value if value.tzinfo else value.replace(tzinfo=UTC)
    text = value.strip().replace("Z", "+00:00")
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def ts_lit(value: str | datetime) -> Column:
    """A timestamp literal for an instant (folded into the plan as a constant)."""
    return F.lit(instant(value)).cast("timestamp")


def epoch_micros(value: str | datetime) -> int:
    delta = instant(value) - datetime(1970, 1, 1, tzinfo=UTC)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def minutes(n: int | float) -> timedelta:
    return timedelta(minutes=n)


def window_label(window_minutes: int) -> str:
    """The stored label of a trailing window, e.g. 10 -> '10m'."""
    return f"{int(window_minutes)}m"


def floor_div(a: Column, b: int) -> Column:
    """Floor division of a long column by a positive constant, as a long.

    The numerator is made an exact multiple of ``b`` first, so the division
    has an exact integer result for every instant Spark can store.
    """
    return ((a - F.pmod(a, F.lit(b))) / F.lit(b)).cast("long")
