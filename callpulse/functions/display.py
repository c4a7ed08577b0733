"""Dashboard display rules: number formatting, labels and health bands.

Numbers are rendered the way the dashboard's JavaScript renders them:

* ``fixed(x, d)`` is ``Number.prototype.toFixed``: it rounds the *exact*
  binary value of the double, halves away from zero, and keeps a minus sign
  for any negative input (``-0.04`` -> ``"-0.0"``).  Spark's ``round`` and
  ``format_string`` round the shortest decimal text instead (1.005 -> 1.01,
  where the exact value 1.00499999... gives 1.00), so the exact value is
  recovered here with an error-free product (Dekker/Veltkamp splitting) in
  plain double arithmetic, which Spark evaluates with IEEE semantics.
* ``whole(x)`` is ``Math.round``: halves toward positive infinity.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPLIT = 134217729.0  # 2**27 + 1, splits a double into two 26-bit halves
_EXACT_INT = 4503599627370496.0  # 2**52: every double at least this big is an integer


def _split(a: Column) -> tuple[Column, Column]:
    c = a * F.lit(_SPLIT)
    hi = c - (c - a)
    return hi, a - hi


def _two_product(a: Column, b: float) -> tuple[Column, Column]:
    """(p, e) with p = fl(a * b) and p + e == a * b exactly."""
    p = a * F.lit(b)
    a_hi, a_lo = _split(a)
    bc = _SPLIT * b
    b_hi = bc - (bc - b)
    b_lo = b - b_hi
    e = (((a_hi * F.lit(b_hi) - p) + a_hi * F.lit(b_lo)) + a_lo * F.lit(b_hi)) + a_lo * F.lit(b_lo)
    return p, e


def _round_half_up_scaled(a: Column, digits: int) -> Column:
    """round(|x| * 10**digits), halves up, of a non-negative double, exactly (as long)."""
    if digits == 0:
        h, e = a, F.lit(0.0)
    else:
        h, e = _two_product(a, float(10 ** digits))
    f = F.floor(h)
    up = ((h - f) - F.lit(0.5)) + e >= F.lit(0.0)
    rounded = f + F.when(up, F.lit(1)).otherwise(F.lit(0))
    return F.when(h >= F.lit(_EXACT_INT), h.cast("decimal(38,0)")).otherwise(
        rounded.cast("decimal(38,0)"))


def fixed(value: Column, digits: int) -> Column:
    """Text of ``value.toFixed(digits)`` for a double column (NULL stays NULL)."""
    scaled = _round_half_up_scaled(F.abs(value), digits).cast("string")
    sign = F.when(value < 0, F.lit("-")).otherwise(F.lit(""))
    if digits == 0:
        body = scaled
    else:
        text = F.when(F.length(scaled) <= digits, F.lpad(scaled, digits + 1, "0")).otherwise(scaled)
        pattern = r"^([0-9]+)([0-9]{%d})$" % digits
        body = F.concat(F.regexp_extract(text, pattern, 1), F.lit("."),
                        F.regexp_extract(text, pattern, 2))
    return F.when(value.isNull(), F.lit(None).cast("string")).otherwise(F.concat(sign, body))


def whole(value: Column) -> Column:
    """Text of ``Math.round(value)``: nearest integer, halves toward +infinity."""
    f = F.floor(value)
    up = (value - f) >= F.lit(0.5)
    rounded = (f + F.when(up, F.lit(1)).otherwise(F.lit(0))).cast("decimal(38,0)")
    return rounded.cast("string")


def round_half_away(value: Column) -> Column:
    """Nearest integer of a double, halves away from zero (as long)."""
    scaled = _round_half_up_scaled(F.abs(value), 0).cast("long")
    return F.when(value < 0, -scaled).otherwise(scaled)
