"""Number formatting against exact decimal arithmetic on the binary value."""

from decimal import ROUND_FLOOR, ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from callpulse.functions.display import fixed, whole


def to_fixed(x: float, digits: int) -> str:
    text = str(Decimal(abs(x)).quantize(Decimal(1).scaleb(-digits), rounding=ROUND_HALF_UP))
    return ("-" if x < 0 else "") + text


def math_round(x: float) -> str:
    return str(int((Decimal(x) + Decimal("0.5")).to_integral_value(rounding=ROUND_FLOOR)))


@settings(max_examples=1, deadline=None)
@given(st.lists(st.floats(min_value=-1e6, max_value=1e6, allow_nan=False), min_size=200, max_size=200))
def test_fixed_and_whole(spark, values):
    values += [1.005, 2.675, 0.125, -0.04, 99.95, -2.5, 2.5, 0.0, 1e-7, -1e-7, 33.3333335]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    rows = df.select("v", fixed(F.col("v"), 1).alias("f1"), fixed(F.col("v"), 2).alias("f2"),
                     whole(F.col("v")).alias("w")).collect()
    for r in rows:
        assert r.f1 == to_fixed(r.v, 1), r.v
        assert r.f2 == to_fixed(r.v, 2), r.v
        assert r.w == math_round(r.v), r.v
