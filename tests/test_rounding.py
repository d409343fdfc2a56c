"""Exact half-up rounding of integer ratios against Python's decimal arithmetic."""

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from wellmart.functions.rounding import ratio_half_up


def expected(num, den, decimals, multiplier, unit):
    if den == 0:
        return None
    value = Decimal(num * multiplier) / Decimal(den * unit)
    return float(value.quantize(Decimal(1).scaleb(-decimals), rounding=ROUND_HALF_UP))


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**12, 10**12), st.integers(0, 10**9)), min_size=1, max_size=40))
def test_ratio_half_up_matches_decimal(spark, pairs):
    df = spark.createDataFrame(pairs, "num long, den long")
    for decimals, multiplier, unit in ((2, 1, 1), (2, 1, 100), (1, 100, 1)):
        got = [r[0] for r in df.select(ratio_half_up("num", "den", decimals, multiplier, unit)).collect()]
        assert got == [expected(n, d, decimals, multiplier, unit) for n, d in pairs]


def test_ties_round_away_from_zero(spark):
    df = spark.createDataFrame([(201, 200), (1, 8), (-1, 8), (5, 1000)], "num long, den long")
    assert [r[0] for r in df.select(ratio_half_up("num", "den", 2)).collect()] == [1.01, 0.13, -0.13, 0.01]
