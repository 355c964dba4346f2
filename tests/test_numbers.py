"""Exact rounding of shares and whole cents, checked against Python's exact arithmetic."""

from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from faregate.functions.numbers import cents, exceeds_share, ratio_percent


def _expected_percent(n: int, rows: int) -> float:
    if rows == 0:
        return 0.0
    frac = Fraction(n, rows)
    scaled = frac * 100000
    k = scaled.numerator // scaled.denominator
    rem = scaled - k
    if rem > Fraction(1, 2) or (rem == Fraction(1, 2) and k % 2 == 1):
        k += 1
    return (k / 100000.0) * 100.0


pairs = st.integers(min_value=0, max_value=10**9).flatmap(
    lambda rows: st.tuples(st.integers(min_value=0, max_value=rows), st.just(rows))
)


@settings(max_examples=1, deadline=None)
@given(st.lists(pairs, min_size=50, max_size=200))
def test_ratio_percent_is_exact(spark, values):
    values = values + [(1, 64), (3, 7), (0, 0), (5, 10**6 * 2), (123455, 10**6)]
    df = spark.createDataFrame(values, "n long, rows long")
    got = [r[0] for r in df.select(ratio_percent(F.col("n"), F.col("rows"))).collect()]
    assert got == [_expected_percent(n, rows) for n, rows in values]
    strict = [r[0] for r in df.select(exceeds_share(F.col("n"), F.col("rows"), 25)).collect()]
    assert strict == [n * 100 > 25 * rows for n, rows in values]


def test_cents_round_half_away_from_zero(spark):
    amounts = [0.125, -0.125, 12.345, 1.005, -2.675, 0.0, None]
    df = spark.createDataFrame([(a,) for a in amounts], "a double")
    got = [r[0] for r in df.select(cents(F.col("a"))).collect()]
    want = [None if a is None else int(Decimal(repr(a * 100.0)).quantize(Decimal(1), ROUND_HALF_UP)) for a in amounts]
    assert got == want
