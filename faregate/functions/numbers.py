"""Exact number formatting: whole cents and decimal rounding of ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def cents(amount: Column) -> Column:
    """Dollars to whole cents as BIGINT: ``amount * 100`` in double, halves away from zero.

    Summing whole cents instead of floating dollars keeps totals exact and independent
    of how rows are partitioned.
    """
    return F.round(amount.cast("double") * F.lit(100.0), 0).cast("bigint")


def floor_div(numerator: Column, denominator: Column) -> Column:
    """Exact floor division of a non-negative BIGINT by a positive BIGINT.

    The quotient is estimated in double and then corrected by one using exact integer
    arithmetic, which stays exact for quotients below 2**52.
    """
    n = numerator.cast("bigint")
    d = denominator.cast("bigint")
    estimate = F.floor(n.cast("double") / d.cast("double")).cast("bigint")
    remainder = n - estimate * d
    return F.when(remainder < 0, estimate - 1).when(remainder >= d, estimate + 1).otherwise(estimate)


def ratio_percent(part: Column, whole: Column, places: int = 5) -> Column:
    """``part / whole`` rounded to ``places`` decimals (exact halves to even), times 100.

    The rounding works on the exact integer ratio, so it does not depend on how the
    quotient is represented in binary; 1 in 64 gives 1.562.  An empty whole gives 0.
    """
    scale = 10**places
    scaled = part.cast("bigint") * F.lit(scale).cast("bigint")
    w = whole.cast("bigint")
    quotient = floor_div(scaled, w)
    twice_remainder = (scaled - quotient * w) * 2
    rounded = (
        F.when(twice_remainder > w, quotient + 1)
        .when((twice_remainder == w) & (quotient % 2 == 1), quotient + 1)
        .otherwise(quotient)
    )
    return F.when(w == 0, F.lit(0.0)).otherwise((rounded.cast("double") / F.lit(float(scale))) * F.lit(100.0))


def share_percent(part: Column, whole: Column) -> Column:
    """Unrounded ``100 * part / whole`` in double; 0 for an empty whole."""
    return F.when(whole == 0, F.lit(0.0)).otherwise(F.lit(100.0) * part.cast("double") / whole.cast("double"))


def exceeds_share(part: Column, whole: Column, threshold_pct: float) -> Column:
    """Exact, strict test ``part * 100 > threshold_pct * whole`` (never true for an empty whole)."""
    from fractions import Fraction

    frac = Fraction(str(threshold_pct))
    return (part.cast("decimal(38,0)") * F.lit(100 * frac.denominator)) > (
        whole.cast("decimal(38,0)") * F.lit(frac.numerator)
    )
