"""Exact money arithmetic.

Amounts stay decimals end to end: sums are exact, rounding is half away from zero and
happens once, after aggregation. Ratios are computed with integer arithmetic so that the
result is rounded exactly once (a plain decimal division would first round to six places
and could turn 1.2449996 into 1.25).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(38, 2)
_WHOLE = DecimalType(38, 0)


def money(amount: Column) -> Column:
    """Round an exact amount half away from zero to cents, typed ``decimal(38,2)``."""
    return F.round(amount, 2).cast(MONEY)


def _hundredths(value: Column) -> Column:
    """An amount with at most two decimals, or a count, as an exact integer of hundredths."""
    return (value.cast(MONEY) * F.lit(100)).cast(_WHOLE)


def rounded_quotient(numerator: Column, denominator: Column, factor: int = 1, scale: int = 2) -> Column:
    """``round(factor * numerator / denominator, scale)`` half away from zero, exactly.

    Inputs are decimals with at most two decimals or integers. The result is
    ``decimal(38, scale)`` and is null when either input is null or the denominator is 0.
    """
    m = _hundredths(numerator) * F.lit(factor * 10**scale)
    d = _hundredths(denominator)
    am, ad = F.abs(m), F.abs(d)
    twice = ad * 2
    t = am * 2 + ad
    # floor((2|m| + |d|) / 2|d|) is |m|/|d| rounded half up; the remainder makes the division exact.
    q = ((t - t % twice) / twice).cast(_WHOLE)
    signed = F.when((m < 0) != (d < 0), -q).otherwise(q)
    return F.when(d != 0, (signed.cast(DecimalType(38, scale)) / F.lit(10**scale)).cast(DecimalType(38, scale)))


def percent(numerator: Column, denominator: Column) -> Column:
    """``100 * numerator / denominator`` rounded half away from zero to two decimals; null on a zero base."""
    return rounded_quotient(numerator, denominator, factor=100)
