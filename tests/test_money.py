"""Exact rounding of sums and ratios, checked against Python's decimal arithmetic."""

from __future__ import annotations

from decimal import Decimal
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st

from salescope.functions.money import money, percent, rounded_quotient


def exact_round(fraction: Fraction) -> Decimal:
    """Round a fraction half away from zero to two decimals, exactly."""
    hundredths = abs(fraction) * 100
    whole = int(hundredths)
    if hundredths - whole >= Fraction(1, 2):
        whole += 1
    result = Decimal(whole).scaleb(-2)
    return -result if fraction < 0 else result


cents = st.integers(min_value=-10**14, max_value=10**14)


@settings(max_examples=3, deadline=None)
@given(pairs=st.lists(st.tuples(cents, cents), min_size=60, max_size=60))
def test_percent_and_quotient_round_once_half_away_from_zero(spark, pairs):
    rows = [(Decimal(a).scaleb(-2), Decimal(b).scaleb(-2)) for a, b in pairs]
    # Just below a rounding boundary (1.2449996 %), exactly on one (1.245 %, -0.125 %), zero and null bases.
    rows += [(Decimal("12449996.00"), Decimal("1000000000.00")), (Decimal("124.50"), Decimal("10000.00")), (Decimal("-0.01"), Decimal("8.00"))]
    rows += [(Decimal("0.25"), Decimal("-1.00")), (Decimal("1.00"), Decimal("0.00")), (None, Decimal("1.00"))]
    df = spark.createDataFrame(rows, "a decimal(38,2), b decimal(38,2)")
    got = df.select("a", "b", percent(df.a, df.b).alias("p"), rounded_quotient(df.a, df.b).alias("q")).collect()
    for r in got:
        if r.a is None or r.b is None or r.b == 0:
            assert r.p is None and r.q is None
            continue
        ratio = Fraction(r.a) / Fraction(r.b)
        assert r.p == exact_round(100 * ratio), (r.a, r.b, r.p)
        assert r.q == exact_round(ratio), (r.a, r.b, r.q)


def test_money_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(Decimal("0.125"),), (Decimal("-0.125"),), (Decimal("2.004"),)], "x decimal(20,3)")
    assert [r[0] for r in df.select(money(df.x)).collect()] == [Decimal("0.13"), Decimal("-0.13"), Decimal("2.00")]


def test_counts_ratio(spark):
    df = spark.createDataFrame([(1, 3), (2, 3), (0, 5), (7, 0)], "a bigint, b bigint")
    assert [r[0] for r in df.select(percent(df.a, df.b)).collect()] == [Decimal("33.33"), Decimal("66.67"), Decimal("0.00"), None]
