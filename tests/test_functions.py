"""Tests for exact decimal arithmetic and date helpers."""

from datetime import date
from decimal import Decimal
from fractions import Fraction
from math import copysign, floor

from hypothesis import example, given, settings
from hypothesis import strategies as st

from claimloom.functions.numbers import percent, ratio
from claimloom.functions.periods import Calendar, add_months
from claimloom.operators.frames import create_literal_df

AMOUNTS = st.decimals(-9999999999, 9999999999, places=2) | st.integers(-40, 40).map(
    Decimal
)


def round_half_away_from_zero(value: Fraction, places: int) -> Decimal:
    units = floor(abs(value) * 10**places + Fraction(1, 2))
    return Decimal(units * int(copysign(1, value))).scaleb(-places)


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(st.lists(st.tuples(AMOUNTS, AMOUNTS), min_size=30, max_size=60))
@example(
    [(Decimal(1), Decimal(16)), (Decimal(-1), Decimal(4)), (Decimal(5), Decimal(0))]
)
@example(
    [
        (Decimal("7249999999.99"), Decimal(10**9)),
        (Decimal("9999999999.99"), Decimal("0.01")),
    ]
)
def test_ratio_and_percent_avoid_double_rounding(spark, pairs):
    df = create_literal_df(spark, pairs, "a decimal(12,2), b decimal(12,2)")
    result_df = df.select("*", ratio("a", "b", 1), percent("a", "b", 2))
    for a, b, quotient, percentage in result_df.collect():
        if b == 0:
            assert (quotient, percentage) == (None, None)
        else:
            exact = Fraction(a) / Fraction(b)
            assert quotient == round_half_away_from_zero(exact, 1)
            assert percentage == round_half_away_from_zero(100 * exact, 2)


def test_add_months_clamps_day_to_target_month():
    assert add_months(date(2024, 8, 31), -6) == date(2024, 2, 29)
    assert add_months(date(2025, 7, 1), 6) == date(2026, 1, 1)


def test_calendar_lists_every_overlapping_quarter(spark):
    calendar = Calendar(date(2024, 11, 15), date(2025, 4, 1))
    (quarter_starts,) = spark.range(1).select(calendar.period_starts(months=3)).first()
    assert quarter_starts == [date(2024, 10, 1), date(2025, 1, 1), date(2025, 4, 1)]
