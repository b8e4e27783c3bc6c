"""Tests that sketch-based approximate aggregates stay within their error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from claimloom.analytics.claims import PAID_QUANTILES
from claimloom.analytics.queries import approx_active_members, approx_paid_quantiles
from tests.support import run_equivalent_sql, values


@pytest.fixture(params=["large_tables", "awkward_tables", "empty_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_distinct_counts_are_within_five_percent(spark, tables):
    exact_rows = sorted(run_equivalent_sql(tables, "exact_active_members"))
    for approx, exact in zip(
        values(approx_active_members(spark, tables)), exact_rows, strict=True
    ):
        assert approx[:3] == exact[:3]
        assert approx[3:] == pytest.approx(exact[3:], rel=0.05, abs=2)


def test_quantile_rank_error_is_within_half_a_percent(spark, tables):
    exact_rows = sorted(run_equivalent_sql(tables, "sorted_paid_amounts"))
    approx_rows = values(approx_paid_quantiles(spark, tables))
    for row, (*group_key, amounts) in zip(approx_rows, exact_rows, strict=True):
        count = len(amounts)
        assert (*row[:4], row[-1]) == (*group_key, count, amounts[0], amounts[-1])
        assert list(row[3:]) == sorted(row[3:])
        for estimate, quantile in zip(row[4:], PAID_QUANTILES.values()):
            assert bisect_left(amounts, estimate) <= (quantile + 0.005) * count + 1
            assert bisect_right(amounts, estimate) >= (quantile - 0.005) * count - 1
