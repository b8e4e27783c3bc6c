"""Tests for report edge cases that rarely occur in the randomly generated tables."""

from collections import Counter
from datetime import date
from decimal import Decimal
from itertools import combinations

from claimloom.analytics import queries
from tests.builders import FEB, JAN, claim, coverage, load, request, write_tables
from tests.support import assert_same_rows, values


def test_long_diagnosis_list_is_not_truncated(spark, tmp_path):
    codes = [f"D{number:03}" for number in range(150)]
    codes_by_claim = {
        "C1": codes,
        "C2": codes[60:70],
        "C3": codes[60:70],
        "C4": codes[:1],
    }
    raw_claims = [
        claim(claim_id, diagnosis=[{"code": code} for code in half])
        for claim_id, dx_codes in codes_by_claim.items()
        for half in (dx_codes[::2], dx_codes[1::2])
    ]
    tables = write_tables(tmp_path, raw_claims=load(JAN, *raw_claims))
    pairs_df = queries.diagnosis_pairs(spark, tables)

    code_counts = Counter(
        code for dx_codes in codes_by_claim.values() for code in dx_codes
    )
    pair_counts = Counter(
        pair
        for dx_codes in codes_by_claim.values()
        for pair in combinations(dx_codes, 2)
    )
    expected = [
        (
            a,
            b,
            count,
            code_counts[a],
            code_counts[b],
            count * len(codes_by_claim) / (code_counts[a] * code_counts[b]),
        )
        for (a, b), count in pair_counts.items()
    ]
    assert_same_rows(pairs_df.collect(), expected)


def test_top_percent_rounds_up_and_breaks_ties_by_member_id(spark, tmp_path):
    claims = [claim(f"C{number}", f"M{number:03}", paid=1) for number in range(201)]
    claims += [claim("more", "M200", paid=49), claim("refund", "M999", paid=-5)]
    top_df = queries.high_cost_members(
        spark, write_tables(tmp_path, raw_claims=load(JAN, *claims))
    )
    assert values(top_df, "cost_rank", "member_id", "cumulative_share_pct") == [
        (1, "M200", Decimal("20.00")),
        (2, "M000", Decimal("20.40")),
        (3, "M001", Decimal("20.80")),
    ]


def test_coverage_falls_back_to_older_period_after_newer_one_ends(spark, tmp_path):
    periods = [
        ("2025-01-01", "2025-06-30"),
        ("2025-02-01", "2025-02-28"),
        ("2025-03-01", None),
    ]
    service_dates = ["2025-02-28", "2025-03-01", "2025-07-01"]
    tables = write_tables(
        tmp_path,
        raw_coverage=load(JAN, *(coverage("M1", *period) for period in periods)),
        raw_claims=load(JAN, *(claim(day, service_date=day) for day in service_dates)),
    )
    start_dates = values(
        queries.coverage_on_date(spark, tables), "claim_id", "coverage_start"
    )
    assert start_dates == list(
        zip(service_dates, [date(2025, 2, 1), date(2025, 1, 1), None])
    )


def test_coverage_spans_merge_adjacent_periods_but_not_across_one_day_gap(
    spark, tmp_path
):
    periods = [
        ("2025-01-01", "2025-03-31"),
        ("2025-02-01", "2025-02-02"),
        ("2025-04-01", "2025-12-31"),
        ("2025-05-02", "9999-12-31"),
    ]
    early_termination = load(FEB, coverage("M1", "2025-04-01", "2025-04-30"))
    rows = (
        load(JAN, *(coverage("M1", *period) for period in periods)) + early_termination
    )
    assert values(
        queries.coverage_spans(spark, write_tables(tmp_path, raw_coverage=rows))
    ) == [
        ("M1", date(2025, 1, 1), date(2025, 4, 30), 3, None),
        ("M1", date(2025, 5, 2), date.max, 1, 1),
    ]


def test_prior_auth_approval_is_valid_for_ninety_days(spark, tmp_path):
    auth_fields = {
        "status": "approved",
        "decision_date": "2025-01-01",
        "procedure": {"code": "X"},
    }
    claim_fields = {
        "requires_prior_auth": True,
        "procedure": [{"code": "Y"}, {"code": "X"}],
    }
    service_dates = ["2024-12-31", "2025-01-01", "2025-04-01", "2025-04-02"]
    tables = write_tables(
        tmp_path,
        raw_prior_auth=load(
            JAN, request("A1", **auth_fields), request("A2", **auth_fields)
        ),
        raw_claims=load(
            JAN,
            *(claim(day, service_date=day, **claim_fields) for day in service_dates),
        ),
    )
    matches = values(
        queries.claim_authorization_match(spark, tables), "claim_id", "pa_id"
    )
    assert matches == list(zip(service_dates, [None, "A2", "A2", None]))
