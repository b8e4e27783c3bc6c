"""Test reports against hand-computed results for boundary values, ties and nulls."""

from datetime import date, datetime
from decimal import Decimal
from typing import NamedTuple

import pytest

from claimloom.catalog import discover_queries
from tests.builders import (
    APR,
    FEB,
    JAN,
    MAR,
    claim,
    coverage,
    load,
    patient,
    request,
    write_tables,
)
from tests.support import assert_same_rows, run_in_parallel

AUG = datetime(2025, 8, 1)
JAN_1, JAN_15, FEB_1, MAR_1 = (
    date(2025, *month_day) for month_day in [(1, 1), (1, 15), (2, 1), (3, 1)]
)


class Example(NamedTuple):
    tables: dict[str, list]
    expected: list[tuple]
    where: str = "true"


def make_claim_with_service_date(
    claim_id: str, service_date: str | None, **overrides
) -> dict:
    return claim(claim_id, service_date=service_date, **overrides)


def make_claim_with_provider(
    claim_id: str | None, npi: object, name: str | None = "N", **overrides
) -> dict:
    return claim(
        claim_id, provider={"npi": npi, "name": name, "specialty": "S"}, **overrides
    )


def make_log_row(
    log_id: int, logged_at: datetime, step: str | None, status: str | None, *counts
) -> tuple:
    return (
        log_id,
        logged_at,
        step,
        None,
        *(counts or (None, None)),
        status,
        None,
        None,
        None,
    )


EXAMPLES = {
    "claims_by_period": Example(
        {
            "raw_claims": load(
                JAN,
                make_claim_with_service_date("C1", "2024-03-31"),
                make_claim_with_service_date("C2", "2024-04-01", paid=None),
                make_claim_with_service_date("C3", "2026-01-01", member_id="M2"),
                make_claim_with_service_date("C4", None),
            )
        },
        [
            *(
                (grain, "none", 2, 2, 200, 120)
                for grain in ("month", "quarter", "year", "weekday")
            ),
            ("month", "2024-03", 1, 1, 100, 60),
            ("month", "2024-04", 1, 1, 100, None),
            ("quarter", "2024-Q1", 1, 1, 100, 60),
            ("quarter", "2024-Q2", 1, 1, 100, None),
            ("weekday", "Sun", 1, 1, 100, 60),
            ("weekday", "Mon", 1, 1, 100, None),
            ("year", "2024", 2, 1, 200, 60),
        ],
    ),
    "claims_period_to_date": Example(
        {
            "raw_claims": load(
                JAN,
                make_claim_with_service_date("C1", "2024-09-30", paid=1),
                make_claim_with_service_date("C2", "2024-10-01", paid=10),
                make_claim_with_service_date("C3", "2024-12-31", paid=100),
                make_claim_with_service_date("C4", "2024-12-31", paid=None),
                make_claim_with_service_date("C5", "2023-12-31"),
            )
        },
        [
            ("Unknown", date(2024, 1, 1), 0, 0, 0, 0, 0),
            ("Unknown", date(2024, 12, 31), 2, 100, 100, 110, 111),
            ("Unknown", JAN_1, 0, 0, 0, 0, 0),
        ],
        "date_day IN ('2024-01-01', '2024-12-31', '2025-01-01')",
    ),
    "claim_lag_triangle": Example(
        {
            "raw_claims": load(
                JAN,
                make_claim_with_service_date("C1", "2025-02-28", paid=9),
                make_claim_with_service_date("C3", "2025-01-01"),
            )
            + load(
                MAR,
                make_claim_with_service_date("C1", "2025-02-28", paid=1),
                make_claim_with_service_date("C2", "2025-02-28", paid=2),
            )
            + load(
                MAR,
                make_claim_with_service_date("C3", "2025-01-01", paid=None),
                claim("C4", status="cancelled"),
            )
        },
        [
            (JAN_1, 0, 1, 0, 0, None),
            (FEB_1, 0, 1, 1, 1, Decimal("33.33")),
            (FEB_1, 1, 1, 2, 3, 100),
        ],
    ),
    "claim_adjustment_ledger": Example(
        {
            "raw_claims": load(JAN, claim(paid=50), claim(paid=60))
            + load(FEB, claim(paid=60, billed=5))
            + load(MAR, claim(paid=None))
            + load(APR, claim(paid=None, status="Active"))
        },
        [
            ("C1", 1, JAN, None, "active", 60, 60),
            ("C1", 2, MAR, "active", "active", None, -60),
            ("C1", 3, APR, "active", "Active", None, 0),
        ],
    ),
    "duplicate_billing": Example(
        {
            "raw_claims": load(
                JAN, claim("C3"), claim("C2"), claim("C0", status="cancelled")
            )
            + load(FEB, claim("C1", paid=1), claim("C2"))
            + load(FEB, claim("N1", billed=None), claim("N2", billed=None))
        },
        [
            ("C1", "C2", "M1", "P1", JAN_15, 100, 1, 3),
            ("C3", "C2", "M1", "P1", JAN_15, 100, 60, 3),
        ],
    ),
    "members_as_of": Example(
        {
            "raw_patients": load(datetime(2025, 7, 1), patient(), patient("M2"))
            + load(AUG, patient("M2", line=None))
            + load(datetime(2025, 10, 1), patient(line=None))
        },
        [
            (date(2025, 7, 1), "Gold", 2, 1),
            (date(2025, 7, 1), "Unknown", 1, 1),
            (date(2025, 10, 1), "Unknown", 2, 2),
        ],
    ),
    "plan_attribution_shift": Example(
        {
            "raw_patients": load(JAN, patient(plan="A"))
            + load(FEB, patient(plan=None)),
            "raw_claims": load(
                JAN,
                make_claim_with_service_date("C1", "2020-01-01"),
                make_claim_with_service_date("C2", "2025-02-01"),
                make_claim_with_service_date("C3", "2025-02-02", paid=None),
                make_claim_with_service_date("C4", None),
                claim("C5", "stranger"),
            ),
        },
        [("A", "Unknown", 2, 1, 120), ("Unknown", "Unknown", 1, 1, 0)],
    ),
    "member_month_costs": Example(
        {
            "raw_coverage": load(
                JAN,
                coverage("M1", "2025-01-01", "2025-03-01", line_of_business="Gold"),
                coverage("M1", "2025-01-02", "2025-02-01"),
                coverage("M2", "2025-01-01", "2025-01-31", line_of_business="Gold"),
                coverage("M3", status="cancelled"),
            ),
            "raw_claims": load(
                JAN, claim(paid=0.05), claim("C2", "M2", service_date="2025-02-01")
            ),
        },
        [
            (JAN_1, "Gold", 2, 1, Decimal("0.05"), Decimal("0.03")),
            (FEB_1, "Unknown", 1, 0, 0, 0),
            (MAR_1, "Gold", 1, 0, 0, 0),
        ],
    ),
    "pa_turnaround": Example(
        {
            "raw_prior_auth": load(
                JAN,
                *(
                    request(f"A{index}", status="denied", decision_days=days)
                    for index, days in enumerate([-3, 1, 1, 2, 4, 6, 7, 8, 9, 30])
                ),
                request("B1", decision_days=99),
                request("B2", status="approved"),
            )
        },
        [("Unknown", "Unknown", 10, Decimal("6.5"), 4, 9, 30)],
    ),
    "pa_backlog": Example(
        {
            "raw_prior_auth": load(
                JAN,
                request("A1", submitted_date="2023-12-01", decision_date="2024-01-02"),
                request("A2", submitted_date="2024-01-02", decision_date="2024-01-02"),
                request("A3", submitted_date="2024-01-03"),
                request("A4", submitted_date="2024-01-03", decision_date="2024-01-01"),
                request("A5", submitted_date="2023-01-01", decision_date="2023-12-31"),
            )
        },
        [
            ("Unknown", date(2024, 1, 1), 0, 0, 1),
            ("Unknown", date(2024, 1, 2), 1, 2, 0),
            ("Unknown", date(2024, 1, 3), 1, 0, 1),
            ("Unknown", date(2025, 12, 31), 0, 0, 1),
        ],
        "date_day NOT BETWEEN '2024-01-04' AND '2025-12-30'",
    ),
    "provider_scorecard": Example(
        {
            "raw_claims": load(
                JAN,
                make_claim_with_provider("C1", "P1", paid=20),
                make_claim_with_provider("C2", "P1", paid=40),
                make_claim_with_provider("C3", "P2"),
                make_claim_with_provider("C4", "P3", status="cancelled"),
            ),
            "raw_prior_auth": load(
                JAN,
                *(request(f"A{index}", requesting_npi="P1") for index in range(15)),
                request("D1", requesting_npi="P1", status="denied"),
                request("D2", requesting_npi="P9", status="denied"),
            ),
        },
        [
            ("P1", "N", "S", 2, 1, 200, 60, 16, 1, Decimal("6.3"), 1),
            ("P2", "N", "S", 1, 1, 100, 60, 0, 0, None, 1),
            ("P3", "N", "S", 0, 0, 0, 0, 0, 0, None, 3),
        ],
    ),
    "dim_provider": Example(
        {
            "raw_claims": load(
                JAN,
                make_claim_with_provider("C1", 7, "z"),
                make_claim_with_provider("C2", None),
            )
            + load(
                FEB,
                make_claim_with_provider(None, "7", "a"),
                make_claim_with_provider("C1", 7, "B"),
            )
            + load(FEB, make_claim_with_provider("C1", 7, None))
        },
        [("7", name, "S", name == "a") for name in ("z", "a", "B", None)],
    ),
    "dim_provider_registry": Example(
        {
            "raw_claims": load(
                JAN,
                make_claim_with_provider("C1", "P1"),
                make_claim_with_provider("C2", "P2"),
            ),
            "raw_providers": load(JAN, {"npi": "P1", "name": "Old"}, {"name": "Nobody"})
            + load(
                FEB,
                {
                    "npi": "P1",
                    "taxonomies": [{"desc": "X"}, {"desc": "Y", "primary": True}],
                },
                {
                    "npi": "P3",
                    "name": "New",
                    "address": {"state": "QA", "postalCode": "01234"},
                },
            ),
        },
        [
            ("P1", "N", "Y", None, None, True, True),
            ("P2", "N", "S", None, None, True, False),
            ("P3", "New", None, "QA", "01234", False, True),
        ],
    ),
    "dim_diagnosis": Example(
        {
            "raw_claims": load(
                JAN,
                claim(
                    diagnosis=[
                        {"code": "A", "display": "b"},
                        {"code": "A"},
                        {"code": "null"},
                    ]
                ),
                claim(None, diagnosis=[{"code": "A", "display": "C"}, {"code": "a"}]),
            )
        },
        [("A", "C", 2, 3), ("a", None, 0, 1)],
    ),
    "diagnosis_spend_mart": Example(
        {
            "raw_claims": load(
                JAN, claim("C1"), claim("C2", diagnosis=["odd"], paid=None)
            )
            + load(JAN, claim("C3", diagnosis=[{"code": "B", "display": "z"}, 7]))
            + load(
                AUG,
                claim("C1", diagnosis=[{"code": "A"}, {"code": "B"}, {"code": "A"}]),
            )
            + load(
                AUG,
                claim("C3", paid=5),
                claim(None, diagnosis=[{"code": "B", "display": "y"}]),
            )
        },
        [
            ("Unknown", "A", None, 1, 1, 60, 1, 60),
            ("Unknown", "B", "y", 2, 1, 65, 0, 0),
            ("Unknown", None, None, 1, 1, 0, 0, 0),
        ],
    ),
    "failed_runs": Example(
        {
            "run_log": [
                make_log_row(1, JAN, "a", "FAILED"),
                make_log_row(2, JAN, "a", "SUCCESS"),
                make_log_row(3, MAR, "a", "SUCCESS"),
                make_log_row(4, FEB, "a", "SUCCESS"),
                make_log_row(5, APR, "a", "failed"),
                make_log_row(6, JAN, None, "FAILED"),
                make_log_row(7, FEB, None, "SUCCESS"),
            ]
        },
        [(1, JAN, "a", None, None, FEB), (6, JAN, None, None, None, None)],
    ),
    "run_history": Example(
        {
            "run_log": [
                make_log_row(1, JAN, "a", "SUCCESS", 799, None),
                make_log_row(2, datetime(2025, 1, 31, 23, 59), "a", "FAILED", None, 1),
                make_log_row(3, JAN, "a", "success"),
                make_log_row(4, FEB, None, "SKIPPED"),
            ]
        },
        [
            ("a", JAN_1, 3, 1, 1, 0, 799, 1, Decimal("0.13"), JAN),
            (None, FEB_1, 1, 0, 0, 1, 0, 0, None, None),
        ],
    ),
    "null_sentinels": Example(
        {
            "raw_claims": load(
                JAN,
                *(
                    claim(paid=raw_value, status=raw_value)
                    for raw_value in (None, "", "NULL", "Null", " ", "1")
                ),
                None,
            )
        },
        [("claims", "paid_amount", 2, 2, 2, 1), ("claims", "status", 2, 2, 0, 3)],
        "feed = 'claims' AND field_name IN ('paid_amount', 'status')",
    ),
    "dq_orphan_members": Example(
        {
            "raw_patients": load(JAN, patient()),
            "raw_claims": load(
                JAN, claim("C1", "gone"), claim("C2", "m1"), claim("C2", "m1")
            )
            + load(FEB, claim("C1")),
            "raw_coverage": load(JAN, coverage("M1 ")),
            "raw_prior_auth": load(JAN, request("A1", "M1 ")),
        },
        [("m1", 1, 0, False, 60), ("M1 ", 0, 1, True, 0)],
    ),
    "fct_cursor_gaps": Example(
        {
            "raw_claims": load(JAN, claim("C1"), claim("C2"))
            + load(
                AUG,
                claim("C1"),
                claim("C2", paid=None),
                claim("C3"),
                make_claim_with_service_date("C4", None),
            )
            + load(AUG, make_claim_with_service_date("C5", "2025-01-16"))
        },
        [
            ("C2", "stale", JAN_15, 60, None, -60),
            ("C3", "missing", JAN_15, None, 60, 60),
            ("C4", "missing", None, None, 60, 60),
        ],
    ),
    "layer_row_counts": Example(
        {
            "raw_claims": load(
                JAN, claim(), claim(), claim(paid=1), claim("C2", ""), None, None
            )
        },
        [
            ("claims", 6, 1, 3, 2),
            *((feed, 0, 0, 0, 0) for feed in ("patients", "coverage", "prior_auth")),
        ],
    ),
    "governed_claims_by_area": Example(
        {
            "raw_patients": load(
                JAN,
                patient(),
                patient("M2", zip_code="01299"),
                patient("M3", line="gold"),
            ),
            "raw_claims": load(
                JAN, claim(), claim("C2", "M3"), claim("C3", "stranger")
            ),
            "role_lob_mapping": [("community_analyst", "Gold")] * 2,
        },
        [
            ("engineer", "01234", 2, 2, 2, 120),
            ("engineer", "01299", 1, 1, 0, 0),
            ("community_analyst", "012**", 2, 0, 1, 60),
        ],
    ),
}


@pytest.fixture(scope="module")
def example_rows(request, spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("examples")

    def run_example(name: str) -> list:
        (root / name).mkdir()
        tables = write_tables(root / name, **EXAMPLES[name].tables)
        return (
            discover_queries()[name](spark, tables)
            .filter(EXAMPLES[name].where)
            .collect()
        )

    yield from run_in_parallel(request, run_example)


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_returns_expected_rows(request, example_rows, name):
    assert_same_rows(example_rows[request.node].result(), EXAMPLES[name].expected)
