"""The prior-authorization mart: volumes, decision rates and turnaround per line of business.

Every metric derives from additive per-request measures. The batch mart aggregates them once; the
live mart incrementally adds and retracts the same measures as requests change.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimloom.functions.numbers import percent, ratio
from claimloom.functions.periods import timestamp_ntz_literal
from claimloom.marts.members import with_line_of_business

# The statuses and urgencies of a request, and the statuses that mean a decision was made.
STATUSES = ("approved", "denied", "pending", "appealed")
URGENCIES = ("urgent", "emergent", "routine")
IS_DECIDED = "status IN ('approved', 'denied', 'appealed')"

_TURNAROUND_FILTERS = {
    "decision": IS_DECIDED,
    "approved": "status = 'approved'",
    "denied": "status = 'denied'",
}


def request_measures() -> dict[str, Column]:
    """Return the additive per-request measures by column name. Measures are never null."""
    measures = {
        "total_requests": "1",
        "appeals_overturned": "appeal_outcome = 'overturned'",
    }
    measures |= {f"{status}_count": f"status = '{status}'" for status in STATUSES}
    measures |= {f"{urgency}_count": f"urgency = '{urgency}'" for urgency in URGENCIES}
    for name, condition in _TURNAROUND_FILTERS.items():
        measures[f"{name}_day_sum"] = f"CASE WHEN {condition} THEN decision_days END"
        measures[f"{name}_day_count"] = f"{condition} AND decision_days IS NOT NULL"
    return {
        name: F.expr(f"coalesce(bigint({expr}), 0)") for name, expr in measures.items()
    }


def with_rates(totals: DataFrame) -> DataFrame:
    """Add rates and average turnaround times to the aggregated measures.

    The denominator for approval and denial rates is all requests, including pending ones.
    """
    rates = {
        "approval_rate_pct": percent("approved_count", "total_requests", 1),
        "denial_rate_pct": percent("denied_count", "total_requests", 1),
        "appeal_overturn_rate_pct": percent("appeals_overturned", "appealed_count", 1),
    }
    for name in _TURNAROUND_FILTERS:
        rates[f"avg_{name}_days"] = ratio(f"{name}_day_sum", f"{name}_day_count", 1)
    return totals.withColumns(rates)


def aggregate_by_line_of_business(requests: DataFrame, members: DataFrame) -> DataFrame:
    """Compute measure totals, rates and the most common denial reason per line of business.

    Denial reasons are free text, so they are counted with a group-by rather than in a map per line
    of business.
    """
    measures = request_measures()
    by_reason = (
        with_line_of_business(requests, members)
        .groupBy("line_of_business", "denial_reason")
        .agg(
            *(F.sum(measure).alias(name) for name, measure in measures.items()),
            F.max("submitted_date").alias("submitted_date"),
        )
    )
    top_reason = F.expr(
        "min(struct(-total_requests, denial_reason)) FILTER (WHERE denial_reason IS NOT NULL)"
    )
    totals = by_reason.groupBy("line_of_business").agg(
        *(F.sum(name).alias(name) for name in measures),
        top_reason["denial_reason"].alias("most_common_denial_reason"),
        F.max("submitted_date").alias("latest_submitted_date"),
    )
    return with_rates(totals)


def build_authorization_mart(
    requests: DataFrame, members: DataFrame, now: datetime
) -> DataFrame:
    """Build the published mart from the merged requests and members tables."""
    return aggregate_by_line_of_business(requests, members).select(
        "line_of_business",
        "total_requests",
        *(f"{status}_count" for status in STATUSES),
        "approval_rate_pct",
        "denial_rate_pct",
        *(f"avg_{name}_days" for name in _TURNAROUND_FILTERS),
        "appeals_overturned",
        "appeal_overturn_rate_pct",
        *(f"{urgency}_count" for urgency in URGENCIES),
        "most_common_denial_reason",
        "latest_submitted_date",
        timestamp_ntz_literal(now).alias("mart_refreshed_at"),
    )
