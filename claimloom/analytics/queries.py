"""Analytics queries on claims, members, coverage, providers and authorizations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimloom.analytics import authorizations, claims, coverage, members, providers
from claimloom.dataset import Dataset
from claimloom.defaults import CALENDAR
from claimloom.feeds import (
    CLAIM_PAYMENTS,
    CLAIM_SERVICES,
    CLAIMS,
    COVERAGE,
    PATIENTS,
    PRIOR_AUTH,
)
from claimloom.functions.periods import Calendar
from claimloom.scratch import materialize
from claimloom.staging.merge import merge
from claimloom.staging.typed import stage_with_codes


def claims_by_period(
    spark: SparkSession, data_dir: str, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Aggregate claims, members and amounts at four grains: month, quarter, year and weekday.

    Each claim counts once per grain, under 'none' if its service date is not in the calendar.
    """
    return claims.aggregate_claims_by_period(
        Dataset(spark, data_dir).merged(CLAIM_PAYMENTS), calendar
    )


def claims_period_to_date(
    spark: SparkSession, data_dir: str, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Compute daily month-, quarter- and year-to-date payments per line of business.

    Returns one row per line of business and calendar day, including days without claims.
    """
    data = Dataset(spark, data_dir)
    return claims.compute_paid_to_date(
        data.merged(CLAIM_PAYMENTS), data.merged(PATIENTS), calendar
    )


def claim_lag_triangle(
    spark: SparkSession, data_dir: str, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Build a lag triangle of cumulative payments by service month and reporting lag.

    Actuaries use the pattern of complete months to estimate what is outstanding for recent ones.
    """
    return claims.build_lag_triangle(
        Dataset(spark, data_dir).merged(CLAIM_PAYMENTS), calendar
    )


def claim_adjustment_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a ledger of each claim's first load and every later payment or status change.

    A claim's deltas sum to its current paid amount.
    """
    return claims.build_adjustment_ledger(Dataset(spark, data_dir).staged(CLAIMS))


def duplicate_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate active claims with the same member, provider, service date and billed amount.

    These have distinct claim IDs, so the merge does not deduplicate them. Returns one row per
    duplicate, with the original claim's ID.
    """
    return claims.find_duplicate_claims(Dataset(spark, data_dir).merged(CLAIM_PAYMENTS))


def diagnosis_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the claims on which each pair of diagnoses co-occurs.

    A lift above 1 means the pair co-occurs more often than expected if the two were independent.
    """
    raw = Dataset(spark, data_dir).raw(CLAIMS)
    return claims.compute_code_cooccurrence(stage_with_codes(raw, CLAIMS, "diagnosis"))


def approx_active_members(
    spark: SparkSession, data_dir: str, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Estimate the distinct members and providers with claims in each line of business.

    Returns one row per line of business and period (month, year or 'all'). Estimates are typically
    within 1%.
    """
    data = Dataset(spark, data_dir)
    return claims.estimate_distinct_counts(
        data.merged(CLAIM_SERVICES), data.merged(PATIENTS), calendar
    )


def approx_paid_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate paid amount quantiles by claim type and place of service.

    Counts, minima and maxima are exact.
    """
    return claims.estimate_paid_quantiles(
        Dataset(spark, data_dir).merged(CLAIM_PAYMENTS)
    )


def members_as_of(
    spark: SparkSession, data_dir: str, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Count each quarter's members per line of business, from member history.

    A member who switches lines counts in both during the quarter, but in only one at quarter end.
    """
    return members.compute_quarterly_membership(
        Dataset(spark, data_dir).member_history(), calendar
    )


def plan_attribution_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate claims by the member's plan on the service date and their current plan.

    Rows where the two differ show spend that the claim fact table attributes to the wrong plan.
    """
    data = Dataset(spark, data_dir)
    return members.summarize_plan_changes(
        data.merged(CLAIM_PAYMENTS), data.member_history()
    )


def high_cost_members(
    spark: SparkSession, data_dir: str, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Rank each year's top 1% of members by paid amount.

    The cumulative share shows how concentrated the spend is, for care management to act on.
    """
    return members.rank_high_cost_members(
        Dataset(spark, data_dir).merged(CLAIM_PAYMENTS), calendar
    )


def coverage_on_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each claim against the member's full coverage history.

    Returns one row per claim. `covered` is false if no period contains the service date.
    """
    data = Dataset(spark, data_dir)
    return coverage.join_claims_to_coverage(
        data.merged(CLAIM_SERVICES), _load_coverage_periods(data)
    )


def coverage_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each member's overlapping or adjacent active periods into continuous spans.

    `gap_days` is the coverage gap before a span, as needed for continuous-enrollment rules.
    """
    return coverage.build_enrollment_spans(
        _load_coverage_periods(Dataset(spark, data_dir))
    )


def member_month_costs(
    spark: SparkSession, data_dir: str, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Compute the per-member-per-month (PMPM) cost for each line of business.

    Dividing payments by enrolled members makes lines of business of different sizes comparable.
    """
    data = Dataset(spark, data_dir)
    periods = _load_coverage_periods(data)
    return coverage.compute_cost_per_member_month(
        data.merged(CLAIM_PAYMENTS), periods, calendar
    )


def household_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group members into households, linking them transitively by shared subscriber IDs.

    Returns one row per member. The household ID is the minimum member ID in the household.
    """
    return coverage.assign_households(Dataset(spark, data_dir).staged(COVERAGE))


def pa_turnaround(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quantiles of days to decision, by line of business and urgency.

    Deadlines apply to every request, so the tail matters more than the mean.
    """
    data = Dataset(spark, data_dir)
    return authorizations.compute_turnaround_stats(
        data.merged(PRIOR_AUTH), data.merged(PATIENTS)
    )


def pa_backlog(
    spark: SparkSession, data_dir: str, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Count submitted, decided and open requests per line of business and day."""
    data = Dataset(spark, data_dir)
    return authorizations.compute_daily_backlog(
        data.merged(PRIOR_AUTH), data.merged(PATIENTS), calendar
    )


def claim_authorization_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each claim that requires prior authorization to an approval.

    The approval must be for the same member and one of the claim's procedures, and at most 90 days
    old on the service date. Returns one row per claim, with `authorized` false if none matches.
    """
    data = Dataset(spark, data_dir)
    staged = materialize(
        stage_with_codes(data.raw(CLAIMS), CLAIMS, "procedure"), "claims"
    )
    procedures = staged.select("claim_id", F.explode("codes").alias("procedure_code"))
    requests = data.merged(PRIOR_AUTH)
    return authorizations.match_authorizations(
        merge(staged, CLAIMS), procedures, requests
    )


def provider_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each provider's claims, payments and denied requests.

    Providers are ranked by paid amount within their specialty.
    """
    data = Dataset(spark, data_dir)
    staged, current_providers = data.claims_and_providers()
    return providers.scorecard(
        current_providers, merge(staged, CLAIMS), data.merged(PRIOR_AUTH)
    )


def provider_referral_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score providers by PageRank over primary care referrals inferred from claims.

    A high score indicates a provider that is critical to the network.
    """
    data = Dataset(spark, data_dir)
    return providers.compute_referral_pagerank(
        data.merged(CLAIM_SERVICES), data.merged(PATIENTS)
    )


def _load_coverage_periods(data: Dataset) -> DataFrame:
    return coverage.get_coverage_periods(data.staged(COVERAGE))
