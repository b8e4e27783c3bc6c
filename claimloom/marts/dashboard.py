"""Panels and KPIs for the operations dashboard."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimloom.functions.numbers import (
    count_total,
    mean,
    ratio,
    sum_money,
    sum_money_or_zero,
)
from claimloom.monitoring.runs import summarize_run_health
from claimloom.operators.frames import union_all

# Authorization mart columns shown on the dashboard.
AUTHORIZATION_PANEL_COLUMNS = (
    "line_of_business",
    "total_requests",
    "approved_count",
    "denied_count",
    "pending_count",
    "approval_rate_pct",
    "denial_rate_pct",
    "avg_decision_days",
    "avg_approved_days",
    "avg_denied_days",
    "appeal_overturn_rate_pct",
    "most_common_denial_reason",
)


def build_authorization_panel(mart_by_role: DataFrame) -> DataFrame:
    """Build the authorization panel per `role_name`, ranking lines of business by volume."""
    volume_window = Window.partitionBy("role_name").orderBy(
        F.desc("total_requests"), "line_of_business"
    )
    row_no = F.row_number().over(volume_window).alias("row_no")
    return mart_by_role.select("role_name", row_no, *AUTHORIZATION_PANEL_COLUMNS)


def summarize_authorizations(mart: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute request totals, the unweighted mean of per-line turnarounds and any `extra_aggs`."""
    return mart.agg(
        count_total("total_requests").alias("total_requests"),
        count_total("approved_count").alias("total_approved"),
        count_total("denied_count").alias("total_denied"),
        mean("avg_decision_days", 1).alias("avg_decision_days"),
        *extra_aggs,
    )


def authorization_kpis(totals: DataFrame) -> DataFrame:
    """Compute the authorization summary plus the volume-weighted mean turnaround."""
    weighted_avg = ratio("sum(decision_day_sum)", "sum(decision_day_count)", 1)
    return summarize_authorizations(
        totals, weighted_avg.alias("weighted_decision_days")
    )


def aggregate_claims(claims: DataFrame, by: str = "member_plan_type") -> DataFrame:
    """Aggregate claims into additive measures that can be rolled up, e.g. from member to plan."""
    return claims.groupBy(by).agg(
        F.count("*").alias("claims"),
        F.sum("billed_amount").alias("billed"),
        F.sum("paid_amount").alias("paid"),
        F.sum("payment_rate_pct").alias("rate_sum"),
        F.count("payment_rate_pct").alias("rate_count"),
    )


def build_plan_panel(claim_totals: DataFrame) -> DataFrame:
    """Roll up `aggregate_claims` output by plan, with the mean payment rate, ranked by volume."""
    plans = (
        claim_totals.filter("member_plan_type IS NOT NULL")
        .groupBy("member_plan_type")
        .agg(
            F.sum("claims").alias("total_claims"),
            sum_money("billed").alias("total_billed"),
            sum_money("paid").alias("total_paid"),
            ratio("sum(rate_sum)", "sum(rate_count)", 1).alias("avg_payment_rate_pct"),
        )
    )
    # An unpartitioned window is safe here because the input has only one row per plan.
    volume_window = Window.orderBy(F.desc("total_claims"), "member_plan_type")
    return plans.select(F.row_number().over(volume_window).alias("row_no"), "*")


def summarize_claims(claim_totals: DataFrame) -> DataFrame:
    """Compute the grand totals of the plan panel, excluding claims without a plan."""
    return claim_totals.filter("member_plan_type IS NOT NULL").agg(
        count_total("claims").alias("total_claims"),
        sum_money_or_zero("billed").alias("total_billed"),
        sum_money_or_zero("paid").alias("total_paid"),
    )


def build_dashboard_summary(
    run_log: DataFrame, mart: DataFrame, claim_totals: DataFrame
) -> DataFrame:
    """Combine the run health, authorization and claim KPIs into a single row."""
    renames = {
        "total_requests": "pa_requests",
        "total_approved": "pa_approved",
        "total_denied": "pa_denied",
    }
    authorizations = summarize_authorizations(mart).withColumnsRenamed(renames)
    summaries = union_all(
        [summarize_run_health(run_log), authorizations, summarize_claims(claim_totals)],
        ragged=True,
    )
    return summaries.agg(*(F.max(name).alias(name) for name in summaries.columns))
