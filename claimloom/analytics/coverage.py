"""Coverage reports: enrollment periods, member-month costs and households."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimloom.functions.labels import fill_unknown
from claimloom.functions.numbers import count_total, ratio, sum_money_or_zero
from claimloom.functions.periods import Calendar, month_start
from claimloom.marts.claims import active
from claimloom.operators.changes import latest_per_key
from claimloom.operators.graphs import connected_components
from claimloom.operators.joins import covering_period_join, lookup_join
from claimloom.operators.timelines import merge_intervals
from claimloom.scratch import materialize
from claimloom.staging.merge import DELIVERY_ORDER


def get_coverage_periods(staged: DataFrame) -> DataFrame:
    """Return the latest record per member and period; the merged table keeps only one period."""
    with_start_date = staged.filter("coverage_start IS NOT NULL")
    return latest_per_key(
        with_start_date, ["member_id", "coverage_start"], DELIVERY_ORDER
    )


def join_claims_to_coverage(claims: DataFrame, periods: DataFrame) -> DataFrame:
    """Join each claim to the member's coverage period on the service date, if any."""
    claim_cols = ("claim_id", "member_id", "service_date")
    coverage_cols = ("plan_id", "plan_type", "coverage_start", "coverage_end")
    projected_periods = periods.selectExpr(
        "member_id", *coverage_cols, "status AS coverage_status"
    )
    matched = covering_period_join(
        claims.select(*claim_cols),
        materialize(projected_periods, "periods"),
        key="member_id",
        day="service_date",
        start="coverage_start",
        end="coverage_end",
    )
    is_covered = F.isnotnull("coverage_start").alias("covered")
    return matched.select(*claim_cols, is_covered, *coverage_cols, "coverage_status")


def build_enrollment_spans(periods: DataFrame) -> DataFrame:
    """Merge each member's active periods into continuous spans, with the gap days before each."""
    spans = merge_intervals(
        active(periods)
        .filter("coverage_end >= coverage_start")
        .selectExpr(
            "member_id", "coverage_start AS span_start", "coverage_end AS span_end"
        ),
        key="member_id",
        start="span_start",
        end="span_end",
        continues=lambda max_end, start: F.datediff(start, max_end) <= 1,
        periods=F.count("*"),
    )
    previous_end = F.lag("span_end").over(
        Window.partitionBy("member_id").orderBy("span_start")
    )
    return spans.withColumn("gap_days", F.datediff("span_start", previous_end) - 1)


def compute_cost_per_member_month(
    claims: DataFrame, periods: DataFrame, calendar: Calendar
) -> DataFrame:
    """Compute the paid amount per member per month (PMPM) by line of business.

    A member counts as enrolled in a month if covered on its first day.
    """
    member_month_keys = ["member_id", "month_start"]
    covered_months = (
        active(periods)
        .withColumn("month_start", F.explode(calendar.period_starts(months=1)))
        .filter("month_start BETWEEN coverage_start AND coverage_end")
        .select(*member_month_keys, "coverage_start", fill_unknown("line_of_business"))
    )
    costs = (
        active(claims)
        .filter(calendar.contains("service_date"))
        .groupBy("member_id", month_start("service_date").alias("month_start"))
        .agg(F.count("*").alias("claims"), F.sum("paid_amount").alias("paid"))
    )
    return (
        latest_per_key(covered_months, member_month_keys, ["coverage_start"])
        .join(costs, member_month_keys, "left")
        .groupBy("month_start", "line_of_business")
        .agg(
            F.count("*").alias("members"),
            count_total("claims").alias("claims"),
            sum_money_or_zero("paid").alias("total_paid"),
        )
        .withColumn("paid_per_member", ratio("total_paid", "members", 2))
    )


def assign_households(staged: DataFrame) -> DataFrame:
    """Assign households as the connected components of members that share subscriber IDs.

    Each member is linked only to the subscriber's minimum member ID (the anchor), so the edge
    count grows linearly rather than quadratically with the number of members per subscriber.
    """
    subscriptions = materialize(
        staged.select("member_id", "subscriber_id").distinct(), "subscriptions"
    )
    anchors = (
        subscriptions.filter("subscriber_id IS NOT NULL")
        .groupBy("subscriber_id")
        .agg(F.min("member_id").alias("anchor"))
    )
    with_anchor = lookup_join(subscriptions, anchors, ["subscriber_id"])
    edges = with_anchor.filter("member_id <> anchor").selectExpr(
        "member_id source", "anchor target"
    )
    members = (
        with_anchor.groupBy("member_id")
        .agg(F.expr("count_if(member_id = anchor) AS subscribers"))
        .join(
            connected_components(edges).toDF("member_id", "household"),
            "member_id",
            "left",
        )
        .withColumn("household", F.coalesce("household", "member_id"))
    )
    households = members.groupBy("household").agg(
        F.min("member_id").alias("household_id"),
        F.count("*").alias("household_size"),
        F.sum("subscribers").alias("subscribers"),
    )
    return lookup_join(members.drop("subscribers"), households, ["household"]).drop(
        "household"
    )
