"""Member reports: point-in-time membership and costs."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimloom.functions.labels import fill_unknown
from claimloom.functions.numbers import (
    count_total,
    percent,
    sum_money,
    sum_money_or_zero,
)
from claimloom.functions.periods import Calendar
from claimloom.marts.claims import active
from claimloom.marts.members import with_member_as_of
from claimloom.operators.ranking import with_running_totals


def compute_quarterly_membership(history: DataFrame, calendar: Calendar) -> DataFrame:
    """Count members per line of business during each quarter and at quarter end."""
    quarter_start = F.col("quarter_start").cast("timestamp_ntz")
    quarter_end = F.add_months("quarter_start", 3).cast("timestamp_ntz")
    is_current = F.isnull("valid_to")
    return (
        history.withColumn("quarter_start", F.explode(calendar.period_starts(months=3)))
        .filter(
            (F.col("valid_from") < quarter_end)
            & (is_current | (F.col("valid_to") > quarter_start))
        )
        .groupBy("quarter_start", fill_unknown("line_of_business"), "member_id")
        .agg(F.bool_or(is_current | (F.col("valid_to") >= quarter_end)).alias("stayed"))
        .groupBy("quarter_start", "line_of_business")
        .agg(
            F.count("*").alias("members_during"),
            F.count_if("stayed").alias("members_at_end"),
        )
    )


def summarize_plan_changes(claims: DataFrame, history: DataFrame) -> DataFrame:
    """Aggregate claims by the member's plan on the service date and their current plan."""
    latest_first_window = Window.partitionBy("member_id").orderBy(F.desc("valid_from"))
    plans = history.withColumns(
        {
            "plan_at_service": F.col("plan_type"),
            "current_plan": F.first("plan_type").over(latest_first_window),
        }
    )
    return (
        with_member_as_of(
            claims, plans, "service_date", "plan_at_service", "current_plan"
        )
        .filter("valid_from IS NOT NULL")
        .groupBy(fill_unknown("plan_at_service"), fill_unknown("current_plan"))
        .agg(
            F.count("*").alias("claims"),
            F.count_distinct("member_id").alias("members"),
            sum_money_or_zero("paid_amount").alias("total_paid"),
        )
    )


def rank_high_cost_members(
    claims: DataFrame, calendar: Calendar, top_percent: int = 1
) -> DataFrame:
    """Rank each year's top `top_percent`% of members by paid amount, with cumulative cost share."""
    yearly_costs = (
        active(claims)
        .filter(calendar.contains("service_date"))
        .groupBy(F.year("service_date").alias("service_year"), "member_id")
        .agg(F.count("*").alias("claims"), sum_money("paid_amount").alias("total_paid"))
        .filter("total_paid > 0")
        .withColumn("members", F.lit(1))
    )
    cost_order = [F.desc("total_paid"), F.asc("member_id")]
    ranked = with_running_totals(
        yearly_costs, "service_year", cost_order, ["members", "total_paid"]
    )
    zero_based_rank = F.col("running_members") - 1
    return ranked.filter(
        zero_based_rank * 100 < F.col("overall_members") * top_percent
    ).select(
        "service_year",
        F.col("running_members").alias("cost_rank"),
        "member_id",
        "claims",
        "total_paid",
        percent("running_total_paid", "overall_total_paid", 2).alias(
            "cumulative_share_pct"
        ),
    )


def aggregate_claims_by_zip(
    members: DataFrame, claims: DataFrame, *group_cols: str
) -> DataFrame:
    """Aggregate members and their claims by zip code and any extra `group_cols` from `members`."""
    member_totals = claims.groupBy("member_id").agg(
        F.count("*").alias("claims"), F.sum("paid_amount").alias("paid")
    )
    by_zip = members.join(member_totals, "member_id", "left").groupBy(
        *group_cols, "zip_code"
    )
    return by_zip.agg(
        F.count("*").alias("members"),
        F.count("dob").alias("members_with_dob"),
        count_total("claims").alias("claims"),
        sum_money_or_zero("paid").alias("total_paid"),
    )
