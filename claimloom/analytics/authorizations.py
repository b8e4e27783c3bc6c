"""Prior authorization reports: turnaround time, backlog and claims paid without authorization."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimloom.functions.labels import fill_unknown
from claimloom.functions.numbers import ratio
from claimloom.functions.periods import Calendar, date_literal
from claimloom.marts.authorizations import IS_DECIDED
from claimloom.marts.members import with_line_of_business
from claimloom.operators.joins import as_of_join, lookup_join
from claimloom.operators.timelines import fill_missing_days

# Number of days an approval remains valid after its decision date.
APPROVAL_VALID_DAYS = 90


def compute_turnaround_stats(requests: DataFrame, members: DataFrame) -> DataFrame:
    """Compute exact mean, median, p90 and max days to decision by line of business and urgency.

    `decision_days` has low cardinality, so the quantiles are computed from a histogram to avoid a
    large sort.
    """
    group_cols = ("line_of_business", "urgency")
    decided = requests.filter(f"{IS_DECIDED} AND decision_days IS NOT NULL")
    histogram = (
        with_line_of_business(decided, members)
        .groupBy("line_of_business", fill_unknown("urgency"), "decision_days")
        .agg(F.count("*").alias("requests"))
    )
    group_window = Window.partitionBy(*group_cols)
    cumulative = histogram.withColumns(
        {
            "so_far": F.sum("requests").over(group_window.orderBy("decision_days")),
            "in_group": F.sum("requests").over(group_window),
        }
    )

    def percentile(pct: int) -> Column:
        return F.expr(
            f"min(decision_days) FILTER (WHERE so_far * 100 >= in_group * {pct})"
        )

    return cumulative.groupBy(*group_cols).agg(
        F.sum("requests").alias("decided"),
        ratio("sum(decision_days * requests)", "sum(requests)", 1).alias("avg_days"),
        percentile(50).alias("median_days"),
        percentile(90).alias("p90_days"),
        F.max("decision_days").alias("max_days"),
    )


def compute_daily_backlog(
    requests: DataFrame, members: DataFrame, calendar: Calendar
) -> DataFrame:
    """Count submitted, decided and open requests per line of business and calendar day.

    Each request is unpivoted into a +1 submission event and a -1 decision event, and the backlog
    is their running sum. Events before the calendar starts count towards the first day's backlog.
    """
    valid_requests = requests.filter(
        "submitted_date <= coalesce(decision_date, submitted_date)"
    )
    events = with_line_of_business(valid_requests, members).selectExpr(
        "line_of_business",
        "stack(2, submitted_date, 1, decision_date, -1) AS (day, change)",
    )
    in_calendar = calendar.contains("day")
    change = F.col("change")
    not_after_end = F.col("day") <= date_literal(calendar.last_day)
    daily = (
        events.filter("day IS NOT NULL")
        .groupBy("line_of_business", calendar.nearest_day("day").alias("date_day"))
        .agg(
            F.count_if(in_calendar & (change > 0)).alias("submitted"),
            F.count_if(in_calendar & (change < 0)).alias("decided"),
            F.sum(F.when(not_after_end, change).otherwise(0)).alias("change"),
        )
    )
    running_window = Window.partitionBy("line_of_business").orderBy("date_day")
    all_days = fill_missing_days(daily, "line_of_business", "date_day", calendar)
    return all_days.withColumn(
        "open_requests", F.sum("change").over(running_window)
    ).drop("change")


def match_authorizations(
    claims: DataFrame,
    procedures: DataFrame,
    requests: DataFrame,
    valid_days: int = APPROVAL_VALID_DAYS,
) -> DataFrame:
    """Match each claim that requires authorization to its latest valid approval, if any.

    `procedures` has `claim_id` and `procedure_code` columns. For each member and procedure, only
    the latest approval as of the service date can be the best match, so an as-of join avoids
    joining each claim to all of the member's requests.
    """
    claim_cols = ("claim_id", "member_id", "service_date", "paid_amount")
    claims_requiring_auth = claims.filter("requires_prior_auth").select(*claim_cols)
    services = lookup_join(claims_requiring_auth, procedures.distinct(), ["claim_id"])
    join_keys = ["member_id", "procedure_code"]
    approvals = requests.filter("status = 'approved'").select(
        *join_keys, "decision_date", "pa_id"
    )
    candidates = as_of_join(
        services, approvals, join_keys, "service_date", F.col("decision_date")
    )
    is_valid = F.datediff("service_date", "decision_date") <= valid_days
    latest_approval = F.max(F.when(is_valid, F.struct("decision_date", "pa_id"))).alias(
        "best"
    )
    return (
        candidates.groupBy(*claim_cols)
        .agg(latest_approval)
        .selectExpr(
            *claim_cols,
            "best IS NOT NULL AS authorized",
            "best.pa_id",
            "best.decision_date",
        )
    )
