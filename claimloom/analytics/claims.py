"""Claim reports: trends over time, billing and coding patterns."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimloom.functions.labels import fill_unknown
from claimloom.functions.numbers import (
    MONEY_SUM_TYPE,
    percent,
    sum_money,
    sum_money_or_zero,
)
from claimloom.functions.periods import Calendar, month_start, calendar_months_between
from claimloom.marts.claims import active
from claimloom.marts.members import with_line_of_business
from claimloom.operators.changes import latest_per_key
from claimloom.operators.joins import lookup_join
from claimloom.operators.timelines import find_change_points, fill_missing_days
from claimloom.scratch import materialize
from claimloom.staging.merge import DELIVERY_ORDER

# Date format pattern for the period label at each grain.
GRAIN_LABELS = {
    "month": "yyyy-MM",
    "quarter": "yyyy-QQQ",
    "year": "yyyy",
    "weekday": "EEE",
}

# 2^14 HyperLogLog buckets give a relative standard error of about 0.8%.
HLL_LG_CONFIG_K = 14
# The relative rank error of an approximate quantile is at most 1 / accuracy.
QUANTILE_ACCURACY = 2000
PAID_QUANTILES = {"p50_paid": 0.5, "p90_paid": 0.9, "p99_paid": 0.99}

# Code sets larger than this are split across tasks to limit skew.
CODES_PER_TASK = 256

# Claims that match on all of these columns bill the same service.
DUPLICATE_SERVICE_KEYS = ("member_id", "provider_npi", "service_date", "billed_amount")


def aggregate_claims_by_period(claims: DataFrame, calendar: Calendar) -> DataFrame:
    """Aggregate claim totals at every grain. Dates outside the calendar are labelled 'none'."""
    service_date = F.when(calendar.contains("service_date"), F.col("service_date"))
    periods = (
        F.struct(
            F.lit(grain).alias("grain"),
            F.coalesce(F.date_format(service_date, pattern), F.lit("none")).alias(
                "period_label"
            ),
        )
        for grain, pattern in GRAIN_LABELS.items()
    )
    labelled = claims.select("*", F.inline(F.array(*periods)))
    return labelled.groupBy("grain", "period_label").agg(
        F.count("*").alias("total_claims"),
        F.count_distinct("member_id").alias("members"),
        sum_money("billed_amount").alias("total_billed"),
        sum_money("paid_amount").alias("total_paid"),
    )


def compute_paid_to_date(
    claims: DataFrame, members: DataFrame, calendar: Calendar
) -> DataFrame:
    """Compute daily paid amounts per line of business, with MTD, QTD and YTD running totals."""
    daily = (
        with_line_of_business(claims.filter(calendar.contains("service_date")), members)
        .groupBy("line_of_business", F.col("service_date").alias("date_day"))
        .agg(
            F.count("*").alias("claims"),
            sum_money_or_zero("paid_amount").alias("paid_day"),
        )
    )
    all_days = fill_missing_days(daily, "line_of_business", "date_day", calendar)
    for name, period in (
        ("paid_mtd", "month"),
        ("paid_qtd", "quarter"),
        ("paid_ytd", "year"),
    ):
        period_window = Window.partitionBy(
            "line_of_business", F.trunc("date_day", period)
        )
        running_total = F.sum("paid_day").over(period_window.orderBy("date_day"))
        all_days = all_days.withColumn(name, running_total.cast(MONEY_SUM_TYPE))
    return all_days


def build_lag_triangle(claims: DataFrame, calendar: Calendar) -> DataFrame:
    """Compute cumulative paid amounts by service month and lag in months from service to load."""
    lag = F.greatest(
        calendar_months_between(F.col("service_date"), month_start("loaded_at")),
        F.lit(0),
    )
    paid_by_lag = (
        active(claims)
        .filter(calendar.contains("service_date"))
        .groupBy(
            month_start("service_date").alias("service_month"), lag.alias("lag_months")
        )
        .agg(
            F.count("*").alias("claims"),
            sum_money_or_zero("paid_amount").alias("total_paid"),
        )
    )
    month_window = Window.partitionBy("service_month")
    running_total = (
        F.sum("total_paid")
        .over(month_window.orderBy("lag_months"))
        .cast(MONEY_SUM_TYPE)
    )
    return (
        paid_by_lag.withColumns(
            {
                "cumulative_paid": running_total,
                "whole": F.sum("total_paid").over(month_window),
            }
        )
        .withColumn("completion_pct", percent("cumulative_paid", "whole", 2))
        .drop("whole")
    )


def build_adjustment_ledger(staged: DataFrame) -> DataFrame:
    """Return a ledger entry for each claim's first load and each later payment or status change."""
    latest_per_load = latest_per_key(staged, ["claim_id", "loaded_at"], DELIVERY_ORDER)
    changes = find_change_points(
        latest_per_load, "claim_id", "loaded_at", ["status", "paid_amount"]
    )
    entry_no = F.row_number().over(Window.partitionBy("claim_id").orderBy("loaded_at"))
    return changes.withColumn("entry_no", entry_no).selectExpr(
        "claim_id",
        "entry_no",
        "loaded_at",
        "previous.status AS previous_status",
        "status",
        "paid_amount",
        "coalesce(paid_amount, 0) - coalesce(previous.paid_amount, 0) AS paid_delta",
    )


def find_duplicate_claims(claims: DataFrame) -> DataFrame:
    """Return active claims that bill an already billed service, with the original claim's ID."""
    services = active(claims).select(
        "claim_id", *DUPLICATE_SERVICE_KEYS, "paid_amount", "loaded_at"
    )
    candidates = materialize(services.dropna(subset=DUPLICATE_SERVICE_KEYS), "services")
    original_id = F.min(F.struct("loaded_at", "claim_id"))["claim_id"]
    duplicate_groups = (
        candidates.groupBy(*DUPLICATE_SERVICE_KEYS)
        .agg(original_id.alias("original_claim_id"), F.count("*").alias("group_size"))
        .filter("group_size > 1")
    )
    return (
        lookup_join(candidates, duplicate_groups, DUPLICATE_SERVICE_KEYS, "inner")
        .filter("claim_id <> original_claim_id")
        .select(
            "claim_id",
            "original_claim_id",
            *DUPLICATE_SERVICE_KEYS,
            "paid_amount",
            "group_size",
        )
    )


def estimate_distinct_counts(
    claims: DataFrame, members: DataFrame, calendar: Calendar
) -> DataFrame:
    """Estimate distinct members and providers per line of business, by month, year and overall.

    HyperLogLog sketches are built once per month, then unioned for the yearly and overall counts.
    """
    monthly_sketches = (
        with_line_of_business(claims.filter(calendar.contains("service_date")), members)
        .groupBy("line_of_business", month_start("service_date").alias("month"))
        .agg(
            F.count("*").alias("claims"),
            F.hll_sketch_agg("member_id", HLL_LG_CONFIG_K).alias("members"),
            F.hll_sketch_agg("provider_npi", HLL_LG_CONFIG_K).alias("providers"),
        )
    )
    labels = [
        F.date_format("month", GRAIN_LABELS[grain]) for grain in ("month", "year")
    ]
    labelled = monthly_sketches.withColumn(
        "period_label", F.explode(F.array(*labels, F.lit("all")))
    )
    return labelled.groupBy("line_of_business", "period_label").agg(
        F.sum("claims").alias("claims"),
        F.hll_sketch_estimate(F.hll_union_agg("members")).alias("members"),
        F.hll_sketch_estimate(F.hll_union_agg("providers")).alias("providers"),
    )


def estimate_paid_quantiles(claims: DataFrame) -> DataFrame:
    """Compute paid amount min, max and approximate quantiles by claim type and place of service."""
    quantiles = F.percentile_approx(
        "paid_amount", list(PAID_QUANTILES.values()), QUANTILE_ACCURACY
    )
    paid_claims = active(claims).filter("paid_amount IS NOT NULL")
    return paid_claims.groupBy(
        fill_unknown("claim_type"), fill_unknown("place_of_service")
    ).agg(
        F.count("*").alias("claims"),
        F.min("paid_amount").alias("min_paid"),
        *(quantiles[index].alias(name) for index, name in enumerate(PAID_QUANTILES)),
        F.max("paid_amount").alias("max_paid"),
    )


def compute_code_cooccurrence(coded_claims: DataFrame) -> DataFrame:
    """Compute the claim count and lift for each code pair, from rows of `claim_id` and `codes`.

    To avoid a self-join, claims are counted per distinct code set. Each set's pairs feed directly
    into a partial aggregate, so pairs are not shuffled once per claim.
    """
    code_sets = (
        coded_claims.select("claim_id", F.explode("codes").alias("code"))
        .groupBy("claim_id")
        .agg(F.sort_array(F.collect_set("code")).alias("codes"))
        .groupBy("codes")
        .agg(F.count("*").alias("claims"))
    )
    set_counts = materialize(code_sets, "code-sets")
    code_counts = (
        set_counts.withColumn("code", F.explode("codes"))
        .groupBy("code")
        .agg(F.sum("claims"))
    )
    coded_claim_count = set_counts.agg(F.sum("claims")).scalar()
    pairs = (
        _explode_code_pairs(set_counts)
        .groupBy("code_a", "code_b")
        .agg(F.sum("claims").alias("pair_claims"))
    )
    for side in "ab":
        pairs = lookup_join(
            pairs, code_counts.toDF(f"code_{side}", f"claims_{side}"), [f"code_{side}"]
        )
    return pairs.withColumn(
        "lift", F.expr("pair_claims / claims_a / claims_b") * coded_claim_count
    )


def _explode_code_pairs(code_sets: DataFrame) -> DataFrame:
    """Explode each sorted code set into all of its pairs, splitting large sets across tasks."""
    chunk_starts = F.expr(f"explode(sequence(1, size(codes), {CODES_PER_TASK}))")
    chunk_codes = F.posexplode(F.slice("codes", "start", CODES_PER_TASK)).alias(
        "offset", "code_a"
    )
    return (
        code_sets.withColumn("start", chunk_starts)
        .repartition("codes", "start")
        .select("*", chunk_codes)
        .withColumn(
            "code_b", F.expr("explode(slice(codes, start + offset + 1, size(codes)))")
        )
    )
