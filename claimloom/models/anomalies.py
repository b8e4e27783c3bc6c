"""Detect providers whose billing is anomalous for their specialty.

Each provider is compared with all other providers in its specialty (leave-one-out), so a
high-volume provider does not skew its own baseline. Differences are measured in standard errors, as
in a funnel plot, so small samples do not produce extreme scores. To allow for legitimate variation
between providers, scores are scaled down using the specialty's interquartile range (IQR), which is
robust to outliers.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimloom.analytics.claims import build_adjustment_ledger
from claimloom.feeds import CLAIMS
from claimloom.functions.labels import fill_unknown
from claimloom.functions.numbers import count_where, sum_money_or_zero
from claimloom.operators.joins import lookup_join
from claimloom.scratch import materialize
from claimloom.staging.merge import merge

FLAG_SCORE_THRESHOLD = 3.0
MIN_CLAIMS_TO_FLAG = 10

# Interquartile range of the standard normal distribution.
_NORMAL_IQR = 1.349
_PEER_SUM_COLUMNS = (
    "claims",
    "adjusted_claims",
    "overpaid_claims",
    "bills",
    "log_sum",
    "log_squares",
)


def detect_billing_anomalies(
    staged_df: DataFrame,
    providers_df: DataFrame,
    score_threshold: float = FLAG_SCORE_THRESHOLD,
    min_claims: int = MIN_CLAIMS_TO_FLAG,
) -> DataFrame:
    """Return metrics, three anomaly scores and flag `reasons` for each provider with claims.

    A positive score means higher bills, more adjusted claims or more overpaid claims than the
    provider's peers. A provider without peers scores 0. `staged_df` is scanned twice.
    """
    provider_stats_df = materialize(
        _aggregate_provider_stats(staged_df, providers_df), "billing-profiles"
    )
    specialty_stats_df = provider_stats_df.groupBy("provider_specialty").agg(
        (F.count("*") - 1).alias("peers"),
        *(F.sum(name).alias(f"all_{name}") for name in _PEER_SUM_COLUMNS),
    )
    raw_scores = {
        "billing_score": _log_bill_score(),
        "adjustment_score": _rate_score("adjusted_claims"),
        "overpayment_score": _rate_score("overpaid_claims"),
    }
    raw_scores_df = lookup_join(
        provider_stats_df, specialty_stats_df, ["provider_specialty"]
    ).withColumns(raw_scores)
    scored_df = _scale_by_specialty(raw_scores_df, list(raw_scores))

    reasons = (
        F.when(F.col(name) >= score_threshold, name.removesuffix("_score"))
        for name in raw_scores
    )
    max_score = F.greatest(*raw_scores)
    is_flagged = (max_score >= score_threshold) & (F.col("claims") >= min_claims)
    return scored_df.select(
        "provider_npi",
        "provider_name",
        "provider_specialty",
        "peers",
        "claims",
        "total_billed",
        "adjusted_claims",
        "overpaid_claims",
        "overpaid_amount",
        *raw_scores,
        max_score.alias("anomaly_score"),
        is_flagged.alias("flagged"),
        F.when(is_flagged, F.concat_ws(",", *reasons)).alias("reasons"),
    )


def _aggregate_provider_stats(
    staged_df: DataFrame, providers_df: DataFrame
) -> DataFrame:
    """Aggregate claims per provider. Billed amounts are log-transformed as they are heavy-tailed."""
    adjusted_df = (
        build_adjustment_ledger(staged_df)
        .filter("entry_no = 2")
        .select("claim_id", "entry_no")
    )
    log_bill = F.log("billed_amount")
    provider_lookup_df = providers_df.select(
        "provider_npi", "provider_name", fill_unknown("provider_specialty")
    )
    return (
        merge(staged_df, CLAIMS)
        .join(adjusted_df, "claim_id", "left")
        .groupBy("provider_npi")
        .agg(
            F.count("*").alias("claims"),
            sum_money_or_zero("billed_amount").alias("total_billed"),
            F.count("entry_no").alias("adjusted_claims"),
            count_where("paid_amount > billed_amount").alias("overpaid_claims"),
            sum_money_or_zero("greatest(paid_amount - billed_amount, 0)").alias(
                "overpaid_amount"
            ),
            F.count(log_bill).alias("bills"),
            F.sum(log_bill).alias("log_sum"),
            F.sum(log_bill * log_bill).alias("log_squares"),
        )
        .join(provider_lookup_df, "provider_npi")
    )


def _peer_total(name: str) -> Column:
    return F.col(f"all_{name}") - F.col(name)


def _standard_error(variance: Column, count_col: str) -> Column:
    """Return the standard error of the difference between the provider mean and the peer mean."""
    return F.sqrt(
        F.try_divide(variance, F.col(count_col))
        + F.try_divide(variance, _peer_total(count_col))
    )


def _log_bill_score() -> Column:
    peer_mean = F.try_divide(_peer_total("log_sum"), _peer_total("bills"))
    peer_variance = (
        F.try_divide(_peer_total("log_squares"), _peer_total("bills"))
        - peer_mean * peer_mean
    )
    # Peers billing a fixed price have zero variance; a 1% standard deviation floor keeps the score finite.
    variance = F.greatest(peer_variance, F.lit(0.01**2))
    return (F.try_divide("log_sum", "bills") - peer_mean) / _standard_error(
        variance, "bills"
    )


def _rate_score(event_count_col: str) -> Column:
    """Score a rate against peers. The arcsine transform stabilizes variance at 1/4 per claim."""
    provider_arcsine = F.asin(F.sqrt(F.col(event_count_col) / F.col("claims")))
    peer_arcsine = F.asin(
        F.sqrt(F.try_divide(_peer_total(event_count_col), _peer_total("claims")))
    )
    return (provider_arcsine - peer_arcsine) / _standard_error(F.lit(0.25), "claims")


def _scale_by_specialty(df: DataFrame, score_cols: list[str]) -> DataFrame:
    def estimate_spread(score_col: str) -> Column:
        quartiles = F.percentile_approx(score_col, [0.25, 0.75])
        robust_stddev = (quartiles[1] - quartiles[0]) / _NORMAL_IQR
        return F.greatest(robust_stddev, F.lit(1.0)).alias(f"{score_col}_spread")

    def scale_score(score_col: str) -> Column:
        return F.expr(f"round(coalesce({score_col} / {score_col}_spread, 0), 3)")

    spreads_df = df.groupBy("provider_specialty").agg(*map(estimate_spread, score_cols))
    joined_df = lookup_join(df, spreads_df, ["provider_specialty"])
    return joined_df.withColumns(
        {score_col: scale_score(score_col) for score_col in score_cols}
    )
