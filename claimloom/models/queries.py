"""Model queries for denial prediction, cost forecasting and billing anomaly detection."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimloom.dataset import Dataset
from claimloom.defaults import CUTOFF
from claimloom.feeds import CLAIM_PAYMENTS, PATIENTS, PRIOR_AUTH
from claimloom.functions.periods import date_literal
from claimloom.models.anomalies import detect_billing_anomalies
from claimloom.models.costs import forecast_costs
from claimloom.models.denials import FEATURES, DenialModel, with_denial_label
from claimloom.scratch import materialize
from claimloom.session import map_concurrently

TRAINING_CUTOFF = CUTOFF.date()


def pa_denial_model(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Train the denial model on requests before `cutoff` and score those on or after it.

    Uses only features available at submission time. The actual label is included for evaluation.
    """
    labelled_df = with_denial_label(Dataset(spark, data_dir).merged(PRIOR_AUTH))
    input_df = labelled_df.select("pa_id", "label", "submitted_date", *FEATURES)
    requests_df = materialize(input_df, "requests")
    is_before_cutoff = F.col("submitted_date") < date_literal(cutoff)
    model = DenialModel.fit(requests_df.filter(is_before_cutoff))
    return model.score(requests_df.filter(~is_before_cutoff)).select(
        "pa_id", "label", "denial_probability"
    )


def member_cost_model(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict each member's cost for the six months from `cutoff`.

    Returns one row per member enrolled before `cutoff`, with actual paid amounts before and after.
    """
    dataset = Dataset(spark, data_dir)
    input_dfs = (
        dataset.merged(PATIENTS).select("member_id", "enrollment_date"),
        dataset.merged(CLAIM_PAYMENTS).select(
            "member_id", "status", "service_date", "paid_amount"
        ),
    )
    members_df, claims_df = map_concurrently(
        spark, input_dfs, lambda df: materialize(df, "cost-inputs")
    )
    return forecast_costs(members_df, claims_df, cutoff)


def provider_billing_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every provider's bills, adjustments and overpayments against its specialty.

    Returns one row per provider. `flagged` marks audit candidates and `reasons` explains the flag.
    """
    return detect_billing_anomalies(*Dataset(spark, data_dir).claims_and_providers())
