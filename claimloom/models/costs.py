"""Forecast each member's paid cost over the next six months.

Cost is modeled as frequency times severity, both credibility-weighted. Severity is the paid amount
per claim. Frequency is claims per enrolled day, so a new member's short history is not mistaken for
low utilization, and is estimated over a long and a recent window. A linear regression on the
previous six months learns the weights of the two estimates and the cost trend.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimloom.functions.numbers import MONEY_SUM_TYPE
from claimloom.functions.periods import date_literal, add_months
from claimloom.marts.claims import active
from claimloom.models.credibility import Credibility
from claimloom.operators.joins import lookup_join
from claimloom.scratch import materialize
from claimloom.session import run_concurrently

HORIZON_MONTHS = 6
HISTORY_MONTHS = 18

_ESTIMATE_COLUMNS = ("long_run_cost", "recent_cost")


@dataclass(frozen=True)
class CostModel:
    """Linear model over the two cost estimates. Uses equal weights if there is no training data."""

    intercept: float = 0.0
    weights: tuple[float, ...] = (0.5, 0.5)

    @classmethod
    def fit(cls, train_df: DataFrame) -> "CostModel":
        """Fit the model on `member_experience` output for a six-month period with known costs."""
        if train_df.isEmpty():
            return cls()
        features_df = VectorAssembler(
            inputCols=list(_ESTIMATE_COLUMNS), outputCol="features"
        ).transform(train_df)
        # The estimates are nearly collinear; light L2 regularization keeps the solution unique.
        lr_model = LinearRegression(labelCol="actual_paid", regParam=1.0).fit(
            features_df
        )
        return cls(lr_model.intercept, tuple(map(float, lr_model.coefficients)))

    def score(self, experience_df: DataFrame) -> DataFrame:
        """Add a `predicted_paid` column, floored at zero."""
        terms = (
            weight * F.col(name)
            for weight, name in zip(self.weights, _ESTIMATE_COLUMNS)
        )
        forecast = sum(terms, F.lit(self.intercept))
        return experience_df.withColumn(
            "predicted_paid", F.greatest(forecast, F.lit(0.0))
        )


def forecast_costs(
    members_df: DataFrame, claims_df: DataFrame, start_date: date
) -> DataFrame:
    """Return prior, actual and predicted paid amounts for the six months from `start_date`.

    Claims with a service date on or after `start_date` do not leak into the forecast. Both inputs
    are scanned more than once.
    """
    train_df, scoring_df = run_concurrently(
        members_df.sparkSession,
        lambda: member_experience(
            members_df, claims_df, add_months(start_date, -HORIZON_MONTHS)
        ),
        lambda: member_experience(members_df, claims_df, start_date),
    )
    forecasts_df = CostModel.fit(train_df).score(scoring_df)
    return forecasts_df.select(
        "member_id", "prior_paid", "actual_paid", "predicted_paid"
    )


def member_experience(
    members_df: DataFrame, claims_df: DataFrame, start_date: date
) -> DataFrame:
    """Compute two six-month cost estimates for each member enrolled before `start_date`.

    `prior_paid` covers the six months before `start_date` and `actual_paid` the six months from it.
    """
    history_df = materialize(
        _claim_history(members_df, claims_df, start_date), "member-experience"
    )
    frequency = Credibility.fit(
        history_df, "claims", "days", noise="sum(claims) / sum(days)"
    )
    severity_variance_sql = (
        "try_divide(sum(paid_squares - pow(paid, 2) / claims), sum(claims - 1))"
    )
    severity = Credibility.fit(
        history_df, "paid", "claims", noise=severity_variance_sql
    )
    horizon_days = (add_months(start_date, HORIZON_MONTHS) - start_date).days
    cost_per_unit_frequency = severity.estimate("paid", "claims") * horizon_days
    return history_df.withColumns(
        {
            "long_run_cost": frequency.estimate("claims", "days")
            * cost_per_unit_frequency,
            "recent_cost": frequency.estimate("recent_claims", "recent_days")
            * cost_per_unit_frequency,
        }
    )


def _claim_history(
    members_df: DataFrame, claims_df: DataFrame, start_date: date
) -> DataFrame:
    """Aggregate enrolled days, claims and paid amounts per member over the long and recent windows."""

    def offset_date(months: int) -> Column:
        return date_literal(add_months(start_date, months))

    def days_enrolled(months: int) -> Column:
        return F.datediff(
            offset_date(0), F.greatest("enrollment_date", offset_date(-months))
        )

    enrolled_df = members_df.filter(F.col("enrollment_date") < offset_date(0)).select(
        "member_id",
        "enrollment_date",
        days_enrolled(HISTORY_MONTHS).alias("days"),
        days_enrolled(HORIZON_MONTHS).alias("recent_days"),
    )
    service_date = F.col("service_date")
    paid_amount = F.col("paid_amount")
    is_past = service_date < offset_date(0)
    is_recent = service_date >= offset_date(-HORIZON_MONTHS)
    is_eligible = is_past & (service_date >= F.col("enrollment_date"))
    in_date_range = (service_date >= offset_date(-HISTORY_MONTHS)) & (
        service_date < offset_date(HORIZON_MONTHS)
    )
    utilization_df = (
        lookup_join(
            active(claims_df).filter(in_date_range), enrolled_df, ["member_id"], "inner"
        )
        .groupBy("member_id")
        .agg(
            F.count_if(is_eligible).alias("claims"),
            F.count_if(is_eligible & is_recent).alias("recent_claims"),
            F.sum(F.when(is_eligible, paid_amount)).cast("double").alias("paid"),
            F.sum(F.when(is_eligible, F.pow(paid_amount, 2))).alias("paid_squares"),
            F.sum(F.when(is_past & is_recent, paid_amount))
            .cast(MONEY_SUM_TYPE)
            .alias("prior_paid"),
            F.sum(F.when(~is_past, paid_amount))
            .cast(MONEY_SUM_TYPE)
            .alias("actual_paid"),
        )
    )
    return enrolled_df.join(utilization_df, "member_id", "left").fillna(0)
