"""Predict the probability that a prior authorization request is denied.

The model adds one log-odds effect per feature to the base log-odds. Effects are fitted sequentially
on the residuals of the preceding features and shrunk by credibility weighting, so rare values and
uninformative features have almost no effect. Effects are stored as DataFrames and joined at scoring
time, so the model scales to millions of providers.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimloom.functions.periods import month_start
from claimloom.models.credibility import Credibility
from claimloom.operators.joins import lookup_join
from claimloom.scratch import materialize

# Features available at submission time, ordered from coarsest to most granular.
FEATURES = ("urgency", "procedure_code", "diagnosis_code", "requesting_npi")

_MAX_PROBABILITY = 1 - 1e-9


def with_denial_label(requests_df: DataFrame) -> DataFrame:
    """Add a `label` column: 1 if denied (even if later appealed), 0 if approved, otherwise null."""
    label_sql = "CASE WHEN status IN ('denied', 'appealed') THEN 1 WHEN status = 'approved' THEN 0 END"
    return requests_df.withColumn("label", F.expr(label_sql))


@dataclass(frozen=True)
class DenialModel:
    """The base log-odds of denial, plus a lookup table per feature mapping values to an `effect`."""

    base_log_odds: float
    effects: Mapping[str, DataFrame]

    @classmethod
    def fit(
        cls, labelled_df: DataFrame, features: Sequence[str] = FEATURES
    ) -> "DenialModel":
        """Fit the model on requests with a non-null label. The input is scanned once per feature."""
        train_df = labelled_df.filter("label IS NOT NULL")
        request_count, denied_count = train_df.selectExpr(
            "count(*)", "count_if(label = 1)"
        ).first()
        model = cls(log((denied_count + 1) / (request_count - denied_count + 1)), {})
        for feature in features:
            effect_df = _fit_effect(model.score(train_df), feature)
            model = cls(model.base_log_odds, {**model.effects, feature: effect_df})
        return model

    def score(self, requests_df: DataFrame) -> DataFrame:
        """Add a `denial_probability` column. Null or unseen feature values have no effect."""
        scored_df = requests_df.withColumn("_log_odds", F.lit(self.base_log_odds))
        for feature, effect_df in self.effects.items():
            scored_df = lookup_join(scored_df, effect_df, [feature]).selectExpr(
                *requests_df.columns, "_log_odds + coalesce(effect, 0) AS _log_odds"
            )
        probability_sql = "1 / (1 + exp(-_log_odds)) AS denial_probability"
        return scored_df.selectExpr(*requests_df.columns, probability_sql)


def _fit_effect(scored_df: DataFrame, feature: str) -> DataFrame:
    """Estimate the log-odds effect of each feature value from the residuals of `scored_df`.

    Requests are correlated, for example when one episode is submitted several times. Within-group
    variance is therefore estimated from the month-to-month variation in each value's rate, with the
    variance of independent Bernoulli trials as a lower bound.
    """
    value_stats_df = (
        scored_df.groupBy(feature, month_start("submitted_date"))
        .agg(
            F.count("*").alias("requests"),
            F.sum("denial_probability").alias("expected"),
            F.expr("sum(label - denial_probability) AS excess"),
        )
        .groupBy(feature)
        .agg(
            F.count("*").alias("months"),
            F.sum("requests").alias("requests"),
            F.sum("excess").alias("excess_denials"),
            F.expr("sum(expected) / sum(requests) AS expected_rate"),
            F.expr(
                "sum(pow(excess, 2) / requests) - pow(sum(excess), 2) / sum(requests) AS swing"
            ),
        )
    )
    materialized_df = materialize(value_stats_df, feature)
    monthly_variance_sql = "try_divide(sum(swing), sum(months - 1))"
    bernoulli_variance_sql = (
        "sum(requests * expected_rate * (1 - expected_rate)) / sum(requests)"
    )
    variance_sql = f"greatest({monthly_variance_sql}, {bernoulli_variance_sql})"
    credibility = Credibility.fit(
        materialized_df, "excess_denials", "requests", variance_sql
    )
    expected_rate = F.col("expected_rate")
    adjusted_rate = expected_rate + credibility.estimate(
        "excess_denials", "requests", prior=F.lit(0.0)
    )
    return materialized_df.select(
        feature, (_log_odds(adjusted_rate) - _log_odds(expected_rate)).alias("effect")
    )


def _log_odds(probability: Column) -> Column:
    clipped = F.least(
        F.greatest(probability, F.lit(1 - _MAX_PROBABILITY)), F.lit(_MAX_PROBABILITY)
    )
    return F.log(clipped / (1 - clipped))
