"""Tests that the models outperform naive baselines on held-out data, without target leakage."""

import random
from datetime import date
from math import inf

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from claimloom.dataset import Dataset
from claimloom.feeds import CLAIMS, PATIENTS, PRIOR_AUTH
from claimloom.functions.periods import date_literal
from claimloom.models.costs import CostModel, forecast_costs
from claimloom.models.credibility import Credibility
from claimloom.models.denials import with_denial_label
from claimloom.models.queries import (
    TRAINING_CUTOFF,
    member_cost_model,
    pa_denial_model,
    provider_billing_anomalies,
)
from claimloom.operators.frames import cached, create_literal_df
from tests.builders import FEB, JAN, claim, load, patient, request, write_tables
from tests.support import assert_same_rows, values


def mean_squared_error(actual, predicted) -> float:
    return float(np.mean((actual - predicted) ** 2))


def roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (1 - labels).sum()
    return (
        scores.rank()[labels == 1].sum() / positives - (positives + 1) / 2
    ) / negatives


def test_credibility_requires_between_group_variance_above_noise(spark):
    def fit(totals):
        groups_df = create_literal_df(
            spark, [(total, 100) for total in totals], "hits int, tries int"
        )
        return Credibility.fit(groups_df, "hits", "tries", noise="0.25")

    assert fit([49, 50, 51]) == Credibility(0.5, inf)
    assert fit([10, 50, 90]).half_weight_volume == pytest.approx(0.25 / (0.16 - 0.0025))
    assert fit([]).half_weight_volume == inf


def test_denial_model_outperforms_overall_and_per_procedure_baselines(
    spark, large_tables
):
    requests_pdf = with_denial_label(
        Dataset(spark, large_tables).merged(PRIOR_AUTH)
    ).toPandas()
    requests_pdf = requests_pdf.dropna(subset=["label", "submitted_date"])
    train_pdf = requests_pdf[requests_pdf.submitted_date < TRAINING_CUTOFF]
    test_pdf = requests_pdf.merge(
        pa_denial_model(spark, large_tables).toPandas(), on=["pa_id", "label"]
    )
    assert len(test_pdf) == len(requests_pdf) - len(train_pdf) >= 1000

    base_rate = train_pdf.label.mean()
    procedure_rates = test_pdf.procedure_code.map(
        train_pdf.groupby("procedure_code").label.mean()
    )
    predicted = test_pdf.denial_probability
    assert mean_squared_error(test_pdf.label, predicted) < mean_squared_error(
        test_pdf.label, base_rate
    )
    assert roc_auc(test_pdf.label, predicted) > roc_auc(
        test_pdf.label, procedure_rates.fillna(base_rate)
    )


def test_denial_model_has_no_target_leakage(spark, tmp_path):
    def make_request(pa_id, code, status, submitted_date):
        return request(
            pa_id,
            procedure={"code": code},
            status=status,
            submitted_date=submitted_date,
        )

    train_rows = [
        make_request(f"X{i}", "X", "appealed", "2025-06-30") for i in range(30)
    ]
    train_rows += [
        make_request(f"Y{i}", "Y", "approved", "2025-06-30") for i in range(30)
    ]
    holdout = zip("1234", "XXZY", ["approved", "denied", "pending", "denied"])
    rows = [
        *train_rows,
        *(make_request(*args, "2025-07-01") for args in holdout),
        make_request("5", "X", "denied", None),
    ]
    scored = values(
        pa_denial_model(spark, write_tables(tmp_path, raw_prior_auth=load(JAN, *rows)))
    )

    assert [row[:2] for row in scored] == [("1", 0), ("2", 1), ("3", None), ("4", 1)]
    approved_x, denied_x, unseen, denied_y = (
        probability for _, _, probability in scored
    )
    assert (
        1 > approved_x == denied_x > 0.9
        and unseen == pytest.approx(0.5)
        and 0 < denied_y < 0.1
    )


def test_cost_forecast_outperforms_prior_cost_and_mean_baselines(spark, large_tables):
    costs_pdf = (
        member_cost_model(spark, large_tables)
        .drop("member_id")
        .toPandas()
        .astype(float)
    )
    assert len(costs_pdf) >= 1000
    model_mse = mean_squared_error(costs_pdf.actual_paid, costs_pdf.predicted_paid)
    assert model_mse < mean_squared_error(costs_pdf.actual_paid, costs_pdf.prior_paid)
    assert model_mse < mean_squared_error(
        costs_pdf.actual_paid, costs_pdf.prior_paid.mean()
    )


def test_cost_forecast_ignores_post_cutoff_and_undated_claims(spark, sample_tables):
    dataset = Dataset(spark, sample_tables)
    with cached(dataset.merged(PATIENTS)) as members_df, cached(
        dataset.merged(CLAIMS)
    ) as claims_df:
        pre_cutoff_df = claims_df.where(
            F.col("service_date") < date_literal(TRAINING_CUTOFF)
        )
        full_forecast, pre_cutoff_forecast = (
            forecast_costs(members_df, input_df, TRAINING_CUTOFF)
            .drop("actual_paid")
            .collect()
            for input_df in (claims_df, pre_cutoff_df)
        )
    assert_same_rows(full_forecast, pre_cutoff_forecast)


def test_cost_regression_fits_on_small_sample(spark):
    train_df = spark.range(5).selectExpr(
        "100d * id AS long_run_cost",
        "50d * id * id AS recent_cost",
        "300d * id AS actual_paid",
    )
    assert CostModel.fit(train_df).weights == pytest.approx((3, 0), abs=0.2)


def test_cost_windows_cover_six_months_before_and_after_cutoff(spark, tmp_path):
    days = [
        "2024-12-31",
        "2025-01-01",
        "2025-06-30",
        "2025-07-01",
        "2025-12-31",
        "2026-01-01",
    ]
    claims = [
        claim(f"C{n}", paid=10**n, service_date=day)
        for n, day in enumerate([*days, None])
    ]
    members = (
        patient(),
        patient("M2"),
        patient("M3", enrollment={"enrollment_date": "2025-07-01"}),
    )
    tables = write_tables(
        tmp_path,
        raw_claims=load(JAN, *claims, claim("void", status="cancelled")),
        raw_patients=load(JAN, *members),
    )
    costs_df = member_cost_model(spark, tables, date(2025, 7, 1))
    assert values(costs_df.drop("predicted_paid")) == [("M1", 110, 11000), ("M2", 0, 0)]


@pytest.mark.parametrize("tables", ["awkward_tables", "empty_tables"])
@pytest.mark.parametrize(
    ("query", "column", "low", "high"),
    [
        (pa_denial_model, "denial_probability", 0, 1),
        (member_cost_model, "predicted_paid", 0, 1e15),
        (provider_billing_anomalies, "anomaly_score", -1e6, 1e6),
    ],
)
def test_scores_are_always_in_range(spark, request, tables, query, column, low, high):
    scores = values(query(spark, request.getfixturevalue(tables)), column)
    assert bool(scores) == (tables == "awkward_tables")
    assert all(low <= score <= high for score in scores)


def test_flags_only_providers_that_are_outliers_within_their_specialty(spark, tmp_path):
    rng = random.Random(5)

    def generate_claims(
        npi,
        specialty="Rehab",
        num_claims=40,
        price=200,
        adjustment_rate=0.05,
        overpayment_rate=0.01,
    ):
        provider = {"npi": npi, "specialty": specialty}
        rows = []
        for i in range(num_claims):
            billed = round(price * rng.lognormvariate(0, 0.5), 2)
            paid = billed + 1 if rng.random() < overpayment_rate else billed / 2
            rows += load(
                FEB, claim(f"{npi}-{i}", billed=billed, paid=paid, provider=provider)
            )
            if rng.random() < adjustment_rate:
                rows += load(JAN, claim(f"{npi}-{i}", paid=0, provider=provider))
        return rows

    claims_by_provider = [generate_claims(f"usual-{i}") for i in range(15)]
    claims_by_provider += [
        generate_claims(f"surgeon-{i}", "Surgery", price=5000) for i in range(5)
    ]
    claims_by_provider += [
        generate_claims("pricey", price=700),
        generate_claims("unsteady", adjustment_rate=0.7),
        generate_claims("overpaid", overpayment_rate=0.5),
        generate_claims("tiny", num_claims=2, price=9000, overpayment_rate=1),
        generate_claims("alone", specialty=None, price=9000),
    ]
    tables = write_tables(
        tmp_path, raw_claims=[row for rows in claims_by_provider for row in rows]
    )
    scored_df = provider_billing_anomalies(spark, tables)
    assert scored_df.count() == len(claims_by_provider)
    assert values(scored_df.where("flagged"), "provider_npi", "reasons") == [
        ("overpaid", "overpayment"),
        ("pricey", "billing"),
        ("unsteady", "adjustment"),
    ]
