"""Tests for data quality checks and the release gate."""

from claimloom.feeds import CLAIMS, COVERAGE, PATIENTS, PRIOR_AUTH
from claimloom.operators.frames import create_literal_df
from claimloom.quality.checks import (
    AcceptedValues,
    NotNull,
    Unique,
    run_suite,
    verdicts,
)
from claimloom.quality.gate import Release, publish, quarantine_violations
from claimloom.quality.profiles import profile_json_paths
from claimloom.staging.typed import stage
from tests.builders import JAN, claim, coverage, load, patient, raw, request
from tests.support import values


def build_staged_tables(spark, docs_by_feed):
    return {
        feed: stage(raw(spark, load(JAN, *docs)), feed)
        for feed, docs in docs_by_feed.items()
    }


def test_failure_counts_for_each_check_type(spark):
    df = create_literal_df(
        spark, zip([None, None, "a", "a", "a", "A", "A", "a "]), "code string"
    )
    checks = [NotNull("code"), Unique("code"), AcceptedValues("code", ("a", "a "))]
    assert values(verdicts(df, checks), "check_name", "failures", "passed") == [
        ("accepted_values", 1, False),
        ("not_null", 2, False),
        ("unique", 2, False),
    ]


def test_suite_stores_all_check_results_and_reports_overall_status(spark, warehouse):
    valid = {
        CLAIMS: [claim()],
        PATIENTS: [patient()],
        COVERAGE: [coverage()],
        PRIOR_AUTH: [],
    }
    assert run_suite(warehouse, build_staged_tables(spark, valid).get).passed

    invalid = valid | {
        CLAIMS: [claim(paid=101)],
        PRIOR_AUTH: [request(status="Pending")],
    }
    result = run_suite(warehouse, build_staged_tables(spark, invalid).get)
    assert not result.passed
    assert values(result.verdicts.filter("NOT passed"), "table_name", "check_name") == [
        ("stg_claims", "not_above_billed"),
        ("stg_prior_auth", "accepted_values"),
    ]
    assert warehouse.check_results.read().count() == 30


def test_single_violation_blocks_publishing_of_all_tables(spark, warehouse):
    publish(
        warehouse,
        build_staged_tables(spark, {CLAIMS: [claim("C0")], PATIENTS: []}),
        "first",
    )
    claims = [claim("C1", status=None), claim("C2", paid=101, status="void")]
    candidates = build_staged_tables(spark, {CLAIMS: claims, PATIENTS: [patient()]})
    assert publish(warehouse, candidates, "second") == [
        Release("claims", 2, 1, False, 1),
        Release("patients", 1, 0, False, 0),
    ]
    assert values(warehouse.released(CLAIMS).read(), "claim_id") == ["C0"]

    publish(warehouse, quarantine_violations(warehouse, candidates, "second"), "third")
    assert values(warehouse.released(CLAIMS).read(), "claim_id") == ["C1"]
    assert values(warehouse.violations(CLAIMS).read(), "claim_id", "failed_checks") == [
        ("C2", ["accepted_values(status)", "not_above_billed(paid_amount)"])
    ]
    log_df = warehouse.audit.table.read()
    assert values(log_df, "log_id", "status") == [
        (1, "SUCCESS"),
        (2, "FAILED"),
        (3, "SUCCESS"),
    ]


def test_schema_drift_profile_handles_keys_containing_delimiters(spark):
    documents = (
        {"a": "x", "b": None},
        {"a: STRING, b": None},
        {"c.d": 1, "c": {"d": 0.5}},
        [{}],
    )
    paths_df = profile_json_paths(raw(spark, load(JAN, *documents)))
    assert values(paths_df, "path", "json_type", "documents") == [
        ("a", "string", 1),
        ("a: STRING, b", "null", 1),
        ("b", "null", 1),
        ("c", "object", 1),
        ("c.d", "number", 1),
    ]
