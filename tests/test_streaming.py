"""Tests for streaming jobs across micro-batches."""

from datetime import datetime

from claimloom.dataset import CHANGE_SCHEMA, Dataset
from claimloom.defaults import CALENDAR
from claimloom.feeds import CLAIMS, PATIENTS, RAW_SCHEMA
from claimloom.marts.providers import current_providers, extract_claim_providers
from claimloom.operators.frames import create_literal_df
from claimloom.sources.audit import LOG_SCHEMA
from claimloom.staging.typed import stage
from claimloom.streaming.alerts import FailureIncidents
from claimloom.streaming.claims import ClaimVersionsJob, LiveClaimFact
from claimloom.streaming.runner import replay_new_rows, start_stream
from tests.builders import JAN, claim, load, patient, raw
from tests.support import values


def test_streams_appended_files_directly_from_source_table(spark, warehouse, tmp_path):
    raw_path = str(tmp_path / "raw_claims")
    job = ClaimVersionsJob(warehouse)
    for paid in (1, 1, 2):
        batch_df = raw(spark, load(JAN, claim(paid=paid), claim(None), claim(None)))
        batch_df.write.mode("append").parquet(raw_path)
        start_stream(
            job, spark.readStream.schema(RAW_SCHEMA).parquet(raw_path)
        ).awaitTermination()
    assert values(job.read(), "paid_amount") == [1, 2]
    assert values(job.errors.read(), "rejection_reason") == ["null claim_id"] * 6


def test_single_file_is_replayed_as_multiple_micro_batches(
    spark, warehouse, sample_tables
):
    job = replay_new_rows(
        FailureIncidents, warehouse, Dataset(spark, sample_tables).input("run_log"), 3
    )
    assert job.table.batch_ids() == ["batch-0", "batch-1", "batch-2"]


def test_out_of_order_change_does_not_restore_deleted_claim(spark, warehouse):
    def apply_change(change_id, op):
        change = (change_id, op, JAN, "C1", "M1", *[None] * 13)
        job.apply(
            create_literal_df(spark, [change], CHANGE_SCHEMA), f"change-{change_id}"
        )
        return values(job.read(), "claim_id")

    claims_df = raw(spark, load(JAN, claim("C1"), claim("C2")))
    members_df = stage(raw(spark, load(JAN, patient())), PATIENTS)
    job = LiveClaimFact(
        warehouse,
        members_df,
        current_providers(extract_claim_providers(claims_df)),
        CALENDAR,
    )
    job.start_from(stage(claims_df, CLAIMS))
    assert apply_change(5, "delete") == ["C2"]
    assert apply_change(4, "update") == ["C2"]
    assert apply_change(6, "insert") == ["C1", "C2"]
    assert values(job.table.read_batches("change-6"), "claim_id") == ["C1"]


def test_late_failure_merges_two_incidents_without_rewriting_others(spark, warehouse):
    def apply_failures(*hours):
        rows = [
            (
                hour,
                datetime(2025, 1, 1, hour),
                "load",
                None,
                0,
                0,
                "FAILED",
                None,
                None,
                None,
            )
            for hour in hours
        ]
        job.apply(create_literal_df(spark, rows, LOG_SCHEMA), f"from-{hours[0]}")
        return values(job.read(), "first_log_id", "failures")

    job = FailureIncidents(warehouse)
    assert apply_failures(1, 3, 9, 20) == [(1, 1), (3, 1), (9, 1), (20, 1)]
    assert apply_failures(2) == [(1, 3), (9, 1), (20, 1)]
    assert values(job.table.read_batches("from-2"), "first_log_id", "failures") == [
        (1, 3),
        (3, 0),
    ]
