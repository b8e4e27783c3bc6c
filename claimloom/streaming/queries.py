"""Streaming queries: each replays an input table through a job in several micro-batches.

When rerun with the same `warehouse_dir`, a query resumes from its checkpoint and processes the
rows added since the last run.
"""

from functools import cache

from pyspark.sql import DataFrame, SparkSession

from claimloom.dataset import Dataset
from claimloom.defaults import CALENDAR
from claimloom.feeds import CLAIMS, PATIENTS, PRIOR_AUTH
from claimloom.marts.members import TRACKED_COLUMNS
from claimloom.session import run_concurrently
from claimloom.sources.warehouse import Warehouse
from claimloom.staging.merge import merge
from claimloom.streaming.alerts import FailureIncidents
from claimloom.streaming.claims import ClaimVersionsJob, LiveClaimFact
from claimloom.streaming.members import LiveMemberHistory
from claimloom.streaming.runner import replay_new_rows
from claimloom.streaming.totals import LiveAuthorizationMetrics, LivePlanTotals

DEFAULT_BATCH_COUNT = 3


def cdc_stream_to_fact(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    batches: int = DEFAULT_BATCH_COUNT,
) -> DataFrame:
    """Initialize the claim fact table, then stream the CDC log and upsert only changed claims.

    Changes may be late, duplicated or out of order. Returns the fact table after all are applied.
    """
    data = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)

    def make_job(job_warehouse: Warehouse) -> LiveClaimFact:
        get_claims_and_providers = cache(data.claims_and_providers)
        members, providers = run_concurrently(
            spark,
            lambda: _stored_members(job_warehouse, data),
            lambda: job_warehouse.stored_once(
                "providers", lambda: get_claims_and_providers()[1]
            ),
        )
        job = LiveClaimFact(job_warehouse, members, providers, CALENDAR)
        if not job.table.version():
            job.start_from(merge(get_claims_and_providers()[0], CLAIMS))
        return job

    upstream_version = data.state(CLAIMS.raw_name, PATIENTS.raw_name)
    return replay_new_rows(
        make_job, warehouse, data.input("claim_changes"), batches, upstream_version
    ).read()


def stream_staging(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    batches: int = DEFAULT_BATCH_COUNT,
) -> DataFrame:
    """Stream the raw claims into a deduplicated table of claim versions.

    Rows with missing keys are written to an error table.
    """
    source = Dataset(spark, data_dir).raw_input(CLAIMS)
    return replay_new_rows(
        ClaimVersionsJob, Warehouse(spark, warehouse_dir), source, batches
    ).read()


def stream_member_history(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    batches: int = DEFAULT_BATCH_COUNT,
) -> DataFrame:
    """Stream the raw member rows into member history, handling out-of-order arrival.

    Returns the same versions as a batch build.
    """
    source = Dataset(spark, data_dir).raw_input(PATIENTS)
    history = replay_new_rows(
        LiveMemberHistory, Warehouse(spark, warehouse_dir), source, batches
    ).read()
    return history.select("member_id", *TRACKED_COLUMNS, "valid_from", "valid_to")


def stream_pa_metrics(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    batches: int = DEFAULT_BATCH_COUNT,
) -> DataFrame:
    """Stream the raw authorization requests into running counts per line of business.

    Each request is counted once, under its latest status: a newer row retracts the older one.
    """
    data = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)

    def make_job(job_warehouse: Warehouse) -> LiveAuthorizationMetrics:
        return LiveAuthorizationMetrics(
            job_warehouse, _stored_members(job_warehouse, data)
        )

    upstream_version = data.state(PATIENTS.raw_name)
    return replay_new_rows(
        make_job, warehouse, data.raw_input(PRIOR_AUTH), batches, upstream_version
    ).read()


def stream_plan_totals(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    batches: int = DEFAULT_BATCH_COUNT,
) -> DataFrame:
    """Initialize claim totals by plan and service month, then update them from the CDC log.

    An update replaces a claim's amounts and a delete retracts them, without a full recompute.
    """
    data = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)

    def make_job(job_warehouse: Warehouse) -> LivePlanTotals:
        job = LivePlanTotals(job_warehouse, _stored_members(job_warehouse, data))
        job.start_from(data.merged(CLAIMS))
        return job

    upstream_version = data.state(CLAIMS.raw_name, PATIENTS.raw_name)
    return replay_new_rows(
        make_job, warehouse, data.input("claim_changes"), batches, upstream_version
    ).read()


def stream_failure_alerts(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    batches: int = DEFAULT_BATCH_COUNT,
) -> DataFrame:
    """Stream the audit log into incidents, so that a burst of failures raises a single alert.

    Consecutive failures of a step belong to one incident if they are at most an hour apart.
    """
    source = Dataset(spark, data_dir).input("run_log")
    return replay_new_rows(
        FailureIncidents, Warehouse(spark, warehouse_dir), source, batches
    ).read()


def _stored_members(warehouse: Warehouse, data: Dataset) -> DataFrame:
    """Materialize the member columns that the jobs need, excluding birth date and zip code."""
    columns = ("member_id", "plan_type", "line_of_business", "state")
    return warehouse.stored_once(
        "members", lambda: data.merged(PATIENTS).select(*columns)
    )
