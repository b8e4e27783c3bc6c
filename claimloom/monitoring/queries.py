"""Monitoring queries for job health, row count reconciliation and source freshness."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimloom.dataset import Dataset
from claimloom.defaults import RUN_TIME
from claimloom.feeds import FEEDS, Feed
from claimloom.monitoring import deliveries, runs
from claimloom.monitoring.load_log import log_new_loads
from claimloom.operators.frames import labelled, union_all
from claimloom.sources.warehouse import Warehouse


def audit_log(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Append an entry for every load of every feed to a persisted copy of the audit log.

    Staged and rejected row counts are per load, not table totals. Returns the load entries.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir, raw_history=dataset.raw_input)
    warehouse.audit.adopt(dataset.table("run_log"), dataset.state("run_log"))
    return log_new_loads(warehouse)


def recent_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten latest audit log entries, newest first."""
    return runs.get_latest_steps(Dataset(spark, data_dir).table("run_log"))


def recent_run_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the successful runs, loaded rows and rejected rows of the ten latest log entries."""
    return runs.summarize_run_health(Dataset(spark, data_dir).table("run_log"))


def run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the audit log by step and month to identify steps that are degrading."""
    return runs.monthly_history(Dataset(spark, data_dir).table("run_log"))


def failed_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each failure in the audit log with the time at which its step next succeeded.

    A null `recovered_at` means the step has not succeeded since.
    """
    return runs.failures_with_recovery(Dataset(spark, data_dir).table("run_log"))


def layer_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw and staging row counts: each raw row is merged, superseded or rejected.

    Returns one row per feed.
    """
    return _union_feed_reports(Dataset(spark, data_dir), deliveries.layer_counts)


def staging_load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with the total rows read, staged and quarantined across all feeds."""
    return layer_row_counts(spark, data_dir).agg(
        F.sum("raw_rows").alias("rows_read"),
        F.sum("staging_rows").alias("rows_loaded"),
        F.sum("error_rows").alias("rows_rejected"),
    )


def raw_source_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and rejected rows per source file, to trace bad data back to its sender."""
    return _union_feed_reports(Dataset(spark, data_dir), deliveries.source_files)


def source_freshness(
    spark: SparkSession, data_dir: str, now: datetime = RUN_TIME
) -> DataFrame:
    """Return the hours since each feed's last load, with a 'pass', 'warn' or 'error' status.

    A stalled feed does not trigger a failure anywhere else.
    """
    return deliveries.feed_freshness(Dataset(spark, data_dir).raw, now)


def _union_feed_reports(
    dataset: Dataset, build_report: Callable[[DataFrame, Feed], DataFrame]
) -> DataFrame:
    return union_all(
        labelled(build_report(dataset.raw(feed), feed), feed=feed.name)
        for feed in FEEDS
    )
