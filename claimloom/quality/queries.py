"""Data quality queries: check results, failing rows, gated publishing and payload profiles."""

from pyspark.sql import DataFrame, SparkSession

from claimloom.dataset import Dataset
from claimloom.feeds import CLAIM_PAYMENTS, COVERAGE, FEEDS, PATIENTS, PRIOR_AUTH, Feed
from claimloom.operators.frames import labelled, create_literal_df, union_all
from claimloom.quality import checks, gate, profiles
from claimloom.session import map_concurrently
from claimloom.sources.warehouse import Warehouse


def dq_suite(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Run all staging checks on the unmerged staged rows and persist the results.

    Returns one row per check, with its failure count.
    """
    result = checks.run_suite(
        Warehouse(spark, warehouse_dir), Dataset(spark, data_dir).staged
    )
    return result.verdicts


def dq_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """List not-null check failures with their record keys and source files.

    Returns one row per staged row and null column.
    """
    dataset = Dataset(spark, data_dir)

    def find_feed_nulls(feed: Feed) -> DataFrame:
        feed_checks = checks.STAGING_CHECKS[feed]
        columns = [
            check.column for check in feed_checks if isinstance(check, checks.NotNull)
        ]
        nulls_df = checks.find_null_values(dataset.staged(feed), feed.key, columns)
        return labelled(nulls_df, table_name=feed.staging_name)

    return union_all(map(find_feed_nulls, FEEDS))


def dq_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """List uniqueness check failures.

    Returns one row per duplicate key. The file count distinguishes a resent record from
    duplicates within a single file.
    """
    dataset = Dataset(spark, data_dir)
    return union_all(
        labelled(
            checks.find_duplicate_values(dataset.staged(feed), check),
            table_name=feed.staging_name,
        )
        for feed, check in checks.get_checks_by_type(checks.Unique)
    )


def dq_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List accepted-values check failures.

    Returns one row per unexpected value, with its occurrence count.
    """
    dataset = Dataset(spark, data_dir)
    return union_all(
        labelled(
            checks.find_unexpected_values(dataset.staged(feed), check),
            table_name=feed.staging_name,
        )
        for feed, check in checks.get_checks_by_type(checks.AcceptedValues)
    )


def dq_overpaid_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """List claims whose paid amount exceeds the billed amount.

    Returns one row per failing delivery, even if a later delivery corrected it.
    """
    return checks.overpaid_claims(Dataset(spark, data_dir).staged(CLAIM_PAYMENTS))


def dq_orphan_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find member IDs that other feeds reference but that are missing from the member feed.

    Returns one row per ID, summarizing its claims, payments, requests and coverage.
    """
    dataset = Dataset(spark, data_dir)
    return checks.find_orphan_members(
        members=dataset.staged(PATIENTS),
        claims=dataset.merged(CLAIM_PAYMENTS),
        coverage=dataset.staged(COVERAGE),
        requests=dataset.merged(PRIOR_AUTH.up_to("member_id")),
    )


def gated_publish(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Try to publish the merged feeds, quarantine violating rows, then publish the valid rows.

    Returns one row per attempt and feed, with the row count visible to readers afterwards.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    batch_id = warehouse.input_id(*dataset.raw_inputs())

    def write_candidates(feed: Feed) -> DataFrame:
        return warehouse.candidates(feed).replace(dataset.merged(feed), batch_id)

    candidates = dict(zip(FEEDS, map_concurrently(spark, FEEDS, write_candidates)))
    first_attempt = gate.publish(warehouse, candidates, batch_id)
    valid_candidates = gate.quarantine_violations(warehouse, candidates, batch_id)
    second_attempt = gate.publish(warehouse, valid_candidates, f"{batch_id}-cleaned")
    return create_literal_df(
        spark,
        [(1, *release) for release in first_attempt]
        + [(2, *release) for release in second_attempt],
        "attempt int, feed string, candidate_rows bigint, violating_rows bigint, "
        "released boolean, visible_rows bigint",
    )


def null_sentinels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw rows in which each field is absent, a null token, unparseable or populated.

    Lenient casting converts the first three to null, so this profile reports them separately.
    """
    dataset = Dataset(spark, data_dir)
    return union_all(
        labelled(profiles.profile_null_causes(dataset.raw(feed), feed), feed=feed.name)
        for feed in FEEDS
    )


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the JSON paths and types in each feed's payloads, with their first and last load times.

    A path that appears, disappears or changes type indicates an upstream schema change.
    """
    dataset = Dataset(spark, data_dir)
    return union_all(
        labelled(profiles.profile_json_paths(dataset.raw(feed)), feed=feed.name)
        for feed in FEEDS
    )
