"""Staging queries: typed tables, quarantine and merges."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimloom.dataset import Dataset
from claimloom.defaults import CUTOFF, RUN_TIME
from claimloom.feeds import CLAIMS, COVERAGE, FEEDS, PATIENTS, PRIOR_AUTH, Feed
from claimloom.functions.payload import DATE, INTEGER, MONEY, TIMESTAMP, Field
from claimloom.operators.changes import (
    apply_changes,
    latest_per_key,
    compute_net_changes,
)
from claimloom.operators.documents import shred
from claimloom.operators.frames import labelled, union_all
from claimloom.session import map_concurrently
from claimloom.sources.warehouse import Warehouse
from claimloom.staging.load import load_staging, rebuild_staging, replay_errors
from claimloom.staging.merge import DELIVERY_ORDER, merge_into, read_merged
from claimloom.staging.typed import classify_rows, rejected, stage, unpack_bundles

CLAIM_DETAIL_FIELDS = (
    Field("resource_id", path="id"),
    Field("claim_id"),
    Field("procedure_code", path="procedure[0].code"),
    Field("second_dx_code", path="diagnosis[1].code"),
    Field("first_dx_sequence", INTEGER, "diagnosis[0].sequence"),
    Field("service_date", DATE),
    Field("billed_amount", MONEY, "financials.billed_amount"),
    Field("currency", path="financials.currency"),
    Field("tier", INTEGER, "extension[0].valueInteger"),
    Field("last_updated", TIMESTAMP, "meta.lastUpdated"),
)


def shred_typed(
    spark: SparkSession, data_dir: str, fields: Sequence[Field] = CLAIM_DETAIL_FIELDS
) -> DataFrame:
    """Extract typed `fields` from the raw claims, for ad hoc queries beyond the staging schema.

    Returns one row per raw row, including rejected rows. Missing or unparseable values are null.
    """
    return shred(Dataset(spark, data_dir).raw(CLAIMS), fields, ["source_file"])


def stg_claims(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write a typed row for every raw claim that has a claim id and a member id.

    Invalid dates and amounts become null. An unparseable prior-authorization flag fails the run
    instead, because a null there would let the claim skip the authorization check.
    """
    strict_feed = CLAIMS.with_field("requires_prior_auth", strict=True)
    return _store_staged(Dataset(spark, data_dir), warehouse_dir, strict_feed)


def stg_patients(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write a typed row for every raw member document that has a member id.

    Names and social security numbers are not copied out of the raw layer.
    """
    return _store_staged(Dataset(spark, data_dir), warehouse_dir, PATIENTS)


def stg_coverage(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write a typed row for every raw coverage document that has a member id.

    Coverage periods are kept as received, even if they overlap or end before they start.
    """
    return _store_staged(Dataset(spark, data_dir), warehouse_dir, COVERAGE)


def stg_prior_auth(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write a typed row for every raw authorization request that has both required ids.

    Days to decision is the value reported by the source, not derived from the dates.
    """
    return _store_staged(Dataset(spark, data_dir), warehouse_dir, PRIOR_AUTH)


def bundle_unpack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover the claims that staging rejects because they are nested in a bundle or an array.

    Returns one typed row per nested claim that has its required keys, with its entry index.
    """
    return unpack_bundles(Dataset(spark, data_dir).raw(CLAIMS), CLAIMS)


def dead_letters(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    now: datetime = RUN_TIME,
) -> DataFrame:
    """Write raw rows with missing keys to the dead-letter tables, so none is silently dropped.

    Returns the rejected rows of all feeds, each with its original payload and the missing keys.
    """
    data = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir, clock=lambda: now)

    def load_dead_letters(feed: Feed) -> DataFrame:
        errors = warehouse.errors(feed)
        if batch := warehouse.intake(data.raw_input(feed)).batch_after(errors.has):
            errors.append(
                rejected(classify_rows(batch.rows, feed), now), batch.id, batch.afresh
            )
        return labelled(errors.read().drop("loaded_at"), feed=feed.name)

    return union_all(map_concurrently(spark, FEEDS, load_dead_letters))


def dead_letter_replay(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stage the claims, then replay the rejected rows whose keys use an alternate field name.

    Returns the current staging row of each claim that had a record recovered.
    """
    warehouse = Warehouse(
        spark, warehouse_dir, raw_history=Dataset(spark, data_dir).raw_input
    )
    load_staging(warehouse, [CLAIMS])
    return replay_errors(warehouse, CLAIMS)


def dedup_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each claim, with that record's source file and load time.

    `rows_seen` is the number of times the claim was received.
    """
    staged = Dataset(spark, data_dir).staged(CLAIMS)
    return latest_per_key(staged, [CLAIMS.key], DELIVERY_ORDER, rows_seen=F.count("*"))


def merge_claims(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    cutoff: datetime = CUTOFF,
) -> DataFrame:
    """Write one row per claim from the loads before `cutoff`, then upsert the later loads.

    An adjustment overwrites the claim; only its first load time is preserved.
    """
    return _merge_in_two_runs(Dataset(spark, data_dir), warehouse_dir, CLAIMS, cutoff)


def merge_patients(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    cutoff: datetime = CUTOFF,
) -> DataFrame:
    """Write one row per member from the loads before `cutoff`, then upsert the later loads.

    Loads are not full snapshots, so a member who is absent from a load is left unchanged.
    """
    return _merge_in_two_runs(Dataset(spark, data_dir), warehouse_dir, PATIENTS, cutoff)


def merge_coverage(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    cutoff: datetime = CUTOFF,
) -> DataFrame:
    """Write one coverage row per member from the loads before `cutoff`, then upsert the rest.

    The most recently loaded period is kept, regardless of its coverage dates.
    """
    return _merge_in_two_runs(Dataset(spark, data_dir), warehouse_dir, COVERAGE, cutoff)


def merge_prior_auth(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    cutoff: datetime = CUTOFF,
) -> DataFrame:
    """Write one row per request from the loads before `cutoff`, then upsert the later loads.

    Later records update the decision and appeal fields. The original request fields are immutable.
    """
    return _merge_in_two_runs(
        Dataset(spark, data_dir), warehouse_dir, PRIOR_AUTH, cutoff
    )


def staging_load(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    cutoff: datetime = CUTOFF,
) -> DataFrame:
    """Run the staging job on the loads before `cutoff`, then again on the remaining loads.

    Returns each run's read, inserted, updated and rejected row counts, per feed and in total.
    """
    data = Dataset(spark, data_dir)
    runs = data.two_runs(warehouse_dir, cutoff)
    cache_key = runs[-1].input_id(*data.raw_inputs()), cutoff
    reports = []
    for run_no, warehouse in enumerate(runs, start=1):
        run_load = partial(load_staging, warehouse)
        counts = warehouse.stored_once("staging_load", run_load, *cache_key, run_no)
        reports.append(labelled(counts, run_no=run_no))
    return union_all(reports)


def staging_rebuild(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    cutoff: datetime = CUTOFF,
) -> DataFrame:
    """Build staging as of `cutoff`, then replace it with a full refresh from all raw rows.

    Use this to backfill historical data after correcting a field definition. Tables are replaced,
    not merged. Returns summary statistics for each rebuilt table.
    """
    data = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    rebuild_staging(warehouse, data.before(cutoff).raw)
    rebuild_staging(warehouse, data.raw)

    def profile_table(feed: Feed) -> DataFrame:
        rebuilt = warehouse.staged(feed).read()
        return rebuilt.agg(
            F.lit(feed.staging_name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.count_distinct(feed.key).alias("distinct_keys"),
            F.min(feed.event_date).alias("first_date"),
            F.max(feed.event_date).alias("last_date"),
            F.max("loaded_at").alias("last_loaded_at"),
        )

    return union_all(map(profile_table, FEEDS))


def cdc_changes(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Compute the net changes between the claims snapshot at `cutoff` and the current state.

    Returns one insert, update or delete per claim that differs after applying the later loads and
    the change log.
    """
    data = Dataset(spark, data_dir)
    snapshot, merged = data.merged_then_and_now(CLAIMS, cutoff)
    current = apply_changes(
        merged, data.table("claim_changes"), CLAIMS.key, "change_id"
    )
    return compute_net_changes(snapshot, current, CLAIMS.key, CLAIMS.field_names[1:])


def _store_staged(data: Dataset, warehouse_dir: str | None, feed: Feed) -> DataFrame:
    return Warehouse(data.spark, warehouse_dir).staged(feed).replace(data.staged(feed))


def _merge_in_two_runs(
    data: Dataset, warehouse_dir: str | None, feed: Feed, cutoff: datetime
) -> DataFrame:
    """Write the loads before `cutoff`, then upsert the later loads into the same table."""
    for warehouse in data.two_runs(warehouse_dir, cutoff):
        table = warehouse.merged(feed)
        if batch := warehouse.history(feed).batch_after(table.has):
            staged = stage(batch.rows, feed)
            if not batch.afresh:
                staged = warehouse.newest_batch(feed).replace(staged)
            merge_into(table, staged, feed, batch.id, batch.afresh)
    return read_merged(table, feed)
