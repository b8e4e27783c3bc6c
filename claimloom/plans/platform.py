"""Entry point for the full pipeline, from landed files to governed marts."""

from collections.abc import Collection
from datetime import datetime
from functools import partial
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame

from claimloom.feeds import Feed
from claimloom.functions.periods import timestamp_ntz_literal
from claimloom.ingestion.landing import Landing
from claimloom.ingestion.loader import FeedLoadResult, ingest
from claimloom.marts.model import Model
from claimloom.marts.refresh import refresh_marts
from claimloom.monitoring.deliveries import FRESH_STATUS, feed_freshness
from claimloom.plans.build import parse_feed, stage_feed
from claimloom.quality.checks import run_suite
from claimloom.quality.gate import Gate, enforce_quality_gate
from claimloom.session import map_concurrently, run_concurrently
from claimloom.sources.audit import RAW_LAYER, STAGING_LAYER
from claimloom.sources.tables import fingerprint
from claimloom.sources.warehouse import Warehouse


class RunReport(NamedTuple):
    """Summary of a platform run. `freshness` holds the stored freshness status of every feed."""

    loads: list[FeedLoadResult]
    freshness: DataFrame
    stale_feeds: list[str]
    rows_set_aside: int


def run_platform(
    warehouse: Warehouse,
    landing: Landing | None = None,
    model: Model = Model(),
    *,
    gate: Gate = Gate.RECORD,
    backfill: Collection[Feed] = (),
    fresh_at: datetime | None = None,
) -> RunReport:
    """Ingest new files, stage new rows, run quality checks and refresh the marts, logging each step.

    Safe to run on a schedule and to retry after a failure: each step derives its pending work from
    the stored tables, so nothing is loaded or applied twice.

    `gate` controls how failed checks are handled; `Gate.BLOCK` raises `ChecksFailed`
    before staging or any mart is modified. Table schemas evolve with `model`, and new columns are
    null for existing rows until their feed is listed in `backfill`. Feed freshness is evaluated at
    `fresh_at`, which defaults to the current time.
    """
    spark = warehouse.spark
    loads = ingest(warehouse, landing, model.feeds) if landing else []
    with warehouse.audit.together():
        (freshness_df, stale_feeds), *_ = run_concurrently(
            spark,
            partial(_check_feed_freshness, warehouse, fresh_at or warehouse.clock()),
            *(partial(parse_feed, warehouse, feed, backfill) for feed in model.feeds),
        )
        quarantined_count = (
            0
            if gate is Gate.RECORD
            else enforce_quality_gate(warehouse, model.feeds, gate)
        )
        map_concurrently(spark, model.feeds, partial(stage_feed, warehouse))
        checks = (
            [partial(_run_quality_checks, warehouse, model)]
            if gate is Gate.RECORD
            else []
        )
        run_concurrently(
            spark, partial(refresh_marts, warehouse, model, bool(backfill)), *checks
        )
    return RunReport(loads, freshness_df, stale_feeds, quarantined_count)


def _check_feed_freshness(
    warehouse: Warehouse, at: datetime
) -> tuple[DataFrame, list[str]]:
    table = warehouse.feed_freshness
    batch_id = uuid4().hex
    with warehouse.audit.step("monitoring.freshness", RAW_LAYER) as step:
        timestamp_cols = {
            "run_ts": timestamp_ntz_literal(warehouse.clock()),
            "graded_at": timestamp_ntz_literal(at),
        }
        table.append(
            feed_freshness(warehouse.raw_rows, at).withColumns(timestamp_cols), batch_id
        )
        freshness_df = table.read_batches(batch_id).drop(*timestamp_cols)
        stale_feeds = sorted(
            row.feed for row in freshness_df.collect() if row.status != FRESH_STATUS
        )
        step.message = f"Stale feeds: {', '.join(stale_feeds) or 'none'}"
    return freshness_df, stale_feeds


def _run_quality_checks(warehouse: Warehouse, model: Model) -> None:
    batch_id = fingerprint(
        *(warehouse.merged(feed).newest_batch_id() for feed in model.feeds)
    )
    with warehouse.audit.step("quality.checks", STAGING_LAYER, batch_id) as step:
        result = run_suite(
            warehouse, lambda feed: warehouse.merged(feed).read(), batch_id
        )
        step.message = f"{result.failed_checks} checks failed"
