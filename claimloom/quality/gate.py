"""Quality gates that publish staged data only when every row passes the row-level checks."""

from collections.abc import Mapping, Sequence
from enum import StrEnum
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.feeds import Feed
from claimloom.functions.periods import timestamp_ntz_literal
from claimloom.quality.checks import ROW_CHECKS, run_suite, with_failed_checks
from claimloom.session import map_concurrently
from claimloom.sources.audit import FAILED, STAGING_LAYER
from claimloom.sources.warehouse import Warehouse
from claimloom.staging.deliveries import Deliveries
from claimloom.staging.typed import accepted

_HAS_FAILED_CHECKS = "size(failed_checks) > 0"


class Gate(StrEnum):
    """How a run handles staged rows that fail a check."""

    RECORD = "record"
    BLOCK = "block"
    SET_ASIDE = "set-aside"


class ChecksFailed(Exception):
    """Raised when delivered rows fail their checks. Staging and the marts are left unchanged."""

    def __init__(self, violating_rows: int) -> None:
        super().__init__(
            f"The run was blocked by {violating_rows} rows that fail checks"
        )
        self.violating_rows = violating_rows


class Release(NamedTuple):
    """The outcome of a publish attempt for one feed."""

    feed: str
    candidate_rows: int
    violating_rows: int
    released: bool
    visible_rows: int


def enforce_quality_gate(
    warehouse: Warehouse, feeds: Sequence[Feed], gate: Gate
) -> int:
    """Quarantine violating rows or block the run, and return the number of rows quarantined.

    All active deliveries are checked, including superseded ones, because member history and the
    dimensions are built from all of them. Check results are persisted, and a blocked run is
    logged as failed.
    """

    def record_violations(feed: Feed) -> tuple[DataFrame, int]:
        checked_df = with_failed_checks(
            accepted(Deliveries(warehouse, feed).read()), feed
        )
        violations_df = warehouse.findings(feed).replace(
            checked_df.filter(_HAS_FAILED_CHECKS)
        )
        return violations_df, violations_df.count()

    def quarantine_feed(feed: Feed) -> None:
        violations_df, count = violations_by_feed[feed.name]
        if count:
            Deliveries(warehouse, feed).set_aside(violations_df)

    with warehouse.audit.step("quality.gate", STAGING_LAYER) as step:
        feed_names = (feed.name for feed in feeds)
        violations_by_feed = dict(
            zip(feed_names, map_concurrently(warehouse.spark, feeds, record_violations))
        )
        result = run_suite(
            warehouse, lambda feed: violations_by_feed[feed.name][0], suite=ROW_CHECKS
        )
        step.rows_rejected = sum(count for _, count in violations_by_feed.values())
        step.message = f"{result.failed_checks} checks failed"
        if gate is Gate.SET_ASIDE:
            map_concurrently(warehouse.spark, feeds, quarantine_feed)
        elif step.rows_rejected:
            step.status = FAILED
    if step.status == FAILED:
        raise ChecksFailed(step.rows_rejected)
    return step.rows_rejected


def publish(
    warehouse: Warehouse, candidates: Mapping[Feed, DataFrame], batch_id: str
) -> list[Release]:
    """Publish the merged rows of all feeds, or none if any row fails a check, and log the outcome.

    The feeds reference each other, so a violation in one blocks them all. Candidates are read
    twice and must not change between reads, so pass materialized tables.
    """

    def count_rows_and_violations(feed: Feed) -> tuple[int, int]:
        checked_df = with_failed_checks(candidates[feed], feed)
        return tuple(
            checked_df.selectExpr("count(*)", f"count_if({_HAS_FAILED_CHECKS})").first()
        )

    def publish_if_valid(feed: Feed) -> Release:
        table = warehouse.released(feed)
        visible_df = (
            table.replace(candidates[feed], batch_id) if all_valid else table.read()
        )
        return Release(feed.name, *counts[feed], all_valid, visible_df.count())

    with warehouse.audit.step("quality.publish", STAGING_LAYER, batch_id) as step:
        counts = dict(
            zip(
                candidates,
                map_concurrently(
                    warehouse.spark, candidates, count_rows_and_violations
                ),
            )
        )
        step.rows_rejected = sum(
            violation_count for _, violation_count in counts.values()
        )
        all_valid = step.rows_rejected == 0
        releases = map_concurrently(warehouse.spark, candidates, publish_if_valid)
        if all_valid:
            step.rows_loaded = sum(release.visible_rows for release in releases)
        else:
            step.status, step.message = (
                FAILED,
                "Release blocked by rows that fail checks",
            )
    return releases


def quarantine_violations(
    warehouse: Warehouse, candidates: Mapping[Feed, DataFrame], batch_id: str
) -> dict[Feed, DataFrame]:
    """Quarantine violating rows with their failed checks, and return each feed's valid rows."""

    def quarantine_feed(feed: Feed) -> DataFrame:
        checked_df = with_failed_checks(candidates[feed], feed)
        now = timestamp_ntz_literal(warehouse.clock())
        violations_df = checked_df.filter(_HAS_FAILED_CHECKS).withColumn(
            "set_aside_at", now
        )
        warehouse.violations(feed).replace(violations_df, batch_id)
        return checked_df.filter(~F.expr(_HAS_FAILED_CHECKS)).drop("failed_checks")

    return dict(
        zip(candidates, map_concurrently(warehouse.spark, candidates, quarantine_feed))
    )
