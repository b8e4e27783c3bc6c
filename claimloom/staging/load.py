"""Load raw rows into the staging and error tables."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.feeds import FEEDS, Feed
from claimloom.functions.numbers import count_total
from claimloom.operators.frames import create_literal_df, union_all
from claimloom.operators.joins import semi_join
from claimloom.session import map_concurrently, run_concurrently
from claimloom.sources.audit import RAW_LAYER
from claimloom.sources.tables import BACKFILL_PREFIX, fingerprint
from claimloom.sources.warehouse import Warehouse
from claimloom.staging.deliveries import Deliveries, row_id, parse_raw_rows
from claimloom.staging.merge import sync_feed_schema, merge_into, read_merged
from claimloom.staging.typed import IS_STAGED, accepted, rejected, stage

# Fallback payload paths for key fields that some senders misname.
KEY_ALIASES = {"claim_id": "claimId", "member_id": "memberId", "pa_id": "paId"}

LOAD_COUNT_COLUMNS = (
    "rows_read",
    "inserted",
    "updated",
    "rejected",
    "staged_total",
    "errors_total",
)

_LOAD_STEP = "staging.load"
_REPLAY_PREFIX = "replay-"


def load_staging(warehouse: Warehouse, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
    """Upsert each feed's new raw rows, quarantine its rejected rows and log the run.

    Returns the `LOAD_COUNT_COLUMNS` for each `feed`, plus their totals as feed 'all'. A retry after
    a failure is idempotent, and its counts cover both runs.
    """

    def load_feed(feed: Feed) -> tuple[str, list[int]]:
        deliveries = Deliveries(warehouse, feed)
        deliveries.take_in()
        stage_deliveries(deliveries)
        return (
            f"{feed.name}.{deliveries.table.newest_batch_id()}",
            _counts_since_last_logged_run(deliveries),
        )

    with warehouse.audit.on_failure(_LOAD_STEP, RAW_LAYER):
        batch_ids, counts = zip(*map_concurrently(warehouse.spark, feeds, load_feed))
    totals = dict(zip(LOAD_COUNT_COLUMNS, map(sum, zip(*counts))))
    with warehouse.audit.step(_LOAD_STEP, RAW_LAYER, *batch_ids) as step:
        step.rows_loaded = totals["rows_read"] - totals["rejected"]
        step.rows_rejected = totals["rejected"]
        step.message = (
            "{staged_total} rows staged, {errors_total} in quarantine".format(**totals)
        )
    report_rows = [
        (feed.name, *feed_counts) for feed, feed_counts in zip(feeds, counts)
    ] + [("all", *totals.values())]
    counts_schema = ", ".join(f"{name} bigint" for name in LOAD_COUNT_COLUMNS)
    return create_literal_df(
        warehouse.spark, report_rows, f"feed string, {counts_schema}"
    )


def stage_deliveries(deliveries: Deliveries) -> None:
    """Apply a feed's pending typed rows to its merged and quarantine tables."""
    warehouse = deliveries.warehouse
    feed = deliveries.feed
    merged_table = warehouse.merged(feed)
    error_table = warehouse.errors(feed)

    def merge_accepted() -> None:
        sync_feed_schema(merged_table, feed)
        if batch := deliveries.batch_after(merged_table.has):
            merge_into(merged_table, accepted(batch.rows), feed, batch.id, batch.afresh)

    def quarantine_rejected() -> None:
        if batch := deliveries.batch_after(error_table.has):
            error_table.append(
                rejected(batch.rows, warehouse.clock()), batch.id, batch.afresh
            )

    run_concurrently(warehouse.spark, merge_accepted, quarantine_rejected)


def backfill(deliveries: Deliveries) -> None:
    """Backfill a newly added field by reparsing the raw rows that predate it as a new batch.

    Nulls sort lowest, so each row supersedes only its own earlier version. Rows ingested after the
    field was added already have it. This is a no-op directly after another backfill.
    """
    warehouse = deliveries.warehouse
    feed = deliveries.feed
    merged_table = warehouse.merged(feed)
    sync_feed_schema(merged_table, feed)
    if not merged_table.newest_batch_id().startswith(BACKFILL_PREFIX):
        reparsed_df = parse_raw_rows(deliveries.outdated_raw_rows(), feed).filter(
            IS_STAGED
        )
        deliveries.table.append(
            reparsed_df, f"{BACKFILL_PREFIX}{merged_table.version()}"
        )


def rebuild_staging(
    warehouse: Warehouse,
    read_raw: Callable[[Feed], DataFrame],
    feeds: Sequence[Feed] = FEEDS,
) -> None:
    """Rebuild the unmerged staging tables from raw data, e.g. after fixing a feed definition."""
    map_concurrently(
        warehouse.spark,
        feeds,
        lambda feed: warehouse.staged(feed).replace(stage(read_raw(feed), feed)),
    )


def replay_errors(
    warehouse: Warehouse, feed: Feed, aliases: Mapping[str, str] = KEY_ALIASES
) -> DataFrame:
    """Reload quarantined rows whose missing keys exist under a fallback path, and log the run.

    `aliases` maps a field to its fallback path. Repaired rows keep their original file and load
    time, so staging ends up as if they had never been rejected, and the next run propagates them
    to the marts. Other rows stay in quarantine. If no row can be repaired, nothing is written.

    Returns the merged row for each key repaired by any replay, with its `repaired_rows` count and
    `was_new`, which is true if the key has only repaired rows.
    """
    deliveries = Deliveries(warehouse, feed)
    error_table = warehouse.errors(feed)
    quarantined_df = error_table.read()
    repaired_df = parse_raw_rows(quarantined_df, feed, aliases).filter(IS_STAGED)
    if repaired_count := repaired_df.count():
        with warehouse.audit.step(
            f"staging.replay_{feed.name}", error_table.name
        ) as step:
            deliveries.note_declaration()
            batch_ids = (write.batch_id for write in deliveries.table.newest_first())
            last_load_id = next(
                (
                    batch_id
                    for batch_id in batch_ids
                    if not batch_id.startswith(_REPLAY_PREFIX)
                ),
                "",
            )
            deliveries.table.append(
                repaired_df,
                _REPLAY_PREFIX + fingerprint(last_load_id, *aliases.items()),
            )
            stage_deliveries(deliveries)
            errors_df = error_table.read().withColumn("row_id", row_id())
            remaining_df = error_table.replace(
                errors_df.join(repaired_df, "row_id", "left_anti").drop("row_id")
            )
            step.rows_loaded, step.rows_rejected = repaired_count, remaining_df.count()

    staged_df = accepted(deliveries.read())
    repair_stats_df = (
        semi_join(staged_df, staged_df.filter("is_repaired"), feed.key)
        .groupBy(feed.key)
        .agg(
            F.count_if("is_repaired").alias("repaired_rows"),
            F.bool_and("is_repaired").alias("was_new"),
        )
    )
    return read_merged(warehouse.merged(feed), feed).join(repair_stats_df, feed.key)


def _counts_since_last_logged_run(deliveries: Deliveries) -> list[int]:
    """Compute load counts since the last logged run from the tables, so they survive a restart."""
    warehouse = deliveries.warehouse
    feed = deliveries.feed
    merged_table = warehouse.merged(feed)
    error_table = warehouse.errors(feed)
    is_logged = partial(warehouse.audit.has_finished, _LOAD_STEP)
    batch_ids = deliveries.table.batch_ids_after(
        lambda batch_id: is_logged(f"{feed.name}.{batch_id}")
    )
    upserted_df = merged_table.read_batches(*batch_ids).filter("batch_rows > 0")
    count_dfs = [
        upserted_df.selectExpr(
            "batch_rows AS rows_read",
            "int(was_new) AS inserted",
            "int(NOT was_new) AS updated",
        ),
        error_table.read_batches(*batch_ids).selectExpr(
            "1 AS rows_read", "1 AS rejected"
        ),
        merged_table.read().selectExpr("1 AS staged_total"),
        error_table.read().selectExpr("1 AS errors_total"),
    ]
    return list(
        union_all(count_dfs, ragged=True)
        .agg(*map(count_total, LOAD_COUNT_COLUMNS))
        .first()
    )
