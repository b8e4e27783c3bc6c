"""Idempotent loading of landed files into the raw tables. Each file is loaded atomically.

A load reads its files twice: once to validate them, once to append the accepted ones. Validation
results are written before the data, but a file counts as loaded only when the raw table contains
that load's batch. The append is therefore the load's single commit point.
"""

from collections.abc import Collection, Sequence
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.feeds import FEEDS, Feed
from claimloom.functions.numbers import count_total, count_where
from claimloom.functions.periods import timestamp_ntz_literal
from claimloom.ingestion.landing import Landing
from claimloom.ingestion.lines import NON_BLANK_LINE_SQL, with_parse_error
from claimloom.operators.frames import create_literal_df
from claimloom.scratch import materialize
from claimloom.session import map_concurrently
from claimloom.sources.audit import FAILED, SKIPPED, SUCCESS
from claimloom.sources.warehouse import Warehouse

LOADED = "loaded"
REFUSED = "refused"
HELD_BACK = "held back"


class FeedLoadResult(NamedTuple):
    """The result of loading one feed. `files_loaded` counts only files that added a row."""

    feed: str
    status: str
    files_loaded: int = 0
    rows_loaded: int = 0
    rows_refused: int = 0
    refused_files: tuple[str, ...] = ()


def ingest(
    warehouse: Warehouse,
    landing: Landing,
    feeds: Sequence[Feed] = FEEDS,
    *,
    atomic: bool = False,
    force: Collection[Feed] = (),
) -> list[FeedLoadResult]:
    """Append each feed's new files to its raw table, one row per non-blank line, and log the load.

    A file with a malformed line is rejected entirely and retried by the next load. With `atomic`,
    it also blocks the feed's other new files. Files are tracked by name; feeds in `force` have
    their files loaded even if they were loaded before.
    """

    def load_feed(feed: Feed) -> FeedLoadResult:
        with warehouse.audit.step(f"raw.{feed.name}", landing.folder) as step:
            landed_files = landing.file_names(feed)
            file_names = (
                landed_files
                if feed in force
                else _find_unloaded_files(warehouse, feed, landed_files)
            )
            result = _load_files(warehouse, landing, feed, file_names, atomic)
            step.status = result.status
            step.rows_loaded, step.rows_rejected = (
                result.rows_loaded,
                result.rows_refused,
            )
            if result.refused_files:
                step.message = f"Malformed lines in: {', '.join(result.refused_files)}"
        return result

    with warehouse.audit.together():
        return map_concurrently(warehouse.spark, feeds, load_feed)


def _find_unloaded_files(
    warehouse: Warehouse, feed: Feed, file_names: list[str]
) -> list[str]:
    """Return the files no committed load has ingested, without collecting the load history."""
    committed_batch_ids = [write.batch_id for write in warehouse.raw(feed).writes()]
    if not committed_batch_ids:
        return file_names
    attempts_df = warehouse.file_loads(feed).read_batches(*committed_batch_ids)
    landed_df = create_literal_df(
        warehouse.spark, [(name,) for name in file_names], "file_name string"
    )
    unloaded_df = landed_df.join(
        attempts_df.filter(F.col("status") == LOADED), "file_name", "left_anti"
    )
    return sorted(row.file_name for row in unloaded_df.collect())


def _load_files(
    warehouse: Warehouse,
    landing: Landing,
    feed: Feed,
    file_names: list[str],
    atomic: bool,
) -> FeedLoadResult:
    if not file_names:
        return FeedLoadResult(feed.name, SKIPPED)
    file_stats_df = materialize(_inspect_files(landing, file_names), "findings")
    totals = file_stats_df.agg(
        count_where("malformed_lines = 0 AND row_count > 0").alias("files_loaded"),
        count_total("IF(malformed_lines = 0, row_count, 0)").alias("rows_loaded"),
        count_total("IF(malformed_lines > 0, row_count, 0)").alias("rows_refused"),
        F.expr("collect_set(IF(malformed_lines > 0, file_name, NULL)) AS refused"),
        F.expr("min(IF(is_listed, NULL, file_name)) AS stray"),
        F.max("modified").alias("modified"),
    ).first()
    if totals.stray:
        raise IsADirectoryError(
            f"{totals.stray} lies in a subfolder of {landing.folder}"
        )
    accepted_files = (
        []
        if atomic and totals.refused
        else sorted(set(file_names) - set(totals.refused))
    )
    batch_id = f"load-{uuid4().hex}"
    now = timestamp_ntz_literal(warehouse.clock())

    valid_file_status = LOADED if accepted_files else HELD_BACK
    status = F.when(F.col("malformed_lines") > 0, REFUSED).otherwise(valid_file_status)
    attempts_df = file_stats_df.withColumns({"status": status, "attempted_at": now})
    warehouse.file_loads(feed).append(
        attempts_df.drop("is_listed", "modified"), batch_id
    )
    rejection_stats = totals.rows_refused, tuple(sorted(totals.refused))
    if not accepted_files:
        return FeedLoadResult(feed.name, FAILED, 0, 0, *rejection_stats)
    payloads_df = _read_payloads(landing, accepted_files, totals.modified).withColumn(
        "loaded_at", now
    )
    warehouse.raw(feed).append(payloads_df, batch_id)
    return FeedLoadResult(
        feed.name, SUCCESS, totals.files_loaded, totals.rows_loaded, *rejection_stats
    )


def _inspect_files(landing: Landing, file_names: list[str]) -> DataFrame:
    """Return each file's row count, malformed line count and modification time.

    `is_listed` marks the files that are in `file_names`.
    """
    lines_by_file = with_parse_error(landing.read_lines(file_names)).groupBy(
        "file_name"
    )
    stats_df = lines_by_file.agg(
        count_where(NON_BLANK_LINE_SQL).alias("row_count"),
        F.count("problem").alias("malformed_lines"),
        F.max("modified").alias("modified"),
    )
    listed_df = create_literal_df(landing.spark, zip(file_names), "file_name string")
    return (
        listed_df.withColumn("is_listed", F.lit(True))
        .join(stats_df, "file_name", "full")
        .fillna(0)
    )


def _read_payloads(
    landing: Landing, file_names: list[str], max_modified_time: int
) -> DataFrame:
    """Read the non-blank lines of accepted files, failing if a file changed after validation."""
    lines = landing.read_lines(file_names, may_be_marked=False).filter(
        NON_BLANK_LINE_SQL
    )
    return lines.selectExpr(
        f"""CASE WHEN modified <= {max_modified_time} THEN line_text
                 ELSE raise_error(file_name || ' changed during the load') END AS raw_data""",
        "file_name AS source_file",
    )
