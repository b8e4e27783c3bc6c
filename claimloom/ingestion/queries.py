"""Ingestion queries: landing delivered files, loading them, and exporting the feeds."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from claimloom.dataset import Dataset
from claimloom.defaults import INGEST_TIME
from claimloom.feeds import CLAIMS, FEEDS, LINEAGE_COLUMNS, PATIENTS, PRIOR_AUTH, Feed
from claimloom.functions.payload import Field
from claimloom.ingestion.export import export_feeds
from claimloom.ingestion.landing import (
    Landing,
    get_file_arrival_times,
    filter_landed_between,
)
from claimloom.ingestion.lines import malformed_lines, repair_malformed_files
from claimloom.ingestion.loader import FeedLoadResult, ingest
from claimloom.operators.changes import conform_to_schema
from claimloom.operators.documents import shred
from claimloom.operators.frames import labelled, create_literal_df, union_all
from claimloom.scratch import new_scratch_path
from claimloom.sources.warehouse import Warehouse

SECOND_WAVE_START = datetime(2026, 1, 19)


def landing_upload(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upload the delivered lines as files and return a manifest of the landing folder.

    Returns one row per file with its size and MD5, for reconciliation with the sender's records,
    and one row for each feed that sent nothing on a day when other feeds did.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    lines = Dataset(spark, data_dir).table("landing_lines")
    landing = Landing.inside(warehouse)
    with warehouse.audit.step("landing.upload", landing.folder) as step:
        step.message = f"{landing.upload(lines)} files stored"
    return landing.manifest(get_file_arrival_times(lines))


def raw_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the delivered lines that are not valid JSON, before anything is loaded.

    Returns one row per malformed line, so that a sender can fix all errors in a file at once.
    """
    return malformed_lines(
        Dataset(spark, data_dir).table("landing_lines").drop("landed_at")
    )


def raw_ingest(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    now: datetime = INGEST_TIME,
) -> DataFrame:
    """Land the delivered files and append their lines to the raw table of their feed.

    A file with a malformed line is rejected entirely and recorded in the audit log. Returns the
    stored rows, each with the record key extracted from its payload.
    """
    warehouse = Warehouse(spark, warehouse_dir, clock=lambda: now)
    landing = Landing.inside(warehouse)
    landing.upload(Dataset(spark, data_dir).table("landing_lines"))
    ingest(warehouse, landing)

    def read_raw_rows(feed: Feed) -> DataFrame:
        key_field = Field("record_key", path=feed.fields[0].path)
        keyed_df = shred(
            warehouse.raw(feed).read(), [key_field], [*LINEAGE_COLUMNS, "raw_data"]
        )
        return labelled(
            keyed_df.select(*LINEAGE_COLUMNS, key_field.name, "raw_data"),
            feed=feed.name,
        )

    return union_all(map(read_raw_rows, FEEDS))


def raw_ingest_atomic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each feed atomically, then blank the malformed lines and retry the blocked files.

    A partially loaded feed looks successful but skews every aggregate, so one malformed line
    blocks the whole feed. Returns one row per attempt and feed.
    """
    warehouse = Warehouse(spark)
    lines = Dataset(spark, data_dir).table("landing_lines")
    landing = Landing.inside(warehouse)
    reports = []
    for attempt, delivery_df in enumerate(
        [lines, repair_malformed_files(lines)], start=1
    ):
        landing.upload(delivery_df)
        results = ingest(warehouse, landing, atomic=True)
        reports.append(
            labelled(_build_load_report(warehouse, results), attempt=attempt)
        )
    return union_all(reports).selectExpr(
        "attempt", "feed", "status", "rows_loaded", "table_rows AS visible_rows"
    )


def raw_ingest_once(
    spark: SparkSession, data_dir: str, second_wave_from: datetime = SECOND_WAVE_START
) -> DataFrame:
    """Demonstrate that ingestion is idempotent across four runs of a restarted loader.

    The first three runs see the early files, then all files, then no new files. The fourth forces
    a reload of the claims feed. Returns one row per run and feed.
    """
    lines = Dataset(spark, data_dir).table("landing_lines")
    warehouse_dir = new_scratch_path(spark, "warehouse")
    landing = Landing.inside(Warehouse(spark, warehouse_dir))

    def run_load(run_no: int, force: tuple[Feed, ...] = ()) -> DataFrame:
        # Reopen the warehouse on each run to simulate a job restart.
        warehouse = Warehouse(spark, warehouse_dir)
        results = ingest(warehouse, landing, force=force)
        return labelled(
            _build_load_report(warehouse, results).drop("status"), run_no=run_no
        )

    landing.upload(filter_landed_between(lines, datetime.min, second_wave_from))
    first_report = run_load(1)
    landing.upload(filter_landed_between(lines, second_wave_from, datetime.max))
    return union_all(
        [first_report, run_load(2), run_load(3), run_load(4, force=(CLAIMS,))]
    )


def feed_export(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Export the merged records in the feeds' nested format, for a partner to load.

    Returns one row per document, read back from the gzipped files.
    """
    merged_dfs = map(Dataset(spark, data_dir).merged, (CLAIMS, PATIENTS, PRIOR_AUTH))
    exports = export_feeds(Warehouse(spark, warehouse_dir), *merged_dfs)
    output_schema = StructType.fromDDL(
        "record_key string, start_date date, end_date date, line_of_business string, "
        "member_liability decimal(13,2)"
    )

    def conform_export(feed: Feed) -> DataFrame:
        renames = {
            feed.key: "record_key",
            feed.event_date: "start_date",
            "coverage_end": "end_date",
            "decision_date": "end_date",
        }
        return labelled(
            conform_to_schema(exports[feed].withColumnsRenamed(renames), output_schema),
            feed=feed.name,
        )

    return union_all(map(conform_export, exports))


def _build_load_report(
    warehouse: Warehouse, results: list[FeedLoadResult]
) -> DataFrame:
    """Return each feed's load result with the current row count of its raw table."""
    results_df = create_literal_df(
        warehouse.spark,
        [
            (result.feed, result.status, result.files_loaded, result.rows_loaded)
            for result in results
        ],
        "feed string, status string, files_loaded bigint, rows_loaded bigint",
    )
    raw_df = union_all(
        labelled(warehouse.raw(feed).read(), feed=feed.name) for feed in FEEDS
    )
    row_counts_df = raw_df.groupBy("feed").agg(F.count("*").alias("table_rows"))
    return results_df.join(row_counts_df, "feed", "left").fillna(0, ["table_rows"])
