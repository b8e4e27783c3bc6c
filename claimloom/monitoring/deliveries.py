"""Ingestion metrics: row counts by layer, source file and load, plus data freshness."""

from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.feeds import FEEDS, Feed
from claimloom.functions.numbers import count_total, ratio
from claimloom.functions.periods import seconds_between, timestamp_ntz_literal
from claimloom.operators.frames import labelled, union_all
from claimloom.sources.audit import RAW_LAYER, SKIPPED, SUCCESS
from claimloom.staging.typed import classify_rows

# Freshness thresholds for the age of a feed's latest load.
WARN_AFTER = timedelta(hours=12)
ERROR_AFTER = timedelta(hours=24)
FRESH_STATUS = "pass"


def layer_counts(raw: DataFrame, feed: Feed) -> DataFrame:
    """Return one row with a raw table's total, merged, rejected and superseded row counts."""
    staged_key = F.expr(
        f"CASE WHEN rejection_reason IS NULL THEN {feed.key} END AS staged_key"
    )
    key_counts_df = (
        classify_rows(raw, feed).groupBy(staged_key).agg(F.count("*").alias("sent"))
    )
    return key_counts_df.agg(
        count_total("sent").alias("raw_rows"),
        F.count("staged_key").alias("staging_rows"),
        count_total("CASE WHEN staged_key IS NULL THEN sent END").alias("error_rows"),
        count_total("CASE WHEN staged_key IS NOT NULL THEN sent - 1 END").alias(
            "superseded_rows"
        ),
    )


def source_files(raw: DataFrame, feed: Feed) -> DataFrame:
    """Return the row count, rejected count and load times for each source file of a raw table."""
    by_file = classify_rows(raw, feed).groupBy("source_file")
    return by_file.agg(
        F.count("*").alias("row_count"),
        F.count("rejection_reason").alias("rejected"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
    )


def build_load_audit_entries(raw: DataFrame, feed: Feed) -> DataFrame:
    """Build one audit entry per load in a raw table, with that load's row counts."""
    by_load = classify_rows(raw, feed).groupBy(F.col("loaded_at").alias("run_ts"))
    load_counts_df = by_load.agg(
        F.count_if(F.isnull("rejection_reason")).alias("rows_loaded"),
        F.count("rejection_reason").alias("rows_rejected"),
    )
    return load_counts_df.withColumns(
        {
            "step_name": F.lit(f"staging.{feed.name}"),
            "source": F.lit(RAW_LAYER),
            "status": F.when(F.col("rows_loaded") > 0, SUCCESS).otherwise(SKIPPED),
            "message": F.format_string(
                "%d staged, %d rejected", "rows_loaded", "rows_rejected"
            ),
        }
    )


def freshness(
    df: DataFrame,
    now: datetime,
    timestamp_col: str = "loaded_at",
    warn_after: timedelta = WARN_AFTER,
    error_after: timedelta = ERROR_AFTER,
) -> DataFrame:
    """Return one row with the latest timestamp, its age and a status ('error' for an empty table)."""
    latest_df = df.agg(F.max(timestamp_col).alias("last_loaded_at"))
    age_seconds = seconds_between(F.col("last_loaded_at"), timestamp_ntz_literal(now))
    status = (
        F.when(age_seconds <= warn_after.total_seconds(), FRESH_STATUS)
        .when(age_seconds <= error_after.total_seconds(), "warn")
        .otherwise("error")
    )
    return latest_df.withColumn("seconds", age_seconds.cast("bigint")).select(
        "last_loaded_at",
        ratio("seconds", "3600", 2).alias("age_hours"),
        status.alias("status"),
    )


def feed_freshness(raw: Callable[[Feed], DataFrame], now: datetime) -> DataFrame:
    """Return the `freshness` of each feed's raw table."""
    return union_all(
        labelled(freshness(raw(feed), now), feed=feed.name) for feed in FEEDS
    )
