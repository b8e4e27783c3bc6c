"""Parse raw rows into typed columns and validate their required keys."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimloom.feeds import LINEAGE_COLUMNS, Feed
from claimloom.functions.payload import (
    PAYLOAD,
    Field,
    extract_distinct_strings,
    with_payload,
)
from claimloom.functions.periods import timestamp_ntz_literal
from claimloom.operators.documents import ELEMENT, extract_typed_fields, shred

IS_STAGED = "rejection_reason IS NULL"


def has_required_keys(feed: Feed) -> Column:
    """Return a condition that is true when all of the feed's required fields are non-null."""
    return F.expr(" AND ".join(f"{name} IS NOT NULL" for name in feed.required))


def stage(
    raw_df: DataFrame, feed: Feed, extra_fields: Sequence[Field] = ()
) -> DataFrame:
    """Parse the raw rows that have their required keys. Duplicates are kept for quality checks."""
    return extract_typed_fields(
        with_payload(raw_df),
        PAYLOAD,
        [*feed.fields, *extra_fields],
        LINEAGE_COLUMNS,
        feed.required,
    )


def stage_with_codes(raw_df: DataFrame, feed: Feed, list_path: str) -> DataFrame:
    """Return staged rows with `codes`, the distinct codes in the array at `list_path`."""
    codes = extract_distinct_strings(PAYLOAD.at(list_path), "code")
    parsed = with_payload(raw_df).withColumn("codes", codes)
    return extract_typed_fields(
        parsed, PAYLOAD, feed.fields, [*LINEAGE_COLUMNS, "codes"], feed.required
    )


def classify_rows(
    raw_df: DataFrame, feed: Feed, extra_fields: Sequence[Field] = ()
) -> DataFrame:
    """Parse all raw rows and flag invalid ones, so one parse feeds both staging and quarantine."""
    return with_rejection_reason(
        shred(raw_df, [*feed.fields, *extra_fields], [*LINEAGE_COLUMNS, "raw_data"]),
        feed,
    )


def with_rejection_reason(typed_df: DataFrame, feed: Feed) -> DataFrame:
    """Add a `rejection_reason` that lists a row's missing required keys, or is null if valid.

    Only rejected rows keep their `raw_data`, to reduce storage.
    """
    missing_keys_sql = ", ".join(
        f"CASE WHEN {name} IS NULL THEN '{name}' END" for name in feed.required
    )
    is_rejected = ~has_required_keys(feed)
    reason = F.when(
        is_rejected, F.expr(f"'null ' || concat_ws(' and ', {missing_keys_sql})")
    )
    return typed_df.withColumns(
        {"raw_data": F.when(is_rejected, F.col("raw_data")), "rejection_reason": reason}
    )


def accepted(classified: DataFrame) -> DataFrame:
    """Return the classified rows that passed validation."""
    return classified.filter(IS_STAGED).drop("raw_data", "rejection_reason")


def rejected(classified: DataFrame, now: datetime) -> DataFrame:
    """Return the classified rows that failed validation, in the error table schema."""
    return classified.filter("rejection_reason IS NOT NULL").select(
        "raw_data",
        *LINEAGE_COLUMNS,
        "rejection_reason",
        timestamp_ntz_literal(now).alias("rejected_at"),
    )


def unpack_bundles(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Explode JSON arrays and FHIR bundles into staged rows, one per valid nested document.

    `wrapper` is the container type, and `entry_no` is the document's zero-based index in it.
    """
    is_bundle = PAYLOAD.at("resourceType").text() == "Bundle"
    entries = F.when(is_bundle, PAYLOAD.at("entry").elements()).otherwise(
        PAYLOAD.elements()
    )
    exploded = with_payload(raw_df).select(
        F.when(is_bundle, "bundle").otherwise("array").alias("wrapper"),
        F.posexplode(entries).alias("entry_no", "entry"),
        *LINEAGE_COLUMNS,
    )
    resource = F.try_variant_get("entry", "$.resource", "variant")
    document = F.when(F.col("wrapper") == "bundle", resource).otherwise(F.col("entry"))
    documents = exploded.withColumn(ELEMENT.column, document)
    position_columns = ["wrapper", "entry_no"]
    staged = extract_typed_fields(
        documents,
        ELEMENT,
        feed.fields,
        [*position_columns, *LINEAGE_COLUMNS],
        feed.required,
    )
    return staged.select(*position_columns, *feed.columns)
