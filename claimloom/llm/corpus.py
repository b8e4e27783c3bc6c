"""Shared helpers for document tables, which have at least the columns `doc_id` and `text`."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_KEYS = 1_000_000


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string, replacing null with an empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only `doc_id` and a non-null `text`, to avoid collisions with temporary columns."""
    return docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))


def text_digest() -> Column:
    """Return a 16-byte hash of a document's text, which identifies exact duplicates."""
    return F.unhex(F.substring(F.sha2(text_or_empty(), 256), 1, 32))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix `name` with underscores until it does not collide with a column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def broadcast_if_small(
    keys_df: DataFrame, max_rows: int = MAX_BROADCAST_KEYS
) -> DataFrame:
    """Add a broadcast hint to materialized, fixed-width keys if there are at most `max_rows`.

    Above `max_rows`, the join shuffles both sides and gives the same result.
    """
    return F.broadcast(keys_df) if keys_df.count() <= max_rows else keys_df


def exclude_by_digest(docs: DataFrame, digests_df: DataFrame) -> DataFrame:
    """Drop the documents whose text digest is in `digests_df`, keeping all columns.

    `digests_df` should be materialized and deduplicated.
    """
    join_key = unique_column_name(docs, "digest")
    excluded_df = broadcast_if_small(digests_df.select(F.col("digest").alias(join_key)))
    return (
        docs.withColumn(join_key, text_digest())
        .join(excluded_df, join_key, "left_anti")
        .drop(join_key)
    )
