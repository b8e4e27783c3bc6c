"""Merge the versions of each record into one row per business key.

A merged row is the key's latest version, nulls included, except that `loaded_at` and the feed's
insert-only fields keep their values from the first load. This is equivalent to upserting each load
in sequence, but runs as a single aggregation. It shuffles once, reduces hot keys with map-side
aggregation, and is independent of arrival order and batch boundaries.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimloom.feeds import Feed
from claimloom.operators.frames import create_literal_df
from claimloom.sources.tables import Batch, KeyedTable

# Columns that order the versions of a record. The feed's fields, in order, break ties.
DELIVERY_ORDER = ("loaded_at", "source_file")


def merge(staged: DataFrame, feed: Feed) -> DataFrame:
    """Deduplicate staged rows into one merged row per key."""
    return _first_and_latest(staged, feed).select(*_merged_columns(feed))


def mergeable(
    staged: DataFrame, feed: Feed, stored: DataFrame | None = None
) -> DataFrame:
    """Merge staged rows with the `stored` rows for the same keys and return the rows to upsert.

    Each row includes `batch_rows`, the number of staged rows for its key, and a `was_new` flag.
    """
    versions_df = staged.select(*feed.columns).withColumn("in_batch", F.lit(True))
    if stored is not None:
        existing_df = _reconstruct_staged_rows(stored, feed)
        versions_df = versions_df.unionByName(
            existing_df.withColumn("in_batch", F.lit(False))
        )
    batch_stats = [
        F.count_if("in_batch").alias("batch_rows"),
        F.bool_and("in_batch").alias("was_new"),
    ]
    return _first_and_latest(versions_df, feed, *batch_stats).select(
        *_merged_columns(feed), "batch_rows", "was_new", *_tiebreak_columns(feed)
    )


def merge_into(
    table: KeyedTable,
    staged: DataFrame,
    feed: Feed,
    batch_id: str,
    afresh: bool = False,
) -> None:
    """Upsert a batch into a merged table. Only a backfill writes keys that are not in the batch.

    Late-arriving rows never overwrite a newer stored version. Unless `afresh` is set, the batch is
    read more than once, so pass a materialized DataFrame.
    """
    table.fold(Batch(staged, batch_id, afresh), partial(mergeable, staged, feed))


def sync_feed_schema(table: KeyedTable, feed: Feed) -> None:
    """Evolve a merged table to the feed's current schema. New fields are null in existing rows."""
    if table.version():
        table.follow_columns(
            mergeable(create_literal_df(table.spark, [], feed.schema), feed).schema
        )


def read_merged(table: KeyedTable, feed: Feed) -> DataFrame:
    """Read a merged table without its merge metadata columns."""
    return table.read().select(*feed.columns)


def _first_and_latest(staged: DataFrame, feed: Feed, *aggregates: Column) -> DataFrame:
    """Aggregate each key into `latest` and `first` (latest row of the earliest load) structs."""
    order_columns = [*DELIVERY_ORDER, *feed.field_names[1:]]
    if feed.insert_only:
        negated_load_time = F.expr(
            "TIMESTAMP_NTZ '1970-01-01' - loaded_at AS earliness"
        )
        first = F.max(F.struct(negated_load_time, *order_columns))
    else:
        first = F.struct(F.min("loaded_at").alias("loaded_at"))
    latest = F.max(F.struct(*order_columns))
    return staged.groupBy(feed.key).agg(
        latest.alias("latest"), first.alias("first"), *aggregates
    )


def _insert_only_columns(feed: Feed) -> list[str]:
    return ["loaded_at", *feed.insert_only]


def _merged_columns(feed: Feed) -> list[str]:
    key, *value_columns = feed.columns
    insert_only = _insert_only_columns(feed)
    return [
        key,
        *(
            f"first.{name}" if name in insert_only else f"latest.{name}"
            for name in value_columns
        ),
    ]


def _tiebreak_columns(feed: Feed) -> list[Column]:
    """Return the `first` and `latest` values that a merged row omits but later merges compare."""
    insert_only = _insert_only_columns(feed)
    tiebreak_structs = [
        F.struct(*(f"latest.{name}" for name in insert_only)).alias("rest_of_latest")
    ]
    if feed.insert_only:
        updatable_columns = (
            f"first.{name}" for name in feed.columns[1:] if name not in insert_only
        )
        tiebreak_structs.append(F.struct(*updatable_columns).alias("rest_of_first"))
    return tiebreak_structs


def _reconstruct_staged_rows(stored: DataFrame, feed: Feed) -> DataFrame:
    """Expand each stored row into one or two staged rows that merge back to the same row."""
    columns = feed.columns

    def build_version_exprs(struct_col: str) -> dict[str, str]:
        struct_fields = (
            stored.schema[struct_col].dataType.names
            if struct_col in stored.columns
            else []
        )
        return {
            name: f"{struct_col}.`{name}`" if name in struct_fields else f"`{name}`"
            for name in columns
        }

    # For a key seen in only one load, the first and latest versions are the same row.
    has_multiple_loads = ~F.col("rest_of_latest.loaded_at").eqNullSafe(
        F.col("loaded_at")
    )
    is_first = F.explode(
        F.when(has_multiple_loads, F.lit([False, True])).otherwise(F.lit([False]))
    )
    first = build_version_exprs("rest_of_first")
    latest = build_version_exprs("rest_of_latest")
    select_exprs = (
        f"if(_first, {first[name]}, {latest[name]}) AS `{name}`" for name in columns
    )
    return stored.withColumn("_first", is_first).selectExpr(*select_exprs)
