"""Deduplication, upserts, schema evolution and change data capture (CDC) for keyed tables."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

INSERT = "insert"
UPDATE = "update"
DELETE = "delete"


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Deduplicate to the latest row per key by `order_cols`, appending any named `aggregates`.

    The remaining columns break ties, with nulls sorting lowest, so the result is deterministic.
    Uses an aggregation rather than a window so that map-side partial aggregation reduces a skewed
    key to one row per task before the shuffle.
    """
    tie_breakers = [name for name in df.columns if name not in {*keys, *order_cols}]
    latest = F.max(F.struct(*order_cols, *tie_breakers)).alias("_latest")
    agg_exprs = [value.alias(name) for name, value in aggregates.items()]
    output_cols = [name if name in keys else f"_latest.{name}" for name in df.columns]
    return df.groupBy(*keys).agg(latest, *agg_exprs).select(*output_cols, *aggregates)


def upsert(
    target_df: DataFrame,
    source_df: DataFrame,
    key: str,
    source_keys_df: DataFrame | None = None,
) -> DataFrame:
    """Upsert `source_df` into `target_df`, replacing all target rows with a matching key.

    Pass `source_keys_df` if the keys can be computed more cheaply than by evaluating `source_df`.
    """
    keys_df = source_df.select(key) if source_keys_df is None else source_keys_df
    unmatched_df = target_df.join(keys_df, key, "left_anti").select(*target_df.columns)
    return unmatched_df.unionByName(source_df)


class ColumnChanges(NamedTuple):
    """Column differences between a model's schema and the stored schema."""

    added: list[str]
    dropped: list[str]
    retyped: list[str]


def diff_schemas(stored_schema: StructType, target_schema: StructType) -> ColumnChanges:
    """Compare two schemas by column name and type."""
    old, new = (
        {f.name: f.dataType.simpleString() for f in schema}
        for schema in (stored_schema, target_schema)
    )
    return ColumnChanges(
        added=[name for name in new if name not in old],
        dropped=[name for name in old if name not in new],
        retyped=[name for name in new if old.get(name, new[name]) != new[name]],
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast `df` to `schema`, filling missing columns and nested fields with null and dropping extras."""
    return df.select(*_conform_fields(df, df.schema, schema))


def _conform_fields(
    parent: DataFrame | Column, source_schema: StructType, target_schema: StructType
) -> list[Column]:
    columns = []
    for field in target_schema:
        if field.name not in source_schema.names:
            value = F.lit(None).cast(field.dataType)
        elif isinstance(field.dataType, StructType):
            struct_col = parent[field.name]
            nested_cols = _conform_fields(
                struct_col, source_schema[field.name].dataType, field.dataType
            )
            value = F.when(struct_col.isNotNull(), F.struct(*nested_cols))
        else:
            value = parent[field.name].cast(field.dataType)
        columns.append(value.alias(field.name))
    return columns


def diff_snapshots(
    before_df: DataFrame, after_df: DataFrame, key: str, fields: Sequence[str]
) -> DataFrame:
    """Return the keys whose `fields` differ, with `op` and the `before` and `after` structs.

    Each snapshot must have one row per key. The comparison is null-safe.
    """
    old_df = before_df.select(key, F.struct(*fields).alias("before"))
    new_df = after_df.select(key, F.struct(*fields).alias("after"))
    op = (
        F.when(F.isnull("before"), INSERT)
        .when(F.isnull("after"), DELETE)
        .otherwise(UPDATE)
    )
    return (
        old_df.join(new_df, key, "full")
        .filter("NOT (before <=> after)")
        .withColumn("op", op)
    )


def compute_net_changes(
    before_df: DataFrame, after_df: DataFrame, key: str, fields: Sequence[str]
) -> DataFrame:
    """Return the inserts, updates and deletes that turn `before_df` into `after_df`.

    Deletes contain the deleted row's values. Updates list the modified columns in `changed_fields`.
    """
    changed_names = (
        F.when(F.expr(f"NOT (before.{name} <=> after.{name})"), name) for name in fields
    )
    changed_fields = F.when(F.col("op") == UPDATE, F.concat_ws(",", *changed_names))
    return (
        diff_snapshots(before_df, after_df, key, fields)
        .withColumn("shown", F.coalesce("after", "before"))
        .select("op", key, "shown.*", changed_fields.alias("changed_fields"))
    )


def apply_changes(
    target_df: DataFrame, changes_df: DataFrame, key: str, sequence_col: str
) -> DataFrame:
    """Apply full-row CDC records to `target_df`, using the highest `sequence_col` for each key."""
    existing_df = target_df.withColumn("op", F.lit(INSERT))
    change_log_df = changes_df.select(*target_df.columns, "op", sequence_col)
    latest_df = latest_per_key(
        change_log_df.unionByName(existing_df, allowMissingColumns=True),
        [key],
        [sequence_col],
    )
    return latest_df.filter(F.col("op") != DELETE).select(*target_df.columns)
