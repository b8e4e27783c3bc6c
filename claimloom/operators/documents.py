"""Convert between JSON documents and flat rows using declared fields."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimloom.functions.payload import (
    PAYLOAD,
    Field,
    Json,
    has_value_sql,
    field_value_sql,
    with_payload,
)

ELEMENT = Json("_element")


def extract_raw_fields(
    df: DataFrame, source: Json, fields: Sequence[Field], keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Select `fields` as raw strings, without null-token handling or casting, plus `keep_cols`."""
    field_exprs = (
        f"{source.at(field.path).sql('string')} AS `{field.name}`" for field in fields
    )
    return df.selectExpr(*field_exprs, *keep_cols)


def extract_typed_fields(
    df: DataFrame,
    source: Json,
    fields: Sequence[Field],
    keep_cols: Sequence[str] = (),
    required_fields: Sequence[str] = (),
) -> DataFrame:
    """Select typed `fields` from an already parsed JSON value, plus `keep_cols`.

    Rows are dropped if any of the string fields in `required_fields` resolves to null.
    """
    raw_fields_df = extract_raw_fields(df, source, fields, keep_cols)
    for name in required_fields:
        raw_fields_df = raw_fields_df.filter(has_value_sql(name))
    return raw_fields_df.selectExpr(
        *(f"{field_value_sql(field)} AS `{field.name}`" for field in fields), *keep_cols
    )


def shred(
    raw_df: DataFrame, fields: Sequence[Field], keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Parse each `raw_data` payload into a typed row. Invalid payloads and values yield nulls."""
    return extract_typed_fields(with_payload(raw_df), PAYLOAD, fields, keep_cols)


def flatten(
    raw_df: DataFrame,
    array_path: str,
    element_fields: Sequence[Field],
    parent_fields: Sequence[Field] = (),
    keep_cols: Sequence[str] = (),
) -> DataFrame:
    """Explode a payload's array into one row per element, with a zero-based `position`.

    A payload with no elements still yields one row, with null position and element fields.
    """
    parents_df = extract_typed_fields(
        with_payload(raw_df), PAYLOAD, parent_fields, [PAYLOAD.column, *keep_cols]
    )
    explode_expr = F.posexplode_outer(PAYLOAD.at(array_path).elements())
    exploded_df = parents_df.select("*", explode_expr.alias("position", ELEMENT.column))
    passthrough_cols = [
        "position",
        *(field.name for field in parent_fields),
        *keep_cols,
    ]
    return extract_typed_fields(exploded_df, ELEMENT, element_fields, passthrough_cols)


def nest_fields(df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Nest flat columns into structs and arrays by field path. This is the inverse of `shred`."""
    tree: dict = {}
    for field in fields:
        segments = re.findall(r"\[(\d+)\]|([^.\[]+)", field.path)
        *parents, leaf = (key or int(index) for index, key in segments)
        subtree = tree
        for segment in parents:
            subtree = subtree.setdefault(segment, {})
        subtree[leaf] = F.col(field.name)
    return df.select(
        *(_build_nested_column(node).alias(key) for key, node in tree.items())
    )


def _build_nested_column(node: dict | Column) -> Column:
    if not isinstance(node, dict):
        return node
    if all(isinstance(segment, int) for segment in node):
        return F.array(
            *(
                _build_nested_column(node.get(index, F.lit(None)))
                for index in range(max(node) + 1)
            )
        )
    return F.struct(
        *(_build_nested_column(child).alias(key) for key, child in node.items())
    )
