"""Raw payload profiling, to detect issues that lenient casting would otherwise hide."""

from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimloom.feeds import Feed
from claimloom.functions.payload import (
    PAYLOAD,
    Field,
    has_value_sql,
    field_value_sql,
    with_payload,
)
from claimloom.operators.documents import extract_raw_fields

# Maps Spark variant types to JSON type names. Any unlisted type is a number.
_JSON_TYPES = {
    "OBJECT": "object",
    "ARRAY": "array",
    "STRING": "string",
    "BOOLEAN": "boolean",
    "VOID": "null",
}


def profile_null_causes(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Return the `absent`, `null_token`, `bad_value` and `filled` row counts for each field."""

    def count_field_values(field: Field) -> Column:
        return F.struct(
            F.lit(field.name).alias("field_name"),
            F.count(field.name).alias("sent"),
            F.expr(f"count_if(NOT {has_value_sql(field.name)}) AS null_token"),
            F.expr(f"count({field_value_sql(field)}) AS filled"),
        )

    raw_fields_df = extract_raw_fields(with_payload(raw_df), PAYLOAD, feed.fields)
    totals_df = raw_fields_df.agg(
        F.count("*").alias("raw_rows"),
        F.array(*map(count_field_values, feed.fields)).alias("fields"),
    )
    return totals_df.select("raw_rows", F.inline("fields")).selectExpr(
        "field_name",
        "raw_rows - sent AS absent",
        "null_token",
        "sent - null_token - filled AS bad_value",
        "filled",
    )


def profile_json_paths(raw_df: DataFrame) -> DataFrame:
    """Return the document count and first and last load time per JSON path and type, to depth two.

    A feed has few distinct document schemas, so rows are first grouped by their list of typed
    paths in a hash aggregate that never holds a payload. Only the distinct lists are exploded.
    """
    schemas_df = (
        with_payload(raw_df)
        .groupBy(_typed_paths(PAYLOAD.members()).alias("paths"))
        .agg(
            F.count("*").alias("documents"),
            F.min("loaded_at").alias("first_seen"),
            F.max("loaded_at").alias("last_seen"),
        )
    )
    return (
        schemas_df.select("*", F.inline("paths"))
        .groupBy("path", "json_type")
        .agg(
            F.sum("documents").alias("documents"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )


def _typed_paths(object_fields: Column) -> Column:
    """Return distinct (`path`, `json_type`) structs for an object's fields and their children."""
    json_types = F.create_map(*map(F.lit, chain(*_JSON_TYPES.items())))

    def to_typed_path(path: Column, value: Column) -> Column:
        spark_type = F.substring_index(F.schema_of_variant(value), "<", 1)
        json_type = F.coalesce(
            F.try_element_at(json_types, spark_type), F.lit("number")
        )
        return F.struct(path.alias("path"), json_type.alias("json_type"))

    def expand_paths(parent: Column) -> Column:
        child_paths = F.transform(
            F.map_entries(
                F.try_variant_get(parent["value"], "$", "map<string,variant>")
            ),
            lambda child: to_typed_path(
                F.concat_ws(".", parent["key"], child["key"]), child["value"]
            ),
        )
        parent_path = to_typed_path(parent["key"], parent["value"])
        return F.array_append(F.coalesce(child_paths, F.array()), parent_path)

    # A dotted key can produce the same path as a nested key. Deduplicate to count the document once.
    return F.array_distinct(
        F.flatten(F.transform(F.map_entries(object_fields), expand_paths))
    )
