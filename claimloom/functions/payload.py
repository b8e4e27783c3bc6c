"""Extract typed values from JSON payloads.

Each field is extracted from the parsed payload as a string, then cast only if it matches the
type's format exactly. Spark's built-in casts are too lenient for payer data: for example, they
parse "2024" as January 1, 2024.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Strings that source systems send in place of a JSON null.
NULL_TOKENS = ("", "null", "NULL")

_PATH_PATTERN = re.compile(r"[^.\[\]'\\]+(\.[^.\[\]'\\]+|\[\d+\])*")
_DATE_PATTERN = r"(?!0000)\d{4}-\d{2}-\d{2}"
_JSON_NUMBER_PATTERN = r"-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?"
_END_SENTINEL = "end-of-payload-5d41c7e0"


@dataclass(frozen=True)
class FieldType:
    """A SQL type with an optional validation regex and intermediate type for rounding."""

    sql_type: str
    spelling: str | None = None
    rounded_as: str | None = None


def decimal_type(precision: int, scale: int) -> FieldType:
    """Return a decimal field type that accepts quoted or unquoted JSON numbers.

    Values are rounded half away from zero and become null on overflow.
    """
    return FieldType(f"decimal({precision},{scale})", _JSON_NUMBER_PATTERN)


TEXT = FieldType("string")
DATE = FieldType("date", _DATE_PATTERN)
TIMESTAMP = FieldType(
    "timestamp_ntz", _DATE_PATTERN + r"T\d{2}:\d{2}:\d{2}(\.\d{1,6})?"
)
BOOLEAN = FieldType("boolean", "true|false")
INTEGER = FieldType("int", _JSON_NUMBER_PATTERN, rounded_as="decimal(5,0)")
MONEY = decimal_type(12, 2)


@dataclass(frozen=True)
class Field:
    """A column to extract from a payload.

    `path` is a JSON path such as `provider.npi` or `diagnosis[0].code` and defaults to the name.
    Values that are invalid for the type become null, or fail the job if the field is `strict`.
    """

    name: str
    type: FieldType = TEXT
    path: str = ""
    strict: bool = False

    def __post_init__(self) -> None:
        object.__setattr__(self, "path", self.path or self.name)
        if not _PATH_PATTERN.fullmatch(self.path):
            raise ValueError(f"{self.path!r} is not a path such as 'diagnosis[0].code'")


@dataclass(frozen=True)
class Json:
    """Accessor for the JSON value at `root` in a variant column. Missing paths evaluate to null."""

    column: str
    root: str = "$"

    def at(self, path: str) -> "Json":
        """Return an accessor for the nested value at `path`."""
        return Json(self.column, f"{self.root}.{path}")

    def text(self) -> Column:
        """Return strings unchanged and other non-null values serialized as JSON."""
        return F.expr(self.sql("string"))

    def elements(self) -> Column:
        """Return the value as an array of variants, or null if it is not a JSON array."""
        return F.expr(self.sql("array<variant>"))

    def members(self) -> Column:
        """Return the value as a map of variants, or null if it is not a JSON object."""
        return F.expr(self.sql("map<string,variant>"))

    def sql(self, sql_type: str) -> str:
        """Build SQL that extracts the value as `sql_type`, or null if the cast fails."""
        return f"try_variant_get({self.column}, '{self.root}', '{sql_type}')"


PAYLOAD = Json("_payload", "$[0]")


def with_payload(df: DataFrame, text_column: str = "raw_data") -> DataFrame:
    """Parse `text_column` into the variant column that `PAYLOAD` reads.

    The result is null unless the text is a single JSON value with no duplicate keys. Spark's parser
    ignores anything after the first value, so the text is wrapped as `[text, sentinel]` to force a
    full parse. The sentinel is the second element only if the text was a single value.

    The single-element explode blocks predicate pushdown. Without it, Catalyst inlines the parse
    into every pushed-down predicate and each payload is parsed several times.
    """
    column = PAYLOAD.column
    parsed = F.expr(
        f"""try_parse_json(concat('[', {text_column}, ',"{_END_SENTINEL}"]'))"""
    )
    is_single_value = f"try_variant_get({column}, '$[1]', 'string') = '{_END_SENTINEL}'"
    validated = F.expr(f"explode(array(CASE WHEN {is_single_value} THEN {column} END))")
    return df.withColumn(column, parsed).withColumn(column, validated)


def has_value_sql(column: str) -> str:
    """Build a SQL predicate that checks a string column is neither null nor a null token."""
    tokens = ", ".join(f"'{token}'" for token in NULL_TOKENS)
    return f"`{column}` NOT IN ({tokens})"


def field_value_sql(field: Field) -> str:
    """Build SQL that validates and casts a field from the string column of the same name."""
    column = f"`{field.name}`"
    has_value = has_value_sql(field.name)
    dtype = field.type
    if dtype.spelling is None:
        return f"CASE WHEN {has_value} THEN {column} END"
    cast = f"CAST(try_cast({column} AS {dtype.rounded_as or dtype.sql_type}) AS {dtype.sql_type})"
    value = f"CASE WHEN {column} RLIKE r'^({dtype.spelling})\\z' THEN {cast} END"
    if field.strict:
        error = (
            f"raise_error('{field.path} holds a value that is not a {dtype.sql_type}')"
        )
        value = f"coalesce({value}, CASE WHEN {has_value} THEN {error} END)"
    return value


def extract_distinct_strings(items: Json, key: str) -> Column:
    """Extract the distinct non-null strings at `key` in an array of objects, e.g. claim codes."""
    values = F.transform(
        items.elements(), lambda item: F.try_variant_get(item, f"$.{key}", "string")
    )
    return F.array_distinct(F.filter(values, lambda value: ~value.isin(*NULL_TOKENS)))
