"""Import and export role grants as CSV for manual editing and review."""

from pyspark.sql import DataFrame

from claimloom.sources.warehouse import GRANT_SCHEMA, Warehouse

# Standard CSV quoting. Whitespace is preserved because grants are matched exactly.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def export_grants(grants_df: DataFrame, output_dir: str) -> None:
    """Write grants as CSV to a new directory."""
    grants_df.write.csv(output_dir, **_CSV_OPTIONS)


def load_grants(warehouse: Warehouse, csv_path: str) -> DataFrame:
    """Overwrite the grants table from a CSV file or directory, reading empty fields as null.

    A header mismatch or malformed record fails the load and leaves the existing grants unchanged.
    """
    reader = warehouse.spark.read.schema(GRANT_SCHEMA)
    grants_df = reader.csv(
        csv_path, multiLine=True, enforceSchema=False, mode="FAILFAST", **_CSV_OPTIONS
    )
    return warehouse.grants.replace(grants_df.replace("", None))
