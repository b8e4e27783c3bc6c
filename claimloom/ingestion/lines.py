"""JSON validation of delivered lines before they are loaded."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.functions.payload import PAYLOAD, with_payload
from claimloom.operators.joins import semi_join

NON_BLANK_LINE_SQL = r"line_text RLIKE r'[^ \t]'"


def with_parse_error(lines: DataFrame) -> DataFrame:
    """Add a `problem` column, which is null if the line is blank or a single valid JSON value."""
    parse_error = F.expr(
        f"""CASE WHEN {PAYLOAD.column} IS NOT NULL OR NOT {NON_BLANK_LINE_SQL} THEN NULL
                 WHEN try_parse_json(line_text) IS NOT NULL THEN 'text follows the JSON value'
                 ELSE 'not valid JSON, or an object repeats a key' END"""
    )
    return with_payload(lines, "line_text").select(
        *lines.columns, parse_error.alias("problem")
    )


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that would cause their file to be rejected, with the error in `problem`."""
    return with_parse_error(lines).filter("problem IS NOT NULL")


def repair_malformed_files(lines: DataFrame) -> DataFrame:
    """Return all lines of the files that contain a malformed line, cleaned for re-upload.

    Malformed lines are blanked rather than dropped, to preserve line numbers.
    """
    validated_df = with_parse_error(
        semi_join(lines, malformed_lines(lines), "file_name")
    )
    cleaned_text = F.expr("CASE WHEN problem IS NULL THEN line_text ELSE '' END")
    return validated_df.withColumn("line_text", cleaned_text).drop("problem")
