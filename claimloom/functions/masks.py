"""Column masks for protected health information (PHI). All masks preserve data types and nulls."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

Mask = Callable[[Column], Column]

# Placeholders shown to restricted roles for names, identifiers and zip code suffixes.
REDACTED_TEXT = "***-**-XXXX"
ZIP_FILLER = "**"
ZIP_PREFIX_LENGTH = 3


def hide(value: Column) -> Column:
    """Replace the value with a null of the same type."""
    return F.when(F.lit(False), value)


def zip_area(zip_code: Column) -> Column:
    """Mask a zip code except for its prefix, which covers an area too large to identify anyone."""
    return F.concat(F.substring(zip_code, 1, ZIP_PREFIX_LENGTH), F.lit(ZIP_FILLER))


def redact(text: Column) -> Column:
    """Replace non-null values with a fixed placeholder that does not reveal their length."""
    return F.when(text.isNotNull(), REDACTED_TEXT)
