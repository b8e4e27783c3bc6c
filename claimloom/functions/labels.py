"""Labels for report groups."""

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "Unknown"


def fill_unknown(column: str) -> Column:
    """Replace nulls with 'Unknown', keeping the column name."""
    return F.expr(f"coalesce({column}, '{UNKNOWN}') AS {column}")
