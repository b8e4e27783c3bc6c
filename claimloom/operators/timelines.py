"""Per-key window operations: change detection, SCD Type 2, interval merging and gap filling.

Each function sorts all rows of a key in one task. Callers should first reduce their data to one row
per key and load, day or hour, so that the rows per key are bounded by elapsed time, not by volume.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimloom.functions.periods import Calendar, date_literal


def find_change_points(
    df: DataFrame, key: str, time_col: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Return each key's first row and every row whose `tracked_cols` differ from the previous row.

    The `previous` struct holds the tracked values before the change. The comparison is null-safe.
    """
    current = F.struct(*tracked_cols)
    previous = F.lag(current).over(Window.partitionBy(key).orderBy(time_col))
    return df.withColumn("previous", previous).filter(
        ~current.eqNullSafe(F.col("previous"))
    )


def versions(
    df: DataFrame, key: str, time_col: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Build SCD Type 2 history: a row per change, `valid_from` to `valid_to` (null if current)."""
    return (
        find_change_points(df, key, time_col, tracked_cols)
        .withColumn(
            "valid_to", F.lead(time_col).over(Window.partitionBy(key).orderBy(time_col))
        )
        .withColumnRenamed(time_col, "valid_from")
        .drop("previous")
    )


def merge_intervals(
    intervals: DataFrame,
    key: str,
    start: str,
    end: str,
    continues: Callable[[Column, Column], Column],
    **aggregates: Column,
) -> DataFrame:
    """Merge each key's intervals into spans and compute any named aggregates per span.

    `continues(max_end, start)` returns whether an interval extends the current span, where
    `max_end` is the latest end among the preceding intervals.
    """
    window = Window.partitionBy(key).orderBy(start, end)
    max_end = F.max(end).over(window.rowsBetween(Window.unboundedPreceding, -1))
    is_new_span = F.when(continues(max_end, F.col(start)), 0).otherwise(1)
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    return (
        intervals.withColumn("_opens_span", is_new_span)
        .withColumn("_span", F.sum("_opens_span").over(window))
        .groupBy(key, "_span")
        .agg(F.min(start).alias(start), F.max(end).alias(end), *agg_exprs)
        .drop("_span")
    )


def fill_missing_days(
    daily_df: DataFrame, key: str, day: str, calendar: Calendar
) -> DataFrame:
    """Return one row per key and calendar day, filling days missing from `daily_df` with zeros.

    `daily_df` must have at most one row per key and day, all within the calendar. Each row is
    exploded into the days up to the next row, which avoids a second pass to find the distinct keys.
    """
    window = Window.partitionBy(key).orderBy(day)
    is_first = F.row_number().over(window) == 1
    fill_start = F.when(is_first, date_literal(calendar.first_day)).otherwise(
        F.col(day)
    )
    fill_end = F.coalesce(
        F.date_sub(F.lead(day).over(window), 1), date_literal(calendar.last_day)
    )
    measures = [
        F.expr(f"CASE WHEN _day = {day} THEN {name} ELSE 0 END AS {name}")
        for name in daily_df.columns
        if name not in (key, day)
    ]
    return (
        daily_df.withColumn("_days", F.sequence(fill_start, fill_end))
        .withColumn("_day", F.explode("_days"))
        .select(key, F.col("_day").alias(day), *measures)
    )
