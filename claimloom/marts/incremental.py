"""Incremental fact table updates: cursor-based loads, restatements and schema evolution."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.feeds import CLAIMS
from claimloom.functions.periods import Calendar, date_literal
from claimloom.operators.changes import (
    ColumnChanges,
    diff_schemas,
    diff_snapshots,
    conform_to_schema,
    upsert,
)
from claimloom.operators.frames import cached
from claimloom.sources.tables import KeyedTable, MonthlyTable


def load_incremental_by_cursor(
    table: KeyedTable,
    df: DataFrame,
    cursor_col: str,
    batch_id: str | None = None,
    full_refresh: bool = False,
) -> None:
    """Upsert rows whose `cursor_col` date is after the stored high-water mark, or all if none.

    This is the cheapest incremental load, but it misses late-arriving and adjusted rows; see
    `find_cursor_gaps`. The high-water mark is collected first so that the filter is a literal that
    can be pushed down to a stored source.
    """
    is_incremental = table.version() and not full_refresh
    if is_incremental and (
        high_water_mark := table.read().agg(F.max(cursor_col)).first()[0]
    ):
        df = df.filter(F.col(cursor_col) > date_literal(high_water_mark))
    table.upsert(df, batch_id, full_refresh)


def find_cursor_gaps(stored: DataFrame, current: DataFrame) -> DataFrame:
    """Return current claims that a service-date cursor leaves 'missing' or 'stale' in `stored`."""
    high_water_mark = stored.agg(F.max("service_date")).scalar()
    is_skipped = (
        F.coalesce("after.service_date", date_literal(date.min)) <= high_water_mark
    )
    return (
        diff_snapshots(stored, current, CLAIMS.key, CLAIMS.field_names[1:])
        .filter(F.isnotnull("after") & is_skipped)
        .selectExpr(
            "claim_id",
            "CASE WHEN before IS NULL THEN 'missing' ELSE 'stale' END AS problem",
            "after.service_date",
            "before.paid_amount AS old_paid",
            "after.paid_amount AS new_paid",
            "coalesce(after.paid_amount, 0) - coalesce(before.paid_amount, 0) AS paid_gap",
        )
    )


def restate_period(
    table: MonthlyTable, current: DataFrame, key: str, period: Calendar, batch_id: str
) -> None:
    """Replace a period's stored rows with `current` rows, setting `written_by` to the batch ID.

    A row is restated if either its stored or its current date is in the period, which covers rows
    that moved in or out. Only the month partitions that lose or gain such a row are rewritten.
    """
    stored = table.read()
    in_period = period.contains(table.date_column)
    was_in_period = stored.filter(in_period).select(
        key, F.lit(True).alias("_was_in_period")
    )
    restated = (
        current.join(was_in_period, key, "left")
        .filter(in_period | F.col("_was_in_period"))
        .select(*current.columns, F.lit(batch_id).alias("written_by"))
    )
    with cached(restated):
        previous_months = stored.join(restated, key, "left_semi").select(table.month())
        affected_months = previous_months.union(
            restated.select(table.month())
        ).distinct()
        # Safe to collect: one row per month, regardless of how many rows are restated.
        months = {row.month for row in affected_months.collect()}
        table.replace_months(
            upsert(table.read_months(months), restated, key), months, batch_id
        )


def upsert_with_schema_sync(
    table: KeyedTable, df: DataFrame, batch_id: str | None = None
) -> ColumnChanges:
    """Upsert `df`, evolve the table's schema to match it, and return the column changes.

    On a schema change, existing rows are migrated rather than recomputed: added columns are filled
    with null, dropped columns are removed and retyped columns are cast.
    """
    stored = table.read()
    changes = diff_schemas(stored.schema, df.schema)
    if any(changes):
        table.replace(
            upsert(conform_to_schema(stored, df.schema), df, table.key), batch_id
        )
    else:
        table.upsert(df, batch_id)
    return changes
