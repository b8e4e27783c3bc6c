"""Member dimension: SCD Type 2 history and member lookups for other tables."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimloom.feeds import PATIENTS
from claimloom.functions.labels import fill_unknown
from claimloom.functions.periods import date_literal
from claimloom.operators.changes import latest_per_key
from claimloom.operators.joins import as_of_join, range_pruned_semi_join, lookup_join
from claimloom.operators.timelines import versions
from claimloom.sources.warehouse import Warehouse
from claimloom.staging.merge import DELIVERY_ORDER

# A change in any of these member attributes creates a new SCD2 version.
TRACKED_COLUMNS = ("plan_type", "state", "zip_code", "pcp_npi", "line_of_business")


def member_versions(staged: DataFrame) -> DataFrame:
    """Build SCD2 member history from staged patient rows, as if snapshotted after every load."""
    history = versions(
        _deduplicate_per_load(staged), "member_id", "loaded_at", TRACKED_COLUMNS
    )
    return history.select(
        *PATIENTS.field_names,
        F.expr("md5(member_id || '|' || CAST(valid_from AS string)) AS scd_id"),
        F.col("valid_from").alias("updated_at"),
        "valid_from",
        "valid_to",
    )


def update_member_history(
    warehouse: Warehouse, staged: DataFrame, batch_id: str, full_refresh: bool = False
) -> None:
    """Apply a batch to the stored member history, rewriting only the members in that batch.

    SCD2 versions alone cannot handle late-arriving data: if A was sent in January and March, a late
    B for February must turn March's A into a separate version. Each load's row is therefore stored
    as well, and a member's versions are recomputed from those rows.
    """
    loads = warehouse.member_loads
    loads.append(_deduplicate_per_load(staged), batch_id, full_refresh)
    affected_member_loads = range_pruned_semi_join(
        loads.read(), loads.read_batches(batch_id), "member_id"
    )
    warehouse.dim_member.upsert(
        member_versions(affected_member_loads), batch_id, full_refresh
    )


def get_current_versions(history: DataFrame) -> DataFrame:
    """Return the current version of each member."""
    return history.filter("valid_to IS NULL")


def with_member_columns(df: DataFrame, members: DataFrame, *columns: str) -> DataFrame:
    """Add member `columns` (names or SQL expressions), which are null for unmatched members."""
    return lookup_join(df, members.selectExpr("member_id", *columns), ["member_id"])


def with_line_of_business(df: DataFrame, members: DataFrame) -> DataFrame:
    """Add the member's line of business, or 'Unknown' if the member or the value is missing."""
    joined = with_member_columns(df, members, "line_of_business")
    return joined.select(*df.columns, fill_unknown("line_of_business"))


def with_member_as_of(
    df: DataFrame, history: DataFrame, date_col: str, *columns: str
) -> DataFrame:
    """Add `valid_from` and `columns` from the member version valid at the start of each row's date.

    History starts when a member is first loaded, which is often after their first claims, so
    earlier dates fall back to the first version.
    """
    is_first = (
        F.row_number().over(Window.partitionBy("member_id").orderBy("valid_from")) == 1
    )
    first_full_day = F.expr(
        "date_add(CAST(valid_from - INTERVAL 1 MICROSECOND AS date), 1)"
    )
    effective_from = F.when(is_first, date_literal(date.min)).otherwise(first_full_day)
    timeline = history.select("member_id", "valid_from", *columns)
    return as_of_join(df, timeline, ["member_id"], date_col, effective_from)


def _deduplicate_per_load(staged: DataFrame) -> DataFrame:
    patients = staged.select(*PATIENTS.columns)
    return latest_per_key(patients, ["member_id", "loaded_at"], DELIVERY_ORDER)
