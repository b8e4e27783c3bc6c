"""Claims fact table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.functions.numbers import percent
from claimloom.functions.periods import Calendar
from claimloom.marts.members import with_member_columns, with_member_as_of
from claimloom.marts.providers import PROVIDER_COLUMNS
from claimloom.operators.joins import lookup_join

# Member attributes denormalized onto each claim, aliased to their fact column names.
MEMBER_ATTRIBUTES = (
    "plan_type AS member_plan_type",
    "line_of_business",
    "state AS member_state",
)

# Fact table columns, in the order that downstream consumers expect.
FACT_COLUMNS = (
    "claim_id",
    "member_id",
    "provider_npi",
    "service_date",
    "date_key",
    "member_plan_type",
    "line_of_business",
    "member_state",
    "provider_name",
    "provider_specialty",
    "status",
    "claim_type",
    "place_of_service",
    "primary_dx_code",
    "requires_prior_auth",
    "billed_amount",
    "allowed_amount",
    "paid_amount",
    "member_liability",
    "contractual_adjustment",
    "write_off_amount",
    "payment_rate_pct",
    "source_file",
    "loaded_at",
)


def active(df: DataFrame) -> DataFrame:
    """Filter to active claims or coverage periods (not cancelled or entered in error)."""
    return df.filter("status = 'active'")


def with_financials(claims: DataFrame) -> DataFrame:
    """Add derived financial measures. The payment rate is 0 unless `billed_amount` is positive."""
    payment_rate = percent("paid_amount", "billed_amount", 2)
    return claims.withColumns(
        {
            "contractual_adjustment": F.expr("allowed_amount - paid_amount"),
            "write_off_amount": F.expr("billed_amount - allowed_amount"),
            "payment_rate_pct": F.when(
                F.expr("billed_amount > 0"), payment_rate
            ).otherwise(0),
        }
    )


def claim_fact(
    claims: DataFrame,
    members: DataFrame,
    providers: DataFrame,
    calendar: Calendar,
    columns: Sequence[str] = FACT_COLUMNS,
) -> DataFrame:
    """Build one fact row per claim, left-joined to the current member and provider attributes.

    `members` and `providers` must be unique on their join keys. `date_key` needs no join because
    the date dimension is a contiguous date range. `columns` may be SQL expressions.
    """
    with_members = with_member_columns(claims, members, *MEMBER_ATTRIBUTES)
    enriched = lookup_join(
        with_members, providers.select(*PROVIDER_COLUMNS), ["provider_npi"]
    )
    date_key = F.when(calendar.contains("service_date"), F.col("service_date"))
    return (
        with_financials(enriched).withColumn("date_key", date_key).selectExpr(*columns)
    )


def claims_as_of_service(claims: DataFrame, history: DataFrame) -> DataFrame:
    """Join each claim to its member's attributes as of the service date.

    `match_kind` is 'in_force' if the member version was valid on that date, 'backdated' if the
    claim predates the member's history, and 'none' if the date or the member is missing.
    """
    attributes = ("plan_type", "line_of_business", "state")
    return with_member_as_of(claims, history, "service_date", *attributes).selectExpr(
        "claim_id",
        "member_id",
        "service_date",
        "paid_amount",
        """CASE WHEN valid_from IS NULL THEN 'none'
                WHEN valid_from > CAST(service_date AS timestamp_ntz) THEN 'backdated'
                ELSE 'in_force' END AS match_kind""",
        *MEMBER_ATTRIBUTES,
        "valid_from",
    )
