"""Governance queries that apply row-level security and column masking per role."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimloom.analytics.members import aggregate_claims_by_zip
from claimloom.dataset import Dataset
from claimloom.defaults import RUN_TIME
from claimloom.feeds import CLAIM_PAYMENTS, PATIENTS, PRIOR_AUTH
from claimloom.functions.payload import Field
from claimloom.governance.grants import export_grants, load_grants
from claimloom.governance.policies import (
    IDENTITY_MASKS,
    LINE_OF_BUSINESS_POLICY,
    MEMBER_POLICY,
    get_distinct_roles,
    mask_per_role,
    apply_policy_per_role,
    write_extracts,
)
from claimloom.marts.authorizations import build_authorization_mart
from claimloom.marts.dashboard import build_authorization_panel
from claimloom.marts.members import get_current_versions, with_member_columns
from claimloom.scratch import new_scratch_path
from claimloom.sources.warehouse import Warehouse
from claimloom.staging.typed import stage

# Roles that exist without any grants: engineer sees all rows and guest sees none.
BUILT_IN_ROLES = ("engineer", "guest")
COMPARED_ROLES = ("engineer", "analyst")

IDENTITY_FIELDS = (
    Field("family_name", path="name[0].family"),
    Field("given_name", path="name[0].given[0]"),
    Field("ssn"),
)


def entitlements_load(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Export the role grants to CSV and overwrite the grants table from that export.

    Returns the stored rows. The round trip is lossless, since grants are matched exactly.
    """
    csv_dir = new_scratch_path(spark, "grants")
    export_grants(Dataset(spark, data_dir).grants(), csv_dir)
    return load_grants(Warehouse(spark, warehouse_dir), csv_dir)


def governed_view(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Store member history once, unmasked, and apply the member policy for every role on read.

    Returns one row per role and member version visible to that role.
    """
    dataset = Dataset(spark, data_dir)
    dim_member_df = Warehouse(spark, warehouse_dir).dim_member.replace(
        dataset.member_history()
    )
    history_df = dim_member_df.drop("scd_id", "updated_at")
    return apply_policy_per_role(
        history_df, MEMBER_POLICY, dataset.grants(), BUILT_IN_ROLES
    )


def row_access(
    spark: SparkSession, data_dir: str, extracts_dir: str | None = None
) -> DataFrame:
    """Write a claims extract for each role, filtered to its granted lines of business.

    Returns the union of all extracts, with one row per role and claim.
    """
    dataset = Dataset(spark, data_dir)
    claims_df = with_member_columns(
        dataset.merged(CLAIM_PAYMENTS), dataset.merged(PATIENTS), "line_of_business"
    )
    columns = (
        "claim_id",
        "member_id",
        "line_of_business",
        "service_date",
        "paid_amount",
    )
    visible_df = apply_policy_per_role(
        claims_df.select(*columns),
        LINE_OF_BUSINESS_POLICY,
        dataset.grants(),
        BUILT_IN_ROLES,
    )
    roles_df = get_distinct_roles(dataset.grants(), BUILT_IN_ROLES)
    return write_extracts(
        visible_df, roles_df, extracts_dir or new_scratch_path(spark, "extracts")
    )


def pa_dashboard(
    spark: SparkSession, data_dir: str, now: datetime = RUN_TIME
) -> DataFrame:
    """Build the prior authorization panel per role, ranking lines of business by descending volume.

    Ranks are computed after row filtering, so they leak nothing about hidden lines of business.
    """
    dataset = Dataset(spark, data_dir)
    mart_df = build_authorization_mart(
        dataset.merged(PRIOR_AUTH), dataset.merged(PATIENTS), now
    )
    return build_authorization_panel(
        apply_policy_per_role(
            mart_df, LINE_OF_BUSINESS_POLICY, dataset.grants(), BUILT_IN_ROLES
        )
    )


def governed_claims_by_area(
    spark: SparkSession,
    data_dir: str,
    roles: Sequence[str] = ("engineer", "community_analyst"),
) -> DataFrame:
    """Count current members and their claims by zip code for each of `roles`.

    Masks are applied before aggregation, so restricted roles get totals by three-character prefix.
    """
    dataset = Dataset(spark, data_dir)
    grants_df = dataset.grants().filter(F.col("role_name").isin(*roles))
    members_df = apply_policy_per_role(
        get_current_versions(dataset.member_history()), MEMBER_POLICY, grants_df, roles
    )
    return aggregate_claims_by_zip(
        members_df, dataset.merged(CLAIM_PAYMENTS), "role_name"
    )


def mask_redact(
    spark: SparkSession, data_dir: str, roles: Sequence[str] = COMPARED_ROLES
) -> DataFrame:
    """Return member names and social security numbers for each of `roles`.

    Values are redacted for restricted roles, which can only tell whether a value is present.
    """
    patients_df = stage(
        Dataset(spark, data_dir).raw(PATIENTS), PATIENTS, IDENTITY_FIELDS
    )
    identities_df = patients_df.select("member_id", "loaded_at", *IDENTITY_MASKS)
    return mask_per_role(identities_df, IDENTITY_MASKS, roles)


def mask_dob(
    spark: SparkSession, data_dir: str, roles: Sequence[str] = COMPARED_ROLES
) -> DataFrame:
    """Return member birth dates for each of `roles`, masked to null for restricted roles."""
    return _mask_member_column(Dataset(spark, data_dir), "dob", roles)


def mask_zip(
    spark: SparkSession, data_dir: str, roles: Sequence[str] = COMPARED_ROLES
) -> DataFrame:
    """Return member zip codes for each of `roles`, masked to the prefix for restricted roles."""
    return _mask_member_column(Dataset(spark, data_dir), "zip_code", roles)


def _mask_member_column(
    dataset: Dataset, column: str, roles: Sequence[str]
) -> DataFrame:
    members_df = dataset.merged(PATIENTS).select("member_id", column)
    return mask_per_role(members_df, {column: MEMBER_POLICY.masks[column]}, roles)
