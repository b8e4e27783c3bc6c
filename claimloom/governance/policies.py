"""Role-based row filtering and column masking policies.

Policies apply to views and extracts only and do not replace access control. Anyone who can read
the Parquet files sees all data, so storage permissions must deny restricted roles direct access
to the warehouse.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimloom.functions.masks import Mask, hide, redact, zip_area
from claimloom.operators.frames import create_literal_df
from claimloom.operators.joins import semi_join, lookup_join
from claimloom.sources import filesystem

# Roles exempt from row filtering and masking. All other roles are restricted.
PRIVILEGED_ROLES = ("engineer", "admin")


@dataclass(frozen=True)
class Policy:
    """The row filter and column masks that apply to restricted roles.

    If `scope` is set, a role sees only rows where that column matches one of its grants. `masks`
    maps column names to their masking functions.
    """

    scope: str | None = None
    masks: Mapping[str, Mask] = field(default_factory=dict)


LINE_OF_BUSINESS_POLICY = Policy(scope="line_of_business")
MEMBER_POLICY = Policy(
    scope="line_of_business", masks={"dob": hide, "zip_code": zip_area}
)
IDENTITY_MASKS = {"family_name": redact, "given_name": redact, "ssn": redact}


def apply_policy(
    df: DataFrame, policy: Policy, grants_df: DataFrame, role: str
) -> DataFrame:
    """Filter and mask `df` for one role, so downstream operations see only masked values."""
    if role in PRIVILEGED_ROLES:
        return df
    if policy.scope:
        role_grants_df = grants_df.filter(F.col("role_name") == role).select(
            "line_of_business"
        )
        df = semi_join(df, role_grants_df.toDF(policy.scope), policy.scope)
    return df.withColumns(
        {name: mask(F.col(name)) for name, mask in policy.masks.items()}
    )


def get_distinct_roles(
    grants_df: DataFrame, extra_roles: Sequence[str] = ()
) -> DataFrame:
    """Return the distinct non-null `role_name` values from `grants_df` and `extra_roles`."""
    extra_df = create_literal_df(
        grants_df.sparkSession, zip(extra_roles), "role_name string"
    )
    return grants_df.select("role_name").union(extra_df).dropna().distinct()


def apply_policy_per_role(
    df: DataFrame, policy: Policy, grants_df: DataFrame, extra_roles: Sequence[str] = ()
) -> DataFrame:
    """Apply a policy for every role in `grants_df` and `extra_roles`, adding a `role_name` column.

    Equivalent to `apply_policy` for each role, but scans the table once. Restricted roles are
    matched to rows by an equi-join on the scope column. Roles with no row filter are appended to
    every row's role list, so they need no join key.
    """
    is_unscoped = F.col("role_name").isin(*PRIVILEGED_ROLES) | F.lit(
        policy.scope is None
    )
    unscoped_roles_df = get_distinct_roles(grants_df, extra_roles).filter(is_unscoped)
    scoped_df = df
    roles = unscoped_roles_df.agg(F.collect_list("role_name")).scalar()
    if policy.scope:
        roles_by_scope_df = (
            grants_df.filter(~is_unscoped)
            .groupBy(F.col("line_of_business").alias(policy.scope))
            .agg(F.collect_set("role_name").alias("_holders"))
        )
        scoped_df = lookup_join(df, roles_by_scope_df, [policy.scope])
        roles = F.concat(roles, F.coalesce("_holders", F.array()))
    with_roles_df = scoped_df.withColumn("_roles", roles)
    visible_df = with_roles_df.select(
        F.explode("_roles").alias("role_name"), *df.columns
    )
    return _mask_for_restricted_roles(visible_df, policy.masks)


def mask_per_role(
    df: DataFrame, masks: Mapping[str, Mask], roles: Sequence[str]
) -> DataFrame:
    """Replicate each row for a small set of roles, masking values for the restricted ones."""
    role_name = F.explode(F.array(*map(F.lit, roles))).alias("role_name")
    return _mask_for_restricted_roles(df.select(role_name, "*"), masks)


def write_extracts(df: DataFrame, roles_df: DataFrame, output_dir: str) -> DataFrame:
    """Write `df` to `output_dir/current`, partitioned by role, and return the written rows.

    Roles in `roles_df` with no rows get an empty partition directory. Previous extracts are
    archived in `output_dir/superseded`.
    """
    spark = df.sparkSession
    current_dir = f"{output_dir}/current"

    def write_partitions(path: str) -> None:
        df.select("*", _extract_folder_name()).write.partitionBy("extract").parquet(
            path
        )
        for (name,) in roles_df.select(_extract_folder_name()).collect():
            filesystem.make_folder(spark, f"{path}/extract={name}")

    filesystem.publish_folder(
        spark, current_dir, f"{output_dir}/superseded", write_partitions
    )
    return spark.read.schema(df.schema).parquet(current_dir).select(*df.columns)


def _extract_folder_name() -> Column:
    """Build the partition value: the sanitized role name plus a hash to prevent path collisions."""
    sanitized = "left(regexp_replace(role_name, '[^A-Za-z0-9_]+', '_'), 64)"
    return F.expr(f"{sanitized} || '-' || left(sha2(role_name, 256), 16) AS extract")


def _mask_for_restricted_roles(df: DataFrame, masks: Mapping[str, Mask]) -> DataFrame:
    is_privileged = F.col("role_name").isin(*PRIVILEGED_ROLES)
    return df.withColumns(
        {
            name: F.when(is_privileged, F.col(name)).otherwise(mask(F.col(name)))
            for name, mask in masks.items()
        }
    )
