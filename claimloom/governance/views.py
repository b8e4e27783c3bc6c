"""Role-specific warehouse views. Tables are stored once, unmasked, and policies apply on read."""

from pyspark.sql import DataFrame

from claimloom.feeds import FEEDS
from claimloom.governance.policies import (
    LINE_OF_BUSINESS_POLICY,
    MEMBER_POLICY,
    PRIVILEGED_ROLES,
    apply_policy,
)
from claimloom.marts.providers import PROVIDER_COLUMNS
from claimloom.operators.joins import lookup_join
from claimloom.sources.warehouse import Warehouse
from claimloom.staging.merge import read_merged


def get_governed_marts(warehouse: Warehouse, role: str) -> dict[str, DataFrame]:
    """Return the marts keyed by name, filtered and masked for `role` using the current grants."""
    grants_df = warehouse.grants.read()
    claims_df = apply_policy(
        warehouse.fct_claims.read(), LINE_OF_BUSINESS_POLICY, grants_df, role
    )
    diagnoses_df = warehouse.fct_claim_diagnoses.read()
    if role not in PRIVILEGED_ROLES:
        diagnoses_df = lookup_join(diagnoses_df, claims_df, ["claim_id"], "left_semi")
    return {
        "dim_date": warehouse.dim_date.read(),
        "dim_provider": warehouse.dim_provider.read().select(*PROVIDER_COLUMNS),
        "dim_member": apply_policy(
            warehouse.dim_member.read(), MEMBER_POLICY, grants_df, role
        ),
        "dim_diagnosis": warehouse.dim_diagnosis.read(),
        "fct_claims": claims_df,
        "fct_claim_diagnoses": diagnoses_df,
        "pa_metrics_mart": apply_policy(
            warehouse.pa_metrics_mart.read(), LINE_OF_BUSINESS_POLICY, grants_df, role
        ),
    }


def create_views(warehouse: Warehouse, role: str) -> None:
    """Register temp views for the tables `role` may access and drop those it may not.

    The layers upstream of the marts contain unmasked values, so only privileged roles get them.
    """
    for name, df in get_governed_marts(warehouse, role).items():
        df.createOrReplaceTempView(name)
    for name, df in _get_unmasked_tables(warehouse).items():
        if role in PRIVILEGED_ROLES:
            df.createOrReplaceTempView(name)
        else:
            warehouse.spark.catalog.dropTempView(name)


def _get_unmasked_tables(warehouse: Warehouse) -> dict[str, DataFrame]:
    tables = {
        "run_log": warehouse.audit.table.read(),
        "check_results": warehouse.check_results.read(),
        "feed_freshness": warehouse.feed_freshness.read(),
        "role_lob_mapping": warehouse.grants.read(),
    }
    for feed in FEEDS:
        tables[feed.raw_name] = warehouse.raw_rows(feed)
        tables[feed.staging_name] = read_merged(warehouse.merged(feed), feed)
        tables[f"{feed.name}_errors"] = warehouse.errors(feed).read()
    return tables
