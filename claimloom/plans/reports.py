"""Post-run reports: the dashboard, totals by line of business and by feed, and overall totals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.feeds import CLAIMS, FEEDS, PATIENTS, PRIOR_AUTH
from claimloom.functions.labels import fill_unknown
from claimloom.functions.numbers import count_total, sum_money_or_zero
from claimloom.governance.views import get_governed_marts
from claimloom.marts.dashboard import (
    build_authorization_panel,
    aggregate_claims,
    build_dashboard_summary,
    build_plan_panel,
)
from claimloom.monitoring.deliveries import feed_freshness, freshness
from claimloom.monitoring.runs import get_latest_steps
from claimloom.operators.frames import labelled, create_literal_df, union_all
from claimloom.plans.platform import RunReport
from claimloom.sources.warehouse import Warehouse


def build_dashboard_panels(warehouse: Warehouse, role: str) -> dict[str, DataFrame]:
    """Build the operations dashboard panels, keyed by title, from the role's governed marts."""
    marts = get_governed_marts(warehouse, role)
    audit_log = warehouse.audit.table.read()
    pa_metrics = marts["pa_metrics_mart"]
    claim_totals = aggregate_claims(marts["fct_claims"])
    authorizations = build_authorization_panel(
        labelled(pa_metrics, role_name=role)
    ).drop("role_name")
    return {
        "Headlines": build_dashboard_summary(audit_log, pa_metrics, claim_totals),
        "Recent steps": get_latest_steps(audit_log).orderBy("row_no"),
        "Feed freshness": feed_freshness(warehouse.raw_rows, warehouse.clock()),
        "Mart freshness": freshness(pa_metrics, warehouse.clock(), "mart_refreshed_at"),
        "Authorizations": authorizations.orderBy("row_no"),
        "Claims by plan": build_plan_panel(claim_totals).orderBy("row_no"),
    }


def line_summary(warehouse: Warehouse, role: str) -> DataFrame:
    """Aggregate members, claims and requests by line of business from the role's governed marts."""
    marts = get_governed_marts(warehouse, role)
    by_member = marts["dim_member"].groupBy("member_id")
    metric_dfs = [
        by_member.agg(
            F.max_by("line_of_business", "valid_from").alias("line_of_business"),
            F.count("*").alias("versions"),
        ),
        marts["fct_claims"].select("line_of_business", "claim_id", "paid_amount"),
        marts["pa_metrics_mart"].select(
            "line_of_business", "total_requests", "approved_count"
        ),
    ]
    by_lob = union_all(metric_dfs, ragged=True).groupBy(
        fill_unknown("line_of_business")
    )
    return by_lob.agg(
        F.count("member_id").alias("members"),
        count_total("versions").alias("member_versions"),
        F.count("claim_id").alias("claims"),
        sum_money_or_zero("paid_amount").alias("total_paid"),
        count_total("total_requests").alias("requests"),
        count_total("approved_count").alias("approved"),
    )


def feed_status(warehouse: Warehouse, report: RunReport) -> DataFrame:
    """Return each feed's rows loaded in the last run, staging and mart totals, and freshness."""
    mart_counts = {
        CLAIMS.name: warehouse.fct_claims.read().selectExpr("1L AS mart_total"),
        PATIENTS.name: warehouse.dim_member.read().selectExpr("1L AS mart_total"),
        PRIOR_AUTH.name: warehouse.pa_metrics_mart.read().selectExpr(
            "total_requests mart_total"
        ),
    }
    load_counts = [(load.feed, load.rows_loaded) for load in report.loads]
    metric_dfs = [
        report.freshness,
        create_literal_df(
            warehouse.spark, load_counts, "feed string, rows_loaded bigint"
        ),
        *(labelled(df, feed=name) for name, df in mart_counts.items()),
        *(
            labelled(
                warehouse.merged(feed).read().selectExpr("1L AS staged_total"),
                feed=feed.name,
            )
            for feed in FEEDS
        ),
    ]
    by_feed = union_all(metric_dfs, ragged=True).groupBy("feed")
    return by_feed.agg(
        count_total("rows_loaded").alias("rows_loaded"),
        count_total("staged_total").alias("staged_total"),
        F.when(F.col("feed").isin(*mart_counts), count_total("mart_total")).alias(
            "mart_total"
        ),
        F.max("last_loaded_at").alias("last_loaded_at"),
        F.max("status").alias("freshness"),
    )


def mart_totals(warehouse: Warehouse) -> DataFrame:
    """Return one row of mart totals: member versions, providers, claims, payments and requests."""
    metric_dfs = [
        warehouse.dim_member.read().select("member_id"),
        warehouse.dim_provider.read().select("provider_npi"),
        warehouse.fct_claims.read().select("claim_id", "paid_amount"),
        warehouse.pa_metrics_mart.read().select("total_requests"),
    ]
    return union_all(metric_dfs, ragged=True).agg(
        F.count("member_id").alias("member_versions"),
        F.count("provider_npi").alias("providers"),
        F.count("claim_id").alias("claims"),
        sum_money_or_zero("paid_amount").alias("total_paid"),
        count_total("total_requests").alias("requests"),
    )
