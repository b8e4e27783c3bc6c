"""Build the marts from raw rows. Every step is idempotent."""

from collections.abc import Collection, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.feeds import Feed
from claimloom.functions.numbers import count_where, sum_money_or_zero
from claimloom.marts.model import Model
from claimloom.marts.refresh import refresh_marts, refresh_star
from claimloom.operators.frames import union_all
from claimloom.session import map_concurrently
from claimloom.sources.audit import RAW_LAYER
from claimloom.sources.tables import Table
from claimloom.sources.warehouse import Warehouse
from claimloom.staging.deliveries import Deliveries
from claimloom.staging.load import backfill, stage_deliveries
from claimloom.staging.typed import IS_STAGED


def build_marts(warehouse: Warehouse, model: Model = Model()) -> None:
    """Stage new rows from the three feeds that the marts depend on, then refresh the marts."""
    with warehouse.audit.together():
        _parse_and_stage(warehouse, (model.claims, model.patients, model.prior_auth))
        refresh_marts(warehouse, model)


def build_star(warehouse: Warehouse, model: Model = Model()) -> None:
    """Stage new claims and members, then refresh the claims star schema."""
    with warehouse.audit.together():
        _parse_and_stage(warehouse, (model.claims, model.patients))
        refresh_star(warehouse, model)


def parse_feed(
    warehouse: Warehouse, feed: Feed, backfilled: Collection[Feed] = ()
) -> None:
    """Parse a feed's new raw rows. A backfill also reparses rows parsed with an older schema."""
    deliveries = Deliveries(warehouse, feed)
    with warehouse.audit.on_failure(_staging_step_name(feed), RAW_LAYER):
        deliveries.take_in()
        if feed in backfilled:
            backfill(deliveries)


def stage_feed(warehouse: Warehouse, feed: Feed) -> None:
    """Merge or quarantine a feed's newly parsed rows, and log their counts if there were any."""
    deliveries = Deliveries(warehouse, feed)
    audit = warehouse.audit
    step_name = _staging_step_name(feed)
    with audit.step(step_name, RAW_LAYER, deliveries.table.newest_batch_id()) as step:
        stage_deliveries(deliveries)
        if unlogged_batch := deliveries.batch_after(
            partial(audit.has_finished, step_name)
        ):
            counts = unlogged_batch.rows.agg(
                count_where(IS_STAGED), F.count("rejection_reason")
            )
            step.rows_loaded, step.rows_rejected = counts.first()


def compact_tables(warehouse: Warehouse, model: Model = Model()) -> None:
    """Compact each upserted table into a full snapshot, so that reading it needs no join."""
    tables = [
        *map(warehouse.merged, model.feeds),
        *(warehouse.dim_member, warehouse.dim_provider, warehouse.dim_diagnosis),
        *(warehouse.fct_claims, warehouse.fct_claim_diagnoses),
    ]
    with warehouse.audit.step("maintenance.compact", warehouse.root):
        map_concurrently(warehouse.spark, tables, lambda table: table.compact())


def compute_control_totals(warehouse: Warehouse) -> DataFrame:
    """Return the row count, distinct key count and control total of each main mart.

    The control totals are chosen to reveal incorrect rows or joins.
    """

    def summarize_mart(mart: Table, key: str, control_expr: str) -> DataFrame:
        return mart.read().agg(
            F.lit(mart.name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.count_distinct(key).alias("distinct_keys"),
            sum_money_or_zero(control_expr).alias("control_total"),
        )

    plan_paid_amount = "CASE WHEN member_plan_type IS NOT NULL THEN paid_amount END"
    return union_all(
        [
            summarize_mart(warehouse.dim_date, "date_day", "int(is_weekend)"),
            summarize_mart(
                warehouse.dim_provider,
                "provider_npi",
                "int(provider_specialty IS NOT NULL)",
            ),
            summarize_mart(
                warehouse.dim_member, "member_id", "int(valid_to IS NOT NULL)"
            ),
            summarize_mart(warehouse.fct_claims, "claim_id", plan_paid_amount),
            summarize_mart(
                warehouse.pa_metrics_mart, "line_of_business", "total_requests"
            ),
        ]
    )


def _parse_and_stage(warehouse: Warehouse, feeds: Sequence[Feed]) -> None:
    def process_feed(feed: Feed) -> None:
        parse_feed(warehouse, feed)
        stage_feed(warehouse, feed)

    map_concurrently(warehouse.spark, feeds, process_feed)


def _staging_step_name(feed: Feed) -> str:
    return f"staging.{feed.name}"
