"""End-to-end queries that build the marts and run the whole platform."""

from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from claimloom.dataset import Dataset
from claimloom.defaults import CALENDAR, CUTOFF, INGEST_TIME
from claimloom.feeds import CLAIMS, PATIENTS
from claimloom.functions.payload import Field
from claimloom.functions.periods import Calendar, timestamp_ntz_literal
from claimloom.ingestion.landing import Landing, filter_landed_between
from claimloom.marts.claims import FACT_COLUMNS
from claimloom.marts.diagnoses import diagnosis_spend
from claimloom.marts.model import Model
from claimloom.operators.frames import labelled, union_all
from claimloom.plans.build import build_marts, build_star, compute_control_totals
from claimloom.plans.platform import run_platform
from claimloom.plans.reports import feed_status, line_summary, mart_totals
from claimloom.plans.withdrawal import withdraw_claims, withdrawal_outcomes
from claimloom.quality.gate import ChecksFailed, Gate
from claimloom.sources.audit import FAILED, SUCCESS
from claimloom.sources.warehouse import Warehouse

NIGHTLY_RUN_TIMES = tuple(
    INGEST_TIME - timedelta(days=days) for days in reversed(range(7))
)
FRESHNESS_DELAY = timedelta(hours=7)
BAD_DELIVERY_FILE = "claims-20250914-backfill.json.gz"

MODEL_WITH_PROCEDURES = Model(
    claims=CLAIMS.plus(Field("procedure_code", path="procedure[0].code")),
    fact_columns=(
        *(
            name
            for name in FACT_COLUMNS
            if name not in ("place_of_service", "paid_amount")
        ),
        "CAST(paid_amount AS decimal(14,2)) AS paid_amount",
        "procedure_code",
    ),
)


def marts_build(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    calendar: Calendar = CALENDAR,
) -> DataFrame:
    """Stage the raw feeds and write the marts, dimensions first.

    Returns one row of reconciliation metrics for each of the five main tables: row count, distinct
    key count and control total.
    """
    warehouse = Warehouse(
        spark, warehouse_dir, raw_history=Dataset(spark, data_dir).raw_input
    )
    build_marts(warehouse, Model(calendar=calendar))
    return compute_control_totals(warehouse)


def fct_claims_refresh(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    cutoff: datetime = CUTOFF,
    calendar: Calendar = CALENDAR,
) -> DataFrame:
    """Build the star schema as of `cutoff`, then rewrite only the fact rows affected by later loads.

    Unlike a date watermark, this captures late-arriving claims, adjustments, plan changes and
    renamed providers, so the returned fact table matches a full rebuild.
    """
    for warehouse in Dataset(spark, data_dir).two_runs(warehouse_dir, cutoff):
        build_star(warehouse, Model(calendar=calendar))
    return warehouse.fct_claims.read()


def diagnosis_spend_mart(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    cutoff: datetime = CUTOFF,
) -> DataFrame:
    """Build the star schema as of `cutoff`, refresh it, and report spend by diagnosis.

    Returns one row per line of business and diagnosis code. A claim counts toward each of its
    codes, and also toward the primary diagnosis metrics of its first code.
    """
    for warehouse in Dataset(spark, data_dir).two_runs(warehouse_dir, cutoff):
        build_star(warehouse)
    tables = (
        warehouse.fct_claims,
        warehouse.fct_claim_diagnoses,
        warehouse.dim_diagnosis,
    )
    return diagnosis_spend(*(table.read() for table in tables))


def platform_run(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    now: datetime = INGEST_TIME,
) -> DataFrame:
    """Process the delivered files through every layer, on top of the existing raw tables.

    Returns member, claim and request totals per line of business, read from the refreshed marts.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse(
        spark, warehouse_dir, clock=lambda: now, raw_history=dataset.raw_input
    )
    warehouse.grants.replace(
        dataset.grants(), warehouse.input_id(dataset.input("role_lob_mapping"))
    )
    landing = Landing.inside(warehouse)
    landing.upload(dataset.table("landing_lines"))
    run_platform(warehouse, landing)
    return line_summary(warehouse, "engineer")


def nightly_operations(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    nights: Sequence[datetime] = NIGHTLY_RUN_TIMES,
) -> DataFrame:
    """Simulate a week of nightly runs, uploading each day's files before running the platform.

    Returns one row per run and feed, with the rows loaded, the stored totals and the feed's
    freshness at the start of business. This exposes a stalled feed even though no step fails.
    """
    dataset = Dataset(spark, data_dir)
    report_store = Warehouse(spark, warehouse_dir)
    input_id = report_store.input_id(
        dataset.input("landing_lines"), *dataset.raw_inputs()
    )

    def run_nightly(previous_run: datetime, now: datetime) -> DataFrame:
        warehouse = Warehouse(
            spark, report_store.root, clock=lambda: now, raw_history=dataset.raw_input
        )
        landing = Landing.inside(warehouse)
        landing.upload(
            filter_landed_between(dataset.table("landing_lines"), previous_run, now)
        )
        report = run_platform(warehouse, landing, fresh_at=now + FRESHNESS_DELAY)
        return feed_status(warehouse, report).select(
            timestamp_ntz_literal(now).alias("run_ts"), "*"
        )

    return union_all(
        report_store.stored_once(
            "feed_status", partial(run_nightly, *interval), input_id, *interval
        )
        for interval in pairwise([datetime.min, *nights])
    )


def marts_quality_gate(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    cutoff: datetime = CUTOFF,
) -> DataFrame:
    """Run the platform three times with the quality gate enforced.

    The first run quarantines violating rows up to `cutoff`. The other two process all data, first
    blocking on violations and then quarantining them. Returns one row per run with the resulting
    mart totals. A blocked run leaves the marts unchanged.
    """
    dataset = Dataset(spark, data_dir)
    cutoff_warehouse, full_warehouse = dataset.two_runs(warehouse_dir, cutoff)
    input_id = full_warehouse.input_id(*dataset.raw_inputs())

    def run_with_gate(run_no: int, warehouse: Warehouse, gate: Gate) -> DataFrame:
        try:
            status, violation_count = (
                SUCCESS,
                run_platform(warehouse, gate=gate).rows_set_aside,
            )
        except ChecksFailed as error:
            status, violation_count = FAILED, error.violating_rows
        totals = mart_totals(warehouse).selectExpr(
            f"{violation_count}L AS violating_rows", "*"
        )
        return labelled(totals, run_no=run_no, status=status)

    runs = (
        (1, cutoff_warehouse, Gate.SET_ASIDE),
        (2, full_warehouse, Gate.BLOCK),
        (3, full_warehouse, Gate.SET_ASIDE),
    )
    return union_all(
        full_warehouse.stored_once(
            "marts_quality_gate",
            partial(run_with_gate, *args),
            input_id,
            cutoff,
            args[0],
        )
        for args in runs
    )


def model_rollout(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    cutoff: datetime = CUTOFF,
) -> DataFrame:
    """Build the marts as of `cutoff`, switch to a model with a new field, then backfill the field.

    Returns snapshots of the fact table after the second run, when only newly delivered claims have
    the field, and after the third run, which backfills it.
    """
    dataset = Dataset(spark, data_dir)
    model = MODEL_WITH_PROCEDURES
    cutoff_warehouse, full_warehouse = dataset.two_runs(warehouse_dir, cutoff)
    input_id = full_warehouse.input_id(*dataset.raw_inputs())
    # Rerunning the old model would drop the new column.
    if not cutoff_warehouse.audit.has_finished("rollout.old_model", input_id):
        run_platform(cutoff_warehouse)
        cutoff_warehouse.audit.mark_finished("rollout.old_model", input_id)

    def run_new_model(run_no: int) -> DataFrame:
        run_platform(
            full_warehouse, model=model, backfill=[model.claims] if run_no == 3 else ()
        )
        return labelled(full_warehouse.fct_claims.read(), run_no=run_no).select(
            *("run_no", "claim_id", "member_id", "service_date", "member_plan_type"),
            *("provider_name", "procedure_code", "paid_amount", "loaded_at"),
        )

    return union_all(
        full_warehouse.stored_once(
            "model_rollout", partial(run_new_model, run_no), input_id, cutoff, run_no
        )
        for run_no in (2, 3)
    )


def delivery_rollback(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    source_file: str = BAD_DELIVERY_FILE,
) -> DataFrame:
    """Build the star schema, then roll back the claims loaded from `source_file`.

    Returns one row per claim in the original fact table, with its outcome and current values.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir, raw_history=dataset.raw_input)
    build_star(warehouse)
    before_df = warehouse.stored_once(
        "claims_before_withdrawal",
        lambda: warehouse.fct_claims.read().select(*CLAIMS.columns),
        warehouse.input_id(dataset.raw_input(CLAIMS), dataset.raw_input(PATIENTS)),
        source_file,
    )
    withdraw_claims(warehouse, source_file)
    return withdrawal_outcomes(before_df, warehouse.fct_claims.read()).select(
        *("claim_id", "outcome", "member_id", "service_date", "status", "paid_amount"),
        *("source_file", "loaded_at", "line_of_business", "provider_name"),
    )
