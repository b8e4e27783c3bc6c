"""Mart queries: dimensions, the claim fact, the authorization mart and the dashboard."""

from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimloom.dataset import Dataset
from claimloom.defaults import CALENDAR, CUTOFF, RUN_TIME
from claimloom.feeds import CLAIM_PAYMENTS, CLAIM_SERVICES, CLAIMS, PATIENTS, PRIOR_AUTH
from claimloom.functions.numbers import sum_money_or_zero
from claimloom.functions.periods import Calendar, loaded_before, month_start
from claimloom.marts import dashboard, diagnoses, incremental, providers
from claimloom.marts.authorizations import (
    build_authorization_mart,
    aggregate_by_line_of_business,
)
from claimloom.marts.claims import (
    MEMBER_ATTRIBUTES,
    claim_fact,
    claims_as_of_service,
    with_financials,
)
from claimloom.marts.dates import build_date_dimension
from claimloom.marts.members import update_member_history
from claimloom.marts.model import Model
from claimloom.marts.refresh import build_fact_rows
from claimloom.operators.joins import semi_join
from claimloom.scratch import materialize
from claimloom.session import map_concurrently, run_concurrently
from claimloom.sources.tables import KeyedTable, MonthlyTable
from claimloom.sources.warehouse import Warehouse
from claimloom.staging.deliveries import Deliveries
from claimloom.staging.merge import merge, merge_into
from claimloom.staging.typed import accepted, stage

RESTATED_PERIOD = Calendar(date(2025, 4, 1), date(2025, 6, 30))


def dim_member_scd2(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    cutoff: datetime = CUTOFF,
) -> DataFrame:
    """Write the SCD2 member dimension up to `cutoff`, then apply later loads incrementally.

    Claims are evaluated against the plan that a member had at the time, so a change of plan,
    location, primary care provider or line of business adds a version instead of overwriting one.
    """
    for warehouse in Dataset(spark, data_dir).two_runs(warehouse_dir, cutoff):
        if batch := warehouse.history(PATIENTS).batch_after(warehouse.dim_member.has):
            update_member_history(
                warehouse, stage(batch.rows, PATIENTS), batch.id, batch.afresh
            )
    return warehouse.dim_member.read()


def dim_provider(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write every name and specialty variant seen on claims for each provider.

    `is_current` marks one row per NPI. Filter on it before joining to avoid duplicating claims.
    """
    claim_providers = providers.extract_claim_providers(
        Dataset(spark, data_dir).raw(CLAIMS)
    )
    table = Warehouse(spark, warehouse_dir).mart("dim_provider_variants")
    return table.replace(providers.provider_variants(claim_providers))


def dim_provider_registry(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write one row per NPI found in claims or the provider registry, preferring registry values.

    Two flags identify providers who bill without being registered, and vice versa.
    """
    data = Dataset(spark, data_dir)
    claim_providers = providers.current_providers(
        providers.extract_claim_providers(data.raw(CLAIMS))
    )
    registry = providers.get_latest_registry_records(data.table("raw_providers"))
    table = Warehouse(spark, warehouse_dir).mart("dim_provider_registry")
    return table.replace(providers.conform_providers(claim_providers, registry))


def claim_diagnoses(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write one row per raw claim and diagnosis, with its position in the source claim.

    A claim without diagnoses keeps a single row of nulls.
    """
    diagnosis_lines = diagnoses.explode_diagnoses(Dataset(spark, data_dir).raw(CLAIMS))
    return (
        Warehouse(spark, warehouse_dir)
        .mart("fct_diagnosis_lines")
        .replace(diagnosis_lines)
    )


def dim_diagnosis(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write a display name for each diagnosis code that appears on a claim.

    `display_variants` greater than one means that senders use different names for the code.
    """
    diagnosis_lines = diagnoses.explode_diagnoses(Dataset(spark, data_dir).raw(CLAIMS))
    table = Warehouse(spark, warehouse_dir).mart("dim_diagnosis_variants")
    return table.replace(diagnoses.build_diagnosis_dimension(diagnosis_lines))


def claims_calendar(
    spark: SparkSession, data_dir: str, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Return the date dimension with the claim count for each service date.

    Days without claims are included, which makes gaps in the feed easy to spot.
    """
    claims = Dataset(spark, data_dir).merged(CLAIM_SERVICES)
    daily_counts = claims.groupBy("service_date").count().toDF("date_day", "claims")
    return (
        build_date_dimension(spark, calendar)
        .join(daily_counts, "date_day", "left")
        .fillna(0, ["claims"])
    )


def claim_financials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each claim's billed amount.

    Returns one row per merged claim with its write-off, contractual adjustment and payment rate.
    """
    claims = Dataset(spark, data_dir).merged(CLAIM_PAYMENTS)
    return with_financials(
        claims.select("claim_id", "billed_amount", "allowed_amount", "paid_amount")
    )


def fct_claims(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    calendar: Calendar = CALENDAR,
) -> DataFrame:
    """Fully rebuild the claim fact with one row per merged claim, regardless of status.

    Each row has the current member and provider attributes, a date key and financial measures.
    """
    data = Dataset(spark, data_dir)
    claims, current_providers = data.claims_and_providers()
    fact = claim_fact(
        merge(claims, CLAIMS), data.merged(PATIENTS), current_providers, calendar
    )
    return Warehouse(spark, warehouse_dir).fct_claims.replace(fact)


def fct_claims_incremental(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    cutoff: datetime = CUTOFF,
    calendar: Calendar = CALENDAR,
) -> DataFrame:
    """Write the claim fact as of `cutoff`, then load it incrementally with a service-date cursor.

    Each run parses only its own loads into the staging tables, which the cursor then filters. This
    is cheap but misses late-arriving claims and adjustments; `fct_cursor_gaps` lists them.
    """
    for warehouse in Dataset(spark, data_dir).two_runs(warehouse_dir, cutoff):
        sources = [Deliveries(warehouse, feed) for feed in (CLAIMS, PATIENTS)]
        map_concurrently(spark, sources, Deliveries.take_in)
        merge_tasks = (partial(_merge_new_rows, source) for source in sources)
        run_concurrently(spark, *merge_tasks, partial(_update_providers, sources[0]))
        fact = warehouse.fct_claims
        if batch := sources[0].batch_after(fact.has):
            fact_rows = build_fact_rows(warehouse, Model(calendar=calendar))
            incremental.load_incremental_by_cursor(
                fact, fact_rows, "service_date", batch.id, batch.afresh
            )
    return fact.read()


def fct_cursor_gaps(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Audit a fact that has been loaded incrementally by service date since `cutoff`.

    Returns one row per new or changed claim that the cursor skipped, with the resulting discrepancy
    in the paid amount.
    """
    return incremental.find_cursor_gaps(
        *Dataset(spark, data_dir).merged_then_and_now(CLAIMS, cutoff)
    )


def fct_month_restate(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    cutoff: datetime = CUTOFF,
    period: Calendar = RESTATED_PERIOD,
) -> DataFrame:
    """Write claims partitioned by month as of `cutoff`, then backfill one `period`.

    Returns each month's claim count, total paid and number of rows written by the backfill.
    """
    data = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    input_id = warehouse.input_id(data.raw_input(CLAIMS))
    earlier, current = data.merged_then_and_now(CLAIMS, cutoff)
    table = warehouse.table(
        MonthlyTable,
        "marts/claims_by_month",
        f"{CLAIMS.schema}, written_by string",
        "service_date",
    )
    table.replace_months(
        earlier.withColumn("written_by", F.lit(input_id)), table.months(), input_id
    )
    backfill_id = f"backfill-{period.first_day}_{period.last_day}-{input_id}"
    incremental.restate_period(table, current, CLAIMS.key, period, backfill_id)
    by_month = table.read().groupBy(month_start("service_date").alias("service_month"))
    return by_month.agg(
        F.count("*").alias("claims"),
        F.count_if(F.col("written_by") == backfill_id).alias("restated"),
        sum_money_or_zero("paid_amount").alias("total_paid"),
    )


def schema_sync(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    cutoff: datetime = CUTOFF,
) -> DataFrame:
    """Write a payments table as of `cutoff`, then upsert later claims with a changed schema.

    The new schema drops the place of service, widens the paid amount and adds two columns. Existing
    rows are migrated, with nulls in the added columns.
    """
    staged = materialize(Dataset(spark, data_dir).staged(CLAIMS), "claims")
    earlier = staged.filter(loaded_before(cutoff))
    later = staged.filter(~loaded_before(cutoff))
    table = Warehouse(spark, warehouse_dir).table(
        KeyedTable, "marts/claim_payments", CLAIMS.key
    )
    shared_cols = ("claim_id", "member_id", "service_date")
    table.replace(
        merge(earlier, CLAIMS).select(*shared_cols, "place_of_service", "paid_amount")
    )

    updates = merge(semi_join(staged, later, CLAIMS.key), CLAIMS).selectExpr(
        *shared_cols,
        "CAST(paid_amount AS decimal(14,2)) AS paid_amount",
        "claim_type",
        "billed_amount - allowed_amount AS write_off_amount",
    )
    incremental.upsert_with_schema_sync(table, updates)
    return table.read()


def fct_claims_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each claim to its member's plan, line of business and state as of the service date.

    `match_kind` indicates whether that version was in force, is the earliest known, or is missing.
    """
    data = Dataset(spark, data_dir)
    return claims_as_of_service(data.merged(CLAIM_PAYMENTS), data.member_history())


def pa_metrics(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    now: datetime = RUN_TIME,
) -> DataFrame:
    """Write the prior-authorization mart with the decision metrics that a payer must report.

    Returns one row per line of business, with volumes, decision rates, turnaround and appeals.
    """
    data = Dataset(spark, data_dir)
    mart = build_authorization_mart(data.merged(PRIOR_AUTH), data.merged(PATIENTS), now)
    return Warehouse(spark, warehouse_dir).pa_metrics_mart.replace(mart)


def pa_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the authorization mart to a single row of KPIs.

    Turnaround is reported both as the dashboard's unweighted mean across lines of business and as a
    request-weighted mean.
    """
    data = Dataset(spark, data_dir)
    return dashboard.authorization_kpis(
        aggregate_by_line_of_business(data.merged(PRIOR_AUTH), data.merged(PATIENTS))
    )


def claims_by_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the members' current plans by claim count, with amounts and payment rate.

    The rate is the mean of the per-claim rates, not total paid divided by total billed.
    """
    return dashboard.build_plan_panel(
        _aggregate_claims_by_plan(Dataset(spark, data_dir))
    )


def claims_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single row of totals for claims whose member has a plan.

    These are the grand totals of `claims_by_plan`.
    """
    return dashboard.summarize_claims(
        _aggregate_claims_by_plan(Dataset(spark, data_dir))
    )


def dashboard_refresh(
    spark: SparkSession, data_dir: str, now: datetime = RUN_TIME
) -> DataFrame:
    """Return the operations dashboard's summary KPIs as a single row.

    Covers the ten latest pipeline steps, all authorization requests and all claims with a plan.
    """
    data = Dataset(spark, data_dir)
    mart = build_authorization_mart(data.merged(PRIOR_AUTH), data.merged(PATIENTS), now)
    return dashboard.build_dashboard_summary(
        data.table("run_log"), mart, _aggregate_claims_by_plan(data)
    )


def _update_providers(claims: Deliveries) -> None:
    table = claims.warehouse.dim_provider
    if batch := claims.batch_after(table.has):
        providers.CURRENT_PROVIDERS.fold_into(table, *batch)


def _merge_new_rows(deliveries: Deliveries) -> None:
    merged = deliveries.warehouse.merged(deliveries.feed)
    if batch := deliveries.batch_after(merged.has):
        merge_into(
            merged, accepted(batch.rows), deliveries.feed, batch.id, batch.afresh
        )


def _aggregate_claims_by_plan(data: Dataset) -> DataFrame:
    """Pre-aggregate claims per member before joining to plans, to avoid skew on `member_id`."""
    per_member = dashboard.aggregate_claims(
        with_financials(data.merged(CLAIM_PAYMENTS)), by="member_id"
    )
    members = data.merged(PATIENTS).selectExpr("member_id", *MEMBER_ATTRIBUTES)
    return per_member.join(members, "member_id")
