"""Incremental refresh of the stored marts from deliveries that have not been applied yet."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.marts.authorizations import build_authorization_mart
from claimloom.marts.claims import MEMBER_ATTRIBUTES
from claimloom.marts.dates import build_date_dimension
from claimloom.marts.diagnoses import CLAIM_CODES, DIAGNOSIS_NAMES
from claimloom.marts.members import update_member_history
from claimloom.marts.model import Model
from claimloom.marts.providers import CURRENT_PROVIDERS, PROVIDER_COLUMNS
from claimloom.marts.summaries import IncrementalAggregate
from claimloom.operators.frames import union_all
from claimloom.operators.joins import broadcast_if_small, lookup_join
from claimloom.scratch import materialize
from claimloom.session import run_concurrently
from claimloom.sources.audit import STAGING_LAYER
from claimloom.sources.tables import KeyedTable, Table, fingerprint
from claimloom.sources.warehouse import Warehouse
from claimloom.staging.deliveries import Deliveries
from claimloom.staging.typed import accepted


def refresh_marts(
    warehouse: Warehouse, model: Model, rebuild_fact: bool = False
) -> None:
    """Refresh the claims star schema and the authorization mart concurrently."""
    run_concurrently(
        warehouse.spark,
        partial(refresh_star, warehouse, model, rebuild_fact),
        partial(_refresh_authorizations, warehouse, model),
    )


def refresh_star(
    warehouse: Warehouse, model: Model, rebuild_fact: bool = False
) -> None:
    """Refresh the dimensions and claim diagnoses, then the claim fact."""
    claims = Deliveries(warehouse, model.claims)
    patients = Deliveries(warehouse, model.patients)

    def update_history(df: DataFrame, batch_id: str, full_refresh: bool) -> None:
        update_member_history(warehouse, accepted(df), batch_id, full_refresh)

    run_concurrently(
        warehouse.spark,
        partial(_refresh_dates, warehouse, model),
        partial(_apply_new_deliveries, patients, warehouse.dim_member, update_history),
        *(
            partial(
                _apply_new_deliveries,
                claims,
                table,
                partial(aggregate.fold_into, table),
            )
            for table, aggregate in get_claim_summary_tables(warehouse)
        ),
    )
    _refresh_fact(claims, patients, model, rebuild_fact)


def get_claim_summary_tables(
    warehouse: Warehouse,
) -> list[tuple[KeyedTable, IncrementalAggregate]]:
    """Return the star schema tables aggregated from claim deliveries, each with its aggregate."""
    return [
        (warehouse.dim_provider, CURRENT_PROVIDERS),
        (warehouse.dim_diagnosis, DIAGNOSIS_NAMES),
        (warehouse.fct_claim_diagnoses, CLAIM_CODES),
    ]


def build_fact_rows(
    warehouse: Warehouse, model: Model, claim_ids: DataFrame | None = None
) -> DataFrame:
    """Build fact rows for `claim_ids` (default: all) from current staging and provider data."""
    merged_claims = warehouse.merged(model.claims)
    members = warehouse.merged(model.patients)
    claims = (
        merged_claims.read()
        if claim_ids is None
        else merged_claims.read_keys(claim_ids)
    )
    return model.fact(claims, members.read(), warehouse.dim_provider.read())


def find_affected_claim_ids(
    warehouse: Warehouse,
    model: Model,
    claims: DataFrame | None,
    patients: DataFrame | None = None,
) -> DataFrame:
    """Return the IDs of incoming claims and of stored claims whose provider or member changed."""
    fact = warehouse.fct_claims

    def read_lookup(table: KeyedTable, incoming: DataFrame, *columns: str) -> DataFrame:
        return broadcast_if_small(table.read_keys(incoming).selectExpr(*columns))

    affected_dfs, readers = [], []
    if claims is not None:
        affected_dfs.append(accepted(claims))
        readers.append(
            partial(read_lookup, warehouse.dim_provider, claims, *PROVIDER_COLUMNS)
        )
    if patients is not None:
        members = warehouse.merged(model.patients)
        readers.append(
            partial(read_lookup, members, patients, "member_id", *MEMBER_ATTRIBUTES)
        )
    lookups = run_concurrently(warehouse.spark, *readers)

    def filter_stale(df: DataFrame) -> DataFrame:
        return union_all(
            [df.limit(0), *(_find_stale_claims(df, lookup) for lookup in lookups)]
        )

    affected_dfs.append(fact.read_where(filter_stale))
    return materialize(
        union_all(df.select("claim_id") for df in affected_dfs), "outdated"
    )


def _find_stale_claims(fact: DataFrame, lookup: DataFrame) -> DataFrame:
    """Return claims whose attributes differ from `lookup`, whose first column is the join key."""
    shared_cols = [name for name in lookup.columns if name in fact.columns]
    current = lookup.select(shared_cols[0], F.struct(*shared_cols).alias("current"))
    return lookup_join(
        fact,
        current,
        shared_cols[:1],
        "left_semi",
        F.struct(*shared_cols) != F.col("current"),
    )


def _refresh_fact(
    claims: Deliveries, patients: Deliveries, model: Model, rebuild: bool
) -> None:
    """Upsert fact rows affected by unapplied deliveries, or rebuild on a source's full refresh."""
    warehouse = claims.warehouse
    fact = claims.warehouse.fct_claims
    sources = {
        deliveries.feed.name: deliveries.table for deliveries in (claims, patients)
    }
    sources["dates"] = warehouse.dim_date
    batch_ids = [f"{name}.{table.newest_batch_id()}" for name, table in sources.items()]
    if rebuild:
        batch_ids.append(f"rebuilt.{fingerprint(*batch_ids, *model.fact_columns)}")

    def is_applied(source: str, batch_id: str) -> bool:
        return warehouse.audit.has_finished(
            _mart_step_name(fact), f"{source}.{batch_id}"
        )

    def write(batch_id: str) -> None:
        batches = [
            deliveries.batch_after(partial(is_applied, deliveries.feed.name))
            for deliveries in (claims, patients)
        ]
        dates_unchanged = is_applied("dates", warehouse.dim_date.newest_batch_id())
        if (
            rebuild
            or not dates_unchanged
            or any(batch and batch.afresh for batch in batches)
        ):
            fact.replace(build_fact_rows(warehouse, model), batch_id)
        else:
            affected_ids = find_affected_claim_ids(
                warehouse, model, *(batch and batch.rows for batch in batches)
            )
            fact.upsert(build_fact_rows(warehouse, model, affected_ids), batch_id)

    if fact.version():
        with warehouse.audit.on_failure(_mart_step_name(fact), STAGING_LAYER):
            fact.follow_columns(build_fact_rows(warehouse, model).schema)
    _write_with_audit(warehouse, fact, write, fingerprint(*batch_ids), *batch_ids)


def _refresh_dates(warehouse: Warehouse, model: Model) -> None:
    table = warehouse.dim_date
    date_range = (model.calendar.first_day, model.calendar.last_day)
    if (
        table.version()
        and table.read().agg(F.min("date_day"), F.max("date_day")).first() == date_range
    ):
        batch_id = table.newest_batch_id()
    else:
        batch_id = fingerprint(table.newest_batch_id(), *date_range)
    dates = build_date_dimension(warehouse.spark, model.calendar)
    _write_with_audit(warehouse, table, partial(table.replace, dates), batch_id)


def _refresh_authorizations(warehouse: Warehouse, model: Model) -> None:
    requests = warehouse.merged(model.prior_auth)
    members = warehouse.merged(model.patients)
    metrics = build_authorization_mart(
        requests.read(), members.read(), warehouse.clock()
    )
    batch_id = fingerprint(requests.newest_batch_id(), members.newest_batch_id())
    mart = warehouse.pa_metrics_mart
    _write_with_audit(warehouse, mart, partial(mart.replace, metrics), batch_id)


def _apply_new_deliveries(
    deliveries: Deliveries, mart: Table, apply: Callable[[DataFrame, str, bool], None]
) -> None:
    def write(_: str) -> None:
        if batch := deliveries.batch_after(mart.has):
            apply(*batch)

    _write_with_audit(
        deliveries.warehouse, mart, write, deliveries.table.newest_batch_id()
    )


def _write_with_audit(
    warehouse: Warehouse,
    mart: Table,
    write: Callable[[str], object],
    batch_id: str,
    *source_batch_ids: str,
) -> None:
    """Write a batch to a mart as an audited step that also marks `source_batch_ids` finished."""
    if not warehouse.audit.has_finished(
        _mart_step_name(mart), batch_id, *source_batch_ids
    ):
        with warehouse.audit.step(
            _mart_step_name(mart), STAGING_LAYER, batch_id, *source_batch_ids
        ) as step:
            write(batch_id)
            step.rows_loaded = mart.read_batches(batch_id).count()


def _mart_step_name(mart: Table) -> str:
    return f"marts.{mart.name}"
