"""Roll back a bad claims delivery from an existing warehouse."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.feeds import CLAIMS
from claimloom.marts.model import Model
from claimloom.marts.refresh import (
    get_claim_summary_tables,
    build_fact_rows,
    find_affected_claim_ids,
)
from claimloom.marts.summaries import IncrementalAggregate
from claimloom.operators.frames import create_literal_df
from claimloom.operators.joins import semi_join
from claimloom.session import run_concurrently
from claimloom.sources.audit import SKIPPED, StepMetrics
from claimloom.sources.tables import KeyedTable, fingerprint
from claimloom.sources.warehouse import WITHDRAWN_SCHEMA, Warehouse
from claimloom.staging.deliveries import Deliveries
from claimloom.staging.merge import mergeable
from claimloom.staging.typed import accepted

_STEP_NAME = "staging.withdraw_claims"


def withdraw_claims(
    warehouse: Warehouse, source_file: str, model: Model = Model()
) -> None:
    """Roll back a file from staging, quarantine and the star schema as if it was never delivered.

    Each claim, provider and diagnosis code in the file is recomputed from its remaining deliveries.
    The raw rows are retained, but the file name is recorded and excluded from later runs, so a
    corrected file needs a new name. An unknown or already withdrawn file is logged as skipped.
    """
    deliveries = Deliveries(warehouse, model.claims)
    batch_id = fingerprint(_STEP_NAME, source_file)
    is_withdrawn = F.col("source_file").eqNullSafe(source_file)
    withdrawn_df = deliveries.table.read().filter(is_withdrawn)
    if warehouse.audit.has_finished(_STEP_NAME, batch_id) or withdrawn_df.isEmpty():
        warehouse.audit.record(StepMetrics(_STEP_NAME, source_file, status=SKIPPED))
        return

    def recompute_keys(table: KeyedTable, aggregate: IncrementalAggregate) -> None:
        keys = aggregate.entries(withdrawn_df)
        remaining = aggregate.entries(deliveries.read_applied(table.has))
        table.replace_keys(
            keys, aggregate.combine(semi_join(remaining, keys, table.key)), batch_id
        )

    with warehouse.audit.step(_STEP_NAME, source_file, batch_id) as step:
        log_entry = create_literal_df(
            warehouse.spark, [(source_file, warehouse.clock())], WITHDRAWN_SCHEMA
        )
        warehouse.withdrawn(model.claims).append(log_entry, batch_id)
        error_table = warehouse.errors(model.claims)
        merge_aggregate = IncrementalAggregate(
            accepted, partial(mergeable, feed=model.claims)
        )
        run_concurrently(
            warehouse.spark,
            partial(
                error_table.replace, error_table.read().filter(~is_withdrawn), batch_id
            ),
            partial(recompute_keys, warehouse.merged(model.claims), merge_aggregate),
            *(
                partial(recompute_keys, *args)
                for args in get_claim_summary_tables(warehouse)
            ),
        )
        affected_ids = find_affected_claim_ids(warehouse, model, withdrawn_df)
        warehouse.fct_claims.replace_keys(
            affected_ids, build_fact_rows(warehouse, model, affected_ids), batch_id
        )
        step.rows_rejected = withdrawn_df.count()


def withdrawal_outcomes(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Label each claim in `before_df` 'removed', 'changed' or 'kept', with its `after_df` values."""
    claim_struct = F.struct(*CLAIMS.columns)
    outcome = (
        F.when(F.isnull("now"), "removed")
        .when(F.col("now") != F.col("then"), "changed")
        .otherwise("kept")
    )
    return (
        before_df.select(CLAIMS.key, claim_struct.alias("then"))
        .join(after_df.withColumn("now", claim_struct), CLAIMS.key, "left")
        .select(outcome.alias("outcome"), *after_df.columns)
    )
