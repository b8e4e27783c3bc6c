"""Incrementally record an audit entry for every load of the raw tables."""

from functools import partial

from pyspark.sql import DataFrame

from claimloom.feeds import FEEDS, Feed
from claimloom.monitoring.deliveries import build_load_audit_entries
from claimloom.operators.changes import latest_per_key
from claimloom.operators.frames import union_all
from claimloom.operators.joins import semi_join
from claimloom.session import map_concurrently
from claimloom.sources.audit import RAW_LAYER, AuditLog
from claimloom.sources.tables import fingerprint
from claimloom.sources.warehouse import Warehouse

_STEP_NAME = "staging.audit"
_LOAD_KEY = ["step_name", "run_ts"]


def log_new_loads(warehouse: Warehouse) -> DataFrame:
    """Log new loads from the raw history and return the latest audit entry for every load.

    Only loads affected by new files are counted. The log is append-only, so a load that has gained
    rows since it was logged gets an additional entry with its full counts.
    """
    audit = warehouse.audit

    def build_pending_entries(feed: Feed) -> tuple[str, DataFrame] | None:
        history = warehouse.history(feed)
        is_logged = partial(audit.has_finished, _STEP_NAME)
        batch = history.batch_after(
            lambda batch_id: is_logged(f"{feed.name}.{batch_id}")
        )
        if batch is None:
            return None
        raw_df = history.source.read()
        affected_df = (
            raw_df if batch.afresh else semi_join(raw_df, batch.rows, "loaded_at")
        )
        return f"{feed.name}.{batch.id}", build_load_audit_entries(affected_df, feed)

    with audit.on_failure(_STEP_NAME, RAW_LAYER):
        if pending := dict(
            filter(
                None, map_concurrently(warehouse.spark, FEEDS, build_pending_entries)
            )
        ):
            join_keys = [*_LOAD_KEY, "rows_loaded", "rows_rejected"]
            new_entries_df = union_all(pending.values()).join(
                _read_logged_loads(audit), join_keys, "left_anti"
            )
            audit.record_all(new_entries_df, f"{_STEP_NAME}-{fingerprint(*pending)}")
            audit.mark_finished(_STEP_NAME, *pending)
    return _read_logged_loads(audit)


def _read_logged_loads(audit: AuditLog) -> DataFrame:
    step_batch_ids = (
        batch_id
        for batch_id in audit.table.batch_ids()
        if batch_id.startswith(_STEP_NAME)
    )
    return latest_per_key(
        audit.table.read_batches(*step_batch_ids), _LOAD_KEY, ["log_id"]
    )
