"""Streaming jobs that stage incoming claims and incrementally update the claim fact table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.feeds import CLAIMS
from claimloom.functions.periods import Calendar
from claimloom.marts.claims import FACT_COLUMNS, claim_fact
from claimloom.operators.changes import DELETE, INSERT, latest_per_key
from claimloom.operators.joins import semi_join
from claimloom.scratch import materialize
from claimloom.sources.tables import AppendTable, KeyedTable
from claimloom.sources.warehouse import ERROR_SCHEMA, Warehouse
from claimloom.staging.typed import accepted, classify_rows, rejected
from claimloom.streaming.runner import StreamJob


def as_initial_changes(claims: DataFrame) -> DataFrame:
    """Convert claims to CDC inserts with a null change id, so any real change supersedes them."""
    return claims.withColumns(
        {"change_id": F.lit(None).cast("bigint"), "op": F.lit(INSERT)}
    )


class ClaimVersionsJob(StreamJob):
    """Appends each distinct version of a claim once, and quarantines rows with missing keys."""

    name = "claim_versions"

    def __init__(self, warehouse: Warehouse) -> None:
        self.warehouse = warehouse
        base_dir = f"streams/{self.name}"
        self.versions = warehouse.table(
            AppendTable, f"{base_dir}/versions", CLAIMS.field_schema
        )
        self.errors = warehouse.table(AppendTable, f"{base_dir}/errors", ERROR_SCHEMA)

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Parse raw claims and deduplicate them in Spark's state store, keeping all rejects."""
        reject_id = F.when(F.isnotnull("rejection_reason"), F.expr("uuid()"))
        classified = classify_rows(stream, CLAIMS).withColumn("reject_id", reject_id)
        return classified.dropDuplicates([*CLAIMS.field_names, "reject_id"])

    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        """Append a prepared micro-batch. It is read once and in full, which commits the state."""
        new_rows = materialize(batch_df, self.name)
        self.errors.append(rejected(new_rows, self.warehouse.clock()), batch_id)
        self.versions.append(accepted(new_rows).select(*CLAIMS.field_names), batch_id)

    def read(self) -> DataFrame:
        """Return all distinct claim versions."""
        return self.versions.read()


class LiveClaimFact(StreamJob):
    """Maintains the claim fact table from a CDC log, upserting only the changed claims.

    Each row stores the id of its last applied change, and deleted claims are kept as tombstones.
    An out-of-order change therefore cannot overwrite a newer one or restore a deleted claim.
    `members` and `providers` are read for every batch, so pass materialized tables.
    """

    name = "claim_fact"

    def __init__(
        self,
        warehouse: Warehouse,
        members: DataFrame,
        providers: DataFrame,
        calendar: Calendar,
    ) -> None:
        self.warehouse = warehouse
        self.table = warehouse.table(
            KeyedTable, f"streams/{self.name}/fact", CLAIMS.key
        )
        self._members = members
        self._providers = providers
        self._calendar = calendar

    def start_from(self, claims: DataFrame) -> None:
        """Initialize the fact table from the merged claims, unless it is already initialized."""
        self._write(
            as_initial_changes(claims), self._members, self._providers, "initial"
        )

    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        """Apply a micro-batch of CDC records: full claim rows with a `change_id` and an `op`."""
        changes = latest_per_key(batch_df, [CLAIMS.key], ["change_id"])
        applied_ids = self.table.read_keys(batch_df).selectExpr(
            CLAIMS.key, "change_id AS applied_id"
        )
        is_newer = "applied_id IS NULL OR change_id > applied_id"
        self._write(
            changes.join(applied_ids, CLAIMS.key, "left").filter(is_newer),
            semi_join(self._members, batch_df, "member_id"),
            semi_join(self._providers, batch_df, "provider_npi"),
            batch_id,
        )

    def read(self) -> DataFrame:
        """Return the current fact table, with one row per non-deleted claim."""
        return self.table.read().filter(F.col("op") != DELETE).select(*FACT_COLUMNS)

    def _write(
        self,
        changes: DataFrame,
        members: DataFrame,
        providers: DataFrame,
        batch_id: str,
    ) -> None:
        columns = (*FACT_COLUMNS, "change_id", "op")
        fact_df = claim_fact(changes, members, providers, self._calendar, columns)
        self.table.upsert(fact_df, batch_id)
