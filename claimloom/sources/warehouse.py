"""Catalog of the stored tables in one platform deployment."""

from collections.abc import Callable
from copy import copy
from datetime import datetime
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from claimloom.feeds import PATIENTS, RAW_SCHEMA, Feed
from claimloom.functions.periods import utc_now
from claimloom.scratch import new_scratch_path
from claimloom.sources import filesystem
from claimloom.sources.audit import LOG_SCHEMA, AuditLog
from claimloom.sources.intake import (
    INTAKE_SCHEMA,
    InputTable,
    IncrementalSource,
    fingerprint_inputs,
)
from claimloom.sources.tables import (
    AppendTable,
    KeyedTable,
    SnapshotTable,
    Table,
    fingerprint,
)

ERROR_SCHEMA = (
    "raw_data string, source_file string, loaded_at timestamp_ntz, "
    "rejection_reason string, rejected_at timestamp_ntz"
)
FILE_LOAD_SCHEMA = (
    "file_name string, status string, row_count bigint, malformed_lines bigint, "
    "attempted_at timestamp_ntz"
)
GRANT_SCHEMA = "role_name string, line_of_business string"
WITHDRAWN_SCHEMA = "source_file string, withdrawn_at timestamp_ntz"
VERSION_SCHEMA = (
    f"{PATIENTS.field_schema}, scd_id string, updated_at timestamp_ntz, "
    "valid_from timestamp_ntz, valid_to timestamp_ntz"
)

AnyTable = TypeVar("AnyTable", bound=Table)


class Warehouse:
    """The tables under `root`, which defaults to a new folder in shared scratch space.

    `clock` supplies the timestamps that jobs write, and `role` is recorded in the audit log.
    `raw_history` maps a feed to its external raw table. Its rows are used alongside those that the
    warehouse loads itself; they are not copied, and the table may keep growing.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        *,
        clock: Callable[[], datetime] = utc_now,
        role: str = "engineer",
        raw_history: Callable[[Feed], InputTable] | None = None,
    ) -> None:
        self.spark = spark
        self.root = (root or new_scratch_path(spark, "warehouse")).rstrip("/")
        self.clock = clock
        self._raw_history = raw_history
        self._tables: dict[str, Table] = {}

        log_table = self.table(AppendTable, "audit/run_log", LOG_SCHEMA)
        self.audit = AuditLog(log_table, self.path("audit/progress"), clock, role)
        self.feed_freshness = self.table(AppendTable, "audit/feed_freshness")
        self.check_results = self.table(AppendTable, "audit/check_results")
        self.grants = self.table(SnapshotTable, "governance/grants", GRANT_SCHEMA)
        self.member_loads = self.table(AppendTable, "staging/member_loads")
        self.dim_date = self.table(SnapshotTable, "marts/dim_date")
        self.dim_member = self.table(
            KeyedTable, "marts/dim_member", "member_id", VERSION_SCHEMA
        )
        self.dim_provider = self.table(KeyedTable, "marts/dim_provider", "provider_npi")
        self.dim_diagnosis = self.table(
            KeyedTable, "marts/dim_diagnosis", "diagnosis_code"
        )
        self.fct_claim_diagnoses = self.table(
            KeyedTable, "marts/fct_claim_diagnoses", "claim_id"
        )
        self.fct_claims = self.table(
            KeyedTable, "marts/fct_claims", "claim_id", clustered_by="service_date"
        )
        self.pa_metrics_mart = self.table(SnapshotTable, "marts/pa_metrics_mart")

    def path(self, name: str) -> str:
        """Return the path of a table or folder inside the warehouse."""
        return f"{self.root}/{name}"

    def table(
        self, table_cls: type[AnyTable], name: str, *args: object, **kwargs: object
    ) -> AnyTable:
        """Return the table called `name`. Extra arguments go to `table_cls` after the path."""
        return self._tables.setdefault(
            name, table_cls(self.spark, self.path(name), *args, **kwargs)
        )

    def with_history(self, raw_history: Callable[[Feed], InputTable]) -> "Warehouse":
        """Return a copy of this warehouse that reads external raw tables from `raw_history`."""
        warehouse = copy(self)
        warehouse._raw_history = raw_history
        return warehouse

    def intake(self, source: InputTable) -> IncrementalSource:
        """Wrap an external table as an incremental source that tracks what has been ingested."""
        return IncrementalSource(
            source, self.table(AppendTable, f"inputs/{source.name}", INTAKE_SCHEMA)
        )

    def input_id(self, *sources: InputTable) -> str:
        """Return a batch id for these input tables that is stable until their files change.

        An empty marker folder records each change, so reverting to earlier files also gets a new id.
        """
        input_fingerprint = fingerprint_inputs(*sources)
        folder = self.path(
            f"inputs/states/{'+'.join(source.name for source in sources)}"
        )
        markers = filesystem.list_names(self.spark, folder)
        if not (markers and markers[-1].endswith(input_fingerprint)):
            markers.append(f"{len(markers):06d}-{input_fingerprint}")
            filesystem.make_folder(self.spark, f"{folder}/{markers[-1]}")
        return markers[-1]

    def history(self, feed: Feed) -> IncrementalSource | None:
        """Return a feed's external raw table, or None if it has none."""
        return self.intake(self._raw_history(feed)) if self._raw_history else None

    def raw(self, feed: Feed) -> AppendTable:
        """Return the table of unmodified lines that this warehouse loaded for a feed."""
        return self.table(AppendTable, f"raw/{feed.name}", RAW_SCHEMA)

    def raw_rows(self, feed: Feed) -> DataFrame:
        """Return the union of a feed's loaded raw rows and its external history."""
        loaded_df = self.raw(feed).read()
        history = self.history(feed)
        return loaded_df.unionByName(history.source.read()) if history else loaded_df

    def file_loads(self, feed: Feed) -> AppendTable:
        """Return the audit table of load results for each landed file of a feed."""
        return self.table(AppendTable, f"audit/{feed.name}_files", FILE_LOAD_SCHEMA)

    def staged(self, feed: Feed) -> SnapshotTable:
        """Return the table of a feed's typed rows as of the last rebuild, including duplicates."""
        return self.table(SnapshotTable, f"staging/{feed.staging_name}")

    def merged(self, feed: Feed) -> KeyedTable:
        """Return the table of a feed's typed rows, deduplicated by business key."""
        return self.table(KeyedTable, f"staging/merged_{feed.name}", feed.key)

    def errors(self, feed: Feed) -> AppendTable:
        """Return a feed's quarantine table of rows with a missing key."""
        return self.table(AppendTable, f"staging/{feed.name}_errors", ERROR_SCHEMA)

    def set_aside(self, feed: Feed) -> AppendTable:
        """Return the table of a feed's permanently excluded rows and the checks they failed."""
        return self.table(AppendTable, f"staging/{feed.name}_set_aside")

    def withdrawn(self, feed: Feed) -> AppendTable:
        """Return the table of a feed's withdrawn files, whose rows are excluded."""
        return self.table(
            AppendTable, f"staging/{feed.name}_withdrawn", WITHDRAWN_SCHEMA
        )

    def findings(self, feed: Feed) -> SnapshotTable:
        """Return the table of a feed's rows that failed a check in the last quality gate run."""
        return self.table(SnapshotTable, f"staging/{feed.name}_findings")

    def candidates(self, feed: Feed) -> SnapshotTable:
        """Return the table of a feed's merged rows last submitted for release."""
        return self.table(SnapshotTable, f"staging/{feed.name}_candidates", feed.schema)

    def newest_batch(self, feed: Feed) -> SnapshotTable:
        """Return the table of staged rows that the last merge read directly from raw history."""
        return self.table(
            SnapshotTable, f"staging/{feed.name}_newest_batch", feed.schema
        )

    def released(self, feed: Feed) -> SnapshotTable:
        """Return the table of a feed's rows that passed the release gate."""
        return self.table(SnapshotTable, f"released/{feed.name}", feed.schema)

    def violations(self, feed: Feed) -> SnapshotTable:
        """Return the table of a feed's merged rows excluded from the last release."""
        return self.table(SnapshotTable, f"released/{feed.name}_violations")

    def mart(self, name: str) -> SnapshotTable:
        """Return an additional full-refresh mart by name."""
        return self.table(SnapshotTable, f"marts/{name}")

    def stored_once(
        self, name: str, build_fn: Callable[[], DataFrame], *cache_key: object
    ) -> DataFrame:
        """Return a stored result, such as a nightly report, computing it once per `cache_key`."""
        table = self.table(AppendTable, f"results/{name}")
        batch_id = fingerprint(*cache_key)
        if not table.has(batch_id):
            table.append(build_fn(), batch_id)
        return table.read_batches(batch_id)
