"""Audit log with one row per executed step, and completion markers for resuming runs."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import astuple, dataclass
from datetime import datetime
from threading import RLock
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from claimloom.operators.changes import conform_to_schema
from claimloom.operators.frames import create_literal_df
from claimloom.sources import filesystem
from claimloom.sources.tables import AppendTable

SUCCESS = "SUCCESS"
FAILED = "FAILED"
SKIPPED = "SKIPPED"

# Values of the `source` column, identifying the layer that a step reads.
RAW_LAYER = "raw_layer"
STAGING_LAYER = "staging_layer"

LOG_SCHEMA = (
    "log_id bigint, run_ts timestamp_ntz, step_name string, source string, rows_loaded bigint, "
    "rows_rejected bigint, status string, message string, run_by string, warehouse string"
)

_IMPORTED_PREFIX = "adopted-"
# An imported log keeps assigning its own IDs, so reserve this many after its maximum ID.
_IMPORTED_ID_OFFSET = 10**12


@dataclass
class StepMetrics:
    """Row counts and status reported by a pipeline step."""

    step_name: str
    source: str
    rows_loaded: int = 0
    rows_rejected: int = 0
    status: str = SUCCESS
    message: str | None = None


class AuditLog:
    """Thread-safe, append-only audit log. IDs are unique and increasing, but may have gaps.

    The next ID is derived from the latest write, and each completed step creates an empty marker
    directory under `progress_dir`. The cost of logging and resuming therefore does not grow with
    the size of the log.
    """

    def __init__(
        self,
        table: AppendTable,
        progress_dir: str,
        clock: Callable[[], datetime],
        role: str,
    ) -> None:
        self.table = table
        self._progress_folder = progress_dir
        self._clock = clock
        self._role = role
        self._application = table.spark.sparkContext.appName
        self._lock = RLock()
        self._open_runs = 0
        self._held_rows: list[tuple] = []
        self._held_markers: list[tuple[str, ...]] = []
        self._last_write = "", 0

    @contextmanager
    def together(self) -> Iterator[None]:
        """Buffer log rows and flush them when the last open context exits, even on error."""
        with self._lock:
            self._open_runs += 1
        try:
            yield
        finally:
            with self._lock:
                self._open_runs -= 1
                if not self._open_runs and self._held_rows:
                    self._flush()

    @contextmanager
    def step(self, name: str, source: str, *batch_ids: str) -> Iterator[StepMetrics]:
        """Log the enclosed block as a step, yielding a `StepMetrics` for it to populate.

        If batch IDs are given, the step is marked as finished for them and is not logged again.
        """
        metrics = StepMetrics(name, source)
        with self.on_failure(name, source):
            yield metrics
        if not (batch_ids and self.has_finished(name, *batch_ids)):
            self.record(metrics, *batch_ids)

    @contextmanager
    def on_failure(self, name: str, source: str) -> Iterator[None]:
        """Log an exception from the enclosed block as a failed step, then re-raise it."""
        try:
            yield
        except Exception as error:
            message = f"{type(error).__name__}: {error}"
            self.record(StepMetrics(name, source, status=FAILED, message=message))
            raise

    def has_finished(self, name: str, *batch_ids: str) -> bool:
        """Return whether a step has completed and been logged for all the given batches."""
        markers = (self._marker(name, batch_id) for batch_id in batch_ids)
        return all(filesystem.exists(self.table.spark, marker) for marker in markers)

    def mark_finished(self, name: str, *batch_ids: str) -> None:
        """Mark a step as completed and logged for the given batches."""
        for batch_id in batch_ids:
            filesystem.make_folder(self.table.spark, self._marker(name, batch_id))

    def record(self, metrics: StepMetrics, *batch_ids: str) -> None:
        """Append one log row and mark the step as finished for the given batches."""
        with self.together(), self._lock:
            self._held_rows.append(
                (self._clock(), *astuple(metrics), self._role, self._application)
            )
            self._held_markers.append((metrics.step_name, *batch_ids))

    def record_all(self, steps_df: DataFrame, batch_id: str | None = None) -> None:
        """Append rows with `run_ts` and `StepMetrics` columns, assigning IDs in `run_ts` order."""
        with self._lock:
            entries_df = steps_df.orderBy("run_ts", "step_name").select(
                "*",
                (F.monotonically_increasing_id() + self._greatest_id() + 1).alias(
                    "log_id"
                ),
                F.lit(self._role).alias("run_by"),
                F.lit(self._application).alias("warehouse"),
            )
            self.table.append(
                conform_to_schema(entries_df, StructType.fromDDL(LOG_SCHEMA)), batch_id
            )

    def adopt(self, entries_df: DataFrame, batch_id: str) -> None:
        """Import another log's rows unchanged, preserving their IDs and skipping existing rows."""
        with self._lock:
            new_entries_df = entries_df.join(
                self.table.read(), ["log_id", "run_ts"], "left_anti"
            )
            self.table.append(new_entries_df, _IMPORTED_PREFIX + batch_id)

    def _marker(self, name: str, batch_id: str) -> str:
        return f"{self._progress_folder}/{name}/{batch_id}.done"

    def _flush(self) -> None:
        rows = self._held_rows
        markers = self._held_markers
        self._held_rows, self._held_markers = [], []
        rows_with_ids = [
            (log_id, *row) for log_id, row in enumerate(rows, self._greatest_id() + 1)
        ]
        entries_df = create_literal_df(self.table.spark, rows_with_ids, LOG_SCHEMA)
        batch_id = uuid4().hex
        self.table.append(entries_df.coalesce(1), batch_id)
        self._last_write = batch_id, rows_with_ids[-1][0]
        for marker in markers:
            self.mark_finished(*marker)

    def _greatest_id(self) -> int:
        """Return the highest ID assigned by this log's latest write or reserved by later imports."""
        max_id = 0
        for write in self.table.newest_first():
            batch_id, batch_max_id = self._last_write
            if write.batch_id != batch_id:
                (batch_max_id,) = (
                    self.table.read_batches(write.batch_id).agg(F.max("log_id")).first()
                )
            if write.batch_id.startswith(_IMPORTED_PREFIX):
                max_id = max(max_id, (batch_max_id or 0) + _IMPORTED_ID_OFFSET)
            elif batch_max_id:
                return max(max_id, batch_max_id)
        return max_id
