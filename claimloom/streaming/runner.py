"""Run a job over a stream, one micro-batch at a time.

The jobs use no watermark, because a claim can be adjusted years later and late rows must not be
dropped. After a failure Spark retries the unfinished batch with the same batch id. Writes are
idempotent, because each table skips a batch that it has already committed.

Persisted state is sorted by key and filtered to a batch's keys at scan time, so a small batch
never shuffles a whole table.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from claimloom.sources import filesystem
from claimloom.sources.intake import InputTable
from claimloom.sources.tables import AppendTable, fingerprint
from claimloom.sources.warehouse import Warehouse


class StreamJob(ABC):
    """Base class for jobs that apply micro-batches to warehouse tables."""

    name: str
    warehouse: Warehouse

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Transform the stream before `apply`. Steps that use Spark's state store go here."""
        return stream

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        """Process a micro-batch. Must be idempotent: reprocessing a batch has no effect."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current result."""


def start_stream(
    job: StreamJob, stream: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a streaming query for a job, resuming from its checkpoint.

    With a `trigger_interval`, such as '5 minutes', the query keeps running. Otherwise it stops
    after processing the currently available rows.
    """
    prepared = job.prepare(stream)
    writer = prepared.writeStream.foreachBatch(
        lambda batch_df, epoch_id: job.apply(batch_df, f"batch-{epoch_id}")
    )
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    return writer.start(
        checkpointLocation=job.warehouse.path(f"streams/{job.name}/checkpoint")
    )


def replay_new_rows(
    make_job: Callable[[Warehouse], StreamJob],
    warehouse: Warehouse,
    source: InputTable,
    batches: int,
    upstream_version: str = "",
) -> StreamJob:
    """Replay a table's new rows through a job, in approximately `batches` micro-batches.

    Spark's file source tracks files by path only and would miss an overwritten file, so new rows
    are copied to an input directory and streamed from there. The job restarts from scratch in a new
    directory if the source table was rewritten or `upstream_version` has changed.
    """
    intake = warehouse.intake(source)
    intake.record_changes()
    replay_dir = (
        f"replays/{fingerprint(intake.record.first_batch_id(), upstream_version)}"
    )
    job = make_job(
        Warehouse(warehouse.spark, warehouse.path(replay_dir), clock=warehouse.clock)
    )
    input_dir = job.warehouse.table(
        _StreamInputDir, f"streams/{job.name}/inbox", source.schema
    )
    if batch := intake.recorded_after(input_dir.has):
        input_dir.deliver(batch.rows, batch.id, batches)
    start_stream(job, input_dir.stream(batches)).awaitTermination()
    return job


class _StreamInputDir(AppendTable):
    """Input directory for a file stream source. Each micro-batch consists of whole files."""

    def deliver(self, df: DataFrame, batch_id: str, min_files: int) -> None:
        if write := self._next_write(batch_id, is_full=False):
            records_per_file = ceil(df.count() / min_files)
            self._writer(df).option("maxRecordsPerFile", records_per_file).save(
                write.folder
            )

    def stream(self, batches: int) -> DataFrame:
        file_count = len(self.read_batches(self.newest_batch_id()).inputFiles())
        committed_dirs = ",".join(
            write.folder.rpartition("/")[2] for write in self.writes()
        )
        reader = self.spark.readStream.schema(self.schema)
        reader = reader.option("maxFilesPerTrigger", max(file_count // batches, 1))
        return reader.parquet(
            f"{filesystem.without_wildcards(self.path)}/{{{committed_dirs}}}"
        )
