"""Incremental, exactly-once ingestion of a Parquet table that upstream writers append to.

A manifest tracks ingested files by path, size and modification time. New files form a new batch.
If an ingested file is modified or deleted, there is no way to tell which of its rows are still
valid, so the batch contains the whole table and signals a full refresh to its consumers.
"""

from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimloom.functions.periods import loaded_before, timestamp_ntz_literal
from claimloom.operators.frames import union_all
from claimloom.sources import filesystem
from claimloom.sources.tables import AppendTable, Batch, fingerprint

INTAKE_SCHEMA = (
    "path string, bytes bigint, modified bigint, "
    "loads_from timestamp_ntz, loads_before timestamp_ntz"
)

_FILE_KEY = ["path", "bytes", "modified"]


@dataclass(frozen=True)
class InputTable:
    """A Parquet file or directory. Raw tables may have an exclusive cutoff on `loaded_at`."""

    spark: SparkSession
    path: str
    schema: str
    loads_before: datetime = datetime.max

    @property
    def name(self) -> str:
        """The last path component, without the `.parquet` suffix."""
        return self.path.rpartition("/")[2].removesuffix(".parquet")

    def whole(self) -> "InputTable":
        """Return a copy of this table with no load time cutoff."""
        return replace(self, loads_before=datetime.max)

    def read(self) -> DataFrame:
        """Read all rows loaded before the cutoff."""
        return _filter_by_load_time(
            self.spark.read.schema(self.schema).parquet(self.path),
            None,
            self.loads_before,
        )

    def read_files(self, paths: Sequence[str]) -> DataFrame:
        """Read all rows from the given files, ignoring the cutoff."""
        reader = self.spark.read.schema(self.schema).option(
            "basePath", f"{self.path}/.."
        )
        return reader.parquet(*map(filesystem.without_wildcards, paths))

    def files(self) -> DataFrame:
        """List each file's `path`, size in `bytes` and `modified` time without opening it."""
        files_df = self.spark.read.format("binaryFile").load(
            self.path, recursiveFileLookup=True
        )
        return files_df.select(
            "path", "length", F.unix_millis("modificationTime")
        ).toDF(*_FILE_KEY)


def fingerprint_inputs(*tables: InputTable) -> str:
    """Return a deterministic batch ID based only on the tables' file metadata and cutoffs."""
    files_df = union_all(table.files() for table in tables)
    digest = files_df.agg(F.count("*"), F.bit_xor(F.xxhash64(*_FILE_KEY))).first()
    return f"input-{fingerprint(*digest, *(table.loads_before for table in tables))}"


@dataclass(frozen=True)
class IncrementalSource:
    """Reads an input table in batches. `record` is the manifest of their files and load times."""

    source: InputTable
    record: AppendTable

    def batch_after(self, is_applied: Callable[[str], bool]) -> Batch | None:
        """Update the manifest and return all rows that the consumer has not yet applied."""
        self.record_changes()
        return self.recorded_after(is_applied)

    def recorded_after(self, is_applied: Callable[[str], bool]) -> Batch | None:
        """Return the rows of the recorded batches after the latest applied batch, if any."""
        manifest_batch = self.record.batch_after(is_applied)
        return manifest_batch and manifest_batch.with_rows(
            self._rows_of(manifest_batch.rows)
        )

    def read_applied(self, is_applied: Callable[[str], bool]) -> DataFrame:
        """Read the rows of the recorded batches up to and including the latest applied batch."""
        return self._rows_of(self.record.read_applied(is_applied))

    def _rows_of(self, manifest_df: DataFrame) -> DataFrame:
        # Collect the file paths to the driver, since Spark needs them to plan the scan.
        paths_by_range = defaultdict(list)
        for entry in manifest_df.collect():
            paths_by_range[entry.loads_from, entry.loads_before].append(entry.path)
        dfs = [
            _filter_by_load_time(self.source.read_files(paths), *load_range)
            for load_range, paths in paths_by_range.items()
        ]
        return union_all(dfs) if dfs else self.source.read().limit(0)

    def record_changes(self) -> None:
        """Add to the manifest any files or load time ranges that no batch covers yet."""
        listing_id = self.record.stay_id(fingerprint_inputs(self.source.whole()))
        batch_id = f"{listing_id}.{fingerprint(self.source.loads_before)}"
        if self.record.has(batch_id):
            return
        files_df = self.source.files()
        cutoff = timestamp_ntz_literal(self.source.loads_before)
        ingested_df = (
            self.record.read()
            .groupBy(*_FILE_KEY)
            .agg(F.max("loads_before").alias("loads_from"))
        )
        latest_batch_id = self.record.newest_batch_id()
        stale_files_df = ingested_df.join(files_df, _FILE_KEY, "left_anti")
        full_refresh = not latest_batch_id or not (
            latest_batch_id.startswith(f"{listing_id}.") or stale_files_df.isEmpty()
        )
        pending_df = (
            files_df.join(
                ingested_df.limit(0) if full_refresh else ingested_df, _FILE_KEY, "left"
            )
            .withColumn("loads_before", cutoff)
            .filter("loads_from IS NULL OR loads_from < loads_before")
        )
        self.record.append(pending_df, batch_id, full_refresh)


def _filter_by_load_time(
    df: DataFrame, loads_from: datetime | None, loads_before: datetime
) -> DataFrame:
    if loads_from:
        df = df.filter(~loaded_before(loads_from))
    return df.filter(loaded_before(loads_before)) if loads_before < datetime.max else df
