"""Versioned tables stored as numbered Parquet folders.

Every write goes to a new folder, `<table>/<number>.<kind>.<batch id>`, and is committed only once
Spark has written its `_SUCCESS` marker. This is enough to make jobs safe to restart:

* a partial write is never read, and the previous version stays readable;
* a job can read a table while writing its next version;
* writes are idempotent: writing an already committed batch id is a no-op.

Nothing is overwritten or deleted. Only appends may run concurrently.
"""

import re
from collections.abc import Callable, Collection, Iterator
from dataclasses import dataclass
from hashlib import sha256
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from claimloom.operators.changes import diff_schemas, conform_to_schema, upsert
from claimloom.operators.frames import cluster_by_date, create_literal_df
from claimloom.operators.joins import (
    range_pruned_semi_join,
    lookup_join,
    bloom_filter_by_key,
)
from claimloom.sources import filesystem

# Batch id prefix for batches that reprocess rows from earlier batches.
BACKFILL_PREFIX = "backfill-"

_FULL, _PART = "full", "part"
_BATCH_ID_PATTERN = re.compile(r"[\w.-]+")
_FOLDER_NAME_PATTERN = re.compile(
    rf"(\d+)\.({_FULL}|{_PART})\.({_BATCH_ID_PATTERN.pattern})"
)

# Broadcast the upserted keys when the delta files (all columns) total at most this size.
_SMALL_UPSERT_BYTES = 4 << 20


@dataclass(frozen=True)
class Write:
    """One folder of a table: a full snapshot, or a delta to combine with earlier folders."""

    number: int
    is_full: bool
    batch_id: str
    folder: str


class Batch(NamedTuple):
    """Rows to apply under a batch id. If `afresh` is set, they replace all earlier data."""

    rows: DataFrame
    id: str
    afresh: bool

    def with_rows(self, rows: DataFrame) -> "Batch":
        """Return a copy of this batch with its rows replaced."""
        return self._replace(rows=rows)


def fingerprint(*parts: object) -> str:
    """Hash the given values into a deterministic batch id."""
    return sha256(repr(list(map(str, parts))).encode()).hexdigest()[:16]


class Table:
    """Base class for stored tables. With a `schema`, a table without writes reads as empty."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str | None = None
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self._finished: set[Write] = set()
        self._written_schemas: dict[Write, StructType] = {}

    @property
    def name(self) -> str:
        """The last segment of the table's path."""
        return self.path.rpartition("/")[2]

    def writes(self) -> list[Write]:
        """Return the committed writes, oldest first."""
        return list(filter(self._is_finished, self._attempts()))

    def batch_ids(self) -> list[str]:
        """Return the committed batch ids, oldest first."""
        return [write.batch_id for write in self.writes()]

    def has(self, batch_id: str) -> bool:
        """Return whether the batch has been committed."""
        return bool(self._writes_of({batch_id}))

    def version(self) -> int:
        """Return the table version, which increases with every write, or 0 if there are none."""
        return next((write.number for write in self.newest_first()), 0)

    def newest_first(self) -> Iterator[Write]:
        """Iterate over committed writes, newest first, checking commit markers lazily."""
        return filter(self._is_finished, reversed(self._attempts()))

    def newest_batch_id(self) -> str:
        """Return the latest committed batch id, or an empty string if there is none."""
        return next((write.batch_id for write in self.newest_first()), "")

    def stay_id(self, state: str) -> str:
        """Return an id for the table's current epoch in `state`, which must not contain a dot.

        Batch ids in that epoch are this id, optionally followed by a dot and a suffix. Returning
        to an earlier state starts a new epoch, so its batches are not skipped as duplicates.
        """
        latest_epoch_id = self.newest_batch_id().partition(".")[0]
        return (
            latest_epoch_id
            if latest_epoch_id.rpartition("-")[0] == state
            else f"{state}-{self.version()}"
        )

    def first_batch_id(self) -> str:
        """Return the id of the first active batch, or an empty string if there is none."""
        return next((write.batch_id for write in self._live()), "")

    def read(self) -> DataFrame:
        """Read the current table version. Later writes do not affect the returned DataFrame."""
        return self._scan(self._live())

    def read_batches(self, *batch_ids: str) -> DataFrame:
        """Read the rows written by the given batches."""
        writes = self._writes_of(set(batch_ids))
        return self._scan(writes) if writes or self.schema else self.read().limit(0)

    def _writes_of(self, batch_ids: set[str]) -> list[Write]:
        attempts = (write for write in self._attempts() if write.batch_id in batch_ids)
        return list(filter(self._is_finished, attempts))

    def _live(
        self, is_applied: Callable[[str], bool] = lambda batch_id: False
    ) -> list[Write]:
        """Return the active writes (last snapshot and its deltas) after the last applied batch."""
        active_writes = []
        for write in self.newest_first():
            if is_applied(write.batch_id):
                break
            active_writes.append(write)
            if write.is_full:
                break
        return active_writes[::-1]

    def _attempts(self) -> list[Write]:
        names = filesystem.list_names(self.spark, self.path)
        attempts = [
            Write(int(match[1]), match[2] == _FULL, match[3], f"{self.path}/{match[0]}")
            for match in filter(None, map(_FOLDER_NAME_PATTERN.fullmatch, names))
        ]
        return sorted(attempts, key=lambda write: write.number)

    def _is_finished(self, write: Write) -> bool:
        if write in self._finished or filesystem.exists(
            self.spark, f"{write.folder}/_SUCCESS"
        ):
            self._finished.add(write)
            return True
        return False

    def _next_write(self, batch_id: str | None, is_full: bool) -> Write | None:
        """Return the batch's target, or None if already committed. A missing id is generated."""
        batch_id = batch_id or uuid4().hex
        if not _BATCH_ID_PATTERN.fullmatch(batch_id):
            raise ValueError(
                f"Batch id {batch_id!r} may hold only letters, digits, _, . and -"
            )
        if self.has(batch_id):
            return None
        number = max((write.number for write in self._attempts()), default=0) + 1
        name = f"{number:06d}.{_FULL if is_full else _PART}.{batch_id}"
        return Write(number, is_full, batch_id, f"{self.path}/{name}")

    def _commit(self, rows: DataFrame, batch_id: str | None, is_full: bool) -> None:
        if write := self._next_write(batch_id, is_full):
            self._writer(rows).save(write.folder)
            self._written_schemas[write] = rows.schema

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        writer = rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        return writer.format("parquet")

    def _scan(self, writes: list[Write]) -> DataFrame:
        if not writes:
            if self.schema is None:
                raise FileNotFoundError(f"Nothing has been written to {self.path}")
            return create_literal_df(self.spark, [], self.schema)
        if not self.schema and writes[-1] not in self._written_schemas:
            self._written_schemas[writes[-1]] = self.spark.read.parquet(
                writes[-1].folder
            ).schema
        reader = self.spark.read.schema(
            self.schema or self._written_schemas[writes[-1]]
        )
        return reader.parquet(*(write.folder for write in writes))


class SnapshotTable(Table):
    """A table whose contents are replaced in full."""

    def replace(self, rows: DataFrame, batch_id: str | None = None) -> DataFrame:
        """Replace the table's contents with `rows` and return the stored table."""
        self._commit(rows, batch_id, is_full=True)
        return self.read()


class AppendTable(SnapshotTable):
    """A table that is appended to in batches.

    A downstream consumer applies all new batches at once, under the latest batch id. The
    downstream table's own `has` then serves as the consumer's checkpoint.
    """

    def append(
        self, rows: DataFrame, batch_id: str | None = None, afresh: bool = False
    ) -> None:
        """Append rows, or replace the table's contents with them if `afresh` is set."""
        self._commit(rows, batch_id, is_full=afresh)

    def batch_ids_after(self, is_applied: Callable[[str], bool]) -> list[str]:
        """Return the ids of the batches after the last applied one, oldest first."""
        return [write.batch_id for write in self._live(is_applied)]

    def batch_after(self, is_applied: Callable[[str], bool]) -> Batch | None:
        """Combine the batches after the last applied one, or return None if there are none."""
        writes = self._live(is_applied)
        return (
            Batch(self._scan(writes), writes[-1].batch_id, writes[0].is_full)
            if writes
            else None
        )

    def read_applied(self, is_applied: Callable[[str], bool]) -> DataFrame:
        """Read the batches up to and including the last applied one."""
        pending = self._live(is_applied)
        return self._scan([write for write in self._live() if write not in pending])


class KeyedTable(SnapshotTable):
    """A merge-on-read table that supports upserts by key.

    An upsert writes only the changed rows. Until `compact` is called, reads merge these deltas into
    the last snapshot without shuffling its unchanged rows. Files are sorted by key, so a key range
    filter skips most of their pages. With `clustered_by`, snapshots are clustered by that date
    column instead.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: str,
        schema: str | None = None,
        clustered_by: str | None = None,
    ) -> None:
        super().__init__(spark, path, schema)
        self.key = key
        self.clustered_by = clustered_by
        self._sizes: dict[Write, int] = {}

    def upsert(
        self, rows: DataFrame, batch_id: str | None = None, afresh: bool = False
    ) -> None:
        """Replace all rows of each key in `rows` and insert new keys, or overwrite if `afresh`."""
        self._commit(rows, batch_id, is_full=afresh or not self.version())

    def fold(
        self, batch: Batch, merge_fn: Callable[[DataFrame | None], DataFrame]
    ) -> None:
        """Upsert the result of calling `merge_fn` on the existing rows for a batch's keys, if any.

        These include superseded row versions, which must not affect the result. A backfill has too
        many keys to look up, so it is merged with all rows into a new snapshot.
        """
        active_writes = [] if batch.afresh else self._live()
        is_full_rewrite = not active_writes or batch.id.startswith(BACKFILL_PREFIX)
        existing_df = self._scan(active_writes) if active_writes else None
        if not is_full_rewrite:
            existing_df = range_pruned_semi_join(existing_df, batch.rows, self.key)
        self.upsert(merge_fn(existing_df), batch.id, afresh=is_full_rewrite)

    def replace_keys(
        self, keys_df: DataFrame, rows: DataFrame, batch_id: str | None = None
    ) -> None:
        """Rewrite the table, deleting every key in `keys_df` and inserting `rows`."""
        unchanged_df = lookup_join(
            self.read(), keys_df.select(self.key).distinct(), [self.key], "left_anti"
        )
        self.replace(unchanged_df.unionByName(rows), batch_id)

    def follow_columns(self, target_schema: StructType) -> None:
        """Rewrite the table if its schema differs. New columns are null; others cast or dropped."""
        if any(diff_schemas(self._scan(self._live()[:1]).schema, target_schema)):
            # Skip sorting and clustering so that the rows keep their existing layout.
            super()._commit(
                conform_to_schema(self.read(), target_schema), None, is_full=True
            )

    def compact(self) -> None:
        """Rewrite the table as a single snapshot if it has any deltas."""
        if len(self._live()) > 1:
            self.replace(self.read())

    def read(self) -> DataFrame:
        active_writes = self._live()
        snapshot_df = self._scan(active_writes[:1])
        deltas = active_writes[1:]
        if not deltas:
            return snapshot_df
        updates_df = self._newest(deltas)
        keys_df = self._scan(deltas).select(self.key).distinct()
        if sum(map(self._size, deltas)) <= _SMALL_UPSERT_BYTES:
            return upsert(snapshot_df, updates_df, self.key, F.broadcast(keys_df))
        merged_df = upsert(
            bloom_filter_by_key(snapshot_df, keys_df, self.key),
            updates_df,
            self.key,
            keys_df,
        )
        return bloom_filter_by_key(
            snapshot_df, keys_df, self.key, "left_anti"
        ).unionByName(merged_df)

    def read_keys(self, keys_df: DataFrame) -> DataFrame:
        """Read the rows whose key is in `keys_df`. If there are few, only they are shuffled."""
        return self._newest(
            self._live(), lambda rows: range_pruned_semi_join(rows, keys_df, self.key)
        )

    def read_where(self, filter_fn: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Read the rows that pass `filter_fn`, which must evaluate each row independently.

        The filter runs on every row version, so only matches are checked for a newer version.
        """
        active_writes = self._live()
        if len(active_writes) < 2:
            return filter_fn(self._scan(active_writes))
        last_write_df = (
            self._numbered(active_writes[1:])
            .groupBy(self.key)
            .agg(F.max("_write").alias("_last"))
        )
        is_superseded = F.col("_write") < F.col("_last")
        filtered_df = filter_fn(self._numbered(active_writes))
        return lookup_join(
            filtered_df, last_write_df, [self.key], "left_anti", is_superseded
        ).drop("_write")

    def _newest(
        self,
        writes: list[Write],
        key_filter: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> DataFrame:
        """Return the rows from the latest write of each key that passes `key_filter`."""
        if len(writes) < 2:
            return key_filter(self._scan(writes))
        rows = key_filter(self._numbered(writes))
        recency_rank = F.rank().over(
            Window.partitionBy(self.key).orderBy(F.desc("_write"))
        )
        return (
            rows.withColumn("_age", recency_rank)
            .filter("_age = 1")
            .drop("_write", "_age")
        )

    def _numbered(self, writes: list[Write]) -> DataFrame:
        """Read the given writes, adding each row's write number as a `_write` column."""
        folder_name = F.substring_index("_metadata.file_path", "/", -2)
        write_number = F.substring_index(folder_name, ".", 1).cast("bigint")
        return self._scan(writes).withColumn("_write", write_number)

    def _size(self, write: Write) -> int:
        if write not in self._sizes:
            self._sizes[write] = filesystem.stored_bytes(self.spark, write.folder)
        return self._sizes[write]

    def _commit(self, rows: DataFrame, batch_id: str | None, is_full: bool) -> None:
        if is_full and self.clustered_by:
            rows = cluster_by_date(rows, self.clustered_by)
        else:
            rows = rows.sortWithinPartitions(self.key)
        super()._commit(rows, batch_id, is_full)


class MonthlyTable(Table):
    """A table partitioned by the month of `date_column` and overwritten by partition.

    All partitions in a write are committed atomically, so a row that moves to another month is
    never duplicated or missing. Partition values look like '2025-04', or are 'undated'.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, date_column: str
    ) -> None:
        super().__init__(spark, path, schema)
        self.date_column = date_column

    def month(self) -> Column:
        """Return the expression for the `month` partition column."""
        return F.expr(
            f"coalesce(left(CAST({self.date_column} AS string), 7), 'undated') AS month"
        )

    def replace_months(
        self,
        rows: DataFrame,
        months_to_clear: Collection[str] = (),
        batch_id: str | None = None,
    ) -> None:
        """Overwrite every month partition present in `rows` or listed in `months_to_clear`."""
        if write := self._next_write(batch_id, is_full=False):
            for month in months_to_clear:
                filesystem.make_folder(self.spark, f"{write.folder}/month={month}")
            # Rebalancing gives a small month one file and spreads a large one over many tasks.
            rebalanced_df = rows.select("*", self.month()).hint("rebalance", "month")
            self._writer(rebalanced_df).partitionBy("month").mode("append").save(
                write.folder
            )

    def months(self) -> dict[str, str]:
        """Map each month to its current partition folder."""
        return {
            name.removeprefix("month="): f"{write.folder}/{name}"
            for write in self.writes()
            for name in filesystem.list_names(self.spark, write.folder)
            if name.startswith("month=")
        }

    def read(self) -> DataFrame:
        return self.read_months(self.months())

    def read_months(self, months: Collection[str]) -> DataFrame:
        """Read the given months without scanning other partitions."""
        folders = [folder for month, folder in self.months().items() if month in months]
        return (
            self.spark.read.schema(self.schema).parquet(*folders)
            if folders
            else self._scan([])
        )
