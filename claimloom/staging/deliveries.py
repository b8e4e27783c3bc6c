"""Parse each raw row once and store the typed result for all downstream tables."""

from collections.abc import Callable, Mapping
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimloom.feeds import CLAIMS, LINEAGE_COLUMNS, Feed
from claimloom.functions.payload import PAYLOAD, with_payload
from claimloom.functions.periods import timestamp_ntz_literal
from claimloom.marts.diagnoses import DIAGNOSES_TYPE, extract_diagnoses
from claimloom.marts.providers import PROVIDER_DETAIL_FIELDS
from claimloom.operators.documents import extract_typed_fields
from claimloom.operators.frames import union_all
from claimloom.operators.joins import lookup_join
from claimloom.sources import filesystem
from claimloom.sources.tables import AppendTable, Batch, fingerprint
from claimloom.sources.warehouse import Warehouse
from claimloom.staging.typed import with_rejection_reason

_METADATA_SCHEMA = (
    "row_id bigint, is_repaired boolean, raw_data string, rejection_reason string"
)
_CLAIM_DETAILS_SCHEMA = (
    f"provider_name string, provider_specialty string, diagnoses {DIAGNOSES_TYPE}"
)


def row_id() -> Column:
    """Return a hash that identifies a raw row regardless of how it is parsed."""
    return F.xxhash64("raw_data", *LINEAGE_COLUMNS)


def parse_raw_rows(
    raw_df: DataFrame, feed: Feed, aliases: Mapping[str, str] | None = None
) -> DataFrame:
    """Parse raw rows and add a rejection reason. Claims also get provider and diagnosis details.

    `aliases` maps a field to a fallback path. If it is given, the rows are flagged `is_repaired`.
    """
    derived_columns = {"row_id": row_id(), "is_repaired": F.lit(aliases is not None)}
    detail_fields = PROVIDER_DETAIL_FIELDS if feed.name == CLAIMS.name else ()
    if detail_fields:
        derived_columns["diagnoses"] = extract_diagnoses()
    fallbacks = {
        field.name: replace(field, name=f"_{field.name}", path=aliases[field.name])
        for field in feed.fields
        if field.name in (aliases or ())
    }
    fields = [*feed.fields, *detail_fields, *fallbacks.values()]
    parsed_df = with_payload(raw_df).withColumns(derived_columns)
    typed_df = extract_typed_fields(
        parsed_df, PAYLOAD, fields, [*LINEAGE_COLUMNS, *derived_columns, "raw_data"]
    )
    for name, fallback in fallbacks.items():
        typed_df = typed_df.withColumn(name, F.coalesce(name, fallback.name)).drop(
            fallback.name
        )
    return with_rejection_reason(typed_df, feed)


class Deliveries:
    """A feed's typed rows, stored by batch, including duplicates and rejected rows.

    Reads omit rows from withdrawn files and rows excluded by the quality gate. A field added after
    a batch was parsed reads as null in that batch.
    """

    def __init__(self, warehouse: Warehouse, feed: Feed) -> None:
        self.warehouse, self.feed = warehouse, feed
        schema = f"{feed.schema}, {_METADATA_SCHEMA}"
        if feed.name == CLAIMS.name:
            schema = f"{schema}, {_CLAIM_DETAILS_SCHEMA}"
        path = warehouse.path(f"staging/typed_{feed.name}")
        self.table = AppendTable(warehouse.spark, path, schema)

    def take_in(self) -> None:
        """Ingest new raw rows from the external history and the warehouse's own loads."""
        self.note_declaration()
        raw_table = self.warehouse.raw(self.feed)
        history = self.warehouse.history(self.feed)
        if history and (batch := history.batch_after(self.table.has)):
            if batch.afresh and self.table.version():
                ingested_df = raw_table.read_applied(self.table.has)
                batch = batch.with_rows(batch.rows.unionByName(ingested_df))
            self._store(batch)
        if batch := raw_table.batch_after(self.table.has):
            self._store(batch)
        # A feed with no data yet still needs its empty tables.
        if not self.table.version():
            self._store(Batch(raw_table.read(), "empty", afresh=True))

    def note_declaration(self) -> int:
        """Record any change to the feed definition and return the table version at the last change.

        An empty marker folder records each change, so reverting to earlier fields also counts.
        """
        spark = self.warehouse.spark
        feed_fingerprint = fingerprint(self.feed)
        folder = self.warehouse.path(f"staging/declarations/{self.feed.name}")
        markers = filesystem.list_names(spark, folder)
        if not (markers and markers[-1].endswith(feed_fingerprint)):
            markers.append(
                f"{len(markers):06d}.{self.table.version()}.{feed_fingerprint}"
            )
            filesystem.make_folder(spark, f"{folder}/{markers[-1]}")
        return int(markers[-1].split(".")[1])

    def outdated_raw_rows(self) -> DataFrame:
        """Return the raw rows that were parsed before the feed definition last changed."""
        change_version = self.note_declaration()
        outdated_ids = {
            write.batch_id
            for write in self.table.writes()
            if write.number <= change_version
        }
        sources = self.warehouse.raw(self.feed), self.warehouse.history(self.feed)
        return union_all(
            source.read_applied(outdated_ids.__contains__)
            for source in sources
            if source
        )

    def set_aside(self, df: DataFrame) -> None:
        """Permanently exclude the given stored staged rows, as if they had never been received.

        If an earlier run merged any of them, all downstream consumers are forced to fully refresh.
        """
        applied_df = self.read_applied(self.warehouse.merged(self.feed).has)
        if not lookup_join(
            applied_df, df, [self.feed.key, "row_id"], "left_semi"
        ).isEmpty():
            self.table.replace(self.table.read())
        timestamped_df = df.withColumn(
            "set_aside_at", timestamp_ntz_literal(self.warehouse.clock())
        )
        self.warehouse.set_aside(self.feed).append(timestamped_df)

    def read(self) -> DataFrame:
        """Read all rows that have not been excluded."""
        return self._standing(self.table.read())

    def read_applied(self, is_applied: Callable[[str], bool]) -> DataFrame:
        """Read the rows that a consumer has already applied."""
        return self._standing(self.table.read_applied(is_applied))

    def batch_after(self, is_applied: Callable[[str], bool]) -> Batch | None:
        """Return a consumer's pending rows as one batch, or None if it is up to date."""
        batch = self.table.batch_after(is_applied)
        return batch and batch.with_rows(self._standing(batch.rows))

    def _store(self, raw_batch: Batch) -> None:
        self.table.append(
            parse_raw_rows(raw_batch.rows, self.feed), raw_batch.id, raw_batch.afresh
        )

    def _standing(self, df: DataFrame) -> DataFrame:
        for exclusion_table, join_keys in (
            (self.warehouse.withdrawn(self.feed), ["source_file"]),
            (self.warehouse.set_aside(self.feed), [self.feed.key, "row_id"]),
        ):
            if exclusion_table.version():
                df = lookup_join(
                    df,
                    exclusion_table.read().select(*join_keys).distinct(),
                    join_keys,
                    "left_anti",
                )
        return df
