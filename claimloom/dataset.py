"""Access to a directory of input tables and the derived DataFrames that most queries use."""

from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from claimloom.feeds import CLAIMS, FEEDS, PATIENTS, RAW_SCHEMA, Feed
from claimloom.functions.periods import loaded_before
from claimloom.marts.members import member_versions
from claimloom.marts.providers import PROVIDER_DETAIL_FIELDS, current_providers
from claimloom.scratch import materialize
from claimloom.sources.audit import LOG_SCHEMA
from claimloom.sources.intake import InputTable, fingerprint_inputs
from claimloom.sources.warehouse import GRANT_SCHEMA, Warehouse
from claimloom.staging.merge import merge
from claimloom.staging.typed import accepted, classify_rows, stage

LANDING_SCHEMA = (
    "file_name string, line_no bigint, line_text string, landed_at timestamp_ntz"
)
CHANGE_SCHEMA = (
    f"change_id bigint, op string, changed_at timestamp_ntz, {CLAIMS.schema}"
)

INPUT_SCHEMAS = {
    **{feed.raw_name: RAW_SCHEMA for feed in FEEDS},
    "raw_providers": RAW_SCHEMA,
    "landing_lines": LANDING_SCHEMA,
    "claim_changes": CHANGE_SCHEMA,
    "run_log": LOG_SCHEMA,
    "role_lob_mapping": GRANT_SCHEMA,
}


@dataclass(frozen=True)
class Dataset:
    """Parquet tables at `<folder>/<name>.parquet`, with an optional raw load time cutoff."""

    spark: SparkSession
    folder: str
    loads_before: datetime = datetime.max

    def before(self, cutoff: datetime) -> "Dataset":
        """Return a copy of the dataset limited to raw rows loaded before `cutoff`."""
        return replace(self, loads_before=cutoff)

    def two_runs(
        self, warehouse_dir: str | None, cutoff: datetime
    ) -> tuple[Warehouse, Warehouse]:
        """Return two handles to one warehouse, reading loads before `cutoff` and all loads."""
        initial_warehouse = Warehouse(
            self.spark, warehouse_dir, raw_history=self.before(cutoff).raw_input
        )
        return initial_warehouse, initial_warehouse.with_history(self.raw_input)

    def state(self, *names: str) -> str:
        """Return a fingerprint of the named tables' current files."""
        return fingerprint_inputs(*map(self.input, names))

    def path(self, name: str) -> str:
        """Return the path to an input table's file or directory."""
        return f"{self.folder}/{name}.parquet"

    def input(self, name: str) -> InputTable:
        """Return an input table without the load time cutoff."""
        return InputTable(self.spark, self.path(name), INPUT_SCHEMAS[name])

    def raw_input(self, feed: Feed) -> InputTable:
        """Return a feed's raw table with the load time cutoff applied."""
        return replace(self.input(feed.raw_name), loads_before=self.loads_before)

    def raw_inputs(self) -> list[InputTable]:
        """Return the raw tables of all feeds."""
        return [self.raw_input(feed) for feed in FEEDS]

    def table(self, name: str) -> DataFrame:
        """Read an input table as stored, without the load time cutoff."""
        return self.input(name).read()

    def grants(self) -> DataFrame:
        """Read the mapping of roles to the lines of business they can access."""
        return self.table("role_lob_mapping")

    def raw(self, feed: Feed) -> DataFrame:
        """Read a feed's raw rows with the load time cutoff applied."""
        return self.raw_input(feed).read()

    def staged(self, feed: Feed) -> DataFrame:
        """Return a feed's typed rows, including duplicates."""
        return stage(self.raw(feed), feed)

    def merged(self, feed: Feed) -> DataFrame:
        """Return a feed's typed rows, deduplicated by business key."""
        return merge(self.staged(feed), feed)

    def merged_then_and_now(
        self, feed: Feed, cutoff: datetime
    ) -> tuple[DataFrame, DataFrame]:
        """Return a feed merged from loads before `cutoff` and from all loads, parsing it once."""
        staged = materialize(self.staged(feed), feed.name)
        return merge(staged.filter(loaded_before(cutoff)), feed), merge(staged, feed)

    def member_history(self) -> DataFrame:
        """Return the full version history of every member."""
        return member_versions(self.staged(PATIENTS))

    def claims_and_providers(self) -> tuple[DataFrame, DataFrame]:
        """Return the staged claims and current providers, parsing the raw claims once."""
        classified = classify_rows(
            self.raw(CLAIMS), CLAIMS, PROVIDER_DETAIL_FIELDS
        ).drop("raw_data")
        materialized = materialize(classified, "claims")
        return accepted(materialized).select(*CLAIMS.columns), current_providers(
            materialized
        )
