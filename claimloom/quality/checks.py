"""Declarative data quality checks, their results, and queries for the failing rows."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import starmap
from typing import ClassVar, NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimloom.feeds import (
    CLAIMS,
    COVERAGE,
    LINEAGE_COLUMNS,
    PATIENTS,
    PRIOR_AUTH,
    Feed,
)
from claimloom.functions.numbers import sum_money_or_zero
from claimloom.functions.periods import timestamp_ntz_literal
from claimloom.operators.frames import labelled, union_all
from claimloom.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Check(ABC):
    """Base class for a data quality check on one column. Only `NotNull` fails on nulls.

    All checks on a table share one scan and one shuffle: each row emits its potentially failing
    values, the values are counted, and each check converts its counts into a failure count.
    """

    column: str
    name: ClassVar[str]

    @abstractmethod
    def suspects(self) -> Column:
        """Return a row-level predicate that matches the rows that may fail this check."""

    def evidence(self) -> Column:
        """Return the grouping key used to count the matching rows."""
        return F.lit(None).cast("string")

    def failures(self, row_count: Column) -> Column:
        """Return the failure count for one grouping key, given its row count."""
        return row_count


@dataclass(frozen=True)
class NotNull(Check):
    """Counts one failure per row in which the column is null."""

    name = "not_null"

    def suspects(self) -> Column:
        return F.isnull(self.column)


@dataclass(frozen=True)
class Unique(Check):
    """Counts one failure per duplicated value."""

    name = "unique"

    def suspects(self) -> Column:
        return F.isnotnull(self.column)

    def evidence(self) -> Column:
        return F.col(self.column).cast("string")

    def failures(self, row_count: Column) -> Column:
        return (row_count > 1).cast("bigint")


@dataclass(frozen=True)
class AcceptedValues(Check):
    """Counts one failure per distinct value not in `values`. Case- and whitespace-sensitive."""

    values: tuple[str, ...]
    name = "accepted_values"

    def suspects(self) -> Column:
        return ~F.col(self.column).isin(*self.values)

    def evidence(self) -> Column:
        return F.col(self.column).cast("string")

    def failures(self, row_count: Column) -> Column:
        return F.lit(1)


@dataclass(frozen=True)
class NotAboveBilled(Check):
    """Counts one failure per row in which the column exceeds the billed amount."""

    name = "not_above_billed"

    def suspects(self) -> Column:
        return F.col(self.column) > F.col("billed_amount")


# Checks for each staged feed, including the accepted values of coded columns.
STAGING_CHECKS: dict[Feed, tuple[Check, ...]] = {
    CLAIMS: (
        NotNull("claim_id"),
        Unique("claim_id"),
        NotNull("member_id"),
        AcceptedValues("status", ("active", "cancelled", "entered-in-error")),
        NotNull("billed_amount"),
        NotAboveBilled("paid_amount"),
    ),
    PATIENTS: (
        NotNull("member_id"),
        Unique("member_id"),
        AcceptedValues("gender", ("male", "female", "other", "unknown")),
    ),
    COVERAGE: (NotNull("member_id"), NotNull("coverage_start")),
    PRIOR_AUTH: (
        NotNull("pa_id"),
        Unique("pa_id"),
        NotNull("member_id"),
        AcceptedValues("status", ("approved", "denied", "pending", "appealed")),
    ),
}

# Row-level checks only. Uniqueness is excluded because it depends on other rows.
ROW_CHECKS = {
    feed: tuple(check for check in checks if not isinstance(check, Unique))
    for feed, checks in STAGING_CHECKS.items()
}


class SuiteResult(NamedTuple):
    """The persisted results of one check suite run."""

    verdicts: DataFrame
    failed_checks: int

    @property
    def passed(self) -> bool:
        """Whether every check passed."""
        return self.failed_checks == 0


def get_checks_by_type(check_type: type[Check]) -> list[tuple[Feed, Check]]:
    """Return a (feed, check) pair for each staging check of the given type."""
    feed_checks = STAGING_CHECKS.items()
    return [
        (feed, check)
        for feed, checks in feed_checks
        for check in checks
        if isinstance(check, check_type)
    ]


def verdicts(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Evaluate the checks and return one row per check, with `failures` and `passed` columns."""

    def flag_row(check_index: int, check: Check) -> Column:
        group_key = F.struct(
            F.lit(check_index).alias("check"), check.evidence().alias("evidence")
        )
        return F.when(check.suspects(), group_key)

    def summarize_check(check_index: int, check: Check) -> Column:
        failures = F.sum(
            F.when(F.col("check") == check_index, check.failures(F.col("count")))
        )
        return F.struct(
            F.lit(check.name).alias("check_name"),
            F.lit(check.column).alias("column_name"),
            F.coalesce(failures, F.lit(0)).alias("failures"),
        )

    return (
        df.select(F.inline(F.array(*starmap(flag_row, enumerate(checks)))))
        .filter(F.isnotnull("check"))
        .groupBy("check", "evidence")
        .count()
        .agg(F.array(*starmap(summarize_check, enumerate(checks))).alias("verdicts"))
        .select(F.inline("verdicts"))
        .withColumn("passed", F.expr("failures = 0"))
    )


def run_suite(
    warehouse: Warehouse,
    read_feed: Callable[[Feed], DataFrame],
    batch_id: str | None = None,
    suite: Mapping[Feed, Sequence[Check]] = STAGING_CHECKS,
) -> SuiteResult:
    """Run all checks, even if some fail, and append the results to the warehouse."""
    batch_id = batch_id or uuid4().hex
    results_df = union_all(
        labelled(verdicts(read_feed(feed), checks), table_name=feed.staging_name)
        for feed, checks in suite.items()
    )
    timestamped_df = results_df.withColumn(
        "checked_at", timestamp_ntz_literal(warehouse.clock())
    )
    warehouse.check_results.append(timestamped_df, batch_id)
    stored_df = warehouse.check_results.read_batches(batch_id).drop("checked_at")
    return SuiteResult(stored_df, stored_df.filter("NOT passed").count())


def with_failed_checks(df: DataFrame, feed: Feed) -> DataFrame:
    """Add a `failed_checks` column listing the feed's row-level checks that each row fails."""
    (checks,) = (
        feed_checks
        for check_feed, feed_checks in ROW_CHECKS.items()
        if check_feed.name == feed.name
    )
    failed_names = (
        F.when(check.suspects(), f"{check.name}({check.column})") for check in checks
    )
    return df.withColumn("failed_checks", F.array_compact(F.array(*failed_names)))


def find_null_values(
    df: DataFrame, key_column: str, columns: Sequence[str]
) -> DataFrame:
    """Return one row per null value in `columns`, with its record key and lineage columns."""
    null_columns = F.array(*(F.when(F.isnull(name), name) for name in columns))
    return df.select(
        F.explode(null_columns).alias("column_name"),
        F.col(key_column).alias("record_key"),
        *LINEAGE_COLUMNS,
    ).filter("column_name IS NOT NULL")


def find_duplicate_values(df: DataFrame, check: Check) -> DataFrame:
    """Return the values that fail a uniqueness check, with their row and file counts."""
    return (
        df.filter(check.suspects())
        .groupBy(check.evidence().alias("key_value"))
        .agg(
            F.count("*").alias("occurrences"),
            F.count_distinct("source_file").alias("files"),
        )
        .filter("occurrences > 1")
    )


def find_unexpected_values(df: DataFrame, check: Check) -> DataFrame:
    """Return the values that fail an accepted-values check, with their row counts."""
    by_value = df.filter(check.suspects()).groupBy(check.evidence().alias("bad_value"))
    return labelled(
        by_value.agg(F.count("*").alias("occurrences")), column_name=check.column
    )


def overpaid_claims(claims: DataFrame) -> DataFrame:
    """Return the claims whose paid amount exceeds the billed amount, with the overpayment."""
    overpaid_df = claims.filter(NotAboveBilled("paid_amount").suspects())
    amounts_df = overpaid_df.select("claim_id", "billed_amount", "paid_amount")
    return amounts_df.withColumn(
        "overpayment_amount", F.col("paid_amount") - F.col("billed_amount")
    )


def find_orphan_members(
    members: DataFrame, claims: DataFrame, coverage: DataFrame, requests: DataFrame
) -> DataFrame:
    """Return member IDs referenced by other feeds but missing from `members`, with usage totals.

    A single aggregation over all four tables replaces three anti-joins. Partial aggregation also
    reduces skew before the shuffle when many claims share a placeholder ID.
    """
    tables = {
        "members": members.select("member_id"),
        "claims": claims.select("member_id", "paid_amount"),
        "coverage": coverage.select("member_id"),
        "requests": requests.select("member_id"),
    }
    references_df = union_all(
        (labelled(df, seen_in=name) for name, df in tables.items()), ragged=True
    )
    per_member_df = references_df.groupBy("member_id").agg(
        F.expr("bool_or(seen_in = 'members') AS is_known"),
        F.expr("count_if(seen_in = 'claims') AS claims"),
        F.expr("count_if(seen_in = 'requests') AS requests"),
        F.expr("bool_or(seen_in = 'coverage') AS has_coverage"),
        sum_money_or_zero("paid_amount").alias("total_paid"),
    )
    return per_member_df.filter("NOT is_known").drop("is_known")
