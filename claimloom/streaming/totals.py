"""Aggregates that are updated incrementally as source records change, without a full recompute."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from claimloom.feeds import CLAIMS, PRIOR_AUTH
from claimloom.functions.numbers import MONEY_SUM_TYPE
from claimloom.functions.periods import month_start
from claimloom.marts.authorizations import STATUSES, request_measures, with_rates
from claimloom.marts.members import with_line_of_business, with_member_columns
from claimloom.operators.changes import DELETE, latest_per_key
from claimloom.operators.frames import cached
from claimloom.operators.joins import semi_join
from claimloom.sources.tables import KeyedTable, SnapshotTable
from claimloom.sources.warehouse import Warehouse
from claimloom.staging.merge import DELIVERY_ORDER
from claimloom.staging.typed import stage
from claimloom.streaming.claims import as_initial_changes
from claimloom.streaming.runner import StreamJob


class RetractableTotals:
    """Maintains per-group sums over the latest version of each record.

    A state table stores each record's contribution. When a newer version arrives, its contribution
    is added and the previous one is retracted. The first measure must be a record count, so that
    empty groups can be dropped. `groups` and `measures` are DDL schema strings.
    """

    def __init__(
        self, warehouse: Warehouse, name: str, key: str, groups: str, measures: str
    ) -> None:
        base_dir = f"streams/{name}"
        self.records = warehouse.table(KeyedTable, f"{base_dir}/records", key)
        self.totals = warehouse.table(
            SnapshotTable, f"{base_dir}/totals", f"{groups}, {measures}"
        )
        self._groups = StructType.fromDDL(groups).names
        self._measures = StructType.fromDDL(measures)

    def apply(self, versions: DataFrame, batch_id: str) -> None:
        """Update the totals from a batch of record versions.

        Each row has the key, an orderable `recency` struct and a `contribution` struct. The
        contribution holds the group columns and then the measures, or is null to exclude the record.
        """
        self.records.upsert(self._newer_than_stored(versions), batch_id)
        self.totals.replace(
            self._adjusted(self.records.read_batches(batch_id)), batch_id
        )

    def _newer_than_stored(self, versions: DataFrame) -> DataFrame:
        key = self.records.key
        latest = latest_per_key(
            versions.select(key, "recency", "contribution"), [key], ["recency"]
        )
        existing = (
            self.records.read_keys(versions)
            if self.records.version()
            else latest.limit(0)
        )
        previous = existing.selectExpr(
            key, "recency AS replaced_recency", "contribution AS replaced"
        )
        return (
            latest.join(previous, key, "left")
            .filter("replaced_recency IS NULL OR recency > replaced_recency")
            .drop("replaced_recency")
        )

    def _adjusted(self, changed_records: DataFrame) -> DataFrame:
        signed_rows = (
            changed_records.selectExpr(
                "stack(2, 1, contribution, -1, replaced) AS (sign, moved)"
            )
            .filter("moved IS NOT NULL")
            .select("sign", "moved.*")
            .unionByName(self.totals.read().withColumn("sign", F.lit(1)))
        )
        sums = (
            F.expr(f"sum(sign * {measure.name})")
            .cast(measure.dataType)
            .alias(measure.name)
            for measure in self._measures
        )
        return (
            signed_rows.groupBy(*self._groups)
            .agg(*sums)
            .filter(F.col(self._measures[0].name) > 0)
        )


class LiveAuthorizationMetrics(StreamJob):
    """Maintains authorization counts per line of business as request statuses change."""

    name = "authorization_metrics"

    def __init__(self, warehouse: Warehouse, members: DataFrame) -> None:
        self.warehouse = warehouse
        self.sums = RetractableTotals(
            warehouse,
            self.name,
            PRIOR_AUTH.key,
            groups="line_of_business string",
            measures=", ".join(f"{name} bigint" for name in request_measures()),
        )
        self._members = members

    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        """Update the metrics from a micro-batch of raw authorization requests."""
        measure_columns = (
            measure.alias(name) for name, measure in request_measures().items()
        )
        with cached(stage(batch_df, PRIOR_AUTH)) as requests:
            members = semi_join(self._members, requests, "member_id")
            versions = with_line_of_business(requests, members).select(
                PRIOR_AUTH.key,
                F.struct(*DELIVERY_ORDER, *PRIOR_AUTH.field_names[1:]).alias("recency"),
                F.struct("line_of_business", *measure_columns).alias("contribution"),
            )
            self.sums.apply(versions, batch_id)

    def read(self) -> DataFrame:
        """Return the current counts, approval rate and average days to decision."""
        return with_rates(self.sums.totals.read()).select(
            "line_of_business",
            "total_requests",
            *(f"{status}_count" for status in STATUSES),
            "approval_rate_pct",
            "avg_decision_days",
        )


class LivePlanTotals(StreamJob):
    """Maintains claim totals per member plan and service month from the claims CDC log."""

    name = "plan_totals"

    def __init__(self, warehouse: Warehouse, members: DataFrame) -> None:
        self.warehouse = warehouse
        self.sums = RetractableTotals(
            warehouse,
            self.name,
            CLAIMS.key,
            groups="member_plan_type string, service_month date",
            measures=f"total_claims bigint, total_billed {MONEY_SUM_TYPE}, total_paid {MONEY_SUM_TYPE}",
        )
        self._members = members

    def start_from(self, claims: DataFrame) -> None:
        """Initialize the totals from the merged claims, unless they are already initialized."""
        self.sums.apply(
            self._versions(as_initial_changes(claims), self._members), "initial"
        )

    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        """Apply a micro-batch of CDC records: full claim rows with a `change_id` and an `op`."""
        members = semi_join(self._members, batch_df, "member_id")
        self.sums.apply(self._versions(batch_df, members), batch_id)

    def read(self) -> DataFrame:
        """Return the current totals."""
        return self.sums.totals.read()

    @staticmethod
    def _versions(changes: DataFrame, members: DataFrame) -> DataFrame:
        contribution = F.struct(
            F.col("plan_type").alias("member_plan_type"),
            month_start("service_date").alias("service_month"),
            F.expr("1L AS total_claims"),
            F.expr("coalesce(billed_amount, 0) AS total_billed"),
            F.expr("coalesce(paid_amount, 0) AS total_paid"),
        )
        is_included = (F.col("op") != DELETE) & F.isnotnull("plan_type")
        return with_member_columns(changes, members, "plan_type").select(
            CLAIMS.key,
            F.struct("change_id").alias("recency"),
            F.when(is_included, contribution).alias("contribution"),
        )
