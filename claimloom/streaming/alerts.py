"""Group failed steps from the audit log stream into incidents, with one alert per incident."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.functions.periods import seconds_between
from claimloom.operators.timelines import merge_intervals
from claimloom.scratch import materialize
from claimloom.sources.audit import FAILED
from claimloom.sources.tables import KeyedTable
from claimloom.sources.warehouse import Warehouse
from claimloom.streaming.runner import StreamJob

# Maximum time between consecutive failures of a step that belong to the same incident.
INCIDENT_GAP = timedelta(minutes=60)

INCIDENT_SCHEMA = (
    "step_name string, first_failure timestamp_ntz, last_failure timestamp_ntz, failures bigint, "
    "first_log_id bigint, incident_id string"
)


class FailureIncidents(StreamJob):
    """Sessionizes each step's failures into incidents. A late failure may merge two incidents.

    A batch writes only the incidents within the gap of its failures. An incident that is merged
    into one with an earlier start is kept as a tombstone with zero failures.
    """

    name = "failure_incidents"

    def __init__(self, warehouse: Warehouse, gap: timedelta = INCIDENT_GAP) -> None:
        self.warehouse = warehouse
        path = f"streams/{self.name}/alerts"
        self.table = warehouse.table(KeyedTable, path, "incident_id", INCIDENT_SCHEMA)
        self._gap_seconds = int(gap.total_seconds())

    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        """Merge a micro-batch of audit log rows into the incident table."""
        bursts = materialize(self._bursts(batch_df), "bursts")
        affected = materialize(self._within_gap_of(bursts), "incidents")
        incidents = merge_intervals(
            bursts.unionByName(affected),
            key="step_name",
            start="first_failure",
            end="last_failure",
            continues=lambda max_end, start: seconds_between(max_end, start)
            <= self._gap_seconds,
            failures=F.sum("failures"),
            first_log_id=F.min("first_log_id"),
        )
        superseded = affected.join(
            incidents, ["step_name", "first_failure"], "left_anti"
        )
        updates = incidents.unionByName(superseded.withColumn("failures", F.lit(0)))
        incident_id = F.concat_ws(" ", "first_failure", "step_name")
        self.table.upsert(updates.withColumn("incident_id", incident_id), batch_id)

    def read(self) -> DataFrame:
        """Return all incidents, including those that are still open."""
        return self.table.read().filter("failures > 0").drop("incident_id")

    def _within_gap_of(self, bursts: DataFrame) -> DataFrame:
        """Return existing incidents within the gap of a burst, using a range join binned by day."""
        gap = F.expr(f"INTERVAL {self._gap_seconds} SECONDS")
        padded_bursts = bursts.select(
            "step_name",
            (F.col("first_failure") - gap).alias("reach_from"),
            (F.col("last_failure") + gap).alias("reach_to"),
        )
        existing = self.read()
        return (
            _explode_by_day(existing, "first_failure", "last_failure")
            .join(
                _explode_by_day(padded_bursts, "reach_from", "reach_to"),
                ["step_name", "day"],
            )
            .filter("first_failure <= reach_to AND last_failure >= reach_from")
            .select(*existing.columns)
            .distinct()
        )

    def _bursts(self, audit_log: DataFrame) -> DataFrame:
        """Pre-aggregate failures into tumbling windows the size of the gap.

        A step's failures in one window always belong to the same incident. This leaves one row per
        step and window to sort, regardless of how often the step failed.
        """
        epoch_seconds = seconds_between(
            F.expr("TIMESTAMP_NTZ '1970-01-01'"), F.col("run_ts")
        )
        window_start = epoch_seconds - F.pmod(epoch_seconds, F.lit(self._gap_seconds))
        return (
            audit_log.filter(F.col("status") == FAILED)
            .fillna("unknown", ["step_name"])
            .groupBy("step_name", window_start.alias("slot"))
            .agg(
                F.min("run_ts").alias("first_failure"),
                F.max("run_ts").alias("last_failure"),
                F.count("*").alias("failures"),
                F.min("log_id").alias("first_log_id"),
            )
            .drop("slot")
        )


def _explode_by_day(intervals: DataFrame, start: str, end: str) -> DataFrame:
    return intervals.withColumn(
        "day", F.expr(f"explode(sequence(date({start}), date({end})))")
    )
