"""Build member history from a stream of enrollment rows."""

from pyspark.sql import DataFrame

from claimloom.feeds import PATIENTS
from claimloom.marts.members import update_member_history
from claimloom.sources.warehouse import Warehouse
from claimloom.staging.typed import stage
from claimloom.streaming.runner import StreamJob


class LiveMemberHistory(StreamJob):
    """Maintains the SCD Type 2 member dimension, correcting history for late-arriving loads."""

    name = "member_history"

    def __init__(self, warehouse: Warehouse) -> None:
        self.warehouse = warehouse

    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        """Update member history from a micro-batch of raw patient rows."""
        update_member_history(
            self.warehouse, stage(batch_df, PATIENTS), f"stream-{batch_id}"
        )

    def read(self) -> DataFrame:
        """Return all member versions."""
        return self.warehouse.dim_member.read()
