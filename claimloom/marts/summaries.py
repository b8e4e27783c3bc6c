"""Keyed aggregate tables that are maintained incrementally, one batch of deliveries at a time."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame

from claimloom.sources.tables import Batch, KeyedTable


class IncrementalAggregate(NamedTuple):
    """An aggregation where `entries` maps typed rows to records and `combine` reduces them by key.

    `combine` must be associative, commutative and idempotent: combining its output with new entries
    equals combining all entries at once. Batches can therefore be applied out of order or replayed.
    """

    entries: Callable[[DataFrame], DataFrame]
    combine: Callable[[DataFrame], DataFrame]

    def fold_into(
        self, table: KeyedTable, df: DataFrame, batch_id: str, full_refresh: bool
    ) -> None:
        """Merge a stored batch into the table. Only a backfill writes keys outside the batch."""
        entries = self.entries(df)

        def combine_with_stored(stored: DataFrame | None) -> DataFrame:
            return self.combine(
                entries if stored is None else entries.unionByName(stored)
            )

        table.fold(Batch(entries, batch_id, full_refresh), combine_with_stored)
