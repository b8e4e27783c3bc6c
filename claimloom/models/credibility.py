"""Credibility weighting: shrink each group's rate towards the overall rate based on its volume.

Implements the Buhlmann-Straub estimator. The amount of shrinkage is estimated from the data as the
ratio of within-group variance to between-group variance.
"""

from dataclasses import dataclass
from math import inf

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Credibility:
    """The pooled rate of all groups, and the volume at which a group's own rate gets 50% weight."""

    overall_rate: float
    half_weight_volume: float

    @classmethod
    def fit(
        cls, groups_df: DataFrame, total_col: str, volume_col: str, noise: str
    ) -> "Credibility":
        """Fit the estimator on one row per group, where the rate is `total_col` / `volume_col`.

        `noise` is a SQL aggregate expression for the within-group variance per unit of volume.
        """
        volume_sql = f"CAST({volume_col} AS double)"
        (
            group_count,
            grand_total,
            total_volume,
            sum_squared_volumes,
            weighted_squared_rates,
            within_variance,
        ) = (
            groups_df.filter(f"{volume_col} > 0")
            .selectExpr(
                "count(*)",
                f"sum(CAST({total_col} AS double))",
                f"sum({volume_sql})",
                f"sum(pow({volume_sql}, 2))",
                f"sum(pow({total_col}, 2) / {volume_sql})",
                f"CAST({noise} AS double)",
            )
            .first()
        )
        if not group_count:
            return cls(0.0, inf)
        rate = grand_total / total_volume
        if group_count == 1 or not within_variance or within_variance < 0:
            return cls(rate, inf)
        excess_sum_squares = (
            weighted_squared_rates
            - grand_total * rate
            - within_variance * (group_count - 1)
        )
        between_variance = excess_sum_squares / (
            total_volume - sum_squared_volumes / total_volume
        )
        return cls(
            rate, within_variance / between_variance if between_variance > 0 else inf
        )

    def estimate(
        self, total_col: str, volume_col: str, prior: Column | None = None
    ) -> Column:
        """Return a group's rate shrunk towards `prior`, which defaults to the overall rate."""
        prior = F.lit(self.overall_rate) if prior is None else prior
        residual = F.col(total_col) - prior * F.col(volume_col)
        return prior + residual / (F.col(volume_col) + self.half_weight_volume)
